"""Task-local matching on complete cohorts that Spark has already sorted and indexed.

Candidate pairs are stored as index ranges over a block's members and expanded in batches, so memory
scales with the number of trips rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import compress, product

import numpy as np
import pyarrow as pa

_PAIRS_AT_ONCE = 2**18
_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)

# Parallel arrays of candidate pairs: later trip index, earlier trip index and match odds.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def rebatch_by_cohort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted record batches into tables so that no ``cohort`` spans two tables."""
    buffered, current_cohort = [], None
    for batch in filter(len, batches):
        cohort = batch["cohort"].to_numpy()
        if cohort[-1] != current_cohort:
            current_cohort = cohort[-1]
            boundary = np.argmax(cohort == cohort[-1])
            if buffered or boundary:
                yield pa.Table.from_batches([*buffered, batch.slice(0, boundary)])
            buffered, batch = [], batch.slice(boundary)
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


class CohortSearch:
    """Find each trip's most likely predecessor and resolve competing candidates into one-to-one links."""

    def __init__(
        self,
        trips: pa.Table,
        repeat_rates: Mapping[str, float],
        typical_gap_days: float,
        min_score: float,
    ):
        self._kept = repeat_rates
        self._gap_days = typical_gap_days
        self._min_score = min_score
        self._position, self._day, self._departure, self._strangers, self._doubt = (
            trips[name].to_numpy()
            for name in ("position", "day", "departure", "strangers", "doubt")
        )
        self._codes = {field: _codes(trips[field]) for field in repeat_rates}
        self._if_same = {
            field: trips[f"if_same_{field}"].to_numpy() for field in repeat_rates
        }
        self.best = _BestMatches(self._position, by_later=True)

        max_gap, members, ranges, n_members = (
            trips["reach"].to_numpy(),
            [],
            [np.empty((3, 0), np.int32)],
            0,
        )
        for equal_fields, null_fields, block, keys, later, latest in self._blocks(
            _codes(trips["cohort"])
        ):
            self.best.offer(later, block[latest], self._odds(later, block[latest]))
            similarity = np.ones(len(later))
            for field in repeat_rates.keys() - null_fields:
                factor = (
                    self._if_same[field][later]
                    if field in equal_fields
                    else 1 - repeat_rates[field]
                )
                similarity *= np.where(self._codes[field][later] > 0, factor, 1)
            day = self._day[later]
            earliest = np.floor(
                day - max_gap[later] - typical_gap_days * np.log(similarity)
            ).clip(0)
            in_range = np.flatnonzero(self._day[block[latest]] >= earliest)
            block_prefix = keys[latest[in_range]] >> 32 << 32
            bounds = (
                np.searchsorted(keys, block_prefix + days[in_range].astype(np.int64))
                for days in (earliest, day)
            )
            block_ranges = np.array(
                [later[in_range], *(n_members + bound for bound in bounds)], np.int32
            )
            ranges.append(block_ranges[:, block_ranges[1] < block_ranges[2]])
            members.append(block.astype(np.int32))
            n_members += len(block)
        self._members = np.concatenate(members)
        self._ranges = np.hstack(ranges)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each trip's predecessor and link odds, or its own index and NaN if it is unmatched.

        Each iteration accepts all mutual best matches, until no candidates remain.
        """
        previous = np.arange(len(self._day))
        odds = np.full(len(self._day), np.nan)
        pending, available = np.ones((2, len(odds)), bool)
        while pending.any():
            predecessors, successors = (
                _BestMatches(self._position, by_later) for by_later in (True, False)
            )
            for pairs in self._options(pending, available):
                predecessors.offer(*pairs)
                successors.offer(*pairs)
            pending = predecessors.partner >= 0
            later = np.flatnonzero(pending)
            later = later[successors.partner[predecessors.partner[later]] == later]
            previous[later], odds[later] = (
                predecessors.partner[later],
                predecessors.odds[later],
            )
            pending[later] = available[previous[later]] = False
        return previous, odds

    def disputed(self, previous: np.ndarray, link_odds: np.ndarray) -> np.ndarray:
        """Flag the predecessors that several trips competed for, along with the competing trips.

        A trip competes for every candidate ranked at or above its final link, or for all if unmatched.
        """

        def iter_attempted_pairs(
            target_mask: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for later, earlier, odds in self._options(
                np.ones(len(link_odds), bool), target_mask
            ):
                loses_tie = _tie_break_hashes(
                    self._position, later, earlier
                ) < _tie_break_hashes(self._position, later, previous[later])
                ranks_lower = (odds < link_odds[later]) | (
                    odds == link_odds[later]
                ) & loses_tie
                yield later[~ranks_lower], earlier[~ranks_lower]

        first_contender = np.full(len(link_odds), len(link_odds))
        last_contender = np.full(len(link_odds), -1)
        for later, earlier in iter_attempted_pairs(np.ones(len(link_odds), bool)):
            np.minimum.at(first_contender, earlier, later)
            np.maximum.at(last_contender, earlier, later)
        contested = first_contender < last_contender
        for later, _ in iter_attempted_pairs(contested.copy()):
            contested[later] = True
        return contested

    def _blocks(self, cohort: np.ndarray) -> Iterator[tuple]:
        """Generate the blocks for every combination of fields required to be equal or null.

        Yields the equal fields, the null fields, the members sorted by key (block and day), those keys,
        the trips that have an earlier member in their block, and the offset of the latest such member.
        """
        for equal_fields in _powerset(list(self._kept)):
            key_codes = np.array(
                [*(self._codes[field] for field in equal_fields), cohort]
            )
            order = np.flatnonzero(key_codes.all(axis=0))
            order = order[np.lexsort(key_codes[:, order])]
            block = np.cumsum(np.diff(key_codes[:, order], prepend=0).any(axis=0))
            keys = (block << 32) + self._day[order]
            is_null = {
                field: codes[order] == 0
                for field, codes in self._codes.items()
                if field not in equal_fields
            }
            for null_fields in _powerset(list(is_null)):
                is_member = np.all(
                    [block > 0, *(is_null[field] for field in null_fields)], axis=0
                )
                if len(members := np.flatnonzero(is_member)):
                    latest = np.cumsum(is_member) - is_member - 1
                    matched = np.flatnonzero(
                        (latest >= 0) & (block[members][latest] == block)
                    )
                    yield equal_fields, null_fields, order[members], keys[
                        members
                    ], order[matched], latest[matched]

    def _odds(self, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        gap = self._day[later] - self._day[earlier]
        odds = np.exp(-gap / self._gap_days) / self._gap_days / self._strangers[later]
        for field, repeat_rate in self._kept.items():
            later_codes = self._codes[field][later]
            earlier_codes = self._codes[field][earlier]
            factor = np.where(
                later_codes == earlier_codes,
                self._if_same[field][later],
                round(1 - repeat_rate, 12),
            )
            odds *= np.where((later_codes > 0) & (earlier_codes > 0), factor, 1)
        return odds * self._doubt[later]

    def _options(self, pending: np.ndarray, available: np.ndarray) -> Iterator[Pairs]:
        """Yield eligible pairs of ``pending`` trips and ``available`` predecessors. Pairs may be repeated."""
        later = np.flatnonzero(
            pending & (self.best.partner >= 0) & available[self.best.partner]
        )
        later = later[score(self.best.odds[later]) >= self._min_score]
        yield later, self.best.partner[later], self.best.odds[later]

        ranges = self._ranges[:, pending[self._ranges[0]]]
        batch_boundaries = (
            np.flatnonzero(np.diff(np.cumsum(ranges[2] - ranges[1]) // _PAIRS_AT_ONCE))
            + 1
        )
        for trips, start, end in np.split(ranges, batch_boundaries, axis=1):
            sizes = end - start
            later = trips.astype(np.int64).repeat(sizes)
            earlier = self._members[
                np.arange(len(later)) + (end - np.cumsum(sizes)).repeat(sizes)
            ]
            is_eligible = available[earlier] & ~(
                self._departure[later] <= self._departure[earlier]
            )
            later = later[is_eligible]
            earlier = earlier[is_eligible]
            odds = self._odds(later, earlier)
            meets_threshold = score(odds) >= self._min_score
            yield later[meets_threshold], earlier[meets_threshold], odds[
                meets_threshold
            ]


def score(odds: np.ndarray) -> np.ndarray:
    """Convert odds to probabilities."""
    return 1 - 1 / (1 + odds)


class _BestMatches:
    """Track the ``odds`` and ``partner`` of each trip's best pair, keyed by the later or the earlier trip."""

    def __init__(self, position: np.ndarray, by_later: bool):
        self._position = position
        self._by_later = by_later
        self.odds = np.full(len(position), -np.inf)
        self.partner = np.full(len(position), -1)
        self._lot = np.zeros(len(position), np.int64)

    def offer(self, later: np.ndarray, earlier: np.ndarray, odds: np.ndarray) -> None:
        trip_idx, partner = (later, earlier) if self._by_later else (earlier, later)
        self._lot[trip_idx[odds > self.odds[trip_idx]]] = np.iinfo(np.int64).min
        np.maximum.at(self.odds, trip_idx, odds)
        top_pairs = np.flatnonzero(odds == self.odds[trip_idx])
        hashes = _tie_break_hashes(self._position, later[top_pairs], earlier[top_pairs])
        np.maximum.at(self._lot, trip_idx[top_pairs], hashes)
        selected = top_pairs[hashes == self._lot[trip_idx[top_pairs]]]
        self.partner[trip_idx[selected]] = partner[selected]


def _tie_break_hashes(
    position: np.ndarray, later: np.ndarray, earlier: np.ndarray
) -> np.ndarray:
    """Compute Spark SQL's ``xxhash64`` of both positions, so ties break the same way as in split cohorts."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    hashes = np.full(len(later), 42, np.uint64)
    for trips in (later, earlier):
        word = position[trips].astype(np.uint64) * p2
        hashes = (hashes + p5 + 8) ^ (word << 31 | word >> 33) * p1
        hashes = (hashes << 27 | hashes >> 37) * p1 + p4
        hashes = (hashes ^ hashes >> 33) * p2
        hashes = (hashes ^ hashes >> 29) * p3
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def _codes(values: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode values from 1, with 0 for null, using the smallest dtype for faster sorting."""
    encoded = values.combine_chunks().dictionary_encode()
    return (encoded.indices.fill_null(-1).to_numpy() + 1).astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _powerset(fields: list[str]) -> Iterator[list[str]]:
    return (
        list(compress(fields, mask))
        for mask in product((True, False), repeat=len(fields))
    )
