"""Probe plans for Hamming search (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).

Split the 64 bits into m partitions and give partition i a threshold t_i of -1 or more, such that
the thresholds add up to ``max_distance - m + 1``. Two codes within ``max_distance`` of each other
then differ in at most t_i bits of some partition i, however the thresholds are allocated. Each
code can thus skip a partition in which it has a frequent value (t_i = -1) and search another one
with a larger radius. Cost estimates affect only performance, never the search results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.runtime import register_pickle_by_value

CODE_BITS = 64
# Shuffling and sorting one probe takes about as long as verifying this many candidates.
PROBE_COST = 40
# Values are counted per sub-partition, so that a histogram has at most 65,536 bins.
PIECE_BITS = 16

BitPositions = Sequence[int]


@dataclass(frozen=True)
class Partition:
    """A subset of the code's bit positions, with a value histogram for each sub-partition."""

    bits: BitPositions
    histograms: Sequence[np.ndarray]

    @property
    def mask(self) -> np.uint64:
        return np.uint64(sum(1 << bit for bit in self.bits))

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips at most ``threshold`` of the partition's bits."""
        subsets = (
            subset
            for size in range(threshold + 1)
            for subset in combinations(self.bits, size)
        )
        return np.array(
            [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
        )


class CostModel:
    """Estimates the cost of searching a partition, assuming its sub-partitions are independent."""

    def __init__(self, partition: Partition, max_distance: int):
        self._pieces = _pieces(partition.bits)
        self._n_codes = max(int(partition.histograms[0].sum()), 1)
        self._rings = [
            _rings(counts / self._n_codes, max_distance)
            for counts in partition.histograms
        ]
        self._probes = np.array(
            [
                _hamming_ball_size(len(partition.bits), t)
                for t in range(max_distance + 1)
            ],
            float,
        )

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Return probe cost plus expected candidates: one row per threshold from -1 up, one column per code."""
        pmf, *other_pmfs = (
            table[:, _extract_bits(codes, bits)]
            for table, bits in zip(self._rings, self._pieces)
        )
        for other_pmf in other_pmfs:
            pmf = np.array(
                [(pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0) for d in range(len(pmf))]
            )
        total_costs = PROBE_COST * self._probes[:, None] + self._n_codes * pmf.cumsum(
            axis=0
        )
        return np.vstack([np.zeros(len(codes)), total_costs])


def learn_partitions(
    codes: DataFrame, max_distance: int, n_partitions: int | None = None
) -> list[Partition]:
    """Group correlated bits and build their histograms, in two passes over the ``code`` column.

    Only fixed-size aggregates are collected to the driver. By default the partition count minimises
    the estimated cost for the number of codes: more codes call for fewer and wider partitions.
    """
    register_pickle_by_value()
    agreement = _sum_counts(
        codes, _compute_bit_agreement, CODE_BITS * CODE_BITS
    ).reshape(CODE_BITS, CODE_BITS)
    n_codes = int(agreement[0, 0])
    groups = group_bits(
        np.abs(agreement), n_partitions or choose_partition_count(n_codes, max_distance)
    )
    subpartitions = [subpartition for bits in groups for subpartition in _pieces(bits)]

    def count_values(batch: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                np.bincount(_extract_bits(batch, bits), minlength=2 ** len(bits))
                for bits in subpartitions
            ]
        )

    ends = np.cumsum([2 ** len(bits) for bits in subpartitions])
    histograms = iter(np.split(_sum_counts(codes, count_values, ends[-1]), ends[:-1]))
    return [
        Partition(bits, [next(histograms) for _ in _pieces(bits)]) for bits in groups
    ]


def choose_partition_count(n_codes: int, max_distance: int) -> int:
    """Return the number of equal-width partitions that minimises the cost for uniformly distributed codes."""

    def estimate_cost(n_partitions: int) -> float:
        splits = zip(
            _split_evenly(CODE_BITS, n_partitions),
            _split_evenly(max_distance + 1, n_partitions),
        )
        return sum(
            _hamming_ball_size(width, units - 1) * (PROBE_COST + n_codes / 2**width)
            for width, units in splits
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(affinity: np.ndarray, n_partitions: int) -> list[BitPositions]:
    """Seed each partition with the most correlated unassigned bit, then greedily add bits by affinity to it.

    This concentrates skewed or correlated bits in one partition, which a search can skip, and
    keeps the others selective.
    """
    unassigned, groups = list(range(CODE_BITS)), []
    for width in _split_evenly(CODE_BITS, n_partitions):
        members: list[int] = []
        while len(members) < width:
            scores = affinity[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        groups.append(members)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds, one row per partition, given each partition's `CostModel.costs`.

    A threshold t uses t + 1 units of a budget of ``max_distance + 1``, all of which must be allocated.
    Dynamic programming, vectorised over codes, tracks the minimum cost for each number of units used so far.
    """
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: used + 1] + min_costs[used::-1] for used in range(len(min_costs))
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(min_costs.shape[1], len(min_costs) - 1)
    units = []
    for backpointer in reversed(backpointers):
        units.append(backpointer[remaining, np.arange(len(remaining))])
        remaining = remaining - units[-1]
    return np.array([remaining, *reversed(units)]) - 1


def _sum_counts(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of codes and sum the resulting vectors of length ``size``."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            totals += count_fn(batch["code"].to_numpy().view(np.uint64))
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    sums = (
        codes.mapInArrow(aggregate_batches, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    collected = sums.toArrow()
    totals = np.zeros(size, np.int64)
    totals[collected["cell"].to_numpy()] = collected["n"].to_numpy()
    return totals


def _compute_bit_agreement(codes: np.ndarray) -> np.ndarray:
    """For each pair of bits, count the codes in which they agree minus those in which they differ."""
    signs = 2.0 * ((codes[:, None] >> np.arange(CODE_BITS, dtype=np.uint64)) & 1) - 1
    return (signs.T @ signs).astype(np.int64).ravel()


def _rings(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a table whose row d holds the fraction of codes at Hamming distance exactly d from each value."""
    values = np.arange(len(frequencies))
    distance_pmf = np.vstack([frequencies, np.zeros((max_distance, len(frequencies)))])
    for bit in range(len(frequencies).bit_length() - 1):
        distance_pmf[1:] += distance_pmf[:-1, values ^ (1 << bit)]
    return distance_pmf


def _extract_bits(codes: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Extract the given bits of each code and pack them into one integer."""
    return sum(
        ((codes >> bit) & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _pieces(bits: BitPositions) -> list[BitPositions]:
    return [
        subpartition.tolist()
        for subpartition in np.array_split(bits, ceil(len(bits) / PIECE_BITS))
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (i < total % n_parts) for i in range(n_parts)]
