"""Sharded binary fuse filters (Graf and Lemire, "Binary Fuse Filters", 2022).

A filter is a byte array split into segments. A key's hash selects one cell in each of three consecutive
segments, and the cells are filled so that those three XOR to its fingerprint, the hash's lowest byte.
There are no false negatives and the false positive rate is 1/256, at about 10 bits per key.

Keys are hash-partitioned into shards of bounded size, each with its own filter. The filters are rows
of a DataFrame, so a membership test is a join and no machine has to hold them all.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landfall.runtime import register_pickle_by_value

FILTER_SCHEMA = (
    "shard INT, seed INT, segment_length INT, segment_count INT, cells BINARY"
)
KEYS_PER_SHARD = 8192

# Layout of a 64-bit hash: an 8-bit fingerprint, three 12-bit offsets, and the segment.
_OFFSET_SHIFTS = (8, 20, 32)
_OFFSET_BITS = 12
_SEGMENT_BITS = 20
_SPARK_HASH_SEED = 42


def build_filters(digests: DataFrame, n_shards: int) -> DataFrame:
    """Build one filter for each non-empty shard of the binary column ``digest``."""
    register_pickle_by_value()
    sharded = digests.select(_shard_id(n_shards).alias("shard"), "digest")
    return sharded.groupBy("shard").applyInArrow(_build_filter, FILTER_SCHEMA)


def probe_filters(digests: DataFrame, filters: DataFrame, n_shards: int) -> DataFrame:
    """Return each ``digest`` that may be in the filters: all members and about 0.4% of non-members."""
    hashed = F.xxhash64("seed", "digest")
    scaled = F.shiftrightunsigned(hashed, 64 - _SEGMENT_BITS) * F.col("segment_count")
    segment = F.shiftright(scaled, _SEGMENT_BITS)
    length = F.col("segment_length")
    slots = [
        (segment + i) * length + F.shiftright(hashed, shift).bitwiseAND(length - 1)
        for i, shift in enumerate(_OFFSET_SHIFTS)
    ]
    cells = [
        F.ascii(F.decode(F.substring("cells", slot.cast("int") + 1, 1), "ISO-8859-1"))
        for slot in slots
    ]
    is_match = reduce(
        lambda acc, cell: acc.bitwiseXOR(cell), cells
    ) == hashed.bitwiseAND(0xFF)
    sharded = digests.select(_shard_id(n_shards).alias("shard"), "digest")
    return sharded.join(filters, "shard").filter(is_match).select("digest")


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")


def _build_filter(shard: pa.Table) -> pa.Table:
    """Try seeds until all keys can be peeled, then fill the cells in reverse peeling order."""
    digests = shard["digest"].unique().to_pylist()
    for seed in count():
        segment_length, n_segments = _compute_layout(
            len(digests), spare_segments=seed // 4
        )
        hashes = _hash_digests(digests, seed)
        slots = _compute_slots(hashes, segment_length, n_segments)
        cells = np.zeros((n_segments + 2) * segment_length, np.uint8)
        rounds = _peel(slots, len(cells))
        if sum(len(keys) for keys, _ in rounds) == len(digests):
            break
    for keys, assigned_slots in reversed(rounds):
        cells[assigned_slots] = hashes[keys].astype(np.uint8) ^ np.bitwise_xor.reduce(
            cells[slots[keys]], axis=1
        )
    metadata = {
        "seed": seed,
        "segment_length": segment_length,
        "segment_count": n_segments,
    }
    columns = {name: pa.array([value], pa.int32()) for name, value in metadata.items()}
    return pa.table(
        {"shard": shard["shard"][:1], **columns, "cells": [cells.tobytes()]}
    )


def _compute_layout(n_keys: int, spare_segments: int) -> tuple[int, int]:
    """Return the segment length and number of start segments, using the paper's formulas for arity 3."""
    log_keys = math.log(max(n_keys, 2))
    segment_length = 1 << min(int(log_keys / math.log(3.33) + 2.25), _OFFSET_BITS)
    cells_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_keys)
    return (
        segment_length,
        max(math.ceil(n_keys * cells_per_key / segment_length) - 2, 1) + spare_segments,
    )


def _hash_digests(digests: list[bytes], seed: int) -> np.ndarray:
    """Hash each digest to the same value as Spark's ``xxhash64(seed, digest)``."""
    chained_seed = xxh64_intdigest(seed.to_bytes(4, "little"), _SPARK_HASH_SEED)
    return np.array(
        [xxh64_intdigest(digest, chained_seed) for digest in digests], np.uint64
    )


def _compute_slots(
    hashes: np.ndarray, segment_length: int, n_segments: int
) -> np.ndarray:
    start = ((hashes >> (64 - _SEGMENT_BITS)) * n_segments) >> _SEGMENT_BITS
    offsets = [(hashes >> shift) & (segment_length - 1) for shift in _OFFSET_SHIFTS]
    return np.column_stack(
        [(start + i) * segment_length + offset for i, offset in enumerate(offsets)]
    ).astype(np.int64)


def _peel(slots: np.ndarray, n_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that map to a singleton cell; return ``(keys, assigned slots)`` per round."""
    key_counts = np.bincount(slots.ravel(), minlength=n_cells)
    # When only one key maps to a cell, the sum of the cell's key indices is that key's index.
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.arange(len(slots)).repeat(3))
    rounds = []
    while len(singleton_cells := np.flatnonzero(key_counts == 1)):
        keys, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        rounds.append((keys, singleton_cells[first_indices]))
        np.subtract.at(key_counts, slots[keys].ravel(), 1)
        np.subtract.at(key_index_sums, slots[keys].ravel(), keys.repeat(3))
    return rounds
