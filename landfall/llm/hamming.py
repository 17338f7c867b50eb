"""An exact self-join of 64-bit codes on Hamming distance: probe, tile and verify."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import SLICE_ITEMS, concat_ranges, slice_by_budget
from landfall.llm.corpus import get_shuffle_partitions
from landfall.llm.pigeonhole import (
    CODE_BITS,
    CostModel,
    Partition,
    allocate_thresholds,
    learn_partitions,
)
from landfall.runtime import materialize, register_pickle_by_value

_ENTRY_SCHEMA = "bucket BIGINT, code BIGINT, is_probe BOOLEAN"
_SHARD_ROWS = 250_000
_SHARDS_PER_TASK = 8


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_side: int = 1024,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    ``codes`` is a materialized table of distinct ``code`` values. Each is indexed in one bucket per
    partition of its bits, and probes the buckets within its allocated thresholds (see
    `landfall.llm.pigeonhole`). A bucket with more than ``tile_side`` index entries or probes is split
    into tiles across tasks. Every candidate is verified, but tasks return spanning trees instead of
    pairs, so a dense cluster produces no more edges than it has entries.
    """
    if not 0 <= max_distance < CODE_BITS:
        raise ValueError(f"max_distance must be from 0 to {CODE_BITS - 1}")
    register_pickle_by_value()
    partitions = learn_partitions(codes, max_distance, n_partitions)
    entries = materialize(
        codes.mapInArrow(
            partial(_emit_index_and_probe_entries, partitions, max_distance),
            _ENTRY_SCHEMA,
        )
    )
    tiles = _tiles(entries, tile_side)
    n_shards = max(
        tiles.count() // _SHARD_ROWS,
        _SHARDS_PER_TASK * get_shuffle_partitions(codes.sparkSession),
    )
    shards = tiles.withColumn("shard", F.pmod("tile", F.lit(n_shards))).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _verify_candidates(shard, max_distance), "a BIGINT, b BIGINT"
    )


def _emit_index_and_probe_entries(
    partitions: Sequence[Partition],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    models = [CostModel(partition, max_distance) for partition in partitions]
    for batch in batches:
        codes = batch["code"].to_numpy().view(np.uint64)
        allocation = allocate_thresholds([model.costs(codes) for model in models])
        for partition, thresholds in zip(partitions, allocation):
            yield from _emit_bucket_entries(codes, partition, 0, is_probe=False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                yield from _emit_bucket_entries(
                    codes[thresholds == threshold], partition, threshold, is_probe=True
                )


def _emit_bucket_entries(
    codes: np.ndarray, partition: Partition, threshold: int, is_probe: bool
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each code and each bucket of the partition within ``threshold`` bits of it."""
    flips = partition.flips(threshold)
    for span in slice_by_budget(np.full(len(codes), len(flips)), SLICE_ITEMS):
        buckets = ((codes[span, None] & partition.mask) ^ flips).ravel()
        repeated_codes = codes[span].repeat(len(flips))
        columns = [
            buckets.view(np.int64),
            repeated_codes.view(np.int64),
            np.full(len(buckets), is_probe),
        ]
        yield pa.record_batch(columns, ["bucket", "code", "is_probe"])


def _tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Salt skewed buckets into index and probe blocks, and create a tile for each index/probe block pair."""
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count_if("is_probe") / tile_side).alias("probe_blocks"),
        F.ceil(F.count_if(~F.col("is_probe")) / tile_side).alias("filed_blocks"),
    )
    skewed_buckets = materialize(
        block_counts.filter("greatest(probe_blocks, filed_blocks) > 1")
    )
    salted = entries.join(skewed_buckets, "bucket", "left").selectExpr(
        *entries.columns,
        "pmod(xxhash64(code), nvl(if(is_probe, probe_blocks, filed_blocks), 1)) AS own",
        "nvl(if(is_probe, filed_blocks, probe_blocks), 1) AS n_others",
    )
    replicated = salted.filter("n_others > 0").withColumn(
        "other", F.expr("explode(sequence(0, n_others - 1))")
    )
    tile_expr = (
        "xxhash64(bucket, if(is_probe, own, other), if(is_probe, other, own)) AS tile"
    )
    return replicated.selectExpr(tile_expr, "code", "is_probe")


def _verify_candidates(shard: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the codes indexed in its tile, and link each code to its component's root."""
    tile, code, is_probe = (
        shard[name].to_numpy() for name in ("tile", "code", "is_probe")
    )
    nodes, node_ids = np.unique(code.view(np.uint64), return_inverse=True)
    order = np.argsort(tile)
    probes = order[is_probe[order]]
    indexed = order[~is_probe[order]]
    starts = np.searchsorted(tile[indexed], tile[probes], "left")
    n_candidates = np.searchsorted(tile[indexed], tile[probes], "right") - starts

    probes = node_ids[probes]
    indexed = node_ids[indexed]
    root = np.arange(len(nodes))
    for span in slice_by_budget(n_candidates, SLICE_ITEMS):
        left = probes[span].repeat(n_candidates[span])
        right = indexed[concat_ranges(starts[span], n_candidates[span])]
        is_match = np.bitwise_count(nodes[left] ^ nodes[right]) <= max_distance
        root = _union_trees(root, left[is_match], right[is_match])
    is_non_root = root != np.arange(len(nodes))
    return pa.table(
        {
            "a": nodes[is_non_root].view(np.int64),
            "b": nodes[root[is_non_root]].view(np.int64),
        }
    )


def _union_trees(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each tree with its lowest neighbour and compress paths until every pair shares a root."""
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root
