"""Pack documents into training sequences of several allowed lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from landfall.llm.best_fit import pack_bins
from landfall.llm.corpus import coalesce_to_empty
from landfall.llm.tokenizing import Vocabulary
from landfall.runtime import register_pickle_by_value

_PIECE_SCHEMA = "shard BIGINT, doc_id BIGINT, start BIGINT, ids BINARY"
_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, capacity BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>,"
    " doc_starts ARRAY<BIGINT>, lengths ARRAY<BIGINT>, token_ids ARRAY<INT>"
)
# Per-row overhead added to the text size, so that a shard of tiny documents is also bounded.
_ROW_BYTES = 64


def training_cost(length: int) -> float:
    """Estimate a sequence's cost in token equivalents: fixed overhead, tokens and quadratic attention."""
    return 64 + length + length**2 / 16_384


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacities: Sequence[int] = (512, 1024, 2048, 4096),
    cost: Callable[[int], float] = training_cost,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack every token of every document into exactly one sequence, keeping the total ``cost`` low.

    Each output row is a sequence with a unique ``sequence_id``, a ``capacity``, and ``n_tokens``
    unpadded ``token_ids``. ``doc_ids``, ``doc_starts`` and ``lengths`` describe its chunks in order:
    the source document, the token offset within that document, and the length.

    Only documents longer than the largest capacity are split, into full sequences and a remainder. Each
    document ends with the EOS token, so a null or empty text is one token. Null ids and duplicate rows
    are packed like any other, other columns are ignored, and empty input produces empty output.

    Chunks are distributed across shards of about ``shard_bytes`` of text so that no source, heavily
    duplicated row or long document can cause skew. Each shard is packed by `pack_bins`, with ties
    broken by id, and its sequences are returned in a seeded random order.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError(
            "capacities must hold at least one length, and only positive ones"
        )
    register_pickle_by_value()
    rows = docs.select(
        F.col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )
    n_bytes = (
        rows.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 0
    )
    chunk_batches = partial(
        _chunk_and_shard, vocabulary, max(capacities), n_bytes // shard_bytes + 1
    )
    costs = {capacity: cost(capacity) for capacity in capacities}
    dtype = vocabulary.dtype
    hashed = rows.withColumn(
        "draw", F.xxhash64("doc_id", "text", F.spark_partition_id())
    )
    shards = hashed.mapInArrow(chunk_batches, _PIECE_SCHEMA).groupBy("shard")
    return shards.applyInArrow(
        lambda chunks: _pack_shard(chunks, costs, dtype), _SEQUENCE_SCHEMA
    )


def _chunk_and_shard(
    vocabulary: Vocabulary,
    max_length: int,
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts, split them into chunks and assign each chunk to a shard.

    A row's hash selects its first shard; further chunks and duplicates go round-robin to the next shards.
    The assignment is therefore independent of row order within a task and deterministic across retries.
    """
    hash_counts: Counter[int] = Counter()

    def assign_first_shard(row_hash: int) -> int:
        hash_counts[row_hash] += 1
        return (row_hash + hash_counts[row_hash]) % n_shards

    for batch, ids, sizes in vocabulary.encode(batches):
        first_shards = np.array(
            [assign_first_shard(row_hash) for row_hash in batch["draw"].to_pylist()]
        )
        n_chunks = -(-sizes // max_length)
        doc_indices = sizes_to_parent_indices(n_chunks)
        starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_length
        chunks = np.split(ids, (sizes_to_offsets(sizes)[doc_indices] + starts)[1:])
        yield pa.record_batch(
            {
                "shard": (first_shards[doc_indices] + starts // max_length) % n_shards,
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "ids": pa.array([chunk.tobytes() for chunk in chunks]),
            }
        )


def _pack_shard(
    chunks: pa.Table, costs: Mapping[int, float], dtype: np.dtype
) -> pa.Table:
    shard_id = chunks["shard"][0].as_py()
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    lengths = (
        pc.binary_length(chunks["ids"]).to_numpy().astype(np.int64) // dtype.itemsize
    )
    bins, capacities = pack_bins(lengths, costs)

    permutation = np.random.default_rng(shard_id).permutation(len(capacities))
    order = np.lexsort([-lengths, permutation[bins]])
    chunks = chunks.take(order)
    lengths = lengths[order]
    chunk_offsets = sizes_to_offsets(np.bincount(permutation[bins]))
    token_offsets = sizes_to_offsets(lengths)[chunk_offsets]
    ids = np.frombuffer(b"".join(chunks["ids"].to_pylist()), dtype).astype(np.int32)
    return pa.table(
        {
            "sequence_id": (shard_id << 32) + np.arange(len(capacities)),
            "capacity": capacities[np.argsort(permutation)],
            "n_tokens": np.diff(token_offsets),
            "doc_ids": pa.ListArray.from_arrays(
                chunk_offsets, chunks["doc_id"].combine_chunks()
            ),
            "doc_starts": pa.ListArray.from_arrays(
                chunk_offsets, chunks["start"].combine_chunks()
            ),
            "lengths": pa.ListArray.from_arrays(chunk_offsets, lengths),
            "token_ids": pa.ListArray.from_arrays(token_offsets, ids),
        }
    )
