"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import iter_list_slices, sizes_to_parent_indices
from landfall.llm.corpus import (
    ascii_lower,
    document_key,
    select_documents_by_key,
    coalesce_to_empty,
)
from landfall.llm.hamming import find_hamming_edges
from landfall.operators.components import connected_components
from landfall.runtime import materialize, register_pickle_by_value

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_key`` and 64-bit ``code``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle is counted.
    A text with fewer than ``shingle_words`` words is one shingle, and one with no words has code zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_shingle(word: Column, index: Column) -> Column:
        next_words = (
            F.get("words", index + offset) for offset in range(1, shingle_words)
        )
        return F.xxhash64(F.concat_ws(" ", word, *next_words))

    register_pickle_by_value()
    words = F.regexp_extract_all(
        ascii_lower(coalesce_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    tokenized = docs.select(document_key().alias("doc_key"), words.alias("words"))
    first_words = F.slice(
        "words", 1, F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    hashed = tokenized.select(
        "doc_key", F.transform(first_words, hash_shingle).alias("hashes")
    )
    return hashed.mapInArrow(
        _fingerprint_batches,
        tokenized.select("doc_key", F.expr("bigint(NULL) AS code")).schema,
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their `compute_fingerprints` codes differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Exactly one row per component is kept,
    even with duplicate rows: one with that id, or with a null id if there is no other. Null and empty
    texts have fingerprint zero and are linked like any other. Texts are never truncated.
    Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).drop("doc_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged and with all their columns."""
    return select_documents_by_key(
        docs, _assign_components(docs, shingle_words, max_distance).filter("kept")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign rows to components, searching only distinct fingerprints so that exact duplicates are a single node."""
    rows = materialize(
        compute_fingerprints(docs, shingle_words).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    sort_key = F.struct(F.isnull("doc_key.doc_id").alias("unnamed"), "doc_key", "row")
    codes = materialize(rows.groupBy("code").agg(F.min(sort_key).alias("senior")))

    components = connected_components(
        find_hamming_edges(codes.select("code"), max_distance)
    )
    linked = materialize(
        codes.join(components.withColumnRenamed("node", "code"), "code")
    )
    canonical_rows = materialize(
        linked.groupBy("component").agg(F.min("senior").alias("keeper"))
    )
    resolved = codes.join(
        linked.join(canonical_rows, "component").select("code", "keeper"),
        "code",
        "left",
    )
    canonical_by_code = materialize(
        resolved.selectExpr("code", "nvl(keeper, senior) AS keeper")
    )
    return rows.join(canonical_by_code, "code").selectExpr(
        "doc_key.doc_id",
        "lower(lpad(hex(code), 16, '0')) AS fingerprint",
        "keeper.doc_key.doc_id AS component_id",
        "row = keeper.row AS kept",
        "doc_key",
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.concatenate(
            [
                _compute_majority_bits(*chunk)
                for chunk in iter_list_slices(batch["hashes"])
            ]
        )
        yield pa.record_batch({"doc_key": batch["doc_key"], "code": codes})


def _compute_majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each document's hashes, counting bits with one histogram per byte position."""
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bin_offsets = sizes_to_parent_indices(sizes) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(sizes)).reshape(
            -1, 256
        )
        @ byte_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > sizes[:, None]).view(np.int64)
