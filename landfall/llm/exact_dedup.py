"""Incremental exact deduplication of a corpus, one batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import ascii_lower, select_documents_by_key
from landfall.llm.snapshots import Snapshot
from landfall.runtime import materialize, create_scratch_dir

_TEXT_KEY_COLUMNS = ["digest", "variant"]


def deduplicate_batch(
    batch: Snapshot, previous_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Mark each row of a new batch as kept or dropped, given the previous snapshots, oldest first.

    A text found in a previous snapshot is dropped, and ``keep_id`` identifies the row kept in the
    oldest such snapshot. For each new text, exactly one row is ``kept``: the one with the largest id,
    with nulls sorting lowest and ties broken arbitrarily. Rows with equal text share a ``text_group``,
    even across batches. All snapshots must have been created with the same normalisation.
    """
    survivors_df = batch.members.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.max(F.struct("doc_id", "row_id")).alias("keeper")
    )
    candidates_df = survivors_df.select(
        *_TEXT_KEY_COLUMNS,
        _build_keep_candidate(
            len(previous_snapshots), "variant", "keeper.doc_id", F.col("keeper.row_id")
        ),
    )
    for snapshot_index, snapshot in enumerate(previous_snapshots):
        candidate = _build_keep_candidate(
            snapshot_index, "stored.variant", "stored.keep_id", F.lit(None)
        )
        candidates_df = candidates_df.union(
            snapshot.find(batch).select(*_TEXT_KEY_COLUMNS, candidate)
        )
    oldest_candidates_df = materialize(
        candidates_df.groupBy(*_TEXT_KEY_COLUMNS).agg(F.min("claim").alias("claim"))
    )
    return batch.members.join(oldest_candidates_df, _TEXT_KEY_COLUMNS).selectExpr(
        "doc_id",
        "claim.keep_id",
        "row_id <=> claim.row_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "struct(digest, claim.snapshot, claim.variant) AS text_group",
        "doc_key",
    )


def find_exact_duplicates(
    docs: DataFrame,
    n_batches: int = 2,
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts of any length are duplicates if they are byte-identical after ``normalise``; null equals empty.
    Exactly one row per group is kept, even among identical rows: the one with the largest id, with
    nulls sorting lowest. Other columns are ignored, and empty input produces empty output.

    The corpus is processed in ``n_batches`` id ranges, highest first, each deduplicated against the
    snapshots of the previous batches. The result does not depend on ``n_batches``.
    """
    decisions_df = materialize(
        _deduplicate_in_batches(docs, n_batches, normalise).drop("doc_key")
    )
    group_sizes_df = materialize(
        decisions_df.groupBy("text_group").agg(F.count("*").alias("group_size"))
    )
    joined_df = decisions_df.join(group_sizes_df, "text_group")
    return joined_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    n_batches: int = 2,
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, unchanged and with all their columns."""
    return select_documents_by_key(
        docs, _deduplicate_in_batches(docs, n_batches, normalise).filter("kept")
    )


def _build_keep_candidate(
    snapshot_index: int, variant_col: str, keep_id_col: str, row_id: Column
) -> Column:
    """Build a struct for a snapshot's candidate row to keep for a text. The oldest snapshot sorts first."""
    fields = {
        "snapshot": F.lit(snapshot_index),
        "variant": F.col(variant_col),
        "keep_id": F.col(keep_id_col),
    }
    fields["row_id"] = row_id.cast("long")
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "claim"
    )


def _deduplicate_in_batches(
    docs: DataFrame, n_batches: int, normalise: Callable[[Column], Column]
) -> DataFrame:
    snapshots = [
        Snapshot.freeze(
            batch, create_scratch_dir(docs.sparkSession, "snapshot"), normalise
        )
        for batch in _split_by_id_range(docs.select("doc_id", "text"), n_batches)
    ]
    decision_dfs = [
        deduplicate_batch(batch, snapshots[:index])
        for index, batch in enumerate(snapshots)
    ]
    return reduce(DataFrame.union, decision_dfs)


def _split_by_id_range(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into id ranges of roughly equal size, highest ids first. Null ids go in the last batch."""
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    probabilities = [step / n_batches for step in range(n_batches)]
    quantiles = (
        docs.agg(F.percentile_approx("doc_id", probabilities, 100)).first()[0] or []
    )
    batches, remaining_df = [], docs
    for bound in sorted(set(quantiles[1:]), reverse=True):
        batches.append(remaining_df.filter(F.col("doc_id") > bound))
        remaining_df = remaining_df.filter(
            (F.col("doc_id") <= bound) | F.isnull("doc_id")
        )
    return [*batches, remaining_df]
