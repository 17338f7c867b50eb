"""Fuzzy matching of names against a dictionary using an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import fold_spelling


def fuzzy_match_names(
    names_df: DataFrame, dictionary_df: DataFrame, max_edits: int
) -> DataFrame:
    """Match each distinct ``area`` and ``name`` to the closest dictionary ``name`` in the same area.

    Names are compared by edit distance after ``fold_spelling``. The result holds ``suggestion``, in
    its original spelling, and ``distance``. Ties go to the suggestion that sorts first, and names
    with no match within ``max_edits`` are dropped.

    If a word is split into ``max_edits + 1`` segments, ``max_edits`` edits leave at least one segment
    intact and shifted by at most that many positions. Using the segments as join keys therefore
    finds every match without a cross join within each area.
    """
    offsets = f"sequence(-{max_edits}, {max_edits})"
    n_segments = max_edits + 1
    segment_expr = f"explode(sequence(0, {max_edits})) AS piece"
    start = f"(piece * size DIV {n_segments})"
    width = f"((piece + 1) * size DIV {n_segments} - {start})"

    index_df = (
        _normalize_names(dictionary_df)
        .selectExpr(
            "area",
            "name AS suggestion",
            "folded AS word",
            "length(folded) AS size",
            segment_expr,
        )
        .selectExpr("*", f"substr(word, {start} + 1, {width}) AS text")
    )
    probes_df = (
        _normalize_names(names_df)
        .selectExpr(
            "*", f"explode(transform({offsets}, edit -> length(folded) + edit)) AS size"
        )
        .selectExpr("*", segment_expr)
        .selectExpr("*", f"explode({offsets}) AS shift")
        .filter(f"size >= 0 AND {start} + shift BETWEEN 0 AND length(folded) - {width}")
        .selectExpr("*", f"substr(folded, {start} + shift + 1, {width}) AS text")
    )
    matches_df = (
        probes_df.join(index_df, ["area", "size", "piece", "text"])
        .withColumn("distance", F.levenshtein("folded", "word", max_edits))
        .filter("distance >= 0")
    )
    best_match_df = matches_df.groupBy("area", "name").agg(
        F.min(F.struct("distance", "suggestion")).alias("best")
    )
    return best_match_df.select("area", "name", "best.suggestion", "best.distance")


def _normalize_names(df: DataFrame) -> DataFrame:
    return (
        df.select("area", "name").distinct().withColumn("folded", fold_spelling("name"))
    )
