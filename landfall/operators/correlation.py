"""Feature assembly and long-format correlation matrices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.measures import pearson
from landfall.functions.sql import literal, quoted
from landfall.operators.records import all_not_null
from landfall.runtime import materialize


def to_numeric_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the features to double and drop rows where any is null or NaN."""
    numeric_cols = {
        name: F.expr(f"nanvl(try_cast({quoted(name)} AS DOUBLE), NULL)")
        for name in features
    }
    return df.withColumns(numeric_cols).filter(all_not_null(features))


def assemble_features(
    df: DataFrame, labels: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the label columns and a ``features`` array of doubles for rows with no missing features."""
    return to_numeric_rows(df, features).select(
        *labels, F.array(*features).alias("features")
    )


def correlation_matrix(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair (``feature_x``, ``feature_y``) in one aggregation.

    Rows missing any feature are dropped, and ``n_rows`` counts the rest. The diagonal is 1, and
    undefined off-diagonal correlations are null. With ``keys``, returns one matrix per group.
    """
    return _compute_correlations(to_numeric_rows(df, features), features, keys=keys)


def weighted_correlation_matrix(
    df: DataFrame, features: Sequence[str], weight: str
) -> DataFrame:
    """Compute ``correlation_matrix`` with integer frequency weights from the ``weight`` column."""
    valid_df = materialize(to_numeric_rows(df, features).select(*features, weight))
    w = quoted(weight)
    names = [quoted(name) for name in features]
    means = valid_df.selectExpr(
        [f"sum({w} * {name}) / sum({w})" for name in names]
    ).first()
    centred = [
        f"{name} - {literal(mean)} AS {name}" for name, mean in zip(names, means)
    ]
    return _compute_correlations(
        valid_df.selectExpr(*centred, w), features, weight=weight
    )


def rank_correlation_matrix(
    df: DataFrame, features: Sequence[str], weight: str, decimals: int = 9
) -> DataFrame:
    """Compute the Spearman equivalent of ``weighted_correlation_matrix``.

    Values that tie after rounding to ``decimals`` places get their average rank. Only distinct values
    are sorted; their zero-centred ranks are then joined back to the rows.
    """
    rounded = [F.round(name, decimals).alias(name) for name in features]
    ranked = materialize(to_numeric_rows(df, features).select(*rounded, weight))
    grouped = ranked.unpivot(weight, list(features), "feature", "value").groupBy(
        "feature", "value"
    )
    asc_sum, desc_sum = (
        f"sum(n) OVER (PARTITION BY feature ORDER BY value {order})"
        for order in ("ASC", "DESC")
    )
    counts = grouped.agg(F.sum(weight).alias("n"))
    ranks = materialize(
        counts.selectExpr("feature", "value", f"({asc_sum} - {desc_sum}) / 2 AS rank")
    )
    for name in features:
        lookup = ranks.filter(F.col("feature") == name).select(
            F.col("value").alias(name), "rank"
        )
        ranked = ranked.join(lookup, name).drop(name).withColumnRenamed("rank", name)
    return _compute_correlations(ranked, features, weight=weight)


def pivot_matrix(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot a long-format matrix for display, with one row and one column per feature."""
    pivoted = matrix.groupBy(F.col("feature_x").alias("feature")).pivot(
        "feature_y", list(features)
    )
    return pivoted.max("r").orderBy(
        F.array_position(F.lit(list(features)), F.col("feature"))
    )


def _compute_correlations(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    pairs = combinations(range(len(features)), 2)
    coefficients = [
        pearson(features[i], features[j], weight).alias(f"r_{i}_{j}") for i, j in pairs
    ]
    count_expr = f"coalesce(sum({quoted(weight)}), 0)" if weight else "count(*)"
    wide_df = df.groupBy(*keys).agg(F.expr(f"{count_expr} AS n_rows"), *coefficients)
    entries = [
        f"{literal(x)}, {literal(y)}, "
        + ("1D" if i == j else f"r_{min(i, j)}_{max(i, j)}")
        for i, x in enumerate(features)
        for j, y in enumerate(features)
    ]
    stack_expr = F.expr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (feature_x, feature_y, r)"
    )
    return wide_df.select(*keys, stack_expr, "n_rows")
