"""Size, concentration and exact quantiles of groups, computed from histograms.

Rows are pre-aggregated by value before the shuffle, so a group's cost scales with its cardinality
rather than its row count. Histograms are also mergeable, so stored and streaming profiles can be
updated incrementally without rescanning old rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from landfall.functions.measures import herfindahl
from landfall.functions.sql import quoted


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Count rows per combination of keys, including null keys."""
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {quoted(name)}"))


def count_column_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts for several string and integer columns in one scan.

    Returns the keys, ``column_name``, the value as either ``text`` or ``number``, and ``n``.
    """
    string_cols = [name for name in columns if df.schema[name].dataType == StringType()]
    numeric_cols = [name for name in columns if name not in string_cols]
    when_clauses = " ".join(
        f"WHEN grouping({quoted(name)}) = 0 THEN '{name}'" for name in columns
    )
    counts_df = df.groupingSets(
        [[*keys, name] for name in columns], *keys, *columns
    ).agg(F.expr(f"CASE {when_clauses} END AS column_name"), F.expr("count(*) AS n"))
    return counts_df.select(
        *keys,
        "column_name",
        F.coalesce(*string_cols, F.expr("string(NULL)")).alias("text"),
        F.coalesce(*numeric_cols, F.expr("bigint(NULL)")).alias("number"),
        "n",
    )


def with_running_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total sums of ``n`` that ``lower_quantile`` needs, ignoring null values."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.expr(f"sum(if({quoted(value_col)} IS NOT NULL, n, NULL))")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return histogram_df.withColumns(
        {
            "n_up_to": non_null_count.over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "n_known": non_null_count.over(window.rowsBetween(start, end)),
        }
    )


def lower_quantile(value_col: str, percent: int) -> Column:
    """Return the value at rank ``ceil(n * percent / 100)``, as an aggregate over running counts."""
    return F.expr(
        f"min({quoted(value_col)}) FILTER (WHERE 100 * n_up_to >= {percent} * n_known)"
    )


def histograms(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_col: str,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Count each group's rows per category and, separately, per value, in one scan.

    ``by_category`` indicates which of the two histograms a row and its count ``n`` belong to. Each
    boolean column in ``flags`` is aggregated to the number of rows in which it is true.
    """
    return df.groupingSets(
        [[*keys, category_col], [*keys, value_col]], *keys, category_col, value_col
    ).agg(
        F.expr(f"grouping({quoted(category_col)}) = 0 AS by_category"),
        F.expr("count(*) AS n"),
        *(F.count_if(flag).alias(flag) for flag in flags),
    )


def profile_histograms(
    counts_df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_col: str,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``histograms`` to ``n_rows``, ``n_categories``, ``concentration`` and ``median``.

    Rows with a null category count towards ``n_rows``, the median and the flags only.
    """
    has_category = f"{quoted(category_col)} IS NOT NULL"
    return (
        with_running_counts(counts_df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) FILTER (WHERE by_category) AS n_rows"),
            F.expr(f"count_if({has_category}) AS n_categories"),
            herfindahl("n", has_category).alias("concentration"),
            lower_quantile(value_col, 50).alias("median"),
            *(
                F.sum(F.when(F.col("by_category"), F.col(flag))).alias(flag)
                for flag in flags
            ),
        )
    )


def profile_groups(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_col: str,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's size, Herfindahl index of ``category_col`` and lower median of ``value_col``."""
    counts_df = histograms(df, keys, category_col, value_col, flags)
    return profile_histograms(counts_df, keys, category_col, value_col, flags)


def sketch_median(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float = 1e-4
) -> DataFrame:
    """Compute each group's ``n_rows`` and approximate ``median``.

    The result is an observed value within ``rank_error * n`` ranks of the exact median. The sketch
    size is bounded regardless of cardinality. It uses half the allowed error, to leave a margin for
    rank rounding.
    """
    median = F.percentile_approx(value_col, 0.5, round(2 / rank_error))
    return df.groupBy(*keys).agg(F.expr("count(*) AS n_rows"), median.alias("median"))
