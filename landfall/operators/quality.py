"""Data quality metrics for any table. Each is one aggregation and returns its results as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.sql import quoted
from landfall.operators.profiles import count_by
from landfall.operators.records import to_key_list, union_by_name


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique appears in more than one row."""


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column: ``column_name``, ``n_rows``, ``n_valid`` (non-null) and ``n_null``."""
    quoted_cols = [quoted(name) for name in df.columns]
    counts_df = df.selectExpr(
        "count(*) AS _rows", *(f"count({name}) AS {name}" for name in quoted_cols)
    )
    return counts_df.unpivot("_rows", quoted_cols, "column_name", "n_valid").selectExpr(
        "column_name", "_rows AS n_rows", "n_valid", "_rows - n_valid AS n_null"
    )


def profile_completeness_and_cardinality(df: DataFrame, column: str) -> DataFrame:
    """Compute ``n_rows`` and ``n_valid`` per ``column_name``, and ``n_distinct`` of ``column``, in one scan."""
    quoted_cols = [quoted(name) for name in df.columns]
    count_exprs = [
        "count(*) AS _rows",
        *(f"count({name}) AS {name}" for name in quoted_cols),
    ]
    counts_df = df.groupBy(F.col(quoted(column)).alias("_value")).agg(
        *map(F.expr, count_exprs)
    )
    sum_exprs = [f"nvl(sum({name}), 0) AS {name}" for name in ["_rows", *quoted_cols]]
    totals_df = counts_df.selectExpr("count(*) AS _values", *sum_exprs)
    n_distinct = F.when(F.col("column_name") == column, F.col("_values")).alias(
        "n_distinct"
    )
    unpivoted_df = totals_df.unpivot(
        ["_rows", "_values"], quoted_cols, "column_name", "n_valid"
    )
    return unpivoted_df.select(
        "column_name", F.col("_rows").alias("n_rows"), "n_valid", n_distinct
    )


def profile_uniqueness(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return one row with exact ``n_distinct``, ``n_duplicates`` (surplus rows) and ``n_repeated_keys``.

    Nulls are equal to each other and count as one value.
    """
    return count_by(df, *to_key_list(key), name="_rows").selectExpr(
        "count(*) AS n_distinct",
        "coalesce(sum(_rows - 1), 0) AS n_duplicates",
        "count_if(_rows > 1) AS n_repeated_keys",
    )


def assert_unique(df: DataFrame, key: str | Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key value, including null, occurs more than once."""
    stats = profile_uniqueness(df, key).first()
    if stats.n_repeated_keys:
        raise DuplicateKeyError(
            f"{stats.n_repeated_keys} values of ({', '.join(to_key_list(key))}) repeat, "
            f"in {stats.n_duplicates} surplus rows"
        )


def compare_cardinality(
    left_df: DataFrame, left_col: str, right_df: DataFrame, right_col: str
) -> DataFrame:
    """Return one row with the distinct counts ``n_left`` and ``n_right`` and their difference, ``gap``."""
    count_dfs = [
        profile_uniqueness(left_df, left_col).selectExpr("n_distinct AS n_left"),
        profile_uniqueness(right_df, right_col).selectExpr("n_distinct AS n_right"),
    ]
    combined_df = union_by_name(count_dfs).selectExpr(
        "max(n_left) AS n_left", "max(n_right) AS n_right"
    )
    return combined_df.selectExpr("*", "n_left - n_right AS gap")


def compute_rule_match_rates(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per named predicate: ``rule``, ``n_rows``, ``n_matching`` and the match ``rate``."""
    match_counts = [F.count_if(rule).alias(name) for name, rule in rules.items()]
    counts_df = df.agg(F.expr("count(*) AS n_rows"), *match_counts)
    return counts_df.unpivot("n_rows", list(rules), "rule", "n_matching").selectExpr(
        "rule", "n_rows", "n_matching", "try_divide(n_matching, n_rows) AS rate"
    )
