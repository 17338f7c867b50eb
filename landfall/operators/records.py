"""Record-level operators: unions, null and placeholder filters, and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.sql import quoted


def to_key_list(keys: str | Sequence[str]) -> list[str]:
    """Normalize one or more key column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding a leading column with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def find_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing the null ones in ``missing_columns``."""
    missing_names = [F.when(F.isnull(name), name) for name in columns]
    return df.filter(~all_not_null(columns)).withColumn(
        "missing_columns", F.concat_ws(",", *missing_names)
    )


def drop_placeholder(df: DataFrame, column: str, placeholder: str) -> DataFrame:
    """Drop rows where ``column`` is null or equals the placeholder when cast to string."""
    return df.filter(F.col(column).cast("string") != placeholder)


def deduplicate_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep one whole row per key: the greatest by ``order_by``, then by the remaining columns.

    Nulls sort lowest, and the result never depends on input order. Unlike a ranking window, the
    aggregate reduces a hot key to one row per task before the shuffle. ``count_as`` names an extra
    column with the number of input rows per key.
    """
    keys = to_key_list(keys)
    tiebreak_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    count_cols = [count_as] if count_as else []
    deduplicated_df = df.groupBy(keys).agg(
        F.max(F.struct(*order_by, *tiebreak_cols)).alias("chosen"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    return deduplicated_df.select(*keys, "chosen.*", *count_cols).select(
        *df.columns, *count_cols
    )
