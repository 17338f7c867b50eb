"""Extension points for user-defined Python functions. Data is transferred in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.records import to_key_list
from landfall.runtime import register_pickle_by_value


def apply_to_values(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Any],
    output_col: str,
    return_type: str = "string",
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to each value of ``column``. Nulls are passed as ``None``."""
    register_pickle_by_value()
    return df.withColumn(output_col, F.udf(func, return_type, useArrow=True)(column))


def reduce_groups(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    func: Callable[[pd.Series], float],
    output_col: str,
) -> DataFrame:
    """Aggregate each group with ``func``, returning the keys, ``n_values`` and ``output_col``.

    ``func`` receives all of a group's non-null values at once, in ascending order, so use it on
    pre-aggregated data, such as counts per category, rather than the rows of a fact table.
    """

    @F.pandas_udf("double")
    def reduce_batch(groups: pd.Series) -> pd.Series:
        return pd.Series([func(pd.Series(values)) for values in groups], dtype=float)

    # Sending many groups per Arrow batch is several times faster than a grouped aggregate UDF.
    register_pickle_by_value()
    keys = to_key_list(keys)
    groups = df.groupBy(keys).agg(F.sort_array(F.collect_list(column)).alias("values"))
    return groups.select(
        *keys,
        F.expr("bigint(size(values)) AS n_values"),
        reduce_batch("values").alias(output_col),
    )
