"""Global ordering and top-k operators that avoid single-partition sorts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.runtime import materialize, create_local_df

# monotonically_increasing_id() holds a row's index within its partition in the lower 33 bits.
_INDEX_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a consecutive, 1-based row number ``position``, in ascending order with nulls first.

    The rows are range-partitioned, sorted and materialized so that their positions are stable. Only
    the partition sizes are collected, to compute each partition's offset. The input partition id is
    the last sort key, so that a skewed key can also be split across several partitions.
    """
    sorted_df = df.withColumn("_split", F.spark_partition_id()).orderBy(
        *order_by, "_split"
    )
    indexed_df = materialize(
        sorted_df.drop("_split").selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {2**_INDEX_BITS - 1} AS _index",
        )
    )
    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    offsets_df = create_local_df(df.sparkSession, offsets, "_range INT, _first BIGINT")
    return indexed_df.join(offsets_df, "_range").select(
        F.expr("_first + _index AS position"), *df.columns
    )


def most_frequent(
    df: DataFrame, keys: Sequence[str], k: int, count_as: str
) -> DataFrame:
    """Return the ``k`` largest groups with their ``position``; ties sort by ascending key, nulls first."""
    counts_df = df.groupBy(*keys).agg(F.expr("-count(*) AS negated"))
    top_k_df = counts_df.orderBy("negated", *keys).limit(k)
    ranking_df = top_k_df.agg(
        F.sort_array(F.collect_list(F.struct("negated", *keys))).alias("ranking")
    )
    return (
        ranking_df.select(F.posexplode("ranking"))
        .selectExpr("pos + 1 AS position", "col.*")
        .select("position", *keys, F.negative("negated").alias(count_as))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their ``position``; Spark pushes the limit below the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
