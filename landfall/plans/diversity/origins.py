"""Distribution of traveller origins by port.

Most queries start from counts aggregated by port and origin, so the fact table is scanned once
and downstream steps do not scale with the number of travellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.measures import herfindahl, unbiased_herfindahl
from landfall.operators.clustering import cluster_vectors
from landfall.operators.neighbours import nearest_neighbours
from landfall.operators.ordering import top_per_group
from landfall.operators.profiles import count_by, profile_groups
from landfall.operators.resampling import bootstrap_concentration_intervals
from landfall.plans.cleaning.arrivals import flag_invalid
from landfall.plans.cleaning.inputs import Inputs
from landfall.runtime import materialize


def count_origins(travellers: DataFrame, *extra_keys: str) -> DataFrame:
    """Count travellers as ``n`` by non-null port, origin and any extra grouping keys."""
    return count_by(
        travellers.filter("port IS NOT NULL"), "port", *extra_keys, "origin"
    )


def with_share(counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Add each origin's ``share`` of its port total to the output of ``count_origins``."""
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("port", *extra_keys))
    )


def get_top_origins(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` origins per port, with individual and cumulative shares."""
    top_origins = top_per_group(
        with_share(counts), ["port"], [F.desc("n"), "origin"], k
    )
    return top_origins.selectExpr(
        "port",
        "position",
        "origin",
        "n AS n_travellers",
        "share",
        "sum(share) OVER (PARTITION BY port ORDER BY position) AS cumulative_share",
    )


def find_frequent_routes(
    counts: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return routes with at least ``1 / support_denominator`` of all ``n_total`` travellers."""
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("n_total", total).filter(
        f"n * {support_denominator} >= n_total"
    )


def profile_origins(travellers: DataFrame, invalid_origins: DataFrame) -> DataFrame:
    """Summarise port concentration, median age and country of residence for each origin."""
    valid_residence = "residence IS NOT NULL AND NOT invalid_residence"
    flags = {
        "located": F.expr(valid_residence),
        "abroad": F.expr(f"{valid_residence} AND residence <> origin"),
    }
    flagged = flag_invalid(travellers, "residence", invalid_origins).withColumns(flags)
    return profile_groups(flagged, ["origin"], "port", "age", list(flags)).selectExpr(
        "origin",
        "n_rows AS n_travellers",
        "median AS median_age",
        "n_categories AS n_ports",
        "concentration AS port_concentration",
        "try_divide(abroad, located) AS share_residing_elsewhere",
    )


def compute_yearly_drift(travellers: DataFrame) -> DataFrame:
    """Compute the year-over-year total variation distance of each port's origin distribution."""
    shares = with_share(
        count_origins(travellers.filter("year IS NOT NULL"), "year"), "year"
    )
    # Emit each share twice: as its own year's value and as the next year's baseline.
    stack_expr = (
        "stack(2, bigint(year), share, 0D, year + 1L, 0D, share) AS (year, now, before)"
    )
    paired_shares = (
        shares.selectExpr("port", "origin", stack_expr)
        .groupBy("port", "year", "origin")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    yearly_drift = paired_shares.groupBy("port", "year").agg(
        F.expr("max(now) > 0 AND max(before) > 0 AS in_both"),
        F.expr("least(sum(abs(now - before)) / 2, 1) AS drift"),
        F.expr("count_if(before = 0) AS n_new_origins"),
        F.expr("count_if(now = 0) AS n_lost_origins"),
    )
    return (
        yearly_drift.filter("in_both")
        .drop("in_both")
        .withColumn("year", F.expr("int(year)"))
    )


def port_origin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business travellers by port and origin, the input to the concentration index."""
    counts = with_share(count_origins(Inputs(spark, data_dir).travellers))
    return counts.withColumnRenamed("n", "n_travellers")


def top_origins_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five origins that contribute most to each port's concentration."""
    return get_top_origins(count_origins(Inputs(spark, data_dir).travellers))


def frequent_port_origin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with at least 0.2% of all business travel. Counts are exact at no extra cost."""
    routes = find_frequent_routes(count_origins(Inputs(spark, data_dir).travellers))
    return routes.withColumnRenamed("n", "approx_travellers")


def origin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's port concentration, median age and share of travellers residing elsewhere."""
    inputs = Inputs(spark, data_dir)
    return profile_origins(inputs.travellers, inputs.invalid_origins)


def origin_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each port's origin distribution."""
    return compute_yearly_drift(Inputs(spark, data_dir).travellers)


def origin_diversity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's concentration with a 95% bootstrap interval to show small-sample uncertainty."""
    intervals = bootstrap_concentration_intervals(
        count_origins(Inputs(spark, data_dir).travellers), ["port"]
    )
    return intervals.toDF(
        "port", "n_travellers", "origins_diversity", "ci_low", "ci_high"
    )


def size_corrected_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's concentration with and without a small-sample bias correction.

    The bias makes small ports look less diverse, which alone induces a negative correlation with volume.
    """
    by_port = count_origins(Inputs(spark, data_dir).travellers).groupBy("port")
    return by_port.agg(
        F.sum("n").alias("total_immigrants"),
        herfindahl("n").alias("origins_diversity"),
        unbiased_herfindahl("n").alias("corrected_diversity"),
    )


def similar_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each port's five nearest neighbours by cosine similarity of origin counts."""
    counts = count_origins(Inputs(spark, data_dir).travellers).withColumnRenamed(
        "port", "id"
    )
    vectors = materialize(
        counts.groupBy("id").agg(F.expr("collect_list((origin, n)) AS vector"))
    )
    neighbours = nearest_neighbours(vectors, vectors, k=5, metric="cosine")
    return neighbours.toDF(
        "port", "position", "other_port", "similarity", "n_shared_origins"
    )


def cluster_ports_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ports into five clusters by origin shares."""
    shares = materialize(with_share(count_origins(Inputs(spark, data_dir).travellers)))
    port_totals = shares.groupBy("port").agg(F.sum("n").alias("n_travellers"))
    return port_totals.join(
        cluster_vectors(shares, "port", "origin", "share", k=5), "port"
    )
