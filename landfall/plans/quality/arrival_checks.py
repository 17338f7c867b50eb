"""Monthly data quality checks on raw arrivals, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.ordering import with_position
from landfall.operators.profiles import count_by, count_column_values
from landfall.operators.records import all_not_null, union_by_name
from landfall.plans.cleaning.arrivals import MAX_PLAUSIBLE_AGE, normalize_raw_values
from landfall.plans.cleaning.inputs import Inputs
from landfall.runtime import materialize
from landfall.schemas import RECORD_KEY

PROFILED_COLUMNS = [
    "cicid",
    "i94cit",
    "i94res",
    "i94port",
    "arrdate",
    "depdate",
    "i94bir",
    "i94visa",
    "gender",
]
ID_COLUMNS = ["cicid", "admnum", "insnum", "i94port"]
FILING_DAYS = 7

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def _read_monthly_values(raw_df: DataFrame) -> DataFrame:
    return normalize_raw_values(raw_df).withColumnsRenamed(
        {"i94yr": "year", "i94mon": "month"}
    )


def profile_months(raw_df: DataFrame) -> DataFrame:
    """Compute row, non-null and exact distinct counts, plus min and max, per profiled column and month."""
    value_counts = count_column_values(
        _read_monthly_values(raw_df), PROFILED_COLUMNS, ["year", "month"]
    )
    is_valid = "text IS NOT NULL OR number IS NOT NULL"
    return value_counts.groupBy("year", "month", "column_name").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr(f"sum(if({is_valid}, n, 0)) AS n_valid"),
        F.expr(f"count_if({is_valid}) AS n_distinct"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
    )


def classify_duplicates(raw_df: DataFrame) -> DataFrame:
    """Count rows and versions per duplicate record key, and classify it as an exact copy or a conflict.

    Duplicates are rare, so they are detected from the three key columns alone, and only the matching
    rows are compared across all columns.
    """
    records = _read_monthly_values(raw_df).filter(all_not_null(RECORD_KEY))
    duplicate_keys = materialize(
        count_by(records, *RECORD_KEY).filter("n > 1").select(RECORD_KEY)
    )
    versions = count_by(
        records.join(duplicate_keys, RECORD_KEY, "left_semi"), *records.columns
    )
    return versions.groupBy(RECORD_KEY).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("count(*) AS n_versions"),
        F.expr("count(DISTINCT i94port) AS n_ports"),
        F.expr("if(count(*) = 1, 'copy', 'conflict') AS kind"),
    )


def count_implausible(entries: DataFrame) -> DataFrame:
    """Count out-of-range ages, inconsistent dates and missing or late filing dates per month."""
    rules = {
        "n_odd_age": f"age NOT BETWEEN 0 AND {MAX_PLAUSIBLE_AGE}",
        "n_left_before_arrival": "departed_on < arrived_on",
        "n_other_month": "year IS NOT NULL AND month IS NOT NULL "
        "AND (year(arrived_on) <> year OR month(arrived_on) <> month)",
        "n_no_filing_day": "filed_on IS NULL",
        "n_filed_late": f"datediff(filed_on, arrived_on) > {FILING_DAYS}",
    }
    counts = [F.expr(f"count_if({rule}) AS {name}") for name, rule in rules.items()]
    return entries.groupBy("year", "month").agg(F.expr("count(*) AS n_rows"), *counts)


def estimate_distinct_ids(raw_df: DataFrame) -> DataFrame:
    """Compute non-null and approximate distinct counts per year, and overall by merging HLL sketches."""
    sketches = [F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in ID_COLUMNS]
    counts = [F.count(name).alias(f"n_{name}") for name in ID_COLUMNS]
    yearly = _read_monthly_values(raw_df).groupBy("year").agg(*sketches, *counts)
    periods = yearly.selectExpr(
        "*", "explode(array_compact(array(string(year), 'all'))) AS period"
    )
    overall_placeholder = raw_df.sparkSession.sql("SELECT 'all' AS period")
    merge_exprs = [
        F.expr(
            f"(coalesce(sum(n_{name}), 0) AS n_valid, "
            f"hll_sketch_estimate(hll_union_agg({name})) AS estimate) AS {name}"
        )
        for name in ID_COLUMNS
    ]
    wide_df = (
        union_by_name([periods, overall_placeholder])
        .groupBy("period")
        .agg(*merge_exprs)
    )
    return wide_df.unpivot("period", ID_COLUMNS, "column_name", "found").selectExpr(
        "period",
        "column_name",
        "found.n_valid",
        "least(found.estimate, found.n_valid) AS approx_distinct",
    )


def flag_unusual_months(travellers: DataFrame, z_threshold: float = 5) -> DataFrame:
    """Flag monthly port counts that deviate from the count expected from the port and month totals.

    A zero count can also be an anomaly, so the observed months are indexed and each port is expanded
    to one row per month.
    """
    keys = ["port", "year", "month"]
    counts = materialize(count_by(travellers.filter(all_not_null(keys)), *keys))
    month_totals = counts.groupBy("year", "month").agg(F.sum("n").alias("month_total"))
    months = with_position(month_totals, ["year", "month"])
    n_months, total = months.selectExpr(
        "greatest(count(*), 1)", "sum(month_total)"
    ).first()
    port_totals = counts.groupBy("port").agg(F.expr("double(sum(n)) AS port_total"))
    grid = port_totals.selectExpr("*", f"explode(sequence(1L, {n_months})) AS position")
    port_months = grid.join(months, "position").join(counts, keys, "left")
    expected = F.col("port_total") * F.col("month_total") / F.lit(total)
    tolerance = f"{z_threshold} * greatest(sqrt(expected), 1)"
    status = (
        f"CASE WHEN n_travellers - expected > {tolerance} THEN 'high' "
        f"WHEN expected - n_travellers > {tolerance} THEN 'low' ELSE 'normal' END AS status"
    )
    comparison = port_months.select(
        *keys, F.expr("coalesce(n, 0) AS n_travellers"), expected.alias("expected")
    )
    return comparison.selectExpr("*", status)


def raw_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monthly file's columns to detect months with missing or anomalous values."""
    return profile_months(Inputs(spark, data_dir).raw("arrivals"))


def repeated_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate record keys, classified as exact copies or conflicts."""
    return classify_duplicates(Inputs(spark, data_dir).raw("arrivals"))


def arrival_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the implausible and late-filed records in each monthly file."""
    return count_implausible(Inputs(spark, data_dir).entries)


def approx_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uniqueness with approximate distinct counts of IDs and ports, shuffling only sketches."""
    return estimate_distinct_ids(Inputs(spark, data_dir).raw("arrivals"))


def port_month_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a port's traveller count is unusually high or low."""
    return flag_unusual_months(Inputs(spark, data_dir).travellers)
