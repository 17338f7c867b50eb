"""Length-of-stay and monthly seasonality statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.grids import fill_axis
from landfall.operators.profiles import count_by, lower_quantile, with_running_counts
from landfall.plans.cleaning.inputs import Inputs


def profile_stays(travellers: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile length of stay in days, by origin and year."""
    group_keys = ["origin", "year"]
    stay_days = F.expr(
        "if(departed_on >= arrived_on, datediff(departed_on, arrived_on), NULL) AS days"
    )
    histogram = travellers.groupBy(*group_keys, stay_days).agg(
        F.expr("count(*) AS n"), F.expr("count_if(departed_on IS NULL) AS n_open")
    )
    return (
        with_running_counts(histogram, group_keys, "days")
        .groupBy(group_keys)
        .agg(
            F.expr("sum(n) AS n_travellers"),
            F.expr("sum(nvl2(days, n, 0)) AS n_stays"),
            F.expr("sum(n_open) AS n_no_departure"),
            F.expr("sum(double(days) * n) / max(n_known) AS mean_days"),
            lower_quantile("days", 50).alias("median_days"),
            lower_quantile("days", 90).alias("p90_days"),
        )
    )


def profile_seasons(entries: DataFrame) -> DataFrame:
    """Compute each visa class's seasonal indices (count / 12-month mean) and monthly concentration."""
    valid_entries = entries.filter("visa IS NOT NULL AND month BETWEEN 1 AND 12")
    counts = count_by(valid_entries, "visa", "month", name="n_entries")
    filled_counts = fill_axis(counts, ["visa"], "month", F.expr("sequence(1, 12)"))
    visa_window = Window.partitionBy("visa")
    seasonality = filled_counts.withColumn(
        "seasonal_index", F.col("n_entries") / F.avg("n_entries").over(visa_window)
    )
    squared_share = F.pow(F.col("seasonal_index") / 12, 2)
    return seasonality.withColumn(
        "month_concentration", F.sum(squared_share).over(visa_window)
    )


def stay_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise business travellers' length of stay by origin and year."""
    return profile_stays(Inputs(spark, data_dir).travellers)


def visa_class_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonality by visa class to check whether business travel is less seasonal."""
    return profile_seasons(Inputs(spark, data_dir).entries)
