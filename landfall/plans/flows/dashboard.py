"""Daily dashboard metrics, with a late-data cutoff of 07:00 the following day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.cleaning.arrivals import filter_business_movements, flag_invalid
from landfall.plans.cleaning.inputs import Inputs
from landfall.schemas import schema
from landfall.sources.lake import Lake
from landfall.sources.table import Table

DEADLINE_HOUR = 7

METRICS_SCHEMA = schema(
    day="date",
    port="string",
    n_arrivals="bigint",
    n_departures="bigint",
    n_rejected="bigint",
    n_late="bigint",
)


def dashboard_table(lake: Lake) -> Table:
    """Return the dashboard metrics table, partitioned by day."""
    return lake.table("dashboard/daily_figures.parquet", METRICS_SCHEMA, ["day"])


def daily_figures(feed: DataFrame, invalid_origins: DataFrame) -> DataFrame:
    """Count deduplicated business movements as late, rejected or arrival/departure, in that precedence."""
    hours_after_midnight = (
        "datediff(date(received_at), date(event_time)) * 24 + hour(received_at)"
    )
    outcome = f"""CASE WHEN {hours_after_midnight} >= {24 + DEADLINE_HOUR} THEN 'n_late'
                       WHEN age IS NULL OR origin IS NULL OR invalid_origin THEN 'n_rejected'
                       WHEN msg_type = 'arrival' THEN 'n_arrivals'
                       ELSE 'n_departures' END AS outcome"""
    messages = flag_invalid(filter_business_movements(feed), "origin", invalid_origins)
    classified = messages.selectExpr(
        "msg_id", "date(event_time) AS day", "port", outcome
    ).distinct()
    count_exprs = [
        F.expr(f"count_if(outcome = '{name}') AS {name}")
        for name in METRICS_SCHEMA.names[2:]
    ]
    return classified.groupBy("day", "port").agg(*count_exprs)


def load_dashboard(
    lake: Lake,
    feed: DataFrame,
    invalid_origins: DataFrame,
    start_date: date = date.min,
    end_date: date = date.max,
) -> None:
    """Write metrics for an inclusive date range, overwriting only the partitions in that range."""
    start_ts = f"TIMESTAMP_NTZ '{start_date} 00:00:00'"
    end_ts = f"TIMESTAMP_NTZ '{end_date} 23:59:59.999999'"
    metrics = daily_figures(
        feed.filter(f"event_time BETWEEN {start_ts} AND {end_ts}"), invalid_origins
    )
    dashboard_table(lake).replace(
        metrics, lambda partition: start_date <= partition.day <= end_date
    )


def daily_dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dashboard metrics for every day in the feed and read them back."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    load_dashboard(lake, inputs.raw("arrival_feed"), inputs.invalid_origins)
    return dashboard_table(lake).read()
