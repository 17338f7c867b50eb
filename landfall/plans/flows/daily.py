"""Daily arrivals, departures and travellers present. Windows run over daily aggregates, not raw rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.grids import fill_axis
from landfall.plans.cleaning.inputs import Inputs
from landfall.settings import REPORTING_YEAR


def count_daily_flows(travellers: DataFrame) -> DataFrame:
    """Count arrivals and departures by port of entry and day, ignoring departures before arrival."""
    departure_expr = "if(departed_on < arrived_on, NULL, departed_on)"
    events = travellers.selectExpr(
        "port",
        f"stack(2, arrived_on, true, {departure_expr}, false) AS (day, arriving)",
    )
    daily_counts = (
        events.filter("day IS NOT NULL")
        .groupBy("port", "day")
        .agg(
            F.expr("count_if(arriving) AS n_arrivals"),
            F.expr("count_if(NOT arriving) AS n_departures"),
        )
    )
    window_7d = (
        Window.partitionBy("port").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "net_flow": F.expr("n_arrivals - n_departures"),
            "arrivals_7d": F.sum("n_arrivals").over(window_7d),
        }
    )


def count_present(travellers: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count travellers in the country each day, reporting those with no recorded departure separately.

    Uses a running sum of deltas (+1 on arrival, -1 on departure) to avoid exploding each stay into
    one row per day. Events before the date range are clamped to ``start_date``.
    """
    stays = travellers.filter(
        "port IS NOT NULL AND arrived_on IS NOT NULL AND (departed_on < arrived_on) IS NOT TRUE"
    )
    deltas = stays.selectExpr(
        "port",
        "departed_on IS NULL AS open",
        "stack(2, arrived_on, 1, departed_on, -1) AS (date, step)",
    )
    day_expr = f"if(date <= DATE '{end_date}', greatest(date, DATE '{start_date}'), NULL) AS day"
    daily_deltas = deltas.groupBy("port", F.expr(day_expr)).agg(
        F.expr("sum(if(open, 0, step)) AS n_present"),
        F.expr("sum(if(open, step, 0)) AS n_no_departure"),
    )
    filled_deltas = fill_axis(
        daily_deltas, ["port"], "day", F.sequence(F.lit(start_date), F.lit(end_date))
    )
    running_window = Window.partitionBy("port").orderBy("day")
    return filled_deltas.withColumns(
        {c: F.sum(c).over(running_window) for c in ("n_present", "n_no_departure")}
    )


def daily_port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily business traveller arrivals and departures by port of entry."""
    return count_daily_flows(Inputs(spark, data_dir).travellers)


def travellers_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business travellers in the country on each day of the reporting year, by port of entry."""
    travellers = Inputs(spark, data_dir).travellers
    return count_present(
        travellers, date(REPORTING_YEAR, 1, 1), date(REPORTING_YEAR, 12, 31)
    )
