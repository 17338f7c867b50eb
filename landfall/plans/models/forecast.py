"""Forecast daily arrivals for each port.

A forecast is the port's daily mean over the last year, multiplied by two national factors: a weekday
factor and a week factor. The week factor compares the same calendar week in all earlier years with the
year preceding it, capturing seasonality and trend. Individual ports have too little data to estimate these.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.profiles import count_by
from landfall.plans.cleaning.inputs import Inputs
from landfall.runtime import materialize
from landfall.settings import REPORTING_YEAR

_DAYS_PER_YEAR = 365.25

# Pseudocount added to both observed and expected travellers to shrink each factor towards 1.
_PRIOR_TRAVELLERS = 20


def forecast_arrivals(
    travellers: DataFrame, cutoff_date: date, weeks: int = 4, lookback_days: int = 364
) -> DataFrame:
    """Return ``forecast`` and ``actual`` daily arrivals per known port for the ``weeks`` after ``cutoff_date``.

    A port's level is its mean over the last ``lookback_days``. The factors use the full history.
    """
    arrivals = travellers.selectExpr("port", "arrived_on AS day").dropna()
    daily_counts = materialize(count_by(arrivals, "port", "day"))
    history = daily_counts.withColumn(
        "days_ago", F.datediff(F.lit(cutoff_date), "day")
    ).filter("days_ago >= 0")
    history_days = (history.agg(F.max("days_ago")).first()[0] or 0) + 1

    levels = _compute_port_levels(history, min(history_days, lookback_days))
    daily_factors = np.outer(
        _compute_week_factors(history, weeks, lookback_days),
        _compute_weekday_factors(history, history_days),
    ).ravel()
    factors = F.posexplode(F.lit(daily_factors.tolist())).alias("ahead", "factor")
    forecasts = levels.select("*", factors).selectExpr(
        "port",
        f"date_add(DATE '{cutoff_date}', ahead + 1) AS day",
        "level * factor AS forecast",
    )
    with_actuals = forecasts.join(
        daily_counts.filter(F.col("day") > cutoff_date), ["port", "day"], "left"
    )
    return with_actuals.selectExpr(
        "port", "day", "coalesce(n, 0) AS actual", "forecast"
    )


def _compute_port_levels(history: DataFrame, n_days: int) -> DataFrame:
    """Compute each port's mean daily arrivals over the last ``n_days``, capping outliers."""
    recent = history.withColumn("n", F.expr(f"if(days_ago < {n_days}, n, 0)"))
    means = recent.withColumn(
        "mean", F.sum("n").over(Window.partitionBy("port")) / n_days
    )
    level_sql = f"sum(least(n, 3 * (mean + sqrt(mean) + 1))) / {n_days} AS level"
    return means.groupBy("port").agg(F.expr(level_sql))


def _compute_week_factors(
    history: DataFrame, weeks: int, lookback_days: int
) -> np.ndarray:
    """Estimate each forecast week's ratio to the preceding level, using all past years with data for both."""
    min_years_ago = f"floor((days_ago - {lookback_days}) / {_DAYS_PER_YEAR}D)"
    max_years_ago = f"ceil((days_ago + {7 * weeks}) / {_DAYS_PER_YEAR}D)"
    national_counts = history.groupBy("days_ago").agg(F.sum("n").alias("n"))
    by_year = national_counts.selectExpr(
        "*", f"explode(sequence({min_years_ago}, {max_years_ago})) AS years_ago"
    )
    shifted = by_year.withColumn(
        "anniversary", F.expr(f"int(bround(years_ago * {_DAYS_PER_YEAR}))")
    )
    aligned_days = shifted.filter(f"anniversary >= {7 * weeks}").withColumn(
        "back", F.expr("days_ago - anniversary")
    )

    lookback_filter = f"FILTER (WHERE back BETWEEN 0 AND {lookback_days - 1})"
    yearly_totals = aligned_days.groupBy("anniversary").agg(
        F.expr(f"sum(n) {lookback_filter} AS level_total"),
        F.expr(f"max(back + 1) {lookback_filter} AS known_days"),
        *(
            F.expr(f"sum(n) FILTER (WHERE floor(back / 7) = {-1 - n}) AS week_{n}")
            for n in range(weeks)
        ),
    )
    sum_terms = ["7 * level_total / known_days", *(f"week_{n}" for n in range(weeks))]
    eligible_years = yearly_totals.filter(f"2 * known_days >= {lookback_days}")
    expected, *observed = eligible_years.selectExpr(
        *(f"nvl(sum({term}), 0)" for term in sum_terms)
    ).first()
    return _smoothed_ratio(np.array(observed), expected)


def _compute_weekday_factors(history: DataFrame, history_days: int) -> np.ndarray:
    """Estimate day-of-week factors for the next seven days, relative to their mean, from all complete weeks."""
    sum_exprs = [
        f"nvl(sum(n) FILTER (WHERE days_ago % 7 = {6 - offset}), 0)"
        for offset in range(7)
    ]
    totals = np.array(
        history.filter(f"days_ago < {history_days // 7 * 7}")
        .selectExpr(*sum_exprs)
        .first()
    )
    return _smoothed_ratio(totals, totals.mean())


def _smoothed_ratio(observed: np.ndarray, expected: float) -> np.ndarray:
    return (observed + _PRIOR_TRAVELLERS) / (expected + _PRIOR_TRAVELLERS)


def forecast_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last four weeks of the reporting year from the preceding history."""
    cutoff_date = date(REPORTING_YEAR, 12, 31) - timedelta(weeks=4)
    return forecast_arrivals(Inputs(spark, data_dir).travellers, cutoff_date, weeks=4)
