"""Estimate how a port's traffic changes when its city becomes more diverse.

A city counts as *treated* if its race concentration fell by more than ``MIN_DROP`` between the
first and the last year of the study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.sql import array_of, literal
from landfall.operators.moments import compute_moments
from landfall.operators.neighbours import nearest_neighbours
from landfall.operators.records import all_not_null
from landfall.operators.regression import (
    logistic_probability,
    fit_two_way_fixed_effects,
)
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.longitudinal.panel import port_year_panel, profile_city_years
from landfall.runtime import materialize

FIRST_YEAR = 2013
FIRST_YEAR_AFTER = 2015
LAST_YEAR = 2016
MIN_DROP = 0.05
OUTCOMES = ["origins_diversity", "log_total_immigrants"]
BASELINE_COVARIATES = ["race_diversity", *OUTCOMES]


def _value_in_year_sql(expression: str, year: int) -> str:
    return f"max({expression}) FILTER (WHERE year = {year})"


_DROP_SQL = f"{_value_in_year_sql('race_diversity', FIRST_YEAR)} - {_value_in_year_sql('race_diversity', LAST_YEAR)}"
# Round so floating-point error cannot push a drop of exactly MIN_DROP (e.g. 0.55 - 0.5) over the threshold.
_TREATED_SQL = f"round({_DROP_SQL}, 12) > {MIN_DROP}D AS treated"


def filter_observed_years(panel: DataFrame) -> DataFrame:
    """Keep panel rows with a non-null race concentration and add the ``log_total_immigrants`` outcome."""
    observed = panel.filter("race_diversity IS NOT NULL")
    return observed.withColumn("log_total_immigrants", F.log("total_immigrants"))


def compute_port_changes(panel: DataFrame) -> DataFrame:
    """Return the treatment flag, baseline covariates and outcome changes per port observed in every study year."""
    is_post_period = f"year >= {FIRST_YEAR_AFTER}"
    changes = [
        f"avg({name}) FILTER (WHERE {is_post_period}) - avg({name}) FILTER (WHERE NOT {is_post_period}) AS {name}_change"
        for name in OUTCOMES
    ]
    baseline = [
        f"{_value_in_year_sql(name, FIRST_YEAR)} AS {name}"
        for name in BASELINE_COVARIATES
    ]
    study_panel = filter_observed_years(panel).filter(
        F.col("year").between(FIRST_YEAR, LAST_YEAR)
    )
    ports = study_panel.groupBy("port").agg(
        *map(F.expr, ["count(*) AS n", _TREATED_SQL, *baseline, *changes])
    )
    return ports.filter(F.col("n") == LAST_YEAR - FIRST_YEAR + 1).drop("n")


def difference_in_differences(changes: DataFrame) -> DataFrame:
    """Estimate each outcome's effect as the treated minus control mean change, with its standard error."""

    def build_effect_sql(outcome: str) -> str:
        treated, control = (
            f"if({c}, {outcome}_change, NULL)" for c in ("treated", "NOT treated")
        )
        variance = " + ".join(
            f"try_divide(var_samp({x}), count({x}))" for x in (treated, control)
        )
        return f"""(count({treated}) AS n_treated, count({control}) AS n_control,
                    avg({treated}) AS treated_change, avg({control}) AS control_change,
                    avg({treated}) - avg({control}) AS effect, sqrt({variance}) AS std_error)"""

    wide = changes.selectExpr(
        [f"{build_effect_sql(outcome)} AS {outcome}" for outcome in OUTCOMES]
    )
    return wide.unpivot([], OUTCOMES, "outcome", "found").select("outcome", "found.*")


def match_controls(changes: DataFrame) -> DataFrame:
    """Match each treated port to its nearest control on standardized baseline covariates."""
    ports = materialize(changes)
    scales = compute_moments(ports, BASELINE_COVARIATES).scale
    scaled = (
        f"({index}, {name} / {literal(scales[index])})"
        for index, name in enumerate(BASELINE_COVARIATES)
    )
    vectors = ports.selectExpr("*", "port AS id", f"{array_of(scaled)} AS vector")
    treated = vectors.filter("treated")
    controls = vectors.filter("NOT treated")
    pairs = nearest_neighbours(treated, controls, k=1, metric="euclidean").selectExpr(
        "id AS port", "neighbour AS control_port", "round(score, 9) AS distance"
    )
    treated_changes = treated.selectExpr(
        "port", "origins_diversity_change AS treated_change"
    )
    control_changes = controls.selectExpr(
        "port AS control_port", "origins_diversity_change AS control_change"
    )
    matched = treated_changes.join(pairs, "port", "left").join(
        control_changes, "control_port", "left"
    )
    return matched.select(*pairs.columns, "treated_change", "control_change")


def score_propensity(city_years: DataFrame) -> DataFrame:
    """Estimate each city's propensity score by logistic regression on its first-year covariates."""
    covariates = {
        "age": "residents_median_age",
        "log_population": "ln(total_population)",
        "foreign_share": "try_divide(foreign_born, total_population)",
    }
    baseline = [
        f"{_value_in_year_sql(expression, FIRST_YEAR)} AS {name}"
        for name, expression in covariates.items()
    ]
    cities = city_years.groupBy("city", "state").agg(
        *map(F.expr, [_TREATED_SQL, *baseline])
    )
    cities = materialize(cities.filter(all_not_null(["treated", *covariates])))
    propensity = logistic_probability(cities, "treated", list(covariates))
    return cities.select("city", "state", "treated", propensity.alias("propensity"))


def panel_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each outcome on race concentration with port and year fixed effects."""
    panel = filter_observed_years(port_year_panel(spark, data_dir))
    slopes = fit_two_way_fixed_effects(
        panel, "port", "year", "race_diversity", OUTCOMES
    )
    return slopes.withColumnsRenamed({"n_units": "n_ports", "n_periods": "n_years"})


def diversity_diff_in_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcome changes at ports whose city became more diverse with those at other ports."""
    return difference_in_differences(
        compute_port_changes(port_year_panel(spark, data_dir))
    )


def matched_port_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in origin diversity for each treated port and its matched control."""
    return match_controls(compute_port_changes(port_year_panel(spark, data_dir)))


def city_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's probability of becoming more diverse, for propensity score matching."""
    return score_propensity(
        profile_city_years(Inputs(spark, data_dir).raw("city_years"))
    )
