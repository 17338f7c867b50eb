"""Predict the missing age or visa class of entries that cleaning would otherwise drop.

Both models are trained on the years before the reporting year. They also score the reporting year,
whose known values serve as a holdout set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.learning import predict_number, predict_probability
from landfall.plans.cleaning.arrivals import (
    BUSINESS_VISA,
    MAX_PLAUSIBLE_AGE,
    filter_before_year,
    filter_business_visas,
    to_entries,
    filter_valid_origins,
)
from landfall.plans.cleaning.inputs import Inputs
from landfall.runtime import materialize
from landfall.schemas import TRAVELLERS_SCHEMA
from landfall.settings import REPORTING_YEAR

_TRIP_FEATURES = {
    "age_band": f"if(age BETWEEN 0 AND {MAX_PLAUSIBLE_AGE}, int(age / 6), NULL)",
    "weekday": "weekday(arrived_on)",
    "stay_band": "int(log2(datediff(departed_on, arrived_on) + 1))",
}


def predict_ages(training: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``predicted_age`` without using the entry's own age.

    A returning traveller's age is derived from earlier entries with the same admission or file number,
    provided those agree on the birth year. Other entries fall back to the expected age for their
    origin and port.
    """
    valid_training = training.filter(F.col("age").between(0, MAX_PLAUSIBLE_AGE))
    scored = predict_number(
        valid_training, entries, ["origin", "port"], "age", "typical_age"
    )
    birth_years = valid_training.selectExpr(
        "nullif(admnum, 0) AS admnum", "insnum", "bigint(year) - age AS born"
    )
    for id_col in ("admnum", "insnum"):
        consistent_birth_year = F.expr(
            f"if(max(born) - min(born) <= 1, avg(born), NULL) AS born_by_{id_col}"
        )
        birth_year_lookup = (
            birth_years.filter(F.isnotnull(id_col))
            .groupBy(id_col)
            .agg(consistent_birth_year)
        )
        scored = scored.join(materialize(birth_year_lookup), id_col, "left")
    age_sql = "coalesce(year - born_by_insnum, year - born_by_admnum, typical_age)"
    clamped_age_sql = (
        f"nvl2({age_sql}, least(greatest({age_sql}, 0), {MAX_PLAUSIBLE_AGE}), NULL)"
    )
    return scored.select(
        *entries.columns, F.expr(f"{clamped_age_sql} AS predicted_age")
    )


def predict_business(training: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``p_business``, predicted from traveller demographics, arrival date and length of stay."""
    derived_features = {name: F.expr(sql) for name, sql in _TRIP_FEATURES.items()}
    labelled = training.filter("visa IS NOT NULL").selectExpr(
        "*", f"visa = {BUSINESS_VISA} AS business"
    )
    features = ["origin", "gender", "month", *derived_features]
    return predict_probability(
        labelled.withColumns(derived_features),
        entries.withColumns(derived_features),
        features,
        "business",
        "p_business",
    ).drop(*derived_features)


def impute_missing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ages for business entries that have no age or fall in the reporting year."""
    inputs = Inputs(spark, data_dir)
    entries = filter_valid_origins(inputs.business_entries, inputs.invalid_origins)
    to_score = entries.filter(f"year = {REPORTING_YEAR} OR age IS NULL")
    training = to_entries(
        filter_before_year(
            filter_business_visas(inputs.raw("arrivals")), REPORTING_YEAR
        )
    )
    predicted = predict_ages(
        filter_valid_origins(training, inputs.invalid_origins), to_score
    )
    return predicted.select(*TRAVELLERS_SCHEMA.names, "predicted_age")


def classify_business_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict business trip probability for entries that have no visa class or fall in the reporting year."""
    raw = Inputs(spark, data_dir).raw("arrivals")
    to_score = to_entries(raw).filter(f"year = {REPORTING_YEAR} OR visa IS NULL")
    predicted = predict_business(
        to_entries(filter_before_year(raw, REPORTING_YEAR)), to_score
    )
    return predicted.select(
        "cicid", "year", "month", "port", "origin", "visa", "p_business"
    )
