"""Distinct values and frequencies of code columns in the raw data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.custom import apply_to_values
from landfall.operators.profiles import count_by, count_column_values
from landfall.operators.records import drop_placeholder, union_by_name
from landfall.plans.cleaning.arrivals import (
    filter_business_visas,
    normalize_raw_values,
    filter_valid_origins,
)
from landfall.plans.cleaning.dimensions import empty_as_null
from landfall.plans.cleaning.inputs import Inputs

# Sentinel that some sources use for missing values.
PLACEHOLDER = "empty-value"


def count_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as ``n_rows`` by ``column_name`` and ``value``, with values cast to strings."""
    return count_column_values(df, columns).selectExpr(
        "column_name", "coalesce(text, string(number)) AS value", "n AS n_rows"
    )


def distinct_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct airport, port, country, visa and gender codes, including nulls."""
    inputs = Inputs(spark, data_dir)
    airport_codes = count_codes(empty_as_null(inputs.raw("airports")), ["iata_code"])
    columns = ["i94port", "i94cit", "i94res", "i94visa", "gender"]
    arrival_codes = count_codes(normalize_raw_values(inputs.raw("arrivals")), columns)
    return union_by_name([airport_codes, arrival_codes]).drop("n_rows")


def drop_placeholder_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airport codes and business traveller ages, excluding nulls and placeholders."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "iata_code": empty_as_null(inputs.raw("airports")),
        "i94bir": normalize_raw_values(filter_business_visas(inputs.raw("arrivals"))),
    }
    return union_by_name(
        drop_placeholder(count_codes(df, [column]), "value", PLACEHOLDER)
        for column, df in sources.items()
    )


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business entries with a valid origin by gender, to show how often gender is missing."""
    inputs = Inputs(spark, data_dir)
    entries = filter_valid_origins(inputs.business_entries, inputs.invalid_origins)
    return count_by(entries, "gender", name="n_entries")


def user_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each airport's region from ``iso_region`` with a user-defined Python function."""

    def parse_region(iso_region: str | None) -> str | None:
        _, separator, suffix = (iso_region or "").partition("-")
        return suffix.partition("-")[0] if separator else None

    airports = (
        Inputs(spark, data_dir)
        .raw("airports")
        .select("ident", "iata_code", "iso_region")
    )
    return apply_to_values(
        empty_as_null(airports), "iso_region", parse_region, "region"
    )
