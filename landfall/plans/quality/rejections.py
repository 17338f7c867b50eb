"""Reports on the rows rejected during cleaning and their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.quality import compute_rule_match_rates
from landfall.operators.records import (
    all_not_null,
    find_incomplete_rows,
    union_by_name,
    union_with_label,
)
from landfall.plans.cleaning.arrivals import flag_invalid
from landfall.plans.cleaning.dimensions import (
    normalize_airport_columns,
    normalize_city_columns,
)
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.quality.lake_checks import check_completeness
from landfall.schemas import AIRPORTS_SCHEMA, CITIES_SCHEMA, TRAVELLERS_SCHEMA

# Rules that exclude a business entry from the traveller table, in order of precedence.
REJECTION_RULES = {
    "null_origin": "origin IS NULL",
    "invalid_origin": "invalid_origin",
    "null_age": "age IS NULL",
}


def with_rejection_reason(
    business_entries: DataFrame, invalid_origins: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the first matching rejection rule, or null for valid entries."""
    reason = F.coalesce(
        *(F.when(F.expr(rule), name) for name, rule in REJECTION_RULES.items())
    )
    return flag_invalid(business_entries, "origin", invalid_origins).withColumn(
        "reason", reason
    )


def rejected_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business entries rejected during cleaning, each with its reason."""
    inputs = Inputs(spark, data_dir)
    flagged_entries = with_rejection_reason(
        inputs.business_entries, inputs.invalid_origins
    )
    return flagged_entries.filter("reason IS NOT NULL").select(
        *TRAVELLERS_SCHEMA.names, "reason"
    )


def cleaning_rule_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of raw rows that each cleaning rule rejects or keeps."""
    inputs = Inputs(spark, data_dir)
    flagged_entries = with_rejection_reason(
        inputs.business_entries, inputs.invalid_origins
    )
    rules = {**REJECTION_RULES, "kept_travellers": "reason IS NULL"}
    cities = normalize_city_columns(inputs.raw("cities"))
    airports = normalize_airport_columns(inputs.raw("airports"))
    return union_by_name(
        [
            compute_rule_match_rates(
                flagged_entries, {name: F.expr(rule) for name, rule in rules.items()}
            ),
            compute_rule_match_rates(
                cities, {"complete_cities": all_not_null(CITIES_SCHEMA.names)}
            ),
            compute_rule_match_rates(
                airports, {"complete_airports": all_not_null(AIRPORTS_SCHEMA.names)}
            ),
        ]
    )


def incomplete_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and airport rows dropped during cleaning, with their missing columns."""
    inputs = Inputs(spark, data_dir)
    cities = find_incomplete_rows(
        normalize_city_columns(inputs.raw("cities")), CITIES_SCHEMA.names
    )
    airports = find_incomplete_rows(
        normalize_airport_columns(inputs.raw("airports")), AIRPORTS_SCHEMA.names
    )
    rejected_by_table = {
        "cities": cities.selectExpr(
            "city AS label", "state AS area", "missing_columns"
        ),
        "airports": airports.selectExpr(
            "ident AS label", "iso_region AS area", "missing_columns"
        ),
    }
    return union_with_label(rejected_by_table, "table_name")


def completeness_before_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of the lake's columns before cleaning, the basis for the cleaning rules."""
    inputs = Inputs(spark, data_dir)
    return check_completeness(
        {
            "immigrants": inputs.business_entries.select(TRAVELLERS_SCHEMA.names),
            "cities": normalize_city_columns(inputs.raw("cities")).select(
                CITIES_SCHEMA.names
            ),
            "airports": normalize_airport_columns(inputs.raw("airports")).select(
                AIRPORTS_SCHEMA.names
            ),
        }
    )
