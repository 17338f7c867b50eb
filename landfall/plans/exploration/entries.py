"""Sorted listings of raw business entries and their most frequent port and age combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.ordering import most_frequent, with_position
from landfall.plans.cleaning.arrivals import filter_business_visas, normalize_raw_values
from landfall.plans.cleaning.inputs import Inputs

LISTED_COLUMNS = [
    "cicid",
    "i94yr",
    "i94port",
    "i94mon",
    "i94cit",
    "i94res",
    "i94bir",
    "gender",
]
PAGE_ROWS = 20


def list_business_records(raw_arrivals: DataFrame) -> DataFrame:
    """Return business records with raw column names and normalised values, without further cleaning."""
    return normalize_raw_values(
        filter_business_visas(raw_arrivals).select(LISTED_COLUMNS)
    )


def sorted_business_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each business entry a global row number, ordered by record ID, for pagination."""
    return with_position(
        list_business_records(Inputs(spark, data_dir).raw("arrivals")), LISTED_COLUMNS
    )


def preview_business_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of business entries by record ID, avoiding a full sort."""
    records = list_business_records(Inputs(spark, data_dir).raw("arrivals"))
    return records.orderBy(LISTED_COLUMNS).limit(PAGE_ROWS)


def top_port_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent (port, age) pairs among business entries."""
    entries = Inputs(spark, data_dir).business_entries
    return most_frequent(entries, ["port", "age"], PAGE_ROWS, count_as="n_entries")
