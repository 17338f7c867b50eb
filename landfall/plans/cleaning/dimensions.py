"""Clean the raw city and airport data into the lake's dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.functions.text import split_part
from landfall.functions.values import parse_decimal, parse_whole, present_text
from landfall.operators.records import all_not_null
from landfall.schemas import AIRPORTS_SCHEMA, CITIES_SCHEMA

# An airport joins to a city only on an exact match of both state and city name.
CITY_JOIN_CONDITION = "region = state AND municipality = city"

_PARSERS = {"double": parse_decimal, "bigint": parse_whole}


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: present_text(name) for name in string_cols})


def normalize_city_columns(raw_df: DataFrame) -> DataFrame:
    """Rename city columns to match the lake schema and null out empty strings; numbers remain strings."""
    return empty_as_null(
        raw_df.withColumnsRenamed({"state_code": "state", "race_count": "count"})
    )


def parse_city_numbers(df: DataFrame) -> DataFrame:
    """Parse the numeric columns from ``normalize_city_columns``; malformed values become null."""
    dtypes = {field.name: field.dataType.simpleString() for field in CITIES_SCHEMA}
    numeric_exprs = {
        name: _PARSERS[dtype](name)
        for name, dtype in dtypes.items()
        if dtype in _PARSERS
    }
    return df.withColumns(numeric_exprs)


def clean_cities(raw_df: DataFrame) -> DataFrame:
    """Drop incomplete rows before parsing numbers, so that rows with malformed numbers are kept."""
    complete_df = (
        normalize_city_columns(raw_df)
        .select(CITIES_SCHEMA.names)
        .filter(all_not_null(CITIES_SCHEMA.names))
    )
    return parse_city_numbers(complete_df)


def normalize_airport_columns(raw_df: DataFrame) -> DataFrame:
    """Null out empty strings and add ``region``: ``CA`` for ``US-CA``, empty for ``US-``, null for ``US``."""
    return empty_as_null(raw_df).withColumn("region", split_part("iso_region", "-", 1))


def clean_airports(raw_df: DataFrame) -> DataFrame:
    """Keep the airports in any country that have a non-null code, region and municipality."""
    return (
        normalize_airport_columns(raw_df)
        .select(AIRPORTS_SCHEMA.names)
        .filter(all_not_null(AIRPORTS_SCHEMA.names))
    )
