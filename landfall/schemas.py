"""Declared schemas of the raw inputs and of the three core lake tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(**columns: str) -> StructType:
    """Build a schema of nullable columns from type names, without needing a session."""
    return StructType(
        [StructField(name, _TYPES[kind]) for name, kind in columns.items()]
    )


RAW_ARRIVALS = schema(
    cicid="double",
    i94yr="double",
    i94mon="double",
    i94cit="double",
    i94res="double",
    i94port="string",
    arrdate="double",
    i94mode="double",
    i94addr="string",
    depdate="double",
    i94bir="double",
    i94visa="double",
    dtadfile="string",
    occup="string",
    gender="string",
    insnum="string",
    airline="string",
    admnum="double",
)

# The raw columns that the traveller table is made from.
_LOADED = [
    "cicid",
    "i94yr",
    "i94mon",
    "i94port",
    "i94cit",
    "i94bir",
    "i94visa",
    "gender",
]
LOADED_COLUMNS = StructType([RAW_ARRIVALS[name] for name in _LOADED])

RAW_FEED = schema(
    msg_id="bigint",
    msg_type="string",
    event_time="timestamp_ntz",
    received_at="timestamp_ntz",
    cicid="double",
    i94yr="double",
    i94mon="double",
    i94cit="double",
    i94res="double",
    i94port="string",
    arrdate="double",
    depdate="double",
    i94bir="double",
    i94visa="double",
    gender="string",
)

_CITY_TEXT = {
    "city": "string",
    "state_code": "string",
    "median_age": "string",
    "male_population": "string",
    "female_population": "string",
    "total_population": "string",
    "foreign_born": "string",
    "race": "string",
    "race_count": "string",
}

RAW_CITIES = schema(**_CITY_TEXT, state_name="string", household_size="string")

RAW_CITY_YEARS = schema(
    revision_id="bigint", survey_year="int", published_at="timestamp_ntz", **_CITY_TEXT
)

RAW_AIRPORTS = schema(
    ident="string",
    airport_type="string",
    airport_name="string",
    elevation_ft="string",
    iso_country="string",
    iso_region="string",
    municipality="string",
    iata_code="string",
    coordinates="string",
)

RAW_TABLES = {
    "arrivals": RAW_ARRIVALS,
    "arrival_feed": RAW_FEED,
    "cities": RAW_CITIES,
    "city_years": RAW_CITY_YEARS,
    "airports": RAW_AIRPORTS,
    "invalid_origins": schema(code="bigint"),
    "sas_files": schema(file_path="string", content="binary"),
    "csv_files": schema(file_path="string", content="string"),
}

TRAVELLERS = schema(
    cicid="bigint",
    year="int",
    month="int",
    port="string",
    origin="int",
    age="int",
    gender="string",
)
TRAVELLER_PARTITIONS = ["port", "year"]

CITIES = schema(
    city="string",
    state="string",
    median_age="double",
    male_population="bigint",
    female_population="bigint",
    total_population="bigint",
    foreign_born="bigint",
    race="string",
    count="bigint",
)

AIRPORTS = schema(iata_code="string", region="string", municipality="string")

PORT_PROFILES = schema(
    port="string",
    total_immigrants="bigint",
    origins_diversity="double",
    immigrants_median_age="int",
)

# A record number restarts every month, so it takes all three columns to name a record.
RECORD_KEY = ["year", "month", "cicid"]
