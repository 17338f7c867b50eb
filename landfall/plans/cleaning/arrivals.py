"""Clean raw arrival records and filter them to business travellers.

An *entry* is a raw record with typed values and readable column names. A *traveller* is a business
entry with a non-null age and a valid origin. These functions accept any table with a subset of the
raw columns, so they work on monthly files, the daily feed and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import values

BUSINESS_VISA = 1
MAX_PLAUSIBLE_AGE = 110

# I-94 origin codes that do not map to a valid country.
INVALID_ORIGINS = (
    0,
    54,
    100,
    106,
    134,
    187,
    190,
    200,
    219,
    238,
    239,
    277,
    293,
    300,
    311,
    319,
    365,
    394,
    395,
    400,
    403,
    404,
    407,
    471,
    485,
    501,
    503,
    505,
    506,
    574,
    583,
    589,
    592,
    700,
    705,
    710,
    712,
    719,
    720,
    730,
    731,
    737,
    739,
    740,
    741,
    753,
    755,
    791,
    849,
    914,
    944,
    996,
    999,
)

# Raw column name -> (entry column name, value parser).
_COLUMN_MAPPING = {
    "cicid": ("cicid", values.long_number),
    "i94yr": ("year", values.whole_number),
    "i94mon": ("month", values.whole_number),
    "i94cit": ("origin", values.whole_number),
    "i94res": ("residence", values.whole_number),
    "i94port": ("port", values.present_text),
    "arrdate": ("arrived_on", values.day_number),
    "i94mode": ("mode", values.whole_number),
    "i94addr": ("destination", values.present_text),
    "depdate": ("departed_on", values.day_number),
    "i94bir": ("age", values.whole_number),
    "i94visa": ("visa", values.whole_number),
    "dtadfile": ("filed_on", values.present_text),
    "occup": ("occupation", values.present_text),
    "gender": ("gender", values.present_text),
    "insnum": ("insnum", values.present_text),
    "airline": ("airline", values.present_text),
    "admnum": ("admnum", values.long_number),
}
_DATE_PARSERS = {
    "arrdate": values.day_to_date,
    "depdate": values.day_to_date,
    "dtadfile": values.parse_compact_date,
}


def normalize_raw_values(raw_df: DataFrame) -> DataFrame:
    """Convert doubles to integers and empty strings to null, keeping the raw column names."""
    mapped_cols = [name for name in raw_df.columns if name in _COLUMN_MAPPING]
    return raw_df.withColumns(
        {name: _COLUMN_MAPPING[name][1](name) for name in mapped_cols}
    )


def to_entries(raw_df: DataFrame) -> DataFrame:
    """Cast and rename the raw columns; other columns pass through."""
    date_exprs = {
        name: _DATE_PARSERS[name](name)
        for name in raw_df.columns
        if name in _DATE_PARSERS
    }
    output_cols = [
        _COLUMN_MAPPING[name][0] if name in _COLUMN_MAPPING else name
        for name in raw_df.columns
    ]
    return normalize_raw_values(raw_df).withColumns(date_exprs).toDF(*output_cols)


def filter_business_visas(raw_df: DataFrame) -> DataFrame:
    """Keep the raw records with a business visa."""
    return raw_df.filter(values.whole_number_equals("i94visa", BUSINESS_VISA))


def filter_by_year(raw_df: DataFrame, year: int | None) -> DataFrame:
    """Keep the raw records for ``year``, or those without a year if it is None."""
    return raw_df.filter(values.whole_number_equals("i94yr", year))


def filter_before_year(raw_df: DataFrame, year: int) -> DataFrame:
    """Keep the raw records with a valid year earlier than ``year``."""
    return raw_df.filter(
        (F.col("i94yr") < year) & values.whole_number("i94yr").isNotNull()
    )


def filter_valid_origins(
    entries_df: DataFrame, invalid_origins: DataFrame
) -> DataFrame:
    """Keep the entries whose origin is neither null nor a ``code`` in ``invalid_origins``."""
    non_null_df = entries_df.filter("origin IS NOT NULL")
    return non_null_df.join(invalid_origins, F.expr("origin = code"), "left_anti")


def flag_invalid(df: DataFrame, column: str, invalid_origins: DataFrame) -> DataFrame:
    """Add ``invalid_<column>``: true for an invalid code, false for null. The codes must be unique."""
    joined_df = df.join(invalid_origins, F.expr(f"{column} = code"), "left")
    return joined_df.withColumn(f"invalid_{column}", F.isnotnull("code")).drop("code")


def filter_travellers(entries_df: DataFrame, invalid_origins: DataFrame) -> DataFrame:
    """Keep business entries with a non-null age and valid origin, including duplicates and implausible ages."""
    business_df = entries_df.filter(f"visa = {BUSINESS_VISA} AND age IS NOT NULL")
    return filter_valid_origins(business_df, invalid_origins)


def to_travellers(raw_df: DataFrame, invalid_origins: DataFrame) -> DataFrame:
    """Extract travellers from raw records, with the visa predicate pushed down to the scan."""
    return filter_travellers(to_entries(filter_business_visas(raw_df)), invalid_origins)


def filter_business_movements(feed_df: DataFrame) -> DataFrame:
    """Return the feed's business arrival and departure messages as entries, including duplicates."""
    return to_entries(
        filter_business_visas(feed_df).filter("msg_type IN ('arrival', 'departure')")
    )
