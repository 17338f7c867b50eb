"""Merge new editions of the city and airport reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.records import (
    all_not_null,
    deduplicate_by_key,
    union_with_label,
)
from landfall.plans.cleaning.dimensions import (
    normalize_city_columns,
    clean_airports,
    parse_city_numbers,
)
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.merging.upserts import upsert
from landfall.runtime import materialize
from landfall.schemas import AIRPORTS_SCHEMA, CITIES_SCHEMA, schema
from landfall.sources.csv_files import AIRPORT_CSV, parse_csv
from landfall.sources.lake import Lake
from landfall.sources.table import Table

CITY_YEAR_KEY = ["year", "city", "state", "race"]
REVISIONS_SCHEMA = StructType(
    [
        *schema(year="int"),
        *CITIES_SCHEMA,
        *schema(revision_id="bigint", complete="boolean"),
    ]
)


def to_revisions(raw: DataFrame) -> DataFrame:
    """Parse raw rows into typed revisions, flagging incomplete ones rather than dropping them.

    An incomplete revision is a tombstone for its key. It must be retained so that an older,
    late-arriving revision does not restore the key.
    """
    normalized = (
        normalize_city_columns(raw)
        .withColumnRenamed("survey_year", "year")
        .filter(all_not_null(CITY_YEAR_KEY))
    )
    flagged = normalized.withColumn("complete", all_not_null(CITIES_SCHEMA.names))
    return parse_city_numbers(flagged).select(REVISIONS_SCHEMA.names)


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the row with the highest ``revision_id`` for each key, even if it is incomplete."""
    return deduplicate_by_key(revisions, CITY_YEAR_KEY, ["revision_id"])


def current_city_years(latest_revisions: DataFrame) -> DataFrame:
    """Return the current yearly city rows by dropping tombstones from the latest revisions."""
    return latest_revisions.filter("complete").drop("complete")


def city_year_table(lake: Lake) -> Table:
    """Return the table of latest revisions. Read it through ``current_city_years`` to exclude tombstones."""
    return lake.table("cities/yearly_demographics.parquet", REVISIONS_SCHEMA, ["year"])


def merge_city_revisions(lake: Lake, raw_revisions: DataFrame) -> None:
    """Upsert a batch of city revisions. Batches may arrive out of order or be replayed."""
    upsert(city_year_table(lake), to_revisions(raw_revisions), newest_revisions)


def diff_airports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming airports over stored ones by IATA code, returning distinct rows with a ``change`` type."""
    rows = (
        union_with_label({"old": stored, "new": incoming}, "side")
        .groupBy(AIRPORTS_SCHEMA.names)
        .agg(F.expr("any(side = 'old') AS old"), F.expr("any(side = 'new') AS new"))
    )
    change_sql = """CASE WHEN NOT any(old) THEN 'added'
                     WHEN NOT any(new) THEN 'retained'
                     WHEN every(old AND new) THEN 'unchanged'
                     ELSE 'changed' END AS change"""
    classified = rows.join(
        rows.groupBy("iata_code").agg(F.expr(change_sql)), "iata_code"
    )
    return classified.filter("new OR change = 'retained'").select(
        *AIRPORTS_SCHEMA.names, "change"
    )


def merge_airports(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Upsert a new edition into the airports table and return the merged rows with their change type."""
    merged = materialize(
        diff_airports(lake.airports.read_for_update(), clean_airports(incoming))
    )
    lake.airports.replace(merged)
    return merged


def merge_city_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge city revisions in order of publication year and return the current yearly city rows."""
    raw_revisions = Inputs(spark, data_dir).raw("city_years")
    lake = Lake.temporary(spark)
    for (year,) in sorted(
        raw_revisions.select(F.year("published_at")).distinct().collect()
    ):
        merge_city_revisions(lake, raw_revisions.filter(F.year("published_at") == year))
    return current_city_years(city_year_table(lake).read_for_update())


def merge_airport_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered airport edition and return the table with each code's change type."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    lake.airports.create(inputs.airports)
    return merge_airports(lake, parse_csv(inputs.raw("csv_files"), AIRPORT_CSV))
