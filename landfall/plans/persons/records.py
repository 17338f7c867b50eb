"""Deduplicate traveller records that share an id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.records import all_not_null, deduplicate_by_key, union_by_name
from landfall.plans.cleaning.inputs import Inputs
from landfall.schemas import RECORD_KEY, TRAVELLERS_SCHEMA


def get_latest_filings(travellers: DataFrame) -> DataFrame:
    """Keep the most recently filed row per record key. Rows with a null key column are all retained."""
    filings = travellers.select(*TRAVELLERS_SCHEMA.names, "filed_on")
    has_full_key = all_not_null(RECORD_KEY)
    order_cols = ["filed_on", "port", "origin", "age", "gender"]
    return union_by_name(
        [
            deduplicate_by_key(filings.filter(has_full_key), RECORD_KEY, order_cols),
            filings.filter(~has_full_key),
        ]
    )


def dedupe_by_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one traveller per record id, with the number of rows that shared that id."""
    travellers = Inputs(spark, data_dir).travellers.select(TRAVELLERS_SCHEMA.names)
    return deduplicate_by_key(travellers, "cicid", count_as="n_rows")


def keep_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travellers, keeping only the latest filing of each record."""
    return get_latest_filings(Inputs(spark, data_dir).travellers)
