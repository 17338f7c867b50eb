"""Raw inputs that have been landed as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import RAW_TABLE_SCHEMAS
from landfall.sources.storage import Storage, join_path


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def has_raw(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the raw table ``name`` exists in ``data_dir``."""
    return Storage(spark, data_dir).exists(join_path(data_dir, f"{name}.parquet"))
