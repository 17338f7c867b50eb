"""Pre-load validation of delivered files and ingestion into raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.schemas import LOAD_SCHEMA, RAW_ARRIVALS_SCHEMA, schema
from landfall.sources.csv_files import AIRPORT_CSV, CITY_CSV
from landfall.sources.deliveries import (
    PackedDeliveries,
    missing_file_names,
    filter_monthly_files,
    open_deliveries,
)
from landfall.sources.lake import Lake
from landfall.sources.raw import read_raw
from landfall.sources.sas_files import (
    decode_sas,
    describe_sas,
    limit_arrow_batch_size,
    rebalance_files,
)
from landfall.sources.table import Table

LANDED_ARRIVALS_SCHEMA = StructType(
    [*schema(file_path="string", record_no="bigint"), *RAW_ARRIVALS_SCHEMA]
)


def report_deliveries(listing: DataFrame) -> DataFrame:
    """Report file count, total size and missing files for each folder and year with monthly files."""
    missing_files = missing_file_names(F.collect_set("month_name"), F.col("year"))
    by_folder_year = filter_monthly_files(listing).groupBy("folder", "year")
    return by_folder_year.agg(
        F.expr("count(*) AS n_files"),
        F.expr("sum(length) AS n_bytes"),
        F.array_join(missing_files, ",").alias("missing_files"),
    ).selectExpr("*", "missing_files = '' AS complete")


def missing_required_columns(columns: Column) -> Column:
    """Return the ``LOAD_SCHEMA`` fields missing from an array of ``name:type`` strings."""
    required_columns = [
        f"{field.name}:{field.dataType.simpleString()}" for field in LOAD_SCHEMA
    ]
    return F.array_except(F.lit(required_columns), columns)


def report_sas_schemas(files: DataFrame) -> DataFrame:
    """Report the distinct SAS file schemas and whether each has all required columns."""
    by_schema = describe_sas(files).groupBy(
        F.array_join("columns", ",").alias("layout")
    )
    return by_schema.agg(
        F.expr("count(*) AS n_files"),
        F.expr("sum(n_records) AS n_records"),
        F.expr("min(file_path) AS first_file"),
        F.every(F.size(missing_required_columns(F.col("columns"))) == 0).alias(
            "loadable"
        ),
    )


def land_sas_files(lake: Lake, files: DataFrame) -> Table:
    """Decode SAS files once and append them to the raw arrivals table without shuffling the records."""
    table = lake.table("raw/arrivals.parquet", LANDED_ARRIVALS_SCHEMA)
    with limit_arrow_batch_size(files.sparkSession):
        table.append(
            decode_sas(rebalance_files(files), RAW_ARRIVALS_SCHEMA), arranged=True
        )
    return table


def check_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivery folders contain all 12 monthly files for a year."""
    return report_deliveries(open_deliveries(spark, data_dir).sas_listing())


def sas_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across the delivered SAS files."""
    return report_sas_schemas(read_raw(spark, data_dir, "sas_files"))


def ingest_sas_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered SAS files into Parquet and read the records back."""
    return land_sas_files(
        Lake.temporary(spark), read_raw(spark, data_dir, "sas_files")
    ).read()


def scan_city_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered city CSV files as string columns, using the lake's column names."""
    return PackedDeliveries(spark, data_dir).csv_rows(CITY_CSV)


def scan_airport_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered airport CSV files as string columns."""
    return PackedDeliveries(spark, data_dir).csv_rows(AIRPORT_CSV)
