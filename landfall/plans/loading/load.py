"""Load delivered files into the three lake tables."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.cleaning.arrivals import to_travellers
from landfall.plans.cleaning.dimensions import clean_airports, clean_cities
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.loading.delivered_years import append_delivery, replace_delivery
from landfall.plans.quality.lake_checks import check_lake
from landfall.runtime import materialize, create_scratch_dir
from landfall.schemas import LOAD_SCHEMA
from landfall.settings import Settings
from landfall.sources.csv_files import (
    AIRPORT_CSV,
    CITY_CSV,
    CsvFormat,
    may_have_multiline_records,
    read_csv,
)
from landfall.sources.deliveries import (
    SAS_FORMAT,
    missing_file_names,
    filter_monthly_files,
    open_deliveries,
    read_monthly_files,
)
from landfall.sources.lake import Lake
from landfall.sources.sas_files import limit_arrow_batch_size
from landfall.sources.storage import join_path

log = logging.getLogger(__name__)

# The lake uses only three columns of the airport CSV, so only those are required.
_AIRPORT_CODES_CSV = replace(
    AIRPORT_CSV,
    columns={name: name for name in ("iata_code", "iso_region", "municipality")},
)


def load_travellers(
    lake: Lake,
    folder: str,
    year: int,
    invalid_origins: DataFrame,
    file_format: str = SAS_FORMAT,
) -> None:
    """Append travellers from a folder's twelve monthly files. Fail before writing if any is missing."""
    records = read_monthly_files(lake.spark, folder, year, LOAD_SCHEMA, file_format)
    lake.immigrants.append(to_travellers(records, invalid_origins))


def load_cities(lake: Lake, folder: str) -> None:
    """Append the complete rows from a folder's city CSV."""
    lake.cities.append(clean_cities(_read_reference_csv(lake.spark, folder, CITY_CSV)))


def load_airports(lake: Lake, folder: str) -> None:
    """Append the valid rows from a folder's airport CSV."""
    lake.airports.append(
        clean_airports(_read_reference_csv(lake.spark, folder, _AIRPORT_CODES_CSV))
    )


def _read_reference_csv(
    spark: SparkSession, folder: str, csv_format: CsvFormat
) -> DataFrame:
    """Read a reference CSV in parallel splits, unless a quoted field may contain a line break."""
    path = join_path(folder, csv_format.file_name)
    return read_csv(
        spark, path, csv_format, multi_line=may_have_multiline_records(spark, path)
    )


def filter_complete_deliveries(listing: DataFrame, year: int) -> DataFrame:
    """Return the year's files from folders that have all twelve months, and log missing file names."""
    files = filter_monthly_files(listing)
    delivered_months = F.collect_set(F.when(F.col("year") == year, F.col("month_name")))
    missing_files = missing_file_names(delivered_months, F.lit(year)).alias("absent")
    folders = materialize(files.groupBy("folder").agg(missing_files))
    for folder, names in folders.filter("size(absent) > 0").toLocalIterator():
        log.warning("Skipping %s, which lacks %s", folder, ", ".join(names))
    complete_folders = folders.filter("size(absent) = 0")
    return files.filter(F.col("year") == year).join(
        complete_folders, "folder", "left_semi"
    )


def run_load(
    spark: SparkSession, settings: Settings, reload: bool = False
) -> DataFrame:
    """Load a year from all deliveries under the input root, then run data quality checks.

    The default mode appends to every table, so loading twice duplicates rows. ``reload`` instead
    overwrites both dimensions and all rows from earlier loads of the year, including misdated records.
    """
    deliveries = open_deliveries(spark, settings.input_root)
    files = filter_complete_deliveries(deliveries.sas_listing(), settings.year)
    invalid_origins = Inputs(spark, settings.input_root).invalid_origins
    travellers = to_travellers(
        deliveries.sas_records(files, LOAD_SCHEMA), invalid_origins
    )
    cities = clean_cities(deliveries.csv_rows(CITY_CSV))
    airports = clean_airports(deliveries.csv_rows(_AIRPORT_CODES_CSV))

    lake = Lake(spark, settings.output_root)
    if reload:
        if files.isEmpty() or cities.isEmpty() or airports.isEmpty():
            raise ValueError(
                f"{settings.input_root} has nothing to replace one of the tables with"
            )
        with limit_arrow_batch_size(spark):
            replace_delivery(lake, travellers, settings.year)
        lake.cities.replace(cities)
        lake.airports.replace(airports)
    else:
        with limit_arrow_batch_size(spark):
            append_delivery(lake, travellers, settings.year)
        lake.cities.append(cities)
        lake.airports.append(airports)
    return check_lake(lake.read())


def build_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporting year into an empty lake and report its completeness and uniqueness."""
    return run_load(
        spark,
        Settings(input_root=data_dir, output_root=create_scratch_dir(spark, "lake")),
    )
