"""Readers for deliveries: folders with a year's twelve monthly arrival files and the city and airport data.

Deliveries are either files under a root folder, or rows of the ``sas_files`` and ``csv_files`` tables,
which pack many small files together. ``open_deliveries`` exposes both through the same interface.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.sources.csv_files import CsvFormat, parse_csv, read_csv_files
from landfall.sources.raw import has_raw, read_raw
from landfall.sources.sas_files import decode_sas, read_sas, rebalance_files
from landfall.sources.storage import Storage, join_path, list_files

# Monthly files are named i94_<month><two-digit year>_sub.<format>, with English month names.
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_MONTHLY_NAME_TEMPLATE = "i94_%s%02d_sub.%s"
_MONTHLY_PATH_PATTERN = (
    rf"(?s)^(.*)/i94_({'|'.join(MONTHS)})([0-9]{{2}})_sub[.]sas7bdat\z"
)
SAS_FORMAT = "sas7bdat"


def monthly_file_names(year: int, file_format: str = SAS_FORMAT) -> list[str]:
    """Return the twelve monthly file names for a year, in calendar order."""
    return [
        _MONTHLY_NAME_TEMPLATE % (month, year % 100, file_format) for month in MONTHS
    ]


def read_monthly_files(
    spark: SparkSession,
    folder: str,
    year: int,
    schema: StructType,
    file_format: str = SAS_FORMAT,
) -> DataFrame:
    """Read a year's twelve files into one DataFrame, matching their columns to ``schema`` by name.

    Supports SAS, CSV and formats that Spark reads by column name, such as Parquet. Raises
    ``FileNotFoundError`` listing the missing files if any month is absent.
    """
    paths = [join_path(folder, name) for name in monthly_file_names(year, file_format)]
    storage = Storage(spark, folder)
    if missing_paths := [path for path in paths if not storage.exists(path)]:
        raise FileNotFoundError(
            f"Monthly files are missing: {', '.join(missing_paths)}"
        )
    if file_format == SAS_FORMAT:
        return read_sas(list_files(spark, paths), schema)
    if file_format == "csv":
        csv_format = CsvFormat("", ",", {name: name for name in schema.names})
        raw_df = read_csv_files(spark, paths, csv_format)
        return raw_df.select(
            [F.col(field.name).try_cast(field.dataType) for field in schema]
        )
    return spark.read.schema(schema).format(file_format).load(paths)


def filter_monthly_files(listing: DataFrame) -> DataFrame:
    """Filter a file listing to monthly SAS files, adding ``folder``, ``year`` and ``month_name``."""
    return listing.filter(F.col("file_path").rlike(_MONTHLY_PATH_PATTERN)).withColumns(
        {
            "folder": F.regexp_extract("file_path", _MONTHLY_PATH_PATTERN, 1),
            "month_name": F.regexp_extract("file_path", _MONTHLY_PATH_PATTERN, 2),
            "year": F.regexp_extract("file_path", _MONTHLY_PATH_PATTERN, 3).try_cast(
                "int"
            )
            + 2000,
        }
    )


def missing_file_names(month_names: Column, year: Column) -> Column:
    """Return a year's SAS file names for the months not in ``month_names``, in calendar order."""
    return F.transform(
        F.array_except(F.lit(MONTHS), month_names),
        lambda month: F.format_string(
            _MONTHLY_NAME_TEMPLATE, month, year % 100, F.lit(SAS_FORMAT)
        ),
    )


def _recursive_glob_options(pattern: str) -> dict[str, str]:
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


class StoredDeliveries:
    """Reader for deliveries stored as files at any depth under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def sas_files(self) -> DataFrame:
        """Return the ``file_path`` and ``content`` of every SAS file."""
        return list_files(
            self._spark, [self._root], **_recursive_glob_options(f"*.{SAS_FORMAT}")
        )

    def sas_listing(self) -> DataFrame:
        """Return the ``file_path`` and ``length`` of every SAS file."""
        return self.sas_files().select("file_path", "length")

    def sas_records(self, listing: DataFrame, schema: StructType) -> DataFrame:
        """Read the records of the files in ``listing``, a subset of ``sas_listing``."""
        return read_sas(listing, schema)

    def csv_rows(self, csv_format: CsvFormat) -> DataFrame:
        """Read the rows of all CSV files matching ``csv_format``."""
        return read_csv_files(
            self._spark,
            [self._root],
            csv_format,
            **_recursive_glob_options(csv_format.file_name),
        )


class PackedDeliveries:
    """Reader for deliveries stored as rows of a folder's ``sas_files`` and ``csv_files`` tables."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def sas_files(self) -> DataFrame:
        return read_raw(self._spark, self._root, "sas_files")

    def sas_listing(self) -> DataFrame:
        return self.sas_files().selectExpr(
            "file_path", "cast(length(content) AS BIGINT) AS length"
        )

    def sas_records(self, listing: DataFrame, schema: StructType) -> DataFrame:
        return decode_sas(
            rebalance_files(self.sas_files(), wanted=listing), schema
        ).select(schema.names)

    def csv_rows(self, csv_format: CsvFormat) -> DataFrame:
        return parse_csv(read_raw(self._spark, self._root, "csv_files"), csv_format)


def open_deliveries(
    spark: SparkSession, root: str
) -> StoredDeliveries | PackedDeliveries:
    """Return ``PackedDeliveries`` if the root has a ``sas_files`` table, otherwise ``StoredDeliveries``."""
    is_packed = has_raw(spark, root, "sas_files")
    return PackedDeliveries(spark, root) if is_packed else StoredDeliveries(spark, root)
