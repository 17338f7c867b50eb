"""Read CSV files as DataFrames of strings. Columns are selected by header name, never by position."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.sql import quoted
from landfall.runtime import materialize
from landfall.schemas import RAW_AIRPORTS_SCHEMA

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV source's file name, separator and mapping of required headers to column names."""

    file_name: str
    separator: str
    columns: Mapping[str, str]

    @property
    def options(self) -> dict[str, str]:
        """Spark CSV options for this dialect, which escapes quotes inside a field by doubling them."""
        return {"sep": self.separator, "escape": '"'}


# File names and headers match the published city and airport datasets.
CITY_CSV = CsvFormat(
    "us-cities-demographics.csv",
    ";",
    {
        "City": "city",
        "State Code": "state",
        "Median Age": "median_age",
        "Male Population": "male_population",
        "Female Population": "female_population",
        "Total Population": "total_population",
        "Foreign-born": "foreign_born",
        "Race": "race",
        "Count": "count",
    },
)
AIRPORT_CSV = CsvFormat(
    "airport-codes_csv.csv", ",", {name: name for name in RAW_AIRPORTS_SCHEMA.names}
)


class MissingHeaderError(ValueError):
    """Raised when a CSV file is missing a required column."""

    def __init__(self, path: str, header: str):
        super().__init__(f"{path} has no column headed {header!r}")


def read_csv(
    spark: SparkSession, path: str, csv_format: CsvFormat, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of part files with identical headers.

    By default each line is one record, so large files can be split across tasks. With ``multi_line``,
    quoted fields may span lines, and each file is read by a single task.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=multi_line, **csv_format.options
    )
    headers = [
        name.removeprefix(_BYTE_ORDER_MARK).strip('"') for name in raw_df.columns
    ]
    for header in csv_format.columns:
        if header not in headers:
            raise MissingHeaderError(path, header)
    positional_df = raw_df.toDF(*_field_names(len(headers)))
    selected_df = positional_df.select(
        [positional_df[headers.index(header)] for header in csv_format.columns]
    )
    return selected_df.toDF(*csv_format.columns.values())


def may_have_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes, which suggests a multiline quoted field."""
    return (
        not spark.read.text(path)
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    )


def read_csv_files(
    spark: SparkSession, paths: list[str], csv_format: CsvFormat, **file_options: str
) -> DataFrame:
    """Like ``parse_csv``, but read from storage. Files are split across tasks and may be any size.

    ``file_options`` are Spark file discovery options, such as ``pathGlobFilter``.
    """
    lines = spark.read.text(paths, **file_options).filter(
        "_metadata.file_block_start = 0 AND trim(value) <> ''"
    )
    numbered_lines = lines.selectExpr(
        "_metadata.file_path", "value", "monotonically_increasing_id() AS line_no"
    )
    first_lines = numbered_lines.groupBy("file_path").agg(
        F.expr("min_by(value, line_no) AS content")
    )
    files = materialize(
        first_lines.select(
            "file_path", _parse_headers(csv_format.separator).alias("headers")
        )
    )
    fields = _field_names(_validate_headers(files, csv_format))

    records = spark.read.csv(
        paths,
        _string_schema_ddl(fields),
        header=True,
        **csv_format.options,
        **file_options,
    )
    layouts = files.select("file_path", _header_positions(csv_format))
    return _select_columns(
        records.select("_metadata.file_path", *fields).join(layouts, "file_path"),
        fields,
        csv_format,
    )


def parse_csv(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse the files matching ``csv_format`` in a DataFrame of ``file_path`` and ``content``.

    Each file is parsed using its own header, and all headers are validated before any row is returned.
    Each line is one record, so a large file can be parsed in parallel. Returns ``file_path`` and the
    format's columns; missing fields are null and extra fields are ignored.
    """
    files = files.filter(
        F.substring_index("file_path", "/", -1) == csv_format.file_name
    )
    files = files.withColumn("headers", _parse_headers(csv_format.separator))
    fields = _field_names(_validate_headers(files, csv_format))

    body = F.regexp_replace("content", rf"^{_BYTE_ORDER_MARK}?[\r\n]*[^\n]*", "")
    lines = files.select(
        "file_path",
        _header_positions(csv_format),
        F.explode(F.split(body, r"\r?\n")).alias("line"),
    )
    # from_csv stops at U+FFFF, so temporarily replace it with a line feed, which cannot occur within a line.
    stop_char = F.lit("\uffff")
    placeholder = F.lit("\n")
    parsed = F.from_csv(
        F.replace("line", stop_char, placeholder),
        _string_schema_ddl(fields),
        csv_format.options,
    )
    n_partitions = files.sparkSession.sparkContext.defaultParallelism
    # Wrap from_csv in a generator so each line is parsed once, regardless of downstream filters.
    records = (
        lines.filter("line <> ''")
        .repartition(n_partitions)
        .select("*", F.inline(F.array(parsed)))
    )
    restored_columns = {
        name: F.replace(quoted(name), placeholder, stop_char)
        for name in csv_format.columns.values()
    }
    return _select_columns(records, fields, csv_format).withColumns(restored_columns)


def _field_names(n_columns: int) -> list[str]:
    return [f"field_{index}" for index in range(n_columns)]


def _string_schema_ddl(fields: list[str]) -> str:
    return ", ".join(f"{field} STRING" for field in fields)


def _header_positions(csv_format: CsvFormat) -> Column:
    """Return the 1-based position of each required header in a file's ``headers``."""
    positions = F.array(
        [F.array_position("headers", header) for header in csv_format.columns]
    )
    return positions.cast("array<int>").alias("positions")


def _select_columns(
    records: DataFrame, fields: list[str], csv_format: CsvFormat
) -> DataFrame:
    """Select the format's columns from the fields at each record's ``positions``."""
    return records.selectExpr(
        "file_path",
        *(
            f"nullif(elt(positions[{index}], {', '.join(fields)}), '') AS {quoted(name)}"
            for index, name in enumerate(csv_format.columns.values())
        ),
    )


def _parse_headers(separator: str) -> Column:
    header_line = F.regexp_extract(
        "content", rf"^{_BYTE_ORDER_MARK}?[\r\n]*([^\r\n]*)", 1
    )
    unquoted_separator = rf'\Q{separator}\E(?=(?:[^"]*"[^"]*")*[^"]*$)'
    return F.transform(
        F.split(header_line, unquoted_separator),
        lambda header: F.btrim(header, F.lit('"')),
    )


def _validate_headers(files: DataFrame, csv_format: CsvFormat) -> int:
    """Raise if any file is missing a required header; return the maximum column count across files."""
    missing_header = F.get(
        F.array_except(F.lit(list(csv_format.columns)), "headers"), 0
    )
    max_columns, first_error = (
        files.withColumn("missing", missing_header)
        .selectExpr(
            "max(size(headers))",
            "min((file_path, missing)) FILTER (WHERE missing IS NOT NULL)",
        )
        .first()
    )
    if first_error:
        raise MissingHeaderError(*first_error)
    return max_columns or len(csv_format.columns)
