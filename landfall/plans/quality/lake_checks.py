"""Data quality checks on the three lake tables. Violations are reported and never fail the run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.quality import (
    compare_cardinality,
    profile_completeness,
    profile_completeness_and_cardinality,
    profile_uniqueness,
)
from landfall.operators.records import to_key_list, union_by_name, union_with_label
from landfall.plans.cleaning.inputs import Inputs
from landfall.schemas import RECORD_KEY

Tables = Mapping[str, DataFrame]
Keys = Sequence[tuple[str, str | Sequence[str]]]

# Duplicate ports and cities are expected, so the distinct count is the relevant metric for them.
UNIQUENESS_COLUMNS = [
    ("immigrants", "port"),
    ("immigrants", "cicid"),
    ("airports", "iata_code"),
    ("cities", "city"),
]
IDENTIFIERS = [
    ("immigrants", "cicid"),
    ("immigrants", RECORD_KEY),
    ("airports", "iata_code"),
]
NULLABLE_COLUMNS = ["gender"]


def check_completeness(tables: Tables) -> DataFrame:
    """Count rows, non-null values and nulls for every column of every table."""
    return union_with_label(
        {name: profile_completeness(df) for name, df in tables.items()}, "table_name"
    )


def check_uniqueness(tables: Tables, keys: Keys) -> DataFrame:
    """Count distinct values and duplicates for each (table name, key) pair."""
    return union_by_name(
        profile_uniqueness(tables[name], key).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(to_key_list(key))).alias("column_name"),
            "*",
        )
        for name, key in keys
    )


def check_cardinalities(tables: Tables) -> DataFrame:
    """Check that there are fewer ports than airport codes, and more cities than airport municipalities."""
    ports = compare_cardinality(
        tables["immigrants"], "port", tables["airports"], "iata_code"
    )
    cities = compare_cardinality(
        tables["cities"], "city", tables["airports"], "municipality"
    )
    comparisons = {
        "ports_minus_airport_codes": ports.selectExpr("*", "gap < 0 AS as_expected"),
        "cities_minus_municipalities": cities.selectExpr("*", "gap > 0 AS as_expected"),
    }
    return union_with_label(comparisons, "comparison")


def check_lake(tables: Tables) -> DataFrame:
    """Build the post-load report: completeness of all columns and uniqueness of ``UNIQUENESS_COLUMNS``.

    The distinct count of each table's first uniqueness column is computed in its completeness scan.
    """
    first_columns = dict(reversed(UNIQUENESS_COLUMNS))
    profiles = {
        name: profile_completeness_and_cardinality(df, first_columns[name])
        for name, df in tables.items()
    }
    uniqueness = check_uniqueness(
        tables,
        [pair for pair in UNIQUENESS_COLUMNS if pair not in first_columns.items()],
    )
    keys = ["table_name", "column_name"]
    report = union_with_label(profiles, "table_name").join(
        uniqueness.selectExpr(*keys, "n_distinct n"), keys, "left"
    )
    counts = report.selectExpr(
        *keys, "n_rows", "n_valid", "nvl(n_distinct, n) AS n_distinct"
    )
    return counts.selectExpr("*", "n_rows - n_distinct AS n_duplicates")


def lake_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake tables and report the non-null count of each column."""
    return check_completeness(Inputs(spark, data_dir).stored_lake().read()).drop(
        "n_null"
    )


def lake_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake tables and report distinct and duplicate counts for ``UNIQUENESS_COLUMNS``."""
    report = check_uniqueness(
        Inputs(spark, data_dir).stored_lake().read(), UNIQUENESS_COLUMNS
    )
    return report.drop("n_repeated_keys").selectExpr(
        "*", "n_duplicates > 0 AS has_duplicates"
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no column other than gender contains nulls after cleaning."""
    passed = (F.col("n_null") == 0) | F.col("column_name").isin(NULLABLE_COLUMNS)
    report = check_completeness(Inputs(spark, data_dir).lake_tables())
    return report.select("table_name", "column_name", "n_null", passed.alias("passed"))


def cardinality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that dimension codes and names have the expected relative cardinalities."""
    return check_cardinalities(Inputs(spark, data_dir).lake_tables())


def assert_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each candidate key is unique. Use ``assert_unique`` to raise on duplicates."""
    return check_uniqueness(
        Inputs(spark, data_dir).lake_tables(), IDENTIFIERS
    ).selectExpr(
        "table_name",
        "column_name AS key_columns",
        "n_repeated_keys",
        "n_duplicates AS n_extra_rows",
        "n_repeated_keys = 0 AS passed",
    )
