"""Data lake layout: one fact table and two dimension tables under a root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.runtime import create_scratch_dir
from landfall.sources.storage import join_path
from landfall.sources.table import Table


class Lake:
    """Business travellers partitioned by port and year, city demographics, and the airport bridge table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.immigrants = self.table(
            "immigrants/business_travellers.parquet",
            schemas.TRAVELLERS_SCHEMA,
            schemas.TRAVELLER_PARTITION_COLUMNS,
        )
        self.cities = self.table("cities/demographics.parquet", schemas.CITIES_SCHEMA)
        self.airports = self.table("airports/codes.parquet", schemas.AIRPORTS_SCHEMA)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch space that is removed when the application ends."""
        return cls(spark, create_scratch_dir(spark, "lake"))

    def table(
        self, relative_path: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return the table at a path under the root. Jobs also use this to define their own tables."""
        return Table(
            self.spark, join_path(self.root, relative_path), schema, partition_by
        )

    @property
    def tables(self) -> dict[str, Table]:
        return {
            "immigrants": self.immigrants,
            "cities": self.cities,
            "airports": self.airports,
        }

    def read(self) -> dict[str, DataFrame]:
        """Read the three tables into DataFrames, keyed by table name."""
        return {name: table.read() for name, table in self.tables.items()}

    def create(self, dataframes: Mapping[str, DataFrame]) -> None:
        """Create the named tables. If any of them exists, raise before writing anything."""
        if existing_paths := [
            self.tables[name].path for name in dataframes if self.tables[name].exists()
        ]:
            raise FileExistsError(f"Tables exist already: {', '.join(existing_paths)}")
        for name, df in dataframes.items():
            self.tables[name].create(df)
