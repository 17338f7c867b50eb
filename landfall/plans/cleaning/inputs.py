"""Raw and cleaned input tables for a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.cleaning.arrivals import (
    INVALID_ORIGINS,
    filter_business_visas,
    to_entries,
    to_travellers,
)
from landfall.plans.cleaning.dimensions import clean_airports, clean_cities
from landfall.runtime import create_local_df
from landfall.schemas import TRAVELLERS_SCHEMA
from landfall.sources.lake import Lake
from landfall.sources.raw import has_raw, read_raw


class Inputs:
    """Input DataFrames for ``data_dir``, each loaded lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @cached_property
    def invalid_origins(self) -> DataFrame:
        """Invalid origin codes from ``data_dir``, or the default list if that table is missing."""
        if has_raw(self.spark, self.data_dir, "invalid_origins"):
            return self.raw("invalid_origins")
        return create_local_df(self.spark, zip(INVALID_ORIGINS), "code BIGINT")

    @cached_property
    def entries(self) -> DataFrame:
        return to_entries(self.raw("arrivals"))

    @cached_property
    def business_entries(self) -> DataFrame:
        return to_entries(filter_business_visas(self.raw("arrivals")))

    @cached_property
    def travellers(self) -> DataFrame:
        return to_travellers(self.raw("arrivals"), self.invalid_origins)

    @cached_property
    def cities(self) -> DataFrame:
        return clean_cities(self.raw("cities"))

    @cached_property
    def airports(self) -> DataFrame:
        return clean_airports(self.raw("airports"))

    def lake_tables(self) -> dict[str, DataFrame]:
        """Return the three lake tables for all years, in the same format as ``Lake.read``."""
        return {
            "immigrants": self.travellers.select(TRAVELLERS_SCHEMA.names),
            "cities": self.cities,
            "airports": self.airports,
        }

    def stored_lake(self) -> Lake:
        """Write the three tables to a temporary lake."""
        lake = Lake.temporary(self.spark)
        lake.create(self.lake_tables())
        return lake
