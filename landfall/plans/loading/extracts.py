"""Read subsets of the lake using partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.ordering import most_frequent
from landfall.plans.cleaning.inputs import Inputs
from landfall.runtime import create_local_df
from landfall.settings import REPORTING_YEAR
from landfall.sources.lake import Lake


def read_travellers_in_state(lake: Lake, state: str | None, year: int) -> DataFrame:
    """Read one year's travellers for ports with an airport in the given state.

    The state's airport codes are matched against the table's partitions, so the scan uses a
    literal partition filter whose size is bounded by the number of partitions.
    """
    year_partitions = [
        partition
        for partition in lake.immigrants.partitions()
        if partition.year == year
    ]
    ports = (
        lake.airports.read()
        .filter(F.col("region") == state)
        .selectExpr("iata_code AS port")
    )
    state_partitions = create_local_df(
        lake.spark, year_partitions, "port STRING, year INT"
    ).join(ports, "port", "left_semi")
    return lake.immigrants.read().filter(
        lake.immigrants.within(state_partitions.collect())
    )


def read_lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a temporary lake and read the reporting year for the state with the most city rows."""
    lake = Inputs(spark, data_dir).stored_lake()
    top_state_row = most_frequent(
        lake.cities.read(), ["state"], k=1, count_as="n_rows"
    ).first()
    return read_travellers_in_state(
        lake, top_state_row and top_state_row.state, REPORTING_YEAR
    )
