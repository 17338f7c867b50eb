"""Streaming jobs over raw arrival records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.cleaning.arrivals import to_travellers
from landfall.plans.diversity.profiles import (
    build_port_histograms,
    profile_port_histograms,
)
from landfall.schemas import (
    PORT_PROFILES_SCHEMA,
    TRAVELLER_PARTITION_COLUMNS,
    TRAVELLERS_SCHEMA,
)
from landfall.sources.lake import Lake
from landfall.sources.table import WRITER_OPTIONS, Table
from landfall.streaming.live_table import LiveTable
from landfall.streaming.streams import start


def live_travellers(lake: Lake) -> Table:
    """Return the streaming travellers table.

    Only files in the sink's metadata log are visible, so batch jobs must not write to it.
    """
    return lake.table(
        "live/business_travellers.parquet",
        TRAVELLERS_SCHEMA,
        TRAVELLER_PARTITION_COLUMNS,
    )


def live_port_profiles(lake: Lake) -> Table:
    """Return the output table of ``stream_port_profiles``, with one row per port."""
    return LiveTable(lake, "port_profiles.parquet", PORT_PROFILES_SCHEMA)


def stream_travellers(
    arrivals: DataFrame,
    invalid_origins: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Append the travellers from each new file exactly once, using Spark's file sink."""
    table = live_travellers(lake)
    travellers = table.arrange(to_travellers(arrivals, invalid_origins))
    writer = travellers.writeStream.format("parquet").partitionBy(table.partition_by)
    return start(
        writer.options(path=table.path, **WRITER_OPTIONS), lake, "travellers", every
    )


def stream_port_profiles(
    arrivals: DataFrame,
    invalid_origins: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Publish exact port profiles after every micro-batch.

    The state holds origin and age histograms per port, so it does not grow with the row count.
    """
    table = live_port_profiles(lake)

    def write_batch(histograms: DataFrame, _batch_id: int) -> None:
        table.replace(profile_port_histograms(histograms))

    counts = build_port_histograms(to_travellers(arrivals, invalid_origins))
    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(writer, lake, "port_profiles", every)
