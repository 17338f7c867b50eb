"""Append and replace traveller records by delivery year.

The delivery year comes from the file name, but records are partitioned by their own year column.
The few records where the two differ are stored in a tracking table so a reload can find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.records import union_by_name
from landfall.plans.merging.feed import ProfileStore, reset_applied_messages
from landfall.runtime import materialize
from landfall.schemas import TRAVELLERS_SCHEMA, schema
from landfall.sources.lake import Lake
from landfall.sources.table import Table

_MISDATED_SCHEMA = StructType([*TRAVELLERS_SCHEMA, *schema(delivered_in="int")])


def misdated_travellers_table(lake: Lake) -> Table:
    """Return the table tracking travellers whose year is null or differs from their delivery year."""
    return lake.table(
        "loads/misdated_travellers.parquet", _MISDATED_SCHEMA, ["delivered_in"]
    )


def append_delivery(lake: Lake, travellers: DataFrame, year: int) -> None:
    """Append the travellers from one delivery year to the lake."""
    incoming = materialize(travellers.select(TRAVELLERS_SCHEMA.names))
    if not (misdated := _filter_misdated(incoming, year)).isEmpty():
        misdated_travellers_table(lake).append(
            misdated.withColumn("delivered_in", F.lit(year))
        )
    lake.immigrants.append(incoming)
    ProfileStore(lake).recount(lambda: lake.immigrants.partitions_of(incoming))


def replace_delivery(lake: Lake, travellers: DataFrame, year: int) -> None:
    """Replace all travellers previously loaded for a delivery year.

    Records dated in this year but delivered in another are preserved. Feed updates to the reloaded
    records are discarded, so the corresponding messages are marked as unapplied. Every step is idempotent.
    """
    target_table = lake.immigrants
    misdated_table = misdated_travellers_table(lake)
    incoming = materialize(travellers.select(TRAVELLERS_SCHEMA.names))
    tracked = materialize(misdated_table.read_for_update())
    other_delivery_rows = tracked.filter(
        f"delivered_in <> {year} AND year = {year}"
    ).select(TRAVELLERS_SCHEMA.names)
    old_misdated = tracked.filter(f"delivered_in = {year}").select(
        TRAVELLERS_SCHEMA.names
    )
    new_misdated = _filter_misdated(incoming, year)

    def overwrite_misdated(misdated: DataFrame) -> None:
        df = misdated.withColumn("delivered_in", F.lit(year))
        misdated_table.replace(df, lambda partition: partition.delivered_in == year)

    # Track both old and new misdated records until the overwrite completes, so a retry can remove either set.
    combined_misdated = old_misdated.union(new_misdated.exceptAll(old_misdated))
    overwrite_misdated(combined_misdated)
    reset_applied_messages(lake, year, combined_misdated)

    existing = target_table.read_for_update()
    misdated_partitions = target_table.partitions_of(combined_misdated)
    retained_rows = existing.filter(target_table.within(misdated_partitions)).exceptAll(
        old_misdated
    )
    changed_partitions = misdated_partitions | target_table.partitions_of(
        union_by_name([incoming, other_delivery_rows])
    )
    changed_partitions |= {
        partition for partition in target_table.partitions() if partition.year == year
    }
    target_table.replace(
        union_by_name([incoming, other_delivery_rows, retained_rows]),
        changed_partitions.__contains__,
    )
    ProfileStore(lake).recount(lambda: changed_partitions)
    overwrite_misdated(new_misdated)


def _filter_misdated(travellers: DataFrame, year: int) -> DataFrame:
    return travellers.filter(~F.col("year").eqNullSafe(year))
