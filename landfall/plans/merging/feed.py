"""Apply the daily change feed to the stored travellers and port profiles.

The latest message for each record key wins: existing rows for the key are deleted, and the message's
record is inserted unless it is a withdrawal or fails the traveller filter. Only partitions with net
changes are rewritten, so replaying a feed rewrites none.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.functions.sql import in_tuples
from landfall.operators.records import all_not_null, deduplicate_by_key, union_by_name
from landfall.plans.cleaning.arrivals import filter_travellers, to_entries
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.diversity.profiles import (
    build_port_histograms,
    profile_port_histograms,
)
from landfall.plans.merging.upserts import upsert
from landfall.runtime import materialize
from landfall.schemas import (
    PORT_PROFILES_SCHEMA,
    RECORD_KEY,
    TRAVELLER_PARTITION_COLUMNS,
    TRAVELLERS_SCHEMA,
    schema,
)
from landfall.sources.lake import Lake
from landfall.sources.table import Table

_APPLIED_MESSAGES_SCHEMA = schema(
    year="int", month="int", cicid="bigint", msg_id="bigint"
)
_HISTOGRAMS_SCHEMA = schema(
    port="string",
    year="int",
    origin="int",
    age="int",
    by_category="boolean",
    n="bigint",
)
_KEYLESS_MESSAGES_SCHEMA = schema(
    msg_id="bigint",
    msg_type="string",
    event_time="timestamp_ntz",
    received_at="timestamp_ntz",
    cicid="bigint",
    year="int",
    month="int",
    origin="int",
    residence="int",
    port="string",
    arrived_on="date",
    departed_on="date",
    age="int",
    visa="int",
    gender="string",
)


def keyless_messages_table(lake: Lake) -> Table:
    """Return the table of messages quarantined for manual review because their record key is incomplete."""
    return lake.table("feed/keyless_messages.parquet", _KEYLESS_MESSAGES_SCHEMA)


def applied_messages_table(lake: Lake) -> Table:
    """Return the table of each record's last applied message, used to skip older, late-arriving ones."""
    return lake.table(
        "feed/applied_messages.parquet", _APPLIED_MESSAGES_SCHEMA, ["year", "month"]
    )


def reset_applied_messages(
    lake: Lake, year: int | None, extra_records: DataFrame | None = None
) -> None:
    """Clear applied messages for a reloaded year and any ``extra_records``, so the feed can be reapplied."""
    applied = applied_messages_table(lake)
    retained = applied.read_for_update().filter(~F.col("year").eqNullSafe(year))
    partitions = {
        partition for partition in applied.partitions() if partition.year == year
    }
    if extra_records is not None:
        retained = retained.join(extra_records, RECORD_KEY, "left_anti")
        partitions |= applied.partitions_of(extra_records) & set(applied.partitions())
    if partitions:
        applied.replace(
            retained.filter(applied.within(partitions)), partitions.__contains__
        )


def messages_to_travellers(
    latest_messages: DataFrame, invalid_origins: DataFrame
) -> DataFrame:
    """Convert the latest messages to traveller rows, dropping withdrawals and non-travellers."""
    active_messages = latest_messages.filter("msg_type <> 'withdrawal'")
    return filter_travellers(active_messages, invalid_origins).select(
        TRAVELLERS_SCHEMA.names
    )


class TravellerChangeSet(NamedTuple):
    """The changed (port, year) partitions and their full contents after the change."""

    partitions: set[Row]
    rows: DataFrame


def compute_change_set(
    travellers: DataFrame, latest_messages: DataFrame, invalid_origins: DataFrame
) -> TravellerChangeSet:
    """Compute the traveller changes from the latest messages, reading only the years they reference."""
    columns = TRAVELLERS_SCHEMA.names
    years = [row.year for row in latest_messages.select("year").distinct().collect()]
    stored = travellers.select(columns).filter(F.col("year").isin(years))
    inserts = messages_to_travellers(latest_messages, invalid_origins)
    deletes = stored.join(latest_messages, RECORD_KEY, "left_semi")
    unchanged = stored.join(latest_messages, RECORD_KEY, "left_anti")

    # Deleting and reinserting an identical row nets to zero and does not trigger a rewrite.
    deltas = union_by_name(
        [inserts.selectExpr("*", "1 AS step"), deletes.selectExpr("*", "-1 AS step")]
    )
    changes = deltas.groupBy(columns).agg(F.sum("step").alias("net")).filter("net <> 0")
    partitions = set(changes.select(TRAVELLER_PARTITION_COLUMNS).distinct().collect())
    return TravellerChangeSet(
        partitions,
        union_by_name([inserts, unchanged]).filter(
            in_tuples(TRAVELLER_PARTITION_COLUMNS, partitions)
        ),
    )


class ProfileStore:
    """Stored port profiles and the yearly histograms used to refresh them incrementally."""

    def __init__(self, lake: Lake):
        self.histograms = lake.table(
            "profiles/port_histograms.parquet", _HISTOGRAMS_SCHEMA
        )
        self.profiles = lake.table("profiles/ports.parquet", PORT_PROFILES_SCHEMA)
        self._travellers = lake.immigrants

    def exists(self) -> bool:
        self.histograms.recover()
        return self.histograms.exists()

    def build(self, travellers: DataFrame) -> None:
        """Build all profiles from scratch. Subsequent loads and merges keep the store up to date."""
        self._store(build_port_histograms(travellers, ["year"]))

    def recount(self, get_written_partitions: Callable[[], set[Row]]) -> None:
        """If the store exists, recompute the written partitions and drop those that were deleted."""
        if self.exists():
            table = self._travellers
            stale_partitions = get_written_partitions() | table.partitions_of(
                self.histograms.read()
            ) - set(table.partitions())
            self.refresh(
                TravellerChangeSet(
                    stale_partitions,
                    table.read().filter(table.within(stale_partitions)),
                )
            )

    def refresh(self, change_set: TravellerChangeSet) -> None:
        """Refresh the profiles, recomputing histograms for changed partitions and reusing the rest."""
        is_changed = in_tuples(TRAVELLER_PARTITION_COLUMNS, change_set.partitions)
        unchanged = self.histograms.read_for_update().filter(f"NOT {is_changed}")
        self._store(
            union_by_name([unchanged, build_port_histograms(change_set.rows, ["year"])])
        )

    def _store(self, histograms: DataFrame) -> None:
        self.histograms.replace(histograms, arranged=True)
        grouped_bins = self.histograms.read().groupBy(
            "port", "origin", "age", "by_category"
        )
        profiles = profile_port_histograms(grouped_bins.agg(F.sum("n").alias("n")))
        self.profiles.replace(profiles, arranged=True)


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the message with the highest ``msg_id`` for each complete record key."""
    keyed = to_entries(feed).filter(all_not_null(RECORD_KEY))
    return deduplicate_by_key(
        keyed.select("msg_id", "msg_type", "visa", *TRAVELLERS_SCHEMA.names),
        RECORD_KEY,
        ["msg_id"],
    )


def merge_feed(lake: Lake, feed: DataFrame, invalid_origins: DataFrame) -> None:
    """Merge a batch of messages into the travellers, and into the port profiles if they exist.

    Batches may overlap or arrive out of order. Each step is idempotent and messages are marked
    as applied last, so retrying the same call after a failure completes the merge.
    """
    quarantine = keyless_messages_table(lake)
    applied = applied_messages_table(lake)
    keyless = to_entries(feed).filter(~all_not_null(RECORD_KEY)).distinct()
    quarantine.append(keyless.join(quarantine.read_for_update(), "msg_id", "left_anti"))

    key_condition = " AND ".join(f"new.{name} = old.{name}" for name in RECORD_KEY)
    is_superseded = F.expr(f"{key_condition} AND old.msg_id >= new.msg_id")
    latest_messages = materialize(get_latest_messages(feed))
    last_applied = applied.read_for_update().filter(
        applied.within(applied.partitions_of(latest_messages))
    )
    pending_messages = materialize(
        latest_messages.alias("new").join(
            last_applied.alias("old"), is_superseded, "left_anti"
        )
    )

    change_set = compute_change_set(
        lake.immigrants.read_for_update(), pending_messages, invalid_origins
    )
    store = ProfileStore(lake)
    if store.exists():
        store.refresh(change_set)
    lake.immigrants.replace(change_set.rows, change_set.partitions.__contains__)
    upsert(
        applied,
        pending_messages.select(_APPLIED_MESSAGES_SCHEMA.names),
        lambda df: deduplicate_by_key(df, RECORD_KEY),
    )


def merge_arrival_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new, corrected and withdrawn records, and return the resulting travellers."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    lake.immigrants.create(inputs.travellers)
    merge_feed(lake, inputs.raw("arrival_feed"), inputs.invalid_origins)
    return lake.immigrants.read()


def refresh_port_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the port profiles from the feed and return them with their previous totals."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    store = ProfileStore(lake)
    store.build(inputs.travellers)
    totals_before = materialize(
        store.profiles.read().selectExpr("port", "total_immigrants AS total_before")
    )
    latest_messages = materialize(get_latest_messages(inputs.raw("arrival_feed")))
    store.refresh(
        compute_change_set(inputs.travellers, latest_messages, inputs.invalid_origins)
    )
    joined = totals_before.join(store.profiles.read(), "port", "full")
    return joined.fillna(0, ["total_before", "total_immigrants"])
