"""Match the feed's arrival and departure messages to build stays.

A matching message can be arbitrarily late, so unmatched messages could never be evicted from a state
store. They are persisted in the table instead, as open or unmatched stays. Each micro-batch appends
its rows, which are merged on read. Modified monthly partitions are periodically compacted to one row
per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.records import all_not_null
from landfall.plans.cleaning.arrivals import filter_business_movements
from landfall.schemas import RECORD_KEY, schema
from landfall.sources.lake import Lake
from landfall.streaming.live_table import LiveTable
from landfall.streaming.streams import start

MESSAGE_ID_COLUMNS = ["arrival_id", "departure_id"]

_STAYS_SCHEMA = schema(
    year="int",
    month="int",
    cicid="bigint",
    port="string",
    arrived_at="timestamp_ntz",
    departed_at="timestamp_ntz",
    status="string",
    stay_seconds="bigint",
    arrival_id="bigint",
    departure_id="bigint",
)


class StaysTable(LiveTable):
    """A merge-on-read table that returns one row per record, with its arrival and departure message IDs."""

    def __init__(self, lake: Lake, compact_every: int):
        super().__init__(lake, "stays.parquet", _STAYS_SCHEMA, ["year", "month"])
        self._compact_every = compact_every
        self._appended_to: set[Row] = set()

    def read(self) -> DataFrame:
        return combine_stays(super().read())

    def add(self, partial_stays: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of partial stays and compact when due. Replaying a batch is idempotent."""
        self._appended_to |= self.partitions_of(partial_stays)
        self.append(combine_stays(partial_stays))
        if (batch_id + 1) % self._compact_every == 0:
            self.replace(
                self.read().filter(self.within(self._appended_to)),
                self._appended_to.__contains__,
            )
            self._appended_to.clear()


def live_stays(lake: Lake, compact_every: int = 100) -> StaysTable:
    """Return the stays table, which is compacted every ``compact_every`` micro-batches."""
    return StaysTable(lake, compact_every)


def to_partial_stays(feed: DataFrame) -> DataFrame:
    """Convert each business movement with a complete key to an arrival-only or departure-only stay."""
    movements = filter_business_movements(feed).filter(all_not_null(RECORD_KEY))
    return movements.selectExpr(
        *RECORD_KEY,
        "port",
        "if(msg_type = 'arrival', event_time, NULL) AS arrived_at",
        "if(msg_type = 'departure', event_time, NULL) AS departed_at",
        "if(msg_type = 'arrival', msg_id, NULL) AS arrival_id",
        "if(msg_type = 'departure', msg_id, NULL) AS departure_id",
    )


def combine_stays(stays: DataFrame) -> DataFrame:
    """Merge complete and partial stays by record key, keeping the arrival and departure with the lowest IDs."""
    merged = stays.groupBy(RECORD_KEY).agg(
        F.expr("min_by((arrival_id, arrived_at, port), arrival_id) AS arrival"),
        F.expr("min_by((departure_id, departed_at, port), departure_id) AS departure"),
    )
    return merged.selectExpr(
        *RECORD_KEY,
        "nvl2(arrival, arrival.port, departure.port) AS port",
        "arrival.arrived_at",
        "departure.departed_at",
        "nvl2(arrival, nvl2(departure, 'closed', 'open'), 'unmatched') AS status",
        "(departure.departed_at - arrival.arrived_at) DIV INTERVAL 1 SECOND AS stay_seconds",
        "arrival.arrival_id",
        "departure.departure_id",
    )


def stream_stays(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates the stays table."""
    return start(
        to_partial_stays(feed).writeStream.foreachBatch(live_stays(lake).add),
        lake,
        "stays",
        every,
    )
