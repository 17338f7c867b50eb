"""Running counts over the live feed.

A message may be redelivered at any time, so these jobs keep every message ID in an on-disk state
store. The daily aggregates are small, so the output is fully overwritten after every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.records import union_by_name
from landfall.plans.cleaning.arrivals import (
    filter_business_movements,
    flag_invalid,
    to_entries,
)
from landfall.schemas import schema
from landfall.sources.lake import Lake
from landfall.sources.table import Table
from landfall.streaming.live_table import LiveTable
from landfall.streaming.streams import start

WINDOW_DAYS = 7

_QUALITY_CHECKS = {
    "n_late": "received_at - event_time > INTERVAL 24 HOURS",
    "n_no_key": "cicid IS NULL OR year IS NULL OR month IS NULL",
    "n_bad_origin": "origin IS NULL OR invalid_origin",
    "n_no_age": "age IS NULL",
}
_QUALITY_SCHEMA = schema(
    day="date",
    **dict.fromkeys(["n_deliveries", "n_messages", *_QUALITY_CHECKS], "bigint"),
)
_FLOWS_SCHEMA = schema(
    window_start="date", state="string", n_arrivals="bigint", n_departures="bigint"
)


def live_state_flows(lake: Lake) -> Table:
    """Return the output table of ``stream_flows``, with one row per window and state."""
    return LiveTable(lake, "state_flows.parquet", _FLOWS_SCHEMA)


def live_feed_quality(lake: Lake) -> Table:
    """Return the output table of ``stream_quality``, with one row per received date."""
    return LiveTable(lake, "feed_quality.parquet", _QUALITY_SCHEMA)


def _deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery of each ``msg_id``.

    Streaming deduplication shuffles every input row, so duplicates are first dropped within each
    Arrow batch. Otherwise, a heavily duplicated message would skew the shuffle toward one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return deliveries.mapInArrow(
        deduplicate_batches, deliveries.schema.toNullable()
    ).dropDuplicates(["msg_id"])


def stream_flows(
    feed: DataFrame, airports: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain rolling seven-day counts of business arrivals and departures per state.

    The stream pre-aggregates by day and port, so only the daily counts are joined to states and
    exploded into their seven sliding windows.
    """
    table = live_state_flows(lake)
    port_states = airports.groupBy(F.col("iata_code").alias("port")).agg(
        F.min("region").alias("state")
    )
    messages = filter_business_movements(feed).selectExpr(
        "msg_id", "msg_type", "port", "date(event_time) AS day"
    )
    daily_counts = (
        _deduplicate_messages(messages).groupBy("day", "port", "msg_type").count()
    )

    def write_batch(counts: DataFrame, _batch_id: int) -> None:
        window_start_expr = (
            f"explode(sequence(date_sub(day, {WINDOW_DAYS - 1}), day)) AS window_start"
        )
        windowed_counts = counts.join(port_states, "port", "left").selectExpr(
            "*", window_start_expr
        )
        table.replace(
            windowed_counts.groupBy("window_start", "state").agg(
                F.expr("sum(if(msg_type = 'arrival', count, 0)) AS n_arrivals"),
                F.expr("sum(if(msg_type = 'departure', count, 0)) AS n_departures"),
            )
        )

    writer = daily_counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(writer, lake, "state_flows", every, large_state=True)


def stream_quality(
    feed: DataFrame, invalid_origins: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Count each day's deliveries, distinct messages, and late or invalid messages."""
    table = live_feed_quality(lake)
    check_exprs = [f"{rule} AS {name}" for name, rule in _QUALITY_CHECKS.items()]
    deliveries = flag_invalid(to_entries(feed), "origin", invalid_origins).selectExpr(
        "date(received_at) AS day", "msg_id", *check_exprs
    )
    # Each delivery adds a row with only its day; each distinct message also adds one with its quality flags.
    combined = union_by_name(
        [_deduplicate_messages(deliveries), deliveries.select("day")]
    )
    daily_counts = combined.groupBy("day").agg(
        F.expr("count_if(msg_id IS NULL) AS n_deliveries"),
        F.expr("count(msg_id) AS n_messages"),
        *(F.count_if(name).alias(name) for name in _QUALITY_CHECKS),
    )

    def write_batch(counts: DataFrame, _batch_id: int) -> None:
        table.replace(counts)

    writer = daily_counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(writer, lake, "feed_quality", every, large_state=True)
