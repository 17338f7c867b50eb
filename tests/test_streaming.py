"""Test that streaming results match batch results regardless of batching, ordering, restarts and replays."""

import os
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landfall.cli import main
from landfall.schemas import RAW_TABLE_SCHEMAS, schema
from landfall.sources.table import Table
from landfall.streaming import arrivals, feed_counts, stays
from landfall.streaming.live_table import RETAINED_VERSIONS, LiveTable
from landfall.streaming.streams import read_parquet_stream
from tests.comparing import assert_rows, list_data_files
from tests.datasets import make_arrival, as_arrow, make_message, create_raw_df

NOON = datetime(2017, 3, 11, 12)


class Inbox:
    """A landing directory that receives files for one raw table."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.folder = folder / "inbox"
        self.table = table
        self.numbers = count()
        self.folder.mkdir()

    def deliver(self, *records: dict) -> Path:
        path = self.folder / f"{next(self.numbers)}.parquet"
        staging_path = path.with_name(f".{path.name}")
        pq.write_table(as_arrow(self.table, records), staging_path)
        return staging_path.rename(path)

    def run(self, job, *args) -> None:
        stream_df = read_parquet_stream(
            self.spark,
            str(self.folder),
            RAW_TABLE_SCHEMAS[self.table],
            files_per_batch=1,
        )
        job(stream_df, *args).awaitTermination()

    def crash_and_resume(self, job, *args, write: str = "replace") -> None:
        """Fail a micro-batch after its write but before its checkpoint commit, then restart the job."""
        original_write = getattr(Table, write)

        def fail_after_write(table, *write_args):
            original_write(table, *write_args)
            raise ConnectionError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Table, write, fail_after_write)
            self.run(job, *args)
        self.run(job, *args)


@pytest.fixture
def records(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path, "arrivals")


@pytest.fixture
def feed(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path, "arrival_feed")


def test_each_file_is_loaded_exactly_once_regardless_of_age(
    records, lake, invalid_origins
):
    records.deliver(
        make_arrival(1, "007"), make_arrival(1, "007"), make_arrival(2, i94cit=999)
    )
    records.deliver()
    records.run(arrivals.stream_travellers, invalid_origins, lake)
    os.utime(
        records.deliver(make_arrival(1, "007"), make_arrival(3, None, i94yr=None)),
        (0, 10**9),
    )
    for _ in range(2):
        records.run(arrivals.stream_travellers, invalid_origins, lake)
    actual_df = arrivals.live_travellers(lake).read().select("cicid", "port", "year")
    assert_rows(actual_df, [(1, "007", 2016)] * 3 + [(3, None, None)])


def test_profiles_are_current_after_each_run(records, lake, invalid_origins):
    records.deliver(
        make_arrival(1, i94bir=10), make_arrival(2, i94bir=40), make_arrival(3, None)
    )
    records.run(arrivals.stream_port_profiles, invalid_origins, lake)
    assert_rows(arrivals.live_port_profiles(lake).read(), [("AAA", 2, 1.0, 10)])

    records.deliver(make_arrival(4, i94cit=102, i94bir=20))
    records.deliver(
        make_arrival(5, i94cit=103, i94bir=30),
        make_arrival(6, "B"),
        make_arrival(7, i94visa=2),
    )
    records.crash_and_resume(arrivals.stream_port_profiles, invalid_origins, lake)
    assert_rows(
        arrivals.live_port_profiles(lake).read(),
        [("AAA", 4, 0.375, 20), ("B", 1, 1.0, 30)],
    )


def test_processing_time_trigger_publishes_until_stopped(
    spark, records, lake, invalid_origins
):
    stream_df = read_parquet_stream(
        spark, str(records.folder), RAW_TABLE_SCHEMAS["arrivals"]
    )
    query = arrivals.stream_port_profiles(
        stream_df, invalid_origins, lake, every="100 milliseconds"
    )
    try:
        for total in (1, 2):
            records.deliver(make_arrival(total))
            while (
                sum(progress.numInputRows for progress in query.recentProgress) < total
            ):
                query.processAllAvailable()
            assert_rows(
                arrivals.live_port_profiles(lake).read(), [("AAA", total, 1.0, 30)]
            )
    finally:
        query.stop()


def test_late_messages_update_windows_and_duplicates_are_ignored(spark, feed, lake):
    airports_df = spark.sql(
        "SELECT 'AAA' AS iata_code, explode(array('TX', 'CA')) AS region"
    )
    first_message = make_message(1, "arrival", 1, event_time=NOON)
    feed.deliver(
        first_message, first_message, make_message(2, "correction", 1, event_time=NOON)
    )
    feed.run(feed_counts.stream_flows, airports_df, lake)
    feed.deliver(
        first_message, make_message(3, "departure", 1, event_time=NOON - timedelta(2))
    )
    feed.deliver(
        make_message(4, "arrival", 2, port="???", event_time=datetime(2001, 1, 7))
    )
    feed.crash_and_resume(feed_counts.stream_flows, airports_df, lake)

    known_state_rows = [
        (date(2017, 3, day), "CA", int(day >= 5), int(day <= 9)) for day in range(3, 12)
    ]
    unknown_state_rows = [(date(2001, 1, day), None, 1, 0) for day in range(1, 8)]
    assert_rows(
        feed_counts.live_state_flows(lake).read(), known_state_rows + unknown_state_rows
    )


def test_quality_counts_all_deliveries_but_validates_distinct_messages(
    feed, lake, invalid_origins
):
    next_noon = NOON + timedelta(hours=24)
    on_time_message = make_message(
        1, "arrival", 1, event_time=NOON, received_at=next_noon
    )
    invalid_message = make_message(
        2, "withdrawal", None, i94cit=999, i94bir=None, event_time=NOON
    )
    invalid_message["received_at"] = next_noon + timedelta(microseconds=1)
    feed.deliver(on_time_message, invalid_message, invalid_message)
    feed.run(feed_counts.stream_quality, invalid_origins, lake)
    feed.deliver(
        invalid_message, make_message(3, "arrival", 1, event_time=datetime(2030, 1, 1))
    )
    feed.deliver(on_time_message)
    feed.crash_and_resume(feed_counts.stream_quality, invalid_origins, lake)
    expected = [
        (date(2017, 3, 12), 5, 2, 1, 1, 1, 1),
        (date(2030, 1, 1), 1, 1, 0, 0, 0, 0),
    ]
    assert_rows(feed_counts.live_feed_quality(lake).read(), expected)


def test_unmatched_messages_persist_across_restarts(feed, lake):
    next_noon = NOON + timedelta(1)
    just_before_noon = NOON - timedelta(seconds=1.5)
    feed.deliver(
        make_message(5, "departure", 1, port="OUT", event_time=next_noon),
        make_message(6, "arrival", 2, event_time=next_noon),
        make_message(7, "departure", 3, port="OUT", event_time=NOON),
    )
    feed.run(stays.stream_stays, lake)
    feed.deliver(
        make_message(8, "arrival", 1, port=None, event_time=NOON),
        make_message(9, "departure", 1, event_time=NOON),
        make_message(1, "arrival", 2, port="IN", event_time=NOON),
    )
    feed.deliver(
        make_message(2, "departure", 2, event_time=just_before_noon),
        make_message(3, "arrival", 4, i94mon=2, event_time=NOON),
        make_message(4, "arrival", None),
    )
    feed.crash_and_resume(stays.stream_stays, lake, write="append")
    assert_rows(
        stays.live_stays(lake).read().drop("year", "month", *stays.MESSAGE_ID_COLUMNS),
        [
            (1, None, NOON, next_noon, "closed", 86_400),
            (2, "IN", NOON, just_before_noon, "closed", -1),
            (3, "OUT", None, NOON, "unmatched", None),
            (4, "AAA", NOON, None, "open", None),
        ],
    )


def test_stay_batches_are_append_only_until_month_is_compacted(spark, lake):
    table = stays.live_stays(lake, compact_every=4)
    folder = Path(lake.root, "live/stays.parquet")

    def add_batch(batch_id: int, *messages: dict) -> set[Path]:
        table.add(
            stays.to_partial_stays(create_raw_df(spark, "arrival_feed", messages)),
            batch_id,
        )
        return list_data_files(folder)

    initial_files = add_batch(
        0, *(make_message(number, "arrival", number) for number in range(50))
    )
    assert (
        initial_files < add_batch(1, make_message(60, "departure", 7)) <= add_batch(2)
    )
    assert spark.read.parquet(str(folder)).count() == 51
    assert_rows(table.read().groupBy("status").count(), [("open", 49), ("closed", 1)])

    assert len(add_batch(3, make_message(60, "departure", 7))) == 1
    assert_rows(
        spark.read.parquet(str(folder)).groupBy("status").count(),
        [("open", 49), ("closed", 1)],
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_live_table_retains_only_recent_and_preexisting_versions(
    spark, lake, partition_by
):
    def publish(versions: range) -> None:
        table = LiveTable(
            lake, "t.parquet", schema(version="int", part="int"), partition_by
        )
        for version in versions:
            df = spark.range(1).selectExpr(f"{version} AS version", "1 AS part")
            table.replace(df, (lambda _: True) if partition_by else None)

    publish(range(1))
    publish(range(1, 10))
    versions = {
        pq.read_table(path)["version"][0].as_py()
        for path in list_data_files(Path(lake.root))
    }
    assert versions == {0, *range(9 - RETAINED_VERSIONS, 10)}


def test_cli_processes_input_directory(feed, lake, tmp_path):
    settings_path = tmp_path / "landfall.ini"
    settings_path.write_text(
        f"[lake]\ninput_root = {tmp_path}\noutput_root = {lake.root}\n"
    )
    feed.deliver(make_message(1, "arrival", 1, i94cit=999))
    main(["stream", "feed-quality", str(feed.folder), "--settings", str(settings_path)])
    assert feed_counts.live_feed_quality(lake).read().first().n_bad_origin == 1
