"""Tests for table maintenance jobs: which data they modify and whether reruns are idempotent."""

from contextlib import suppress
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest

from landfall.cli import main
from landfall.plans.cleaning.arrivals import to_travellers
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.diversity.profiles import profile_ports
from landfall.plans.flows.dashboard import dashboard_table, load_dashboard
from landfall.plans.loading import upkeep
from landfall.plans.loading.delivered_years import replace_delivery
from landfall.plans.loading.extracts import read_travellers_in_state
from landfall.plans.merging import editions
from landfall.plans.merging.feed import (
    ProfileStore,
    applied_messages_table,
    keyless_messages_table,
    merge_feed,
)
from landfall.plans.merging.reconciling import (
    build_expected_travellers,
    reconcile,
    traveller_differences_table,
)
from landfall.sources.table import Table
from landfall.statements import load_statement
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    collect_rows,
)
from tests.datasets import make_arrival, make_message, create_raw_df, write_raw_tables

RECORDS = [
    make_arrival(1),
    make_arrival(1),
    make_arrival(2, "BBB"),
    make_arrival(3, i94yr=2015),
    make_arrival(4, i94yr=None),
]
FEED = [
    make_message(1, "arrival", 5),
    make_message(3, "correction", 1, port="CCC"),
    make_message(2, "withdrawal", 1),
    make_message(4, "withdrawal", 2),
    *[make_message(5, "arrival", None)] * 2,
]
EXPECTED_MERGED_ROWS = [(1, "CCC"), (3, "AAA"), (4, "AAA"), (5, "AAA")]


@pytest.fixture
def stored(spark, lake, invalid_origins):
    lake.immigrants.create(
        to_travellers(create_raw_df(spark, "arrivals", RECORDS), invalid_origins)
    )
    return lake


def _list_partition_files(table: Table, path_fragment: str = "") -> set[Path]:
    return {
        path
        for path in list_data_files(Path(table.path.removeprefix("file:")))
        if path_fragment in str(path)
    }


def _ids(lake):
    return lake.immigrants.read().select("cicid", "port")


def test_append_year_preserves_existing_files(spark, stored, invalid_origins):
    files_before = _list_partition_files(stored.immigrants)
    upkeep.append_year(
        stored, create_raw_df(spark, "arrivals", RECORDS), invalid_origins, 2015
    )
    assert files_before < _list_partition_files(stored.immigrants)
    assert _ids(stored).count() == len(RECORDS) + 1


def test_reload_year_clears_stale_ports_and_preserves_other_years(
    spark, stored, invalid_origins
):
    other_year_files = _list_partition_files(stored.immigrants) - _list_partition_files(
        stored.immigrants, "year=2016"
    )
    for _ in range(2):
        upkeep.reload_year(
            stored,
            create_raw_df(spark, "arrivals", [make_arrival(9)]),
            invalid_origins,
            2016,
        )
    assert_rows(_ids(stored), [(3, "AAA"), (4, "AAA"), (9, "AAA")])
    assert other_year_files < _list_partition_files(stored.immigrants)


def test_interrupted_build_resumes_from_last_checkpoint(
    spark, lake, tmp_path, monkeypatch
):
    inputs = Inputs(spark, write_raw_tables(tmp_path / "in", arrivals=RECORDS))
    checkpoint = upkeep.BuildRecord(lake)
    original_finish = upkeep.BuildRecord.finish

    def fail_before_checkpointing_2016(self, unit):
        if unit == "immigrants-2016":
            raise ConnectionError
        original_finish(self, unit)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(upkeep.BuildRecord, "finish", fail_before_checkpointing_2016)
        upkeep.build_with_checkpoints(lake, inputs, checkpoint)
    remaining_units = ["immigrants-2016", "immigrants-None", "cities", "airports"]
    assert upkeep.build_with_checkpoints(lake, inputs, checkpoint) == remaining_units
    assert upkeep.build_with_checkpoints(lake, inputs, checkpoint) == []
    assert_rows(_ids(lake), [(row["cicid"], row["i94port"]) for row in RECORDS])


def test_create_lake_writes_nothing_if_any_table_exists(spark, lake, empty_data):
    table_dfs = Inputs(spark, empty_data).lake_tables()
    lake.airports.create(table_dfs["airports"])
    with pytest.raises(FileExistsError, match="airports"):
        lake.create(table_dfs)
    assert not lake.immigrants.exists()


def test_compaction_preserves_rows_and_splits_large_partition(
    spark, stored, invalid_origins
):
    table = stored.immigrants
    batch = [make_arrival(1)] * 100 + [make_arrival(7, None)]
    for _ in range(4):
        table.append(
            to_travellers(create_raw_df(spark, "arrivals", batch), invalid_origins)
        )
    rows_before = collect_rows(table.read())
    already_compact_files = _list_partition_files(table, "port=BBB")
    upkeep.compact(table, rows_per_file=300)
    assert_rows(table.read(), rows_before)
    assert len(_list_partition_files(table, "port=AAA/year=2016")) == 2
    assert len(_list_partition_files(table, "port=__HIVE")) == 1
    assert _list_partition_files(table, "port=BBB") == already_compact_files

    compacted_files = _list_partition_files(table)
    upkeep.compact(table, rows_per_file=300)
    assert _list_partition_files(table) == compacted_files


def test_read_travellers_in_state_prunes_partitions(spark, stored):
    stored.airports.create(
        spark.sql("SELECT 'AAA' iata_code, 'CA' region, 'Alpha' municipality")
    )
    # The other partitions' files are deliberately corrupted, so opening one would fail.
    for path in _list_partition_files(stored.immigrants) - _list_partition_files(
        stored.immigrants, "port=AAA/year=2016"
    ):
        path.write_bytes(b"not parquet")
    assert_rows(
        read_travellers_in_state(stored, "CA", 2016).select("cicid"), [(1,), (1,)]
    )


def test_merge_feed_rewrites_only_changed_partitions(spark, stored, invalid_origins):
    feed_df = create_raw_df(spark, "arrival_feed", FEED)
    files_2015 = _list_partition_files(stored.immigrants, "year=2015")
    merge_feed(stored, feed_df, invalid_origins)
    merged_files = _list_partition_files(stored.immigrants)
    merge_feed(stored, feed_df, invalid_origins)
    merge_feed(
        stored,
        create_raw_df(spark, "arrival_feed", [make_message(9, "departure", 5)]),
        invalid_origins,
    )
    assert_rows(_ids(stored), EXPECTED_MERGED_ROWS)
    assert files_2015 < merged_files == _list_partition_files(stored.immigrants)
    assert_rows(keyless_messages_table(stored).read().select("msg_id"), [(5,)])


def test_merge_feed_ignores_stale_messages_in_later_batch(
    spark, stored, invalid_origins
):
    for batch in (
        [FEED[1], FEED[3]],
        [FEED[0], FEED[2], make_message(0, "arrival", 2)],
    ):
        merge_feed(stored, create_raw_df(spark, "arrival_feed", batch), invalid_origins)
    assert_rows(_ids(stored), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize("replacements", [1, 3])
def test_failed_merge_completes_on_retry(
    spark, stored, invalid_origins, monkeypatch, replacements
):
    feed_df = create_raw_df(spark, "arrival_feed", FEED)
    store = ProfileStore(stored)
    store.build(stored.immigrants.read())
    original_replace = Table.replace
    call_counter = count(1)

    def fail_after_replace(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        if next(call_counter) == replacements:
            raise ConnectionError

    with monkeypatch.context() as patch, suppress(ConnectionError):
        patch.setattr(Table, "replace", fail_after_replace)
        merge_feed(stored, feed_df, invalid_origins)
    merge_feed(stored, feed_df, invalid_origins)
    assert_rows(_ids(stored), EXPECTED_MERGED_ROWS)
    assert_rows(
        store.profiles.read(), collect_rows(profile_ports(stored.immigrants.read()))
    )


@pytest.mark.parametrize("from_deliveries", [False, True])
def test_merge_reload_merge_equals_one_merge(
    spark, stored, invalid_origins, from_deliveries
):
    feed_df = create_raw_df(spark, "arrival_feed", FEED)
    raw_df = create_raw_df(spark, "arrivals", RECORDS[:3])
    store = ProfileStore(stored)
    rows_before_merge = collect_rows(_ids(stored))
    store.build(stored.immigrants.read())

    def assert_lake_state(expected):
        assert_rows(_ids(stored), expected)
        assert_rows(
            store.profiles.read(), collect_rows(profile_ports(stored.immigrants.read()))
        )

    merge_feed(stored, feed_df, invalid_origins)
    if from_deliveries:
        replace_delivery(stored, to_travellers(raw_df, invalid_origins), 2016)
    else:
        upkeep.reload_year(stored, raw_df, invalid_origins, 2016)
    assert_lake_state(rows_before_merge)
    merge_feed(stored, feed_df, invalid_origins)
    assert_lake_state(EXPECTED_MERGED_ROWS)


def test_merge_feed_keeps_one_message_per_key_and_prunes_year_partitions(
    spark, stored, invalid_origins
):
    applied_table = applied_messages_table(stored)
    first_batch = [
        make_message(1, "arrival", 7, i94yr=2015),
        make_message(2, "arrival", 8),
    ]
    merge_feed(
        stored, create_raw_df(spark, "arrival_feed", first_batch), invalid_origins
    )
    # The 2015 file is deliberately corrupted, so opening it would fail.
    (file_2015,) = _list_partition_files(applied_table, "year=2015")
    file_2015.write_bytes(b"no Parquet")
    merge_feed(
        stored,
        create_raw_df(spark, "arrival_feed", [make_message(3, "withdrawal", 8)]),
        invalid_origins,
    )
    assert_rows(
        applied_table.read().filter("year = 2016").select("cicid", "msg_id"), [(8, 3)]
    )


def test_reconcile_reports_differences_and_repairs_only_affected_partitions(
    spark, stored, tmp_path
):
    expected_df = build_expected_travellers(
        Inputs(spark, write_raw_tables(tmp_path, arrivals=RECORDS, arrival_feed=FEED))
    )
    unaffected_files = _list_partition_files(stored.immigrants) - _list_partition_files(
        stored.immigrants, "year=2016"
    )
    report_df = reconcile(stored, expected_df).filter("year = 2016").drop("year")
    assert_rows(
        report_df,
        [("AAA", 1, 2, 1, 2, 1), ("BBB", 0, 1, 0, 1, 0), ("CCC", 1, 0, 1, 0, 1)],
    )
    differences_df = (
        traveller_differences_table(stored)
        .read()
        .select("cicid", "port", "n_missing", "n_surplus")
    )
    assert_rows(
        differences_df,
        [(1, "AAA", 0, 2), (2, "BBB", 0, 1), (1, "CCC", 1, 0), (5, "AAA", 1, 0)],
    )
    assert_rows(_ids(stored), EXPECTED_MERGED_ROWS)

    files_after_repair = _list_partition_files(stored.immigrants)
    assert reconcile(stored, expected_df).filter("n_missing + n_surplus > 0").isEmpty()
    assert (
        unaffected_files
        < files_after_repair
        == _list_partition_files(stored.immigrants)
    )


def test_merge_city_revisions_is_order_independent_and_idempotent(
    spark, lake, odd_data
):
    revisions_df = Inputs(spark, odd_data).raw("city_years")
    for batch_filter in (
        "revision_id >= 200",
        "revision_id < 100",
        "revision_id BETWEEN 50 AND 250",
    ):
        editions.merge_city_revisions(lake, revisions_df.filter(batch_filter))
    current_df = editions.current_city_years(editions.city_year_table(lake).read())
    assert_matches_sql(current_df, load_statement("current_city_years"), odd_data)


def test_merge_airports_is_idempotent(spark, lake, odd_data):
    lake.airports.create(Inputs(spark, odd_data).airports)
    moved_airport = {
        "iata_code": "P03",
        "iso_region": "US-ZZ",
        "municipality": "Elsewhere",
    }
    edition_df = create_raw_df(
        spark, "airports", [moved_airport, moved_airport | {"iata_code": "ADD"}]
    )
    first_merge_df = editions.merge_airports(lake, edition_df)
    second_merge_df = editions.merge_airports(lake, edition_df)
    assert_rows(
        first_merge_df.filter("change <> 'retained'").select("change"),
        [("added",), ("changed",)],
    )
    assert_rows(
        second_merge_df.select("change").distinct(), [("retained",), ("unchanged",)]
    )
    assert_rows(lake.airports.read(), collect_rows(first_merge_df.drop("change")))


def test_load_dashboard_overwrites_only_requested_dates(spark, lake, invalid_origins):
    event_times = [datetime(2017, 3, day, 23, 59, 59, 999_999) for day in (10, 11, 12)]
    on_time = datetime(2017, 3, 12, 6, 59, 59, 999_999)
    late = datetime(2017, 3, 12, 7)
    first_batch = [
        make_message(n, "arrival", n, event_time=event_time)
        for n, event_time in enumerate(event_times)
    ]
    second_batch = [
        make_message(7, "departure", 1, event_time=event_times[1], received_at=on_time),
        make_message(8, "departure", 2, event_time=event_times[1], received_at=late),
        make_message(9, "departure", 3, event_time=event_times[0]),
    ]
    load_dashboard(
        lake, create_raw_df(spark, "arrival_feed", first_batch), invalid_origins
    )
    feed_df = create_raw_df(spark, "arrival_feed", second_batch)
    load_dashboard(lake, feed_df, invalid_origins, date(2017, 3, 11), date(2017, 3, 12))
    expected = [
        (date(2017, 3, 10), "AAA", 1, 0, 0, 0),
        (date(2017, 3, 11), "AAA", 0, 1, 0, 1),
    ]
    assert_rows(dashboard_table(lake).read(), expected)


def test_cli_runs_maintenance_commands(spark, lake, tmp_path, capsys):
    input_dir = write_raw_tables(tmp_path / "in", arrivals=RECORDS, arrival_feed=FEED)
    settings_path = tmp_path / "landfall.ini"
    settings_path.write_text(
        f"[lake]\ninput_root = {input_dir}\noutput_root = {lake.root}\n"
    )
    for command in (
        "build",
        "merge-feed",
        "compact",
        "dashboard 2017-01-01",
        "report gender_counts",
    ):
        main([*command.split(), "--settings", str(settings_path)])
    assert_rows(_ids(lake), EXPECTED_MERGED_ROWS)
    assert dashboard_table(lake).read().first().n_arrivals == 2
    assert "n_entries" in capsys.readouterr().out
