"""Tests for stored tables: partition values, overwrites, and recovery from a failure at any step."""

from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from landfall import runtime
from landfall.runtime import create_local_df
from landfall.schemas import schema
from landfall.sources.storage import Storage
from landfall.sources.table import Table, UnfinishedSwapError
from tests.comparing import assert_rows, list_data_files

EDGE_CASE_PORTS = [
    "007",
    "4E2",
    " A",
    "a",
    "A",
    "a/b=c",
    "%41",
    "{x}*",
    "É😀",
    "null",
    None,
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table_schema = schema(port="string", year="int", n="int")
    return Table(spark, str(tmp_path / "my table"), table_schema, ["port", "year"])


def _create_df(table: Table, *rows: tuple):
    return create_local_df(table.spark, rows, table.schema.toDDL())


def test_edge_case_partition_values_can_be_written_filtered_and_replaced(table):
    rows = [(port, year, 1) for port in EDGE_CASE_PORTS for year in (-1, None)]
    table.create(_create_df(table, *rows))
    assert_rows(table.read(), rows)
    assert set(table.partitions()) == {row[:2] for row in rows}

    target_partitions = {row[:2] for row in rows[::3]}
    doubled_df = (
        table.read()
        .filter(table.within(target_partitions))
        .selectExpr("port", "year", "2 * n AS n")
    )
    table.replace(doubled_df, target_partitions.__contains__)
    assert_rows(
        table.read(), [(*row[:2], 1 + (row[:2] in target_partitions)) for row in rows]
    )


@pytest.mark.parametrize("rows", [[], [("A", 1, 1)]])
def test_create_fails_if_table_exists(table, tmp_path, rows):
    table.create(_create_df(table, *rows))
    files_before = list_data_files(tmp_path)
    with pytest.raises(FileExistsError):
        table.create(_create_df(table, ("B", 1, 1)))
    assert list_data_files(tmp_path) == files_before
    assert_rows(table.read(), rows)


def test_append_does_not_commit_orphaned_files_from_killed_job(table):
    table.create(_create_df(table, ("A", 1, 1)))
    # Hadoop stages a completed task's files here until the whole job commits.
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202001010000_0000_m_000000"
    _create_df(table, ("B", 1, 1)).write.partitionBy("port", "year").parquet(
        orphaned_task_dir
    )
    table.append(_create_df(table, ("B", 1, 1)))
    assert_rows(table.read(), [("A", 1, 1), ("B", 1, 1)])


def test_replace_clears_stale_partitions_and_retains_their_files(table, tmp_path):
    table.create(_create_df(table, ("A", 1, 1), ("A", 2, 1), ("B", 2, 1)))
    files_before = list_data_files(tmp_path)
    table.replace(
        _create_df(table, ("A", 2, 5), ("C", 2, 5)),
        lambda partition: partition.year == 2,
    )
    assert_rows(table.read(), [("A", 1, 1), ("A", 2, 5), ("C", 2, 5)])
    files_after = list_data_files(tmp_path)
    assert {path for path in files_before if "year=1" in path.parts} <= files_after
    assert {path.name for path in files_before} <= {path.name for path in files_after}


def test_replace_leaves_table_unchanged_if_input_fails_or_is_out_of_scope(table):
    table.create(_create_df(table, ("A", 1, 1)))
    with pytest.raises(ValueError, match="port=A/year=2"):
        table.replace(
            _create_df(table, ("A", 2, 5)), lambda partition: partition.year == 1
        )
    with pytest.raises(Exception, match="broken input"):
        table.replace(
            table.read().filter("raise_error('broken input') IS NULL OR n = 0")
        )
    assert_rows(table.read_for_update(), [("A", 1, 1)])


@pytest.mark.parametrize(
    "scope", [None, lambda partition: True], ids=["table", "partitions"]
)
@pytest.mark.parametrize("moves", range(7))
def test_interrupted_swap_recovers_to_old_or_new_version(
    table, monkeypatch, moves, scope
):
    old_rows = [("A", 1, 1), ("B", 1, 1)]
    new_rows = [("A", 1, 2), ("C", 1, 2)]
    table.create(_create_df(table, *old_rows))
    original_move = Storage.move
    call_counter = count()

    def failing_move(storage, source, target):
        if next(call_counter) >= moves:
            raise ConnectionError
        original_move(storage, source, target)

    with monkeypatch.context() as patch, suppress(ConnectionError):
        patch.setattr(Storage, "move", failing_move)
        table.replace(_create_df(table, *new_rows), scope)
    with suppress(UnfinishedSwapError):
        assert_rows(table.read(), new_rows if moves else old_rows)
    assert_rows(table.read_for_update(), new_rows if moves else old_rows)


def test_materialize_writes_to_session_shared_directory(spark):
    shared_dir = Path(runtime.shared_folder(spark).removeprefix("file:"))
    file_uri, *_ = runtime.materialize(spark.range(1)).inputFiles()
    assert Path(file_uri.removeprefix("file://")).is_relative_to(shared_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_options_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with runtime.default_options(spark, {configured_key: "999", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert spark.conf.get(unset_key, None) is None
