"""Tests for the scheduled extraction. All file contents, including the corrupt ones, are synthetic."""

import gc
import weakref
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from landfall.cli import main
from landfall.plans.loading import inbox
from landfall.plans.loading.inbox import Extraction
from landfall.sources.sas_decoding import SasSplit
from landfall.sources.sas_files import try_decode_sas
from landfall.sources.table import Table
from tests.comparing import assert_rows, list_data_files
from tests.datasets import SAS_COLUMNS, create_raw_df
from tests.sas_writer import PAGE_BYTES, build_sas_file


def _make_record(cicid, port="AAA", year=2016, origin=101, visa=1):
    return cicid, year, 1, port, origin, 30, visa, "F"


def _make_sas_file(*records) -> bytes:
    return build_sas_file(SAS_COLUMNS, records)


INITIAL_FILES = {
    "a": _make_sas_file(
        _make_record(1),
        _make_record(1),
        _make_record(2, year=None),
        _make_record(3, origin=999),
        _make_record(4, visa=2),
    ),
    "b": _make_sas_file(_make_record(5), _make_record(6, "BBB")),
    "empty": _make_sas_file(),
    "cut short": _make_sas_file(*[_make_record(7)] * 1000)[:-PAGE_BYTES],
    "junk": b"junk" * 800_000,
    "wrong kind": build_sas_file(
        SAS_COLUMNS | {"i94visa": str}, [(*_make_record(8)[:6], "1", "F")]
    ),
}


@pytest.fixture
def run(spark, lake, invalid_origins):
    def run_extraction(files: dict[str, bytes]) -> Extraction:
        rows = [
            {"file_path": path, "content": content} for path, content in files.items()
        ]
        extraction = Extraction(lake)
        extraction.run(create_raw_df(spark, "sas_files", rows), invalid_origins)
        return extraction

    return run_extraction


def test_loads_incrementally_and_quarantines_bad_files(run, lake):
    quarantined = [
        ("cut short", 1, "damaged"),
        ("junk", 1, "damaged"),
        ("wrong kind", 1, "unloadable"),
    ]
    loaded = [
        ("a", 1, "loaded", 5, 1, 3),
        ("b", 1, "loaded", 2, 0, 2),
        ("empty", 1, "loaded", 0, 0, 0),
    ]
    extraction = run(INITIAL_FILES)
    assert_rows(
        extraction.report(),
        [*loaded, *((*row, None, None, None) for row in quarantined)],
    )
    assert_rows(extraction.set_aside.read().dropna().drop("reason"), quarantined)

    table_dir = Path(lake.root, "inbox/business_travellers.parquet")
    data_files = list_data_files(table_dir)
    run(INITIAL_FILES)
    assert list_data_files(table_dir) == data_files

    extraction = run(
        {
            "a": _make_sas_file(_make_record(9, "CCC", 2017)),
            "b": b"",
            "junk": _make_sas_file(_make_record(10)),
        }
    )
    expected = [("a", 9), ("b", 5), ("b", 6), ("junk", 10)]
    assert_rows(extraction.travellers.read().select("file_path", "cicid"), expected)
    assert list_data_files(table_dir / "port=BBB") <= data_files
    latest_run_df = (
        extraction.report()
        .filter("last_run = 3")
        .select("file_path", "status", "n_stored")
    )
    assert_rows(
        latest_run_df,
        [("a", "loaded", 1), ("b", "damaged", None), ("junk", "loaded", 1)],
    )


def test_retry_after_failure_before_ledger_commit_is_idempotent(run, monkeypatch):
    def fail(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", fail)
        run({"b": INITIAL_FILES["b"]})
    assert_rows(run({"b": INITIAL_FILES["b"]}).report(), [("b", 1, "loaded", 2, 0, 2)])


@pytest.mark.parametrize("name", ["a", "cut short", "junk"])
def test_decoded_file_is_freed_without_garbage_collection(name):
    content = np.frombuffer(INITIAL_FILES[name], np.uint8)
    content_ref = weakref.ref(content)
    gc.disable()
    try:
        with suppress(ValueError):
            list(
                SasSplit(pa.BufferReader(content)).chunks(
                    pa.schema([("cicid", pa.float64())])
                )
            )
        del content
        assert content_ref() is None
    finally:
        gc.enable()


def test_task_receives_files_in_bounded_arrow_batches(run, monkeypatch):
    batch_sizes = []

    def decode_spy(files_df, schema):
        def measure_batch_sizes(batches):
            return (pa.record_batch({"n": [batch.nbytes]}) for batch in batches)

        batch_sizes.extend(
            row.n
            for row in files_df.coalesce(1)
            .mapInArrow(measure_batch_sizes, "n BIGINT")
            .collect()
        )
        return try_decode_sas(files_df, schema)

    monkeypatch.setattr(inbox, "try_decode_sas", decode_spy)
    run({f"junk {n}": bytes([n]) * 2**20 for n in range(20)})
    assert sum(batch_sizes) > 20 * 2**20
    assert max(batch_sizes) < 8 * 2**20


def test_empty_inbox_returns_empty_report(run):
    assert run({}).report().isEmpty()


def test_cli_extracts_files_from_input_directory(lake, tmp_path):
    (tmp_path / "i94_jan16_sub.sas7bdat").write_bytes(INITIAL_FILES["b"])
    (tmp_path / "landfall.ini").write_text(
        f"[lake]\ninput_root = {tmp_path}\noutput_root = {lake.root}\n"
    )
    main(["extract", "--settings", str(tmp_path / "landfall.ini")])
    assert_rows(Extraction(lake).travellers.read().select("cicid"), [(5,), (6,)])
