"""Tests for the SAS and CSV readers. All file contents, including the corrupt ones, are synthetic."""

import csv
import io
import random
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from landfall.plans.loading.deliveries import ingest_sas_files, sas_schema_drift
from landfall.runtime import default_options, create_local_df
from landfall.schemas import LOAD_SCHEMA, RAW_ARRIVALS_SCHEMA, schema
from landfall.sources.csv_files import (
    CsvFormat,
    MissingHeaderError,
    parse_csv,
    read_csv,
)
from landfall.sources.deliveries import (
    StoredDeliveries,
    monthly_file_names,
    read_monthly_files,
)
from landfall.sources.sas_files import decode_sas, open_sas, read_sas, rebalance_files
from tests.comparing import assert_rows
from tests.datasets import (
    SAS_COLUMNS,
    make_arrival,
    as_arrow,
    create_raw_df,
    write_raw_tables,
)
from tests.sas_writer import PAGE_BYTES, build_compressed_sas_file, build_sas_file

READ_SCHEMA = schema(id="double", name="string", absent="string")
PLACES_CSV = CsvFormat("places.csv", ";", {"Name": "name", "State Code": "state"})


def _create_sas_files_df(spark, content: bytes):
    return create_raw_df(
        spark, "sas_files", [{"file_path": "d/one.sas7bdat", "content": content}]
    )


def _read_sas_with_pandas(data_dir: str) -> dict[str, pd.DataFrame]:
    """Read each SAS file in a data directory with pandas, without splitting it."""
    files = {}
    for row in pq.read_table(f"{data_dir}/sas_files.parquet").to_pylist():
        pdf = pd.read_sas(
            io.BytesIO(row["content"]), format="sas7bdat", encoding="latin-1"
        )
        files[row["file_path"]] = pdf.rename(columns=str.lower)
    return files


def test_sas_values_round_trip(spark):
    records = [(" Zoë  ", 0, 1.5), ("   ", 0, None), ("ÿ", 0, -4e10)]
    content = build_sas_file({"NAME": str, "extra": float, "Id": float}, records)
    expected = [(1, 1.5, " Zoë", None), (2, None, None, None), (3, -4e10, "ÿ", None)]
    assert_rows(
        decode_sas(_create_sas_files_df(spark, content), READ_SCHEMA).drop("file_path"),
        expected,
    )


def test_empty_sas_columns_are_null(spark):
    content = build_sas_file({"id": float, "name": str}, [(None, "")] * 2)
    assert_rows(
        decode_sas(_create_sas_files_df(spark, content), READ_SCHEMA).select(
            READ_SCHEMA.names
        ),
        [(None,) * 3] * 2,
    )


def test_sas_columns_are_cast_to_read_schema(spark):
    content = build_sas_file(
        {"id": str, "name": float}, [("12", 20160401), ("x", None)]
    )
    actual_df = decode_sas(_create_sas_files_df(spark, content), READ_SCHEMA).select(
        "id", "name"
    )
    assert_rows(actual_df, [(12.0, "20160401"), (None, None)])


def test_records_are_numbered_across_batches(spark):
    content = build_sas_file({"id": float}, [(number,) for number in range(1, 70_001)])
    assert (
        decode_sas(_create_sas_files_df(spark, content), READ_SCHEMA)
        .where("id = record_no")
        .count()
        == 70_000
    )


@pytest.mark.parametrize(
    "kept", [slice(0), slice(1, None), slice(-100), slice(-PAGE_BYTES)]
)
def test_corrupt_sas_error_includes_file_path(spark, kept):
    content = build_sas_file({"id": float}, [(1,)] * 3000)[kept]
    with pytest.raises(PythonException, match="Cannot decode SAS file d/one.sas7bdat"):
        decode_sas(_create_sas_files_df(spark, content), READ_SCHEMA).collect()


@pytest.mark.parametrize("mixed", [False, True])
@pytest.mark.parametrize("split_bytes", [3000, PAGE_BYTES, 20_000, 10**9])
def test_read_sas_returns_all_records_for_any_split_size(
    spark, tmp_path, mixed, split_bytes
):
    records = [(float(number), f"é{number}") for number in range(2500)]
    path = tmp_path / "a 100% odd name.sas7bdat"
    length = path.write_bytes(
        build_sas_file({"id": float, "name": str}, records, mixed)
    )
    listing_df = create_local_df(
        spark, [(f"file:{path}", length)], "file_path STRING, length BIGINT"
    )
    assert_rows(read_sas(listing_df, READ_SCHEMA, split_bytes).drop("absent"), records)


@pytest.mark.parametrize("mixed", [False, True])
@pytest.mark.parametrize("piece_bytes", [3000, 20_000])
def test_rebalance_splits_large_file_and_preserves_record_numbers(
    spark, mixed, piece_bytes
):
    sizes = {"large": 20_000, "small": 1}
    files = [
        {
            "file_path": path,
            "content": build_sas_file(
                {"id": float}, list(zip(range(1, size + 1))), mixed
            ),
        }
        for path, size in sizes.items()
    ]
    decoded_df = decode_sas(
        rebalance_files(
            create_raw_df(spark, "sas_files", files).coalesce(1), piece_bytes
        ),
        READ_SCHEMA,
    )
    expected = [
        (path, number, number)
        for path, size in sizes.items()
        for number in range(1, size + 1)
    ]
    assert_rows(decoded_df.select("file_path", "record_no", "id"), expected)
    assert (
        decoded_df.where("file_path = 'large'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_unsplittable_compressed_sas_file_is_read_once(spark, tmp_path):
    names = [f"name {number}" for number in range(1000)]
    path = tmp_path / "packed.sas7bdat"
    length = path.write_bytes(build_compressed_sas_file("name", names))
    listing_df = create_local_df(
        spark, [(str(path), length)], "file_path STRING, length BIGINT"
    )
    assert_rows(
        read_sas(listing_df, READ_SCHEMA, split_bytes=20_000).select("name"), zip(names)
    )
    chunks_df = rebalance_files(
        _create_sas_files_df(spark, path.read_bytes()), piece_bytes=20_000
    )
    assert_rows(decode_sas(chunks_df, READ_SCHEMA).select("name"), zip(names))


def test_open_sas_infers_schema(spark, tmp_path):
    (tmp_path / "a.sas7bdat").write_bytes(
        build_sas_file({"Height": float, "Tree": str}, [(2.5, "oak")])
    )
    (tmp_path / "b.sas7bdat").write_bytes(build_sas_file({"tree": str}, [("elm",)]))
    trees_df = open_sas(spark, f"{tmp_path}/*.sas7bdat")
    assert trees_df.dtypes == [("height", "double"), ("tree", "string")]
    assert_rows(trees_df, [(2.5, "oak"), (None, "elm")])


def test_read_sas_rejects_file_with_missing_pages(spark, tmp_path):
    path = tmp_path / "short.sas7bdat"
    length = path.write_bytes(
        build_sas_file({"id": float}, [(1,)] * 9000)[:-PAGE_BYTES]
    )
    listing_df = create_local_df(
        spark, [(str(path), length)], "file_path STRING, length BIGINT"
    )
    with pytest.raises(
        PythonException, match="Cannot decode SAS file .*short.sas7bdat"
    ):
        read_sas(listing_df, READ_SCHEMA, split_bytes=20_000).collect()


@pytest.mark.parametrize("way", ["whole", "cut", "stored"])
@pytest.mark.parametrize("miscount", [-19_998, -3000, -10, 10])
def test_record_count_mismatch_is_handled_consistently_across_read_modes(
    spark, tmp_path, way, miscount
):
    content = build_sas_file(
        {"id": float}, list(zip(range(20_000))), mixed=True, miscount=miscount
    )
    if way == "stored":
        path = tmp_path / "one.sas7bdat"
        listing = [(str(path), path.write_bytes(content))]
        records_df = read_sas(
            create_local_df(spark, listing, "file_path STRING, length BIGINT"),
            READ_SCHEMA,
            20_000,
        )
    else:
        files_df = _create_sas_files_df(spark, content)
        records_df = decode_sas(
            rebalance_files(files_df, 20_000) if way == "cut" else files_df, READ_SCHEMA
        )
    if miscount < 0:
        assert_rows(records_df.select("id"), zip(range(20_000 + miscount)))
    else:
        with pytest.raises(
            PythonException, match="one.sas7bdat: the file ends before its last record"
        ):
            records_df.collect()


def test_ingest_returns_every_record_of_every_file(spark, data_dir):
    expected = []
    for path, pdf in _read_sas_with_pandas(data_dir).items():
        aligned_pdf = pdf.reindex(columns=RAW_ARRIVALS_SCHEMA.names).astype(object)
        records = aligned_pdf.where(aligned_pdf.notna(), None).to_numpy()
        expected += [
            (path, record_no, *record)
            for record_no, record in enumerate(records, start=1)
        ]
    assert_rows(ingest_sas_files(spark, data_dir), expected)


def test_schema_drift_report_matches_file_schemas(spark, data_dir):
    row_counts_by_layout = defaultdict(dict)
    for path, pdf in _read_sas_with_pandas(data_dir).items():
        column_types = pdf.dtypes.map(
            lambda dtype: "double" if dtype == float else "string"
        )
        row_counts_by_layout[",".join(column_types.index + ":" + column_types)][
            path
        ] = len(pdf)
    expected = [
        (
            layout,
            len(row_counts),
            sum(row_counts.values()),
            min(row_counts),
            "gender:string" in layout,
        )
        for layout, row_counts in row_counts_by_layout.items()
    ]
    assert_rows(sas_schema_drift(spark, data_dir), expected)


def test_required_column_type_mismatch_makes_schema_unloadable(spark, tmp_path):
    files = [
        {
            "file_path": "f",
            "content": build_sas_file(SAS_COLUMNS | {"i94visa": str}, []),
        }
    ]
    assert (
        not sas_schema_drift(spark, write_raw_tables(tmp_path, sas_files=files))
        .first()
        .loadable
    )


@pytest.mark.parametrize("file_format", ["sas7bdat", "parquet", "csv"])
def test_monthly_files_are_unioned_and_missing_file_is_reported(
    spark, tmp_path, file_format
):
    for month, name in enumerate(monthly_file_names(2016, file_format), start=1):
        with pytest.raises(FileNotFoundError, match=name):
            read_monthly_files(spark, str(tmp_path), 2016, LOAD_SCHEMA, file_format)
        column_types = dict(sorted(SAS_COLUMNS.items(), reverse=month % 2 == 0))
        table = as_arrow(
            "arrivals", [make_arrival(month, "007")] * (month != 2)
        ).select(list(column_types))
        if file_format == "parquet":
            pq.write_table(table, tmp_path / name)
        elif file_format == "csv":
            table.to_pandas().to_csv(tmp_path / name)
        else:
            (tmp_path / name).write_bytes(
                build_sas_file(column_types, table.to_pandas().to_numpy())
            )
    actual_df = read_monthly_files(spark, str(tmp_path), 2016, LOAD_SCHEMA, file_format)
    assert_rows(
        actual_df,
        [(n, 2016, 1, "007", 101, 30, 1, "F") for n in range(1, 13) if n != 2],
    )


@pytest.fixture(params=["stored", "delivered", "held"])
def read_places(request, spark, tmp_path):
    """Return a reader that loads CSV text by file path, by directory scan, or from a table row."""

    def read(text: str):
        path = tmp_path / PLACES_CSV.file_name
        path.write_bytes(text.encode("utf-8"))
        if request.param == "stored":
            return read_csv(spark, str(path), PLACES_CSV)
        if request.param == "delivered":
            return (
                StoredDeliveries(spark, str(tmp_path))
                .csv_rows(PLACES_CSV)
                .drop("file_path")
            )
        files_df = create_raw_df(
            spark, "csv_files", [{"file_path": str(path), "content": text}]
        )
        return parse_csv(files_df, PLACES_CSV).drop("file_path")

    return read


@pytest.mark.parametrize("start, line_end", [("", "\n"), ("\ufeff", "\r\n")])
def test_csv_columns_are_selected_by_header_and_read_as_strings(
    read_places, start, line_end
):
    expected_by_line = {
        '"State Code";Other;Name': None,
        '007;x;"A; ""B"" \\"': ('A; "B" \\', "007"),
        "": None,
        "#1;; é ;surplus": (" é ", "#1"),
        "short": (None, "short"),
        '"";;5" tall': ('5" tall', None),
        ";": (None, None),
        f"NULL;;{'long ' * 5000}": ("long " * 5000, "NULL"),
    }
    assert_rows(
        read_places(start + line_end.join(expected_by_line)),
        filter(None, expected_by_line.values()),
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_csv_fields_with_special_characters_round_trip(read_places, quoting):
    rng, alphabet = random.Random(7), ' \t"";,\\#\'aé😀\x01\x85\u2028\ufeff\uffff'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in "ab"]
        for _ in range(5000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(
        [list(PLACES_CSV.columns), *records]
    )
    assert_rows(
        read_places(buffer.getvalue()),
        [[field or None for field in record] for record in records],
    )


def test_large_csv_file_is_split_across_partitions(spark, read_places):
    records = [(f"a; {number}", str(number % 50)) for number in range(20_000)]
    text = "State Code;Name\n" + "".join(
        f'{state};"{name}"\n' for name, state in records
    )
    with default_options(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        places_df = read_places(text)
        assert_rows(places_df, records)
        assert places_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("text", ["Name;state code\nA;B\n", "Name; State Code\n"])
def test_missing_header_error_includes_file_and_column(read_places, text):
    with pytest.raises(
        MissingHeaderError, match="places.csv has no column headed 'State Code'"
    ):
        read_places(text)
