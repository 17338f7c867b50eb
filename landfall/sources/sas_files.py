"""Read SAS7BDAT files as DataFrames. Executors decode them with pandas and emit Arrow batches.

Each file has its own schema. Columns are resolved by name, regardless of order or case. Missing
columns are filled with nulls, and columns that were not requested are pruned in Python.
Strings are decoded as ISO-8859-1 with trailing blanks trimmed, and SAS missing values become null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.runtime import default_options, materialize, register_pickle_by_value
from landfall.sources.sas_decoding import (
    Chunk,
    SasSplit,
    SasFile,
    null_record,
    extract_split,
    to_batches,
)
from landfall.sources.storage import list_files

SPLIT_BYTES = 64 * 2**20
IN_MEMORY_SPLIT_BYTES = 2 * 2**20
_BATCH_BYTES = 4 * 2**20
_SPLITS_PER_CORE_THRESHOLD = 4
_SPLITS_ARROW_SCHEMA = to_arrow_schema(
    schemas.schema(
        file_path="string",
        content="binary",
        skip="bigint",
        count="bigint",
        first_record="bigint",
    )
)

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, since Python decodes one file at a time."""
    return default_options(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def rebalance_files(
    files: DataFrame,
    piece_bytes: int = IN_MEMORY_SPLIT_BYTES,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Rebalance binary file rows to avoid task skew in ``decode_sas``.

    Input with many partitions per core is not repartitioned: Spark limits a value to 2 GB, so no
    file can dominate it. Otherwise, if a file exceeds both ``piece_bytes`` and half the average
    bytes per core, large files are split into page ranges before repartitioning. The decoded records
    are the same either way. If ``wanted`` is given, only the paths it lists are measured or opened.
    """
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = files.rdd.getNumPartitions()
    if wanted is not None:
        files = files.join(
            materialize(wanted.select("file_path")), "file_path", "left_semi"
        )
    if n_partitions > _SPLITS_PER_CORE_THRESHOLD * n_cores:
        return files
    size_threshold = f"greatest({piece_bytes}, sum(length(content)) / {2 * n_cores})"
    if files.selectExpr(f"max(length(content)) > {size_threshold}").first()[0]:
        return _split_large_files(files, piece_bytes).repartition(n_cores)
    return files.repartition(n_cores) if n_partitions < n_cores else files


def _split_large_files(files: DataFrame, piece_bytes: int) -> DataFrame:
    def split_file(path: str, file: pa.NativeFile) -> Batches:
        # Leave a file with an unreadable header unsplit, so it fails at the same stage as a small file.
        step = piece_bytes if _has_readable_header(file) else file.size()
        record_offset = 0
        for start in range(0, file.size(), step):
            if split := extract_split(file, start, start + step, record_offset):
                content = split.file.read_at(split.file.size(), 0)
                row = path, content, split.skip, split.count, record_offset + 1
                yield pa.record_batch(
                    [[value] for value in row], schema=_SPLITS_ARROW_SCHEMA
                )
                record_offset += split.count or 0

    def split_partition_files(batches: Batches) -> Batches:
        for batch in batches:
            is_large = pc.greater(pc.binary_length(batch["content"]), piece_bytes)
            yield batch.filter(pc.invert(is_large)).cast(_SPLITS_ARROW_SCHEMA)
            for path, file in _iter_file_buffers(batch.filter(is_large)):
                yield from split_file(path, file)

    register_pickle_by_value()
    return _as_splits(files).mapInArrow(
        split_partition_files, from_arrow_schema(_SPLITS_ARROW_SCHEMA)
    )


def decode_sas(files: DataFrame, schema: StructType) -> DataFrame:
    """Decode rows of ``file_path`` and ``content``, or the splits from ``rebalance_files``.

    Returns ``file_path``, ``record_no`` (1-based within each file) and the columns of ``schema``.
    """
    read_schema = to_arrow_schema(schema)

    def decode_split(path: str, split: SasSplit, first_record: int) -> Iterator[Chunk]:
        with _wrap_decode_errors(path):
            yield from split.chunks(read_schema, first_record)

    return _map_splits(files, decode_split, read_schema)


def try_decode_sas(files: DataFrame, schema: StructType) -> DataFrame:
    """Decode files like ``decode_sas``, but report decoding errors instead of failing the job.

    Each file or split ends with a status row that has ``record_no`` 0 and either the file's ``layout``
    (comma-separated ``name:type`` pairs) or the ``error`` that invalidates its records.
    """
    read_schema = to_arrow_schema(schema)

    def build_status_columns(n_rows: int, **values: str) -> Chunk:
        return {
            name: np.full(n_rows, values.get(name), object)
            for name in ("layout", "error")
        }

    def decode_split(_: str, split: SasSplit, first_record: int) -> Iterator[Chunk]:
        try:
            status = build_status_columns(
                1, layout=",".join(SasFile(split.file).layout())
            )
            for chunk in split.chunks(read_schema, first_record):
                yield chunk | build_status_columns(len(chunk["record_no"]))
        except MemoryError:
            raise
        except Exception as error:
            status = build_status_columns(1, error=f"{type(error).__name__}: {error}")
        yield null_record(read_schema) | status

    return _map_splits(
        files,
        decode_split,
        pa.schema([*read_schema, ("layout", pa.string()), ("error", pa.string())]),
    )


def read_sas(
    listing: DataFrame, schema: StructType, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read SAS files from storage, given a ``listing`` of their ``file_path`` and ``length``.

    Uncompressed files of any size are read in parallel, each task taking the pages that begin in its
    byte range. A first pass counts records from the page headers of all ranges but the last to compute
    each range's record offset. SAS-compressed files are not splittable, so one task streams each.
    """
    read_schema = to_arrow_schema(schema)

    def count_records(path: str, start: int) -> int:
        with _wrap_decode_errors(path), _open_input_file(path) as file:
            split = extract_split(file, start, start + split_bytes)
            return split and split.count or 0

    def add_record_counts(batches: Batches) -> Batches:
        for batch in batches:
            splits = zip(*batch.to_pydict().values())
            counts = [
                count_records(path, start) if start + split_bytes < size else 0
                for path, size, start in splits
            ]
            yield batch.append_column("n", pa.array(counts, pa.int64()))

    def read_splits(batches: Batches) -> Iterator[Chunk]:
        for path, start, record_offset in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            with _wrap_decode_errors(path), _open_input_file(path) as file:
                if split := extract_split(
                    file, start, start + split_bytes, record_offset
                ):
                    yield from split.chunks(read_schema)

    register_pickle_by_value()
    start_offsets = F.expr(
        f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes}L)) AS start"
    )
    n_bytes = listing.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        n_bytes // split_bytes + 1, listing.sparkSession.sparkContext.defaultParallelism
    )
    splits = listing.select("file_path", "length", start_offsets).repartition(n_tasks)
    split_counts = splits.mapInArrow(
        add_record_counts, "file_path STRING, length BIGINT, start BIGINT, n BIGINT"
    )
    record_offset_expr = (
        "sum(n) OVER (PARTITION BY file_path ORDER BY start) - n AS n_before"
    )
    split_offsets = split_counts.selectExpr(
        "file_path", "start", record_offset_expr
    ).repartition(n_tasks)
    return split_offsets.mapInArrow(
        lambda batches: to_batches(read_splits(batches), read_schema), schema
    )


def open_sas(spark: SparkSession, path: str) -> DataFrame:
    """Read a SAS file, directory or glob, inferring the schema from the first file."""
    listing = list_files(spark, [path])
    first_path = listing.agg(F.min("file_path")).first()[0]
    if first_path is None:
        raise FileNotFoundError(f"{path} holds no file")
    with _wrap_decode_errors(first_path), _open_input_file(first_path) as file:
        columns = dict(column.rsplit(":", 1) for column in SasFile(file).layout())
    return read_sas(listing, schemas.schema(**columns))


def describe_sas(files: DataFrame) -> DataFrame:
    """Return ``columns`` (``name:type``, in order) and ``n_records`` for each binary file row."""
    output_schema = pa.schema(
        [
            ("file_path", pa.string()),
            ("columns", pa.list_(pa.string())),
            ("n_records", pa.int64()),
        ]
    )

    def describe_file(path: str, content: pa.NativeFile) -> dict:
        with _wrap_decode_errors(path):
            file = SasFile(content)
            return {
                "file_path": path,
                "columns": file.layout(),
                "n_records": file.row_count,
            }

    def describe_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [describe_file(*file) for file in _iter_file_buffers(batch)],
                output_schema,
            )

    register_pickle_by_value()
    return files.select("file_path", "content").mapInArrow(
        describe_batches, from_arrow_schema(output_schema)
    )


def _map_splits(
    files: DataFrame,
    decode_split: Callable[[str, SasSplit, int], Iterator[Chunk]],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``decode_split(path, split, first_record)`` on each split and add ``file_path`` to its output."""
    output_schema = pa.schema(
        [("file_path", pa.string()), ("record_no", pa.int64()), *schema]
    )

    def decode_batches(batches: Batches) -> Iterator[Chunk]:
        for batch in batches:
            for (path, file), row in zip(
                _iter_file_buffers(batch), batch.drop_columns("content").to_pylist()
            ):
                for chunk in decode_split(
                    path, SasSplit(file, row["skip"], row["count"]), row["first_record"]
                ):
                    yield chunk | {
                        "file_path": np.array([path], object).repeat(
                            len(chunk["record_no"])
                        )
                    }

    register_pickle_by_value()
    return _as_splits(files).mapInArrow(
        lambda batches: to_batches(decode_batches(batches), output_schema),
        from_arrow_schema(output_schema),
    )


def _has_readable_header(file: pa.NativeFile) -> bool:
    try:
        return SasFile(file).page_bytes > 0
    except Exception:
        return False


def _as_splits(files: DataFrame) -> DataFrame:
    """Represent each whole file as a single split, passing existing splits through."""
    if "first_record" in files.columns:
        return files.select(_SPLITS_ARROW_SCHEMA.names)
    split_defaults = "0L AS skip", "bigint(NULL) AS count", "1L AS first_record"
    return files.selectExpr("file_path", "content", *split_defaults)


def _iter_file_buffers(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.NativeFile]]:
    for path, content in zip(batch["file_path"], batch["content"]):
        yield path.as_py(), pa.BufferReader(content.as_buffer())


@contextmanager
def _wrap_decode_errors(path: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise ValueError(f"Cannot decode SAS file {path}: {error}") from error


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, location = FileSystem.from_uri(
        quote(path, "/:@").replace("s3a://", "s3://", 1)
    )
    return file_system.open_input_file(location)
