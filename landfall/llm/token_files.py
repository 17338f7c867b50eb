"""Store token ids in files of length-delimited records, with an offset index for shuffled reads.

A dataset is a folder containing ``records/part-NNNNNN.bin`` in the `landfall.llm.framing` format, and
a Parquet table ``index`` with one row per record: ``position`` and ``start`` count the preceding records
and tokens, and ``file``, ``offset`` and ``n_bytes`` locate the record.

Executors access the record files through PyArrow file systems: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.batches import SLICE_BYTES, sizes_to_offsets, slice_by_budget
from landfall.llm.corpus import coalesce_to_empty, get_shuffle_partitions
from landfall.llm.framing import CorruptRecordError, encode_record, decode_record
from landfall.llm.tokenizing import Vocabulary
from landfall.runtime import materialize, register_pickle_by_value
from landfall.sources.storage import Storage, join_path

INDEX_SCHEMA = (
    "doc_id BIGINT, position BIGINT, start BIGINT, n_tokens BIGINT,"
    " file STRING, offset BIGINT, n_bytes BIGINT"
)
_READ_SCHEMA = (
    "doc_id BIGINT, position BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
)


def write_token_files(docs: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Write one record per row of ``docs`` to a new or empty folder, in ascending ``doc_id`` order.

    A record holds the text's token ids, without truncation, followed by the end-of-document id; null or
    empty text produces only that id. Null document ids sort first, ties are broken by text hash, and
    duplicate rows are preserved. Other columns are ignored, and empty input produces an empty index.

    Each range partition is written by one task to a temporary file that is renamed on completion, so
    tasks are safe to retry. The index is committed last.
    """
    storage = Storage(docs.sparkSession, path)
    if storage.find(path, "*"):
        raise FileExistsError(f"{path} is not empty")
    register_pickle_by_value()
    # The input partition id is the last sort key, so heavily duplicated rows can span several partitions.
    sort_keys = ["doc_id", F.xxhash64("text"), "split"]
    texts = docs.select(
        F.col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )
    partitioned = texts.withColumn("split", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    write_partition = partial(
        _write_range, storage.qualify(join_path(path, "records")), vocabulary
    )
    index = materialize(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, INDEX_SCHEMA
        )
    )
    _add_global_offsets(index).write.parquet(join_path(path, "index"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's offset index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(join_path(path, "index"))


def read_token_files(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``position``, ``start``, ``n_tokens`` and ``token_ids`` for every record.

    Token ids are packed into one binary value as little-endian unsigned 32-bit integers. Rows are returned
    in stored order, or in a random order seeded by ``shuffle_seed``. In both cases only the index is
    shuffled and records are fetched by offset. A corrupt record raises an error that reports its location.
    """
    register_pickle_by_value()
    sort_key = (
        F.col("position")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "position")
    )
    index = read_index(spark, path).repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    )
    read_partition = partial(
        _read_record_batches, Storage(spark, path).qualify(join_path(path, "records"))
    )
    return index.sortWithinPartitions(sort_key).mapInArrow(read_partition, _READ_SCHEMA)


def _write_range(
    folder: str, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one file and yield its index rows, with offsets relative to that file."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = _resolve_file_system(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}.bin"
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    fs.create_dir(root)
    n_records = n_tokens = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch, ids, sizes in vocabulary.encode(chain([first_batch], batches)):
            starts = sizes_to_offsets(sizes)[:-1]
            records = [
                encode_record(sequence) for sequence in np.split(ids, starts[1:])
            ]
            n_bytes = np.array([len(record) for record in records])
            index = {
                "doc_id": batch["doc_id"],
                "position": n_records + np.arange(len(batch)),
                "start": n_tokens + starts,
                "n_tokens": sizes,
                "file": pa.repeat(file_name, len(batch)),
                "offset": stream.tell() + sizes_to_offsets(n_bytes)[:-1],
                "n_bytes": n_bytes,
            }
            stream.write(b"".join(records))
            n_records, n_tokens = n_records + len(batch), n_tokens + len(ids)
            yield pa.record_batch(index)
    fs.move(temp_path, f"{root}/{file_name}")


def _add_global_offsets(index: DataFrame) -> DataFrame:
    """Make file-relative record and token offsets global. The running sum processes one row per file."""
    counts = index.groupBy("file").agg(
        F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_ids")
    )
    window = Window.orderBy(F.length("file"), "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = (
        F.nvl(F.sum(name).over(window), F.lit(0)).alias(name)
        for name in ("n_records", "n_ids")
    )
    offsets = {
        "position": F.expr("position + n_records"),
        "start": F.expr("start + n_ids"),
    }
    return (
        index.join(counts.select("file", *totals), "file")
        .withColumns(offsets)
        .select(*index.columns)
    )


def _read_record_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for batch in batches:
        for span in slice_by_budget(batch["n_bytes"].to_numpy(), SLICE_BYTES):
            sequences = _read_sequences(fs, root, batch[span])
            columns = {
                name: batch[name][span] for name in ("doc_id", "position", "start")
            }
            columns["n_tokens"] = [len(ids) for ids in sequences]
            columns["token_ids"] = [ids.astype("<u4").tobytes() for ids in sequences]
            yield pa.record_batch(columns)


def _read_sequences(
    fs: FileSystem, root: str, index: pa.RecordBatch
) -> list[np.ndarray]:
    """Read the token ids of the indexed records, in index order. Each file is opened once."""
    locations = list(
        zip(*(index[name].to_pylist() for name in ("file", "offset", "n_bytes")))
    )
    sequences = {}
    for name, file_locations in groupby(
        sorted(locations), key=lambda location: location[0]
    ):
        with fs.open_input_file(f"{root}/{name}") as stream:
            for _, offset, n_bytes in file_locations:
                try:
                    sequences[name, offset] = decode_record(
                        stream.read_at(n_bytes, offset)
                    )
                except CorruptRecordError as error:
                    raise CorruptRecordError(
                        f"{error}: {root}/{name} at byte {offset}"
                    ) from None
    return [sequences[name, offset] for name, offset, _ in locations]


def _resolve_file_system(hadoop_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path. Hadoop paths are unescaped, but PyArrow expects a URI."""
    return FileSystem.from_uri(quote(hadoop_path, safe=":/@"))
