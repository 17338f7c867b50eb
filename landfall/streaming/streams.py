"""Shared file source, trigger and checkpoint configuration for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from landfall.runtime import default_options
from landfall.sources.lake import Lake
from landfall.sources.storage import join_path
from landfall.sources.table import PARALLEL_WRITE_CONF

# Keep unbounded state on disk and checkpoint only the changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most ``files_per_batch`` per micro-batch.

    A stream reads every column of its schema, so declare only those that the job needs.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


def start(
    writer: DataStreamWriter,
    lake: Lake,
    name: str,
    every: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointed in the lake under ``name``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all available files and terminates.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Use one state partition per core: they are never coalesced, and each writes a checkpoint file per batch.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(lake.spark.sparkContext.defaultParallelism)
    }
    options = (
        shuffle_conf
        | PARALLEL_WRITE_CONF
        | (ROCKSDB_STATE_STORE_CONF if large_state else {})
    )
    with default_options(lake.spark, options):
        return triggered_writer.start(
            checkpointLocation=join_path(lake.root, "_checkpoints", name)
        )
