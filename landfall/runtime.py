"""Session helpers: scoped options, shared scratch space and intermediate tables."""

from __future__ import annotations

import math
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.sources.storage import Storage, join_path

_OPTIONS_LOCK = threading.Lock()
_OPTION_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
# Parquet files with fewer rows than this compress poorly.
_ROWS_PER_FILE = 10_000


def get_session(app_name: str = "landfall") -> SparkSession:
    """Get or create the session for a command-line job. Master and resources come from spark-submit."""
    # Recording the Python call site of every column expression slows down plan construction.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return builder.appName(app_name).getOrCreate()


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL options, without overriding those already set on the session.

    Options are reference counted because several threads may share a session. The first context to
    request an option sets it, and the last one to exit unsets it.
    """
    with _OPTIONS_LOCK:
        acquired = [
            name
            for name in options
            if _OPTION_REF_COUNTS[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in acquired:
            if not _OPTION_REF_COUNTS[spark, name]:
                spark.conf.set(name, options[name])
            _OPTION_REF_COUNTS[spark, name] += 1
    try:
        yield
    finally:
        with _OPTIONS_LOCK:
            for name in acquired:
                _OPTION_REF_COUNTS[spark, name] -= 1
                if not _OPTION_REF_COUNTS[spark, name]:
                    del _OPTION_REF_COUNTS[spark, name]
                    spark.conf.unset(name)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory on shared storage. It is removed when the application ends."""
    path = join_path(shared_folder(spark), f"landfall-{label}-{uuid.uuid4().hex}")
    Storage(spark, path).make_temporary_folder(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    The result survives executor loss and has no lineage to recompute. Spark also knows its actual
    size, so a join broadcasts it only if it is small; otherwise both sides are reshuffled, which
    lets adaptive query execution split skewed partitions.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, "step")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so aggregations, windows and joins on it avoid a shuffle.

    Compressed columnar files use far less disk than shuffle files. Each write task creates one file per
    bucket, so task and bucket counts scale with the square root of ``n_rows``, which may be an estimate.
    """
    spark = df.sparkSession
    n_buckets = max(
        math.isqrt(n_rows // _ROWS_PER_FILE), spark.sparkContext.defaultParallelism
    )
    table_name = f"landfall_{uuid.uuid4().hex}"
    path = create_scratch_dir(spark, "buckets")
    writer = df.coalesce(n_buckets).write.bucketBy(n_buckets, key).sortBy(key)
    try:
        # Each write task sorts its entire input, so larger splits would spill to disk.
        with default_options(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=Storage(spark, path).qualify(path),
                compression="zstd",
            )
        return spark.table(table_name)
    finally:
        # Dropping an external table leaves its files, and the returned DataFrame keeps its bucket spec.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, backed by a local relation."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
