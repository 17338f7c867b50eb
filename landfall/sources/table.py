"""A plain Parquet table with a declared schema: create, append, replace and read."""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.sql import in_tuples
from landfall.runtime import default_options
from landfall.sources.storage import Storage, join_path

# Opening a file costs more than writing a few rows to it, so a small partitioned write should keep
# all cores busy instead of being coalesced into one task.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# On a mounted file system, stop Hadoop from writing a checksum file next to every data file, since
# Parquet pages have their own checksums. Other file systems are not affected.
WRITER_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_PARSERS = {
    "string": str,
    "int": int,
    "bigint": int,
    "date": date.fromisoformat,
}
_MAX_PARALLEL_MOVES = 8
_SMALLEST_TASK = 4 * 2**20
_LARGEST_TASK = 256 * 2**20

# Takes a partition's values and returns whether that partition should be overwritten.
PartitionPredicate = Callable[[Row], bool]


class UnfinishedSwapError(OSError):
    """Raised when partitions may be missing because a swap is in progress or was interrupted."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} is being replaced; read it again later, or rerun its failed writer"
        )


class Table:
    """A directory of Parquet files with optional Hive-style partitioning.

    This class never deletes data. ``replace`` stages new files next to the table and swaps
    directories only once the write completes, archiving the old ones in ``_<table>.history``.
    Every write first calls ``recover`` to complete any interrupted swap, which requires atomic
    directory renames. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self._storage = Storage(spark, path)
        self.path = self._storage.qualify(path)
        parent, _, name = self.path.rpartition("/")
        self.history = f"{parent}/_{name}.history"
        self._pending = join_path(self.history, "pending.json")

    def exists(self) -> bool:
        return self._storage.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table. The declared schema keeps a partition value like ``007`` as a string."""
        if self._storage.exists(self._pending):
            raise UnfinishedSwapError(self.path)
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with default_options(self.spark, discovery_conf):
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.path)
                .select(self.schema.names)
            )

    def read_for_update(self) -> DataFrame:
        """Recover and read the table for its writer. Return an empty DataFrame if it does not exist."""
        self.recover()
        if self.exists():
            return self.read()
        null_columns = [F.lit(None).cast(field.dataType) for field in self.schema]
        return (
            self.spark.range(0).select(null_columns).toDF(*self.schema.names).limit(0)
        )

    def partitions(self) -> list[Row]:
        """Return the values of the existing partitions, parsed from their directory names."""
        return list(self._partitions_under(self.path).values())

    def partitions_of(self, df: DataFrame) -> set[Row]:
        """Collect the distinct partition values in ``df``, at most one row per partition directory."""
        return set(df.select(self.partition_by).distinct().collect())

    def within(self, partitions: Collection[Sequence]) -> Column:
        """Return a predicate matching ``partitions``. It is never null and enables partition pruning."""
        return F.expr(in_tuples(self.partition_by, partitions))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to control file sizes. Spark splits skewed partitions."""
        return df.select(self.schema.names).hint("rebalance", *self.partition_by)

    def create(self, df: DataFrame) -> None:
        """Write a new table. If it already exists, raise ``FileExistsError`` and leave it unchanged."""
        self.recover()
        if self.exists():
            raise FileExistsError(f"Table {self.path} exists already")
        self._write(self.arrange(df), self.path, "errorifexists")

    def append(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Append ``df`` as new files, leaving existing files untouched.

        Set ``arranged`` to skip rebalancing if ``df`` is already partitioned to match the desired
        file layout.
        """
        self.recover()
        self._write(df if arranged else self.arrange(df), self.path, "append")

    def replace(
        self,
        df: DataFrame,
        scope: PartitionPredicate | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions matching ``scope`` with ``df``, or the whole table if it is None.

        Matching partitions that receive no new rows are emptied, and other partitions are left
        untouched. ``df`` may be derived from the table itself.
        """
        self.recover()
        change_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = join_path(self.history, change_id, "new")
        self._write(df if arranged else self.arrange(df), staging_dir, "errorifexists")
        incoming_dirs, removed_dirs = self._folders_to_swap(staging_dir, scope)
        manifest_path = join_path(self.history, change_id, "swap.json")
        self._storage.write_text(
            manifest_path,
            json.dumps({"change": change_id, "in": incoming_dirs, "out": removed_dirs}),
        )
        self._storage.move(manifest_path, self._pending)
        self.recover()
        self._swapped(join_path(self.history, change_id), incoming_dirs)

    def recover(self) -> None:
        """Complete the pending swap, if there is one. Every step is idempotent."""
        if not self._storage.exists(self._pending):
            return
        manifest = json.loads(self._storage.read_text(self._pending))
        change_dir = join_path(self.history, manifest["change"])
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(pool.map(partial(self._swap_in, change_dir), manifest["in"]))
            list(pool.map(partial(self._retire, change_dir), manifest["out"]))
        self._storage.move(self._pending, join_path(change_dir, "swap.json"))

    def _swapped(self, change_dir: str, incoming_dirs: list[str]) -> None:
        """Hook called after ``replace`` with its history directory and the directories it swapped in."""

    def _folders_to_swap(
        self, staging_dir: str, scope: PartitionPredicate | None
    ) -> tuple[list[str], list[str]]:
        """Return the directories to swap in and those to archive only. "" denotes the whole table."""
        if scope is None:
            return [""], []
        incoming = self._partitions_under(staging_dir)
        if out_of_scope := [
            subdir for subdir, values in incoming.items() if not scope(values)
        ]:
            raise ValueError(
                f"Rows for {out_of_scope[0]} lie outside the partitions being replaced"
            )
        if not self.exists():
            return [""], []
        existing = self._partitions_under(self.path)
        return list(incoming), [
            subdir for subdir in existing.keys() - incoming if scope(existing[subdir])
        ]

    def _swap_in(self, change_dir: str, subdir: str) -> None:
        staging_dir = join_path(change_dir, "new", subdir)
        if self._storage.exists(staging_dir):
            self._retire(change_dir, subdir)
            self._storage.move(staging_dir, join_path(self.path, subdir))

    def _retire(self, change_dir: str, subdir: str) -> None:
        existing_dir = join_path(self.path, subdir)
        if self._storage.exists(existing_dir):
            self._storage.move(existing_dir, join_path(change_dir, "old", subdir))

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        writer = df.to(self.schema).write.mode(mode).partitionBy(self.partition_by)
        # With the default attempt ID, this job would also commit task output left by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        with default_options(
            df.sparkSession, _write_task_size_conf(df) if self.partition_by else {}
        ):
            writer.options(**WRITER_OPTIONS).parquet(path)

    def _partitions_under(self, root: str) -> dict[str, Row]:
        """Map each partition directory under ``root`` to its typed partition values."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        return {
            subdir: Row(**dict(map(self._partition_value, subdir.split("/"))))
            for subdir in self._storage.find(root, pattern)
        }

    def _partition_value(self, dir_name: str) -> tuple[str, object]:
        name, _, raw_value = dir_name.partition("=")
        parse = _PARTITION_VALUE_PARSERS[self.schema[name].dataType.simpleString()]
        return name, None if raw_value == _NULL_PARTITION else parse(unquote(raw_value))


def _write_task_size_conf(df: DataFrame) -> dict[str, str]:
    """Return Spark settings that size write tasks to the estimated bytes per core, within fixed bounds.

    This splits skewed partitions even in small loads, while large loads still produce large files.
    """
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    bytes_per_core = estimated_bytes // df.sparkSession.sparkContext.defaultParallelism
    target_bytes = min(max(bytes_per_core, _SMALLEST_TASK), _LARGEST_TASK)
    return PARALLEL_WRITE_CONF | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)
    }
