"""Immutable snapshots of a batch of documents, against which later batches are deduplicated."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm import fuse_filter
from landfall.llm.batches import iter_text_slices
from landfall.llm.corpus import (
    ascii_lower,
    document_key,
    coalesce_to_empty,
    get_shuffle_partitions,
)
from landfall.runtime import materialize, register_pickle_by_value
from landfall.sources.storage import Storage, join_path

_BUCKET_SCHEMA = "digest BINARY, variant INT, keep_id BIGINT, text STRING"
_MANIFEST_FILE = "snapshot.json"


class Snapshot:
    """A batch persisted as three tables under one directory.

    * ``buckets``: each distinct normalised ``text``, its SHA-256 ``digest`` and its largest document id,
      ``keep_id``. On a hash collision, ``variant`` numbers the colliding texts from 0.
      The table is bucketed by digest, so digest lookups never shuffle it.
    * ``filters``: binary fuse filters of the digests.
    * ``members``: the digest and variant of every row, with a ``row_id`` that is unique in the batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open a snapshot. Its manifest is written last, so an incomplete snapshot cannot be opened."""
        manifest = json.loads(
            Storage(spark, path).read_text(join_path(path, _MANIFEST_FILE))
        )
        self.n_shards = manifest["shards"]
        self.buckets = _read_buckets(spark, path, manifest["buckets"])
        self.filters = spark.read.schema(fuse_filter.FILTER_SCHEMA).parquet(
            join_path(path, "filters")
        )
        self.members = spark.read.parquet(join_path(path, "members"))

    @classmethod
    def freeze(
        cls,
        docs: DataFrame,
        path: str,
        normalise: Callable[[Column], Column] = ascii_lower,
    ) -> Snapshot:
        """Deduplicate a batch on exact normalised text and write a snapshot. Fails if ``path`` is not empty."""
        spark = docs.sparkSession
        storage = Storage(spark, path)
        if storage.find(path, "*"):
            raise FileExistsError(f"Snapshots are immutable, and {path} is not empty")
        path = storage.qualify(path)
        text = normalise(coalesce_to_empty("text")).alias("text")
        rows = docs.select(
            F.col("doc_id").cast("long"), document_key().alias("doc_key"), text
        )
        rows = rows.withColumn("digest", _digest())

        n_buckets = get_shuffle_partitions(spark)
        with _temp_table_name(spark) as table_name:
            writer = _deduplicate_texts(rows, n_buckets).write.bucketBy(
                n_buckets, "digest"
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=join_path(path, "buckets"),
                compression="zstd",
            )
        buckets = _read_buckets(spark, path, n_buckets)

        n_shards = buckets.count() // fuse_filter.KEYS_PER_SHARD + 1
        fuse_filter.build_filters(buckets, n_shards).write.parquet(
            join_path(path, "filters")
        )

        # Materialize the hash collisions so Spark knows they are few (in practice none) and joins without a shuffle.
        collisions = materialize(buckets.filter("variant > 0"))
        members = rows.join(collisions, ["digest", "text"], "left").withColumns(
            {
                "row_id": F.monotonically_increasing_id(),
                "variant": F.nvl("variant", F.lit(0)),
            }
        )
        members.drop("text", "keep_id").write.parquet(join_path(path, "members"))

        manifest = json.dumps({"buckets": n_buckets, "shards": n_shards})
        storage.write_text(join_path(path, _MANIFEST_FILE), manifest)
        return cls(spark, path)

    def find(self, batch: Snapshot) -> DataFrame:
        """Return ``digest``, ``variant`` and the ``stored`` match for each text of ``batch`` found in this snapshot.

        The fuse filters prefilter the batch's digests. Texts are fetched from the buckets of both sides
        and compared only for the remaining candidates.
        """
        candidates = fuse_filter.probe_filters(
            batch.buckets, self.filters, self.n_shards
        ).hint("shuffle_hash")
        incoming, existing = (
            snapshot.buckets.join(candidates, "digest", "semi")
            for snapshot in (batch, self)
        )
        stored = existing.select(
            "digest", "text", F.struct("variant", "keep_id").alias("stored")
        )
        return incoming.join(stored, ["digest", "text"]).select(
            "digest", "variant", "stored"
        )


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _deduplicate_texts(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Deduplicate texts in a single shuffle that produces one partition per bucket.

    Spark's own partial aggregation would shuffle by text, and bucketing would need a second shuffle.
    Heavily duplicated texts are therefore pre-aggregated in Arrow, to one row per task, before the shuffle.
    """
    register_pickle_by_value()
    texts = rows.select("text", "doc_id")
    merged = texts.mapInArrow(
        _merge_duplicates, "text STRING, doc_id BIGINT"
    ).withColumn("digest", _digest())
    groups = merged.repartition(n_buckets, "digest").groupBy("digest", "text")
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("text")) - 1
    distinct = groups.agg(F.max("doc_id").alias("keep_id"))
    return distinct.select("digest", variant.alias("variant"), "keep_id", "text")


def _merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge duplicate texts slice by slice, buffering a duplicated text for as long as it recurs in each slice."""
    buffered = []
    for batch in iter_text_slices(batches):
        rows = pa.concat_tables([*buffered, pa.table(batch)], promote_options="default")
        merged = rows.group_by("text", use_threads=False).aggregate(
            [("doc_id", "max"), ([], "count_all")]
        )
        is_duplicate = pc.greater(merged["count_all"], 1)
        merged = pa.table({"text": merged["text"], "doc_id": merged["doc_id_max"]})
        buffered = [merged.filter(is_duplicate)]
        yield from merged.filter(pc.invert(is_duplicate)).to_batches()
    for table in buffered:
        yield from table.to_batches()


def _read_buckets(spark: SparkSession, path: str, n_buckets: int) -> DataFrame:
    with _temp_table_name(spark) as table_name:
        layout = f"USING parquet CLUSTERED BY (digest) INTO {n_buckets} BUCKETS"
        location = Storage(spark, path).qualify(join_path(path, "buckets"))
        spark.sql(
            f"CREATE TABLE {table_name} ({_BUCKET_SCHEMA}) {layout} LOCATION {{location}}",
            location=location,
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table that is dropped on exit. Spark supports bucketing only via the catalog."""
    table_name = f"landfall_snapshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
