"""Corpus table schemas and helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.sql import quoted
from landfall.sources.storage import join_path

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names, prefixed with enough underscores to avoid collisions in ``df``."""
    n_underscores = 1 + max(len(name) - len(name.lstrip("_")) for name in df.columns)
    return ["_" * n_underscores + name for name in base_names]


def coalesce_to_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(name, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build a compact key for ``(doc_id, text)`` that distinguishes documents with the same id."""
    return F.struct(
        "doc_id", F.xxhash64("text").alias("hash"), F.crc32("text").alias("checksum")
    )


def select_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_key`` in ``keys_df``.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON. Spark
    prunes duplicates before the shuffle, and the join reuses that shuffle, so texts are shuffled once.
    """
    key_col, row_number_col = make_temp_column_names(docs, "doc_key", "repeat")
    tiebreaker = F.to_json(F.struct(*map(quoted, docs.drop("text").columns)))
    ranked_df = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    deduped_df = ranked_df.filter(F.col(row_number_col) == 1)
    return deduped_df.join(
        keys_df.select(F.col("doc_key").alias(key_col)), key_col, "semi"
    ).drop(key_col, row_number_col)
