"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage's output is materialized as Parquet in the shared directory and read back by the next
stage, so losing an executor only recomputes the current stage. All stages but the last return the
``documents`` columns and drop any others. Stages accept nulls in any column, duplicate rows and
empty tables; see the underlying operators for how these are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import recipe
from landfall.llm.corpus import DOCUMENT_COLUMNS, read_table
from landfall.llm.exact_dedup import drop_exact_duplicates
from landfall.llm.mixing import mix_sources, temperature_weights
from landfall.llm.packing import pack_documents
from landfall.llm.simhash import drop_near_duplicates
from landfall.llm.toxicity import drop_toxic
from landfall.runtime import get_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the labels in ``data_dir`` and drop documents classified as toxic. Without labels, keep all rows."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS),
        recipe.fit_toxicity_model(docs, data_dir),
        recipe.TOXICITY_THRESHOLD,
    )


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts with no words form one group."""
    documents = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share, then shuffle."""
    mixed_df = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), temperature_weights(recipe.MIX_EXPONENT)
    )
    return mixed_df.select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into sequences. Null or empty text yields one end token."""
    return pack_documents(docs, recipe.vocabulary(), recipe.SEQUENCE_LENGTHS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(get_session("landfall-corpus"), arguments.corpus).write.parquet(
        arguments.output
    )
