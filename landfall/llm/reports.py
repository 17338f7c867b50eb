"""Reports that each run one operator on a full table of a corpus directory, using the `recipe` settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import recipe
from landfall.llm.corpus import read_table
from landfall.llm.exact_dedup import find_exact_duplicates
from landfall.llm.main_text import extract_main_text
from landfall.llm.mixing import mix_sources, temperature_weights
from landfall.llm.packing import pack_documents
from landfall.llm.quality import score_quality
from landfall.llm.simhash import find_near_duplicates
from landfall.llm.token_files import read_token_files, write_token_files
from landfall.llm.toxicity import toxicity_score
from landfall.llm.url_filter import classify_urls, build_url_rules
from landfall.runtime import create_scratch_dir


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(F.col("text"), recipe.fit_toxicity_model(docs, data_dir))
    scored = docs.select(
        "doc_id", recipe.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and read back each record's offset, length and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, recipe.vocabulary()
    )
    records = read_token_files(spark, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of the allowed lengths."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, recipe.vocabulary(), recipe.SEQUENCE_LENGTHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled mix the size of the corpus, upweighting small sources by temperature sampling."""
    return mix_sources(
        read_table(spark, data_dir, "documents"),
        temperature_weights(recipe.MIX_EXPONENT),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed and, if not, which rule or alias blocked it."""
    rules = build_url_rules(spark, recipe.ALLOWED_URLS, recipe.BLOCKED_URLS)
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and quality. ``kept`` requires passing the hard filter and threshold."""
    scored, _ = score_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flagged = scored.withColumn("base_failed", F.expr(recipe.UNUSABLE_CONDITION))
    return flagged.selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept AND NOT base_failed AS kept",
        "quality",
    )
