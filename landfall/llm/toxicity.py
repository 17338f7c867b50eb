"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot distinguish an insult aimed at a group from either word appearing in harmless text.
The factorization machine captures this through pairwise interactions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import sizes_to_offsets
from landfall.llm.factorization import FactorizationMachine, TermSets, TrainingConfig
from landfall.llm.term_selection import select_terms
from landfall.llm.terms import extract_term_sets
from landfall.runtime import materialize, register_pickle_by_value


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_terms: int = 6_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Sampling is bounded and deterministic: each class contributes up to half of ``max_examples``, chosen by
    id hash, and examples are included untruncated while their total term count fits in ``max_terms``. Null
    ids and labels are ignored, an id with both labels is toxic, and duplicate rows count once. With no
    training examples, every score is 0.5.
    """
    register_pickle_by_value()
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    candidates = doc_labels.join(docs.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    per_class = max_examples // 2
    clean, toxic = (
        candidates.filter(f"toxic = {label}").orderBy("draw").limit(per_class)
        for label in (0, 1)
    )
    # Broadcast the sampled labels to avoid shuffling the texts. The limits above bound the broadcast size.
    texts = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    examples = texts.select(
        "draw",
        "toxic",
        F.arrow_udf(_extract_term_lists, "array<int>")("text").alias("terms"),
    )

    sample = _collect_training_sample(
        materialize(examples.distinct()), max_examples, max_terms
    )
    terms = sample["terms"].combine_chunks()
    term_sets = TermSets.of(
        terms.flatten().to_numpy(), terms.value_lengths().to_numpy()
    )
    targets = sample["toxic"].to_numpy()
    return FactorizationMachine.fit(
        term_sets, targets, select_terms(term_sets, targets), training
    )


def toxicity_score(text: Column, model: FactorizationMachine) -> Column:
    """Return the toxicity probability of the full text. Null or empty text is scored on the bias alone."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.probabilities(sets) for sets in extract_term_sets(texts)]
            )
        )

    register_pickle_by_value()
    return F.arrow_udf(score, "double")(text)


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``, without a shuffle.

    Each row is scored only on its full text, so null ids, duplicate rows and all other columns pass
    through unchanged. Empty input produces empty output.
    """
    return docs.filter(toxicity_score(F.col("text"), model) < threshold)


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    def to_list_array(term_sets: TermSets) -> pa.Array:
        sizes = np.bincount(term_sets.owners, minlength=term_sets.n_sets)
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), term_sets.terms)

    return pa.concat_arrays(
        [to_list_array(term_sets) for term_sets in extract_term_sets(texts)]
    )


def _collect_training_sample(
    examples: DataFrame, max_examples: int, max_terms: int
) -> pa.Table:
    """Collect the examples with the lowest hashes, fetching their sizes first to determine how many fit."""
    ranked = examples.withColumn("rank", F.xxhash64("draw", "terms"))
    sizes = (
        ranked.select("rank", F.size("terms").alias("size"))
        .orderBy("rank")
        .limit(max_examples)
        .toArrow()
    )
    selected_ranks = sizes["rank"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= max_terms
    ]
    max_rank = int(selected_ranks[-1]) if len(selected_ranks) else None
    return ranked.filter(F.col("rank") <= F.lit(max_rank)).toArrow().sort_by("rank")
