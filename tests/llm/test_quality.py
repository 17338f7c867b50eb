"""Tests for text signals, the label model and quality classification."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import reports
from landfall.llm.corpus import read_table
from landfall.llm.label_model import LabelModel
from landfall.llm.quality import score_quality
from landfall.llm.text_signals import compute_text_signals
from landfall.runtime import create_local_df
from tests.comparing import assert_rows, collect_rows, to_pandas
from tests.llm.samples import create_documents_df, generate_prose, split_words

EXACT_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_echo_words n_top_word".split()


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        *(
            doc_id,
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        ),
        len(lines) - len(set(lines)),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        sum(word == next_word for word, next_word in pairwise(words)),
        max(Counter(words).values(), default=0),
    )


def test_every_row_has_expected_counts_and_valid_probability(docs):
    scored_df, _ = score_quality(docs)
    assert_rows(
        scored_df.select(EXACT_COLUMNS),
        [reference_counts(*row) for row in collect_rows(docs.select("doc_id", "text"))],
    )
    assert scored_df.where(
        "(quality BETWEEN 0 AND 1 AND kept = (quality >= 0.5)) IS NOT TRUE"
    ).isEmpty()


def test_repetition_counts_do_not_cross_document_boundaries(spark):
    rng, fragments = random.Random(8), [
        "a ",
        "b ",
        "A ",
        "a\n",
        "a\r\n",
        "\n",
        " ",
        "#|",
    ]
    texts = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(1500)
    ]
    assert_rows(
        compute_text_signals(create_documents_df(spark, texts)).select(EXACT_COLUMNS),
        [reference_counts(*row) for row in texts],
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_veto_baseline(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) >= 0.8] = 0
    rows = zip(votes.tolist(), (true_labels > 0).ravel().tolist())
    votes_df = create_local_df(spark, rows, "votes ARRAY<INT>, good BOOLEAN")
    model = LabelModel.fit(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracies] * 2, abs=0.03
    )

    n_correct = votes_df.where(
        (model.posterior(F.col("votes")) >= 0.5) == F.col("good")
    ).count()
    assert (
        n_correct
        > 0.93 * 20_000
        > votes_df.where("array_contains(votes, -1) <> good").count()
    )


def test_predictions_match_held_out_labels(spark, sample_data):
    labels_df = read_table(spark, sample_data, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    predictions = to_pandas(
        reports.quality_verdicts(spark, sample_data).join(labels_df, "doc_id")
    )
    eligible = predictions[
        (predictions.n_words >= 50)
        & (2 * predictions.n_repeat_words <= predictions.n_words)
    ]
    assert eligible.index.equals(predictions.index[~predictions.base_failed])
    assert not predictions.kept[predictions.base_failed].any()
    assert (
        eligible.kept[eligible.good].mean() > 0.99
        and eligible.kept[~eligible.good].mean() < 0.05
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    scored_df, _ = score_quality(
        create_documents_df(
            spark, [(size, generate_prose(size, size)) for size in range(300)]
        )
    )
    assert scored_df.where("NOT kept").isEmpty()
