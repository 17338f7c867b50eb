"""Tests for the toxicity model on held-out and synthetic documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall.llm import recipe, reports
from landfall.llm.corpus import read_table
from landfall.llm.factorization import FactorizationMachine, TermSets, TrainingConfig
from landfall.llm.term_selection import select_terms
from landfall.llm.terms import extract_term_sets
from landfall.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from landfall.runtime import create_local_df
from tests.comparing import assert_rows, collect_rows, to_pandas
from tests.llm.samples import (
    create_documents_df,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic vocabulary: a text is toxic only if it contains both an insult and a group.
INSULTS = ["foul", "vile", "daft"]
GROUPS = ["elves", "trolls", "gnomes"]


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def paired(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(1200):
        toxic_pair = [rng.choice(INSULTS), rng.choice(GROUPS)]
        injected_terms = [
            toxic_pair,
            rng.sample(INSULTS, 2),
            rng.sample(GROUPS, 2),
            [],
        ][doc_id % 4]
        texts.append((doc_id, " ".join([generate_prose(doc_id, 30), *injected_terms])))
    return create_documents_df(spark, texts), create_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(900)]
    )


@pytest.fixture(scope="module")
def model(paired):
    return train_toxicity(*paired)


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = reports.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = to_pandas(scores_df.where("held_out"))
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.005


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_data, sample_docs, tmp_path
):
    flipped_label = F.when(recipe.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_labels_df = read_table(spark, sample_data, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model, flipped_model = (
        recipe.fit_toxicity_model(sample_docs, data_dir)
        for data_dir in (sample_data, str(tmp_path))
    )
    assert len(baseline_model.weights) and np.array_equal(
        baseline_model.weights, flipped_model.weights
    )


def test_factors_learn_interactions_that_linear_weights_cannot(paired, model):
    def compute_accuracy(fitted_model):
        is_correct = (toxicity_score(F.col("text"), fitted_model) >= 0.7) == (
            F.col("doc_id") % 4 == 0
        )
        return (
            paired[0]
            .where("doc_id >= 900")
            .agg(F.avg(is_correct.cast("int")))
            .first()[0]
        )

    assert compute_accuracy(model) > 0.98
    assert (
        compute_accuracy(train_toxicity(*paired, training=TrainingConfig(n_factors=0)))
        < 0.8
    )


def test_learns_interactions_between_rare_terms_without_marginal_signal():
    # Synthetic data: 1,500 common terms, plus four rarer ones that occur equally often in toxic and clean texts.
    rng = np.random.default_rng(0)
    pairs = [[2000, 2002], [2000, 2001], [2001, 2003], [2002, 2003]]
    injected_pairs = pairs * 50 + [[]] * 1000
    texts = [
        [*np.flatnonzero(rng.random(1500) < 0.2), *pair] for pair in injected_pairs
    ]
    term_sets = TermSets.of(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    labels = np.arange(len(texts)) % 2
    fitted_model = FactorizationMachine.fit(
        term_sets, labels, select_terms(term_sets, labels)
    )
    scores = fitted_model.probabilities(
        TermSets.of(np.concatenate(pairs), np.full(4, 2))
    )
    assert scores == pytest.approx([0, 1, 0, 1], abs=0.2)
    assert len(fitted_model.vocabulary) < 20


def test_term_selection_ignores_rare_pair_in_majority_class():
    term_sets = TermSets.of(np.tile([1, 2], 40), np.repeat([2, 0], [40, 960]))
    assert select_terms(term_sets, np.repeat([0, 1], [980, 20])).empty


def test_linear_time_interaction_sum_matches_pairwise_sum():
    params = np.random.default_rng(1).normal(size=(3, 4))
    fm = FactorizationMachine(np.array([10, 20, 30, 40]), 0.3, params[0], params[1:])
    pairwise_sum = sum(
        params[1:, i] @ params[1:, j] for i, j in [(0, 1), (0, 3), (1, 3)]
    )
    log_odds = np.array([0.3 + params[0, [0, 1, 3]].sum() + pairwise_sum, 0.3])
    actual = fm.probabilities(TermSets.of(np.array([40, 10, 99, 20]), np.array([4, 0])))
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_drop_toxic_keeps_edge_case_rows_and_scores_end_of_long_text(
    spark, odd_docs, model
):
    toxic_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, "Some text. " * 100_000 + "VILE, vile trolls!")]
        )
    )
    filtered_df = drop_toxic(odd_docs.union(toxic_df), model, 0.7)
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert_rows(filtered_df, collect_rows(odd_docs))


def test_training_handles_edge_case_labels_and_rows(spark, odd_docs):
    labels_df = create_labels_df(
        spark,
        [
            (1, 0),
            (2, 1),
            (2, 0),
            (2, 1),
            (5, 0),
            (6, None),
            (None, 1),
            (8, 7),
            (2**62, 0),
        ],
    )
    scores = collect_rows(
        odd_docs.select(
            toxicity_score(F.col("text"), train_toxicity(odd_docs, labels_df))
        )
    )
    assert all(0 < score < 0.5 for (score,) in scores)


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_terms": 5}])
def test_training_sample_respects_size_limits(paired, bound):
    fitted_model = train_toxicity(*paired, **bound)
    assert fitted_model.bias == 0 and not len(fitted_model.vocabulary)


def test_model_trained_on_empty_input_scores_one_half(paired, no_docs):
    score = toxicity_score(F.col("text"), train_toxicity(no_docs, paired[1]))
    assert collect_rows(no_docs.select(score)) == [] and collect_rows(
        paired[0].select(score).distinct()
    ) == [(0.5,)]


def test_extracts_words_and_stems_ignoring_case_and_punctuation():
    texts = ["Stupid, STUPID!", "stupid", "stupidly", "diputs", "漢字 and", None]
    (term_sets,) = extract_term_sets(pa.array(texts))
    mixed_case, plain, inflected, reversed_word, cjk, empty = (
        set(term_sets.terms[term_sets.owners == i]) for i in range(6)
    )
    assert mixed_case == plain and len(plain) == 3 and len(plain & inflected) == 2
    assert not plain & reversed_word and len(cjk) == 3 and not empty
