"""Feature selection for the terms used by a classifier.

Among the thousands of words in a long text, some correlate with the label by chance, and their noise
would outweigh the few informative ones. A term is therefore selected only if the training data shows
that it is associated with the label, alone or through a pairwise interaction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from landfall.llm.factorization import TermSets

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_TERM_SIGNIFICANCE = 10.83
# Critical z-score for pairs, exceeded by chance in about one in two million.
_PAIR_SIGNIFICANCE = 5.0
# Minimum effect size (log odds ratio). In large samples even common words are significant, but fall below this.
_MIN_STRENGTH = 0.2
# n texts give a z-score of at most sqrt(n), so a pair's observed or expected count must exceed this.
_PAIR_SUPPORT = _PAIR_SIGNIFICANCE**2
# A term's baseline is estimated from its pairs with this many of the most frequent terms.
_N_BASELINE_TERMS = 1024


def select_terms(term_sets: TermSets, labels: np.ndarray) -> pd.Series:
    """Return each selected term's absolute log odds ratio minus its standard error, in ascending term order."""
    is_positive = (labels == 1)[term_sets.owners]
    # A term is more likely to occur in a long text, so class sizes are measured in terms rather than texts.
    class_priors = (np.array([[is_positive.sum()], [(~is_positive).sum()]]) + 1) / (
        len(term_sets.terms) + 2
    )

    terms, doc_freqs = np.unique(term_sets.terms, return_counts=True)
    terms = terms[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    positive_terms = np.sort(term_sets.terms[is_positive])
    n_positive = positive_terms.searchsorted(
        terms, "right"
    ) - positive_terms.searchsorted(terms, "left")
    counts = np.array([n_positive, doc_freqs - n_positive], float)

    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (doc_freqs * class_priors))
    ).sum(axis=0)
    log_positive_rate, log_negative_rate = np.log((counts + 0.5) / class_priors)
    effect_size = np.abs(log_positive_rate - log_negative_rate) - np.sqrt(
        (1 / (counts + 0.5)).sum(axis=0)
    )
    is_informative = (g_statistic > _TERM_SIGNIFICANCE) & (effect_size > _MIN_STRENGTH)

    frequent_terms = terms[
        np.argsort(-doc_freqs, kind="stable")[
            : np.count_nonzero(doc_freqs > _PAIR_SUPPORT)
        ]
    ]
    is_selected = is_informative | np.isin(
        terms, _find_interacting_terms(term_sets, labels, frequent_terms)
    )
    return pd.Series(np.maximum(effect_size, 0), terms)[is_selected]


def _find_interacting_terms(
    term_sets: TermSets, labels: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Return the ``terms`` (passed most frequent first) whose covariance with another term depends on the label.

    If the classes differ in length or language, nearly every pair shows a weak dependence. A pair must
    therefore be significant relative to the baselines of both of its terms.
    """
    class_sizes = np.bincount(labels == 1, minlength=2)
    residuals = np.arange(2) - class_sizes[1] / max(term_sets.n_sets, 1)
    # A small sample often falls entirely in the majority class by chance, which underestimates the variance.
    # Use the larger of the observed variance and the variance expected under random labels.
    variance_weights = residuals**2, np.full(2, -residuals.prod())
    doc_ranks = _to_term_ranks(term_sets, terms)
    counts = np.zeros((2, len(terms)))
    for ranks, label in zip(doc_ranks, labels):
        counts[int(label), ranks] += 1
    means = counts.sum(axis=0) / max(term_sets.n_sets, 1)

    def sum_products(weights, step, base, term, others, cooccurrences) -> np.ndarray:
        """Sum the class-weighted products of two terms' values, each being ``base``, plus ``step`` if present."""
        sum_with_term = step[1:] * (weights @ cooccurrences) + base[1:] * (
            weights @ counts[:, term]
        )
        sum_overall = step[1:] * (weights @ counts[:, others]) + base[1:] * (
            weights @ class_sizes
        )
        return step[0] * sum_with_term + base[0] * sum_overall

    n_baseline = min(_N_BASELINE_TERMS, len(terms))
    baselines = np.ones(len(terms))
    is_selected = np.zeros(len(terms), bool)
    for term, cooccurrences in enumerate(
        _count_cooccurrences(doc_ranks, labels, len(terms), n_baseline)
    ):
        expected = means[: cooccurrences.shape[1]] * counts[:, term].sum()
        has_support = (
            np.maximum(cooccurrences[0] + cooccurrences[1], expected) > _PAIR_SUPPORT
        )
        others = np.r_[
            :n_baseline, n_baseline + np.flatnonzero(has_support[n_baseline:])
        ]
        mean, pair_args = means[np.r_[term, others]], (
            term,
            others,
            cooccurrences[:, others],
        )
        effect = sum_products(residuals, np.ones_like(mean), -mean, *pair_args) * (
            others != term
        )
        variance = np.maximum(
            *(
                sum_products(w, 1 - 2 * mean, mean**2, *pair_args)
                for w in variance_weights
            )
        )
        z_squared = effect**2 / np.maximum(variance, np.finfo(np.float32).eps)
        baselines[term] = max(z_squared[:n_baseline].mean(), 1)
        is_significant = z_squared > _PAIR_SIGNIFICANCE**2 * np.maximum(
            baselines[term], baselines[others]
        )
        interacting = others[is_significant & has_support[others] & (others < term)]
        is_selected[interacting], is_selected[term] = True, len(interacting) > 0
    return terms[is_selected]


def _to_term_ranks(term_sets: TermSets, terms: np.ndarray) -> list[np.ndarray]:
    """Map each term set to its sorted indices into ``terms``, dropping terms that are not listed."""
    docs = np.split(
        term_sets.terms,
        term_sets.owners.searchsorted(np.arange(1, term_sets.n_sets, dtype=np.int32)),
    )
    return [
        np.sort(ranks[ranks >= 0]).astype(np.int32)
        for ranks in map(pd.Index(terms).get_indexer, docs)
    ]


def _count_cooccurrences(
    doc_ranks: list[np.ndarray], labels: np.ndarray, n_terms: int, n_baseline: int
) -> Iterator[np.ndarray]:
    """Yield each term's per-class co-occurrence counts with all more frequent terms and the top ``n_baseline``.

    Only one term's counts are held at a time, so memory does not grow with the number of pairs.
    """
    lengths = np.array([len(doc) for doc in doc_ranks])
    starts = lengths.cumsum() - lengths
    ranks = np.concatenate(doc_ranks)
    baseline_ends = starts + [doc.searchsorted(n_baseline) for doc in doc_ranks]
    positions_by_term = np.split(
        ranks.argsort(kind="stable"), np.bincount(ranks).cumsum()
    )[:n_terms]
    for start, length, label in zip(starts, lengths, labels):
        # Encode the class in the lowest bit so that a single bincount covers both classes.
        ranks[start : start + length] = 2 * ranks[start : start + length] + label
    for term, positions in enumerate(positions_by_term):
        doc_indices = starts.searchsorted(positions, "right") - 1
        spans = zip(
            starts[doc_indices].tolist(),
            np.maximum(positions, baseline_ends[doc_indices]).tolist(),
        )
        cooccurring = np.concatenate(
            [ranks[start:end] for start, end in spans], dtype=np.intp
        )
        yield np.bincount(cooccurring, minlength=2 * max(term, n_baseline)).reshape(
            -1, 2
        ).T
