"""Estimate the accuracy of labelling rules from their agreement alone (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# There are at most 3 ** MAX_RULES vote patterns, which bounds the rows collected to the driver.
MAX_RULES = 12

# Smoothing prior: each rule gets one pseudo-vote per class, correct with this probability.
_PRIOR_RIGHT, _PRIOR_VOTES = 0.8, 1.0
_MAX_STEPS = 500
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: DataFrame, n_rules: int) -> LabelModel:
        """Fit the model to the array column ``votes`` by expectation-maximisation.

        Rows with equal votes are interchangeable, so Spark counts the patterns in one pass and the
        iterations run on those counts. A row is initially assumed good unless a rule votes ``BAD``.
        """
        if not 1 <= n_rules <= MAX_RULES:
            raise ValueError(f"A label model takes from 1 to {MAX_RULES} rules")
        pattern_counts = votes.groupBy("votes").count().toArrow()
        patterns = (
            pattern_counts["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_rules)
        )
        order = np.lexsort(patterns.T)
        patterns = patterns[order]
        counts = pattern_counts["count"].to_numpy()[order]

        posterior = 0.5 ** (patterns == BAD).sum(axis=1)
        for _ in range(_MAX_STEPS):
            model = cls._most_likely(
                patterns, counts * posterior, counts * (1 - posterior)
            )
            log_odds = model._prior_log_odds + model._evidence[
                np.arange(n_rules), patterns + 1
            ].sum(axis=1)
            previous = posterior
            posterior = 1 / (1 + np.exp(-log_odds))
            if np.allclose(previous, posterior, rtol=0, atol=_TOLERANCE):
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        terms = (
            F.lit(weights.tolist())[votes[rule] + 1]
            for rule, weights in enumerate(self._evidence)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self._prior_log_odds))))

    @classmethod
    def _most_likely(
        cls, patterns: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
    ) -> LabelModel:
        def estimate_accuracy(n_rows: np.ndarray, label: int) -> np.ndarray:
            n_correct = n_rows @ (patterns == label)
            n_votes = n_rows @ (patterns != ABSTAIN)
            return (n_correct + _PRIOR_RIGHT * _PRIOR_VOTES) / (n_votes + _PRIOR_VOTES)

        good_share = (n_good.sum() + 1) / (n_good.sum() + n_bad.sum() + 2)
        return cls(
            float(good_share),
            estimate_accuracy(n_good, GOOD),
            estimate_accuracy(n_bad, BAD),
        )

    @property
    def _prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def _evidence(self) -> np.ndarray:
        """Each rule's log-likelihood ratios for ``BAD``, ``ABSTAIN`` and ``GOOD`` votes.

        A rule that does worse than chance is ignored rather than inverted, to prevent label switching.
        """
        bad_log_ratio = np.minimum(
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad), 0
        )
        good_log_ratio = np.maximum(
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)), 0
        )
        return np.column_stack(
            [bad_log_ratio, np.zeros_like(bad_log_ratio), good_log_ratio]
        )
