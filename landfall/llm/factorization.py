"""A factorization machine for sets of hashed terms (Rendle, "Factorization Machines", 2010).

The log odds of a set are a bias, plus a weight for each term, plus the dot product of the latent factors
of each pair of terms. The factors let the model learn pairwise interactions and generalise to pairs
that do not occur in the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

_BIAS_SCALE = 3.0


@dataclass(frozen=True)
class TermSets:
    """Sparse term sets: ``terms`` holds each set's distinct terms and ``owners`` their set indices."""

    terms: np.ndarray
    owners: np.ndarray
    n_sets: int

    @classmethod
    def of(cls, terms: np.ndarray, sizes: np.ndarray) -> TermSets:
        """Build the sets from their concatenated ``terms`` and the size of each set."""
        return cls(
            terms, np.arange(len(sizes), dtype=np.int32).repeat(sizes), len(sizes)
        )

    def numbered_by(self, vocabulary: np.ndarray) -> TermSets:
        """Encode each term as its index in ``vocabulary``, dropping out-of-vocabulary terms."""
        in_vocabulary = pd.Index(self.terms).isin(vocabulary)
        term_indices = pd.Index(vocabulary).get_indexer(self.terms[in_vocabulary])
        return TermSets(
            term_indices, self.owners[in_vocabulary].astype(np.intp), self.n_sets
        )

    def total(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values``, looked up by term index, over each set."""
        return np.bincount(self.owners, term_values[self.terms], self.n_sets)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each scale is the standard deviation of a Gaussian prior."""

    n_factors: int = 8
    n_steps: int = 300
    learning_rate: float = 0.1
    weight_scale: float = 2.0
    factor_scale: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a weight and a column of latent factors for each term in ``vocabulary``."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        sets: TermSets,
        labels: np.ndarray,
        relevance: pd.Series,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorizationMachine:
        """Minimise the log loss under Gaussian priors with full-batch Adam.

        The index of ``relevance`` is the vocabulary, and its values scale each weight's prior.
        """
        vocabulary = relevance.index.to_numpy()
        n_terms = len(relevance)
        encoded = sets.numbered_by(vocabulary)
        factor_scales = np.full(config.n_factors * n_terms, config.factor_scale)
        scales = np.r_[
            _BIAS_SCALE, config.weight_scale * relevance.to_numpy(), factor_scales
        ]

        def build_model(params: np.ndarray) -> FactorizationMachine:
            bias, weights, factors = np.split(params * scales, [1, 1 + n_terms])
            return cls(
                vocabulary,
                bias.item(),
                weights,
                factors.reshape(config.n_factors, n_terms),
            )

        params = np.random.default_rng(config.seed).normal(0, 0.1, len(scales))
        params[: 1 + n_terms] = 0
        moment1 = moment2 = np.zeros_like(params)
        for step in range(1, config.n_steps + 1):
            gradient = build_model(params)._gradient(encoded, labels) * scales + params
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            learning_rate = config.learning_rate * (1 - step / (config.n_steps + 1))
            params = params - learning_rate * moment1 / (
                np.sqrt(moment2 * (1 - 0.9**step)) + 1e-8
            )
        return build_model(params)

    def probabilities(self, sets: TermSets) -> np.ndarray:
        """Predict the probability of label 1 for each set, ignoring out-of-vocabulary terms."""
        return self._forward(sets.numbered_by(self.vocabulary))[0]

    def _forward(self, encoded: TermSets) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and the per-set sums of each factor.

        Pairwise interactions are computed in linear time as (square of sums - sum of squares) / 2.
        """
        factor_sums = [encoded.total(factor) for factor in self.factors]
        interactions = (
            sum(total**2 for total in factor_sums)
            - encoded.total((self.factors**2).sum(axis=0))
        ) / 2
        log_odds = self.bias + encoded.total(self.weights) + interactions
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums

    def _gradient(self, encoded: TermSets, labels: np.ndarray) -> np.ndarray:
        probabilities, sums = self._forward(encoded)
        errors = probabilities - labels

        def sum_by_term(set_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                encoded.terms, set_values[encoded.owners], len(self.vocabulary)
            )

        weight_grad = sum_by_term(errors)
        factor_grads = (
            sum_by_term(errors * total) - factor * weight_grad
            for total, factor in zip(sums, self.factors)
        )
        return np.concatenate([[errors.sum()], weight_grad, *factor_grads])
