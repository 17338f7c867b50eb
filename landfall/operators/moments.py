"""Means and covariances of a few columns, collected to the driver as small arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from landfall.functions.sql import array_of, quoted


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances. A constant column has covariances of zero."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def scale(self) -> np.ndarray:
        """Standard deviations, with 1 for constant columns to avoid division by zero."""
        return np.where(self.deviation > 0, self.deviation, 1.0)

    @property
    def correlation(self) -> np.ndarray:
        return np.clip(self.covariance / np.outer(self.scale, self.scale), -1, 1)

    def standardize(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` in one aggregation. The columns must not contain nulls."""
    names = [quoted(name) for name in columns]
    # Order each pair consistently so that Spark computes it once for both halves of the symmetric matrix.
    n, mean, has_variance, covariance = df.selectExpr(
        "count(*)",
        array_of(f"coalesce(avg({x}), 0)" for x in names),
        array_of(f"coalesce(min({x}) < max({x}), false)" for x in names),
        array_of(
            f"coalesce(covar_pop({min(x, y)}, {max(x, y)}), 0)"
            for x in names
            for y in names
        ),
    ).first()
    covariance_matrix = np.reshape(covariance, (len(names), len(names)))
    return Moments(
        n, np.array(mean), covariance_matrix * np.outer(has_variance, has_variance)
    )
