"""Measures composed of built-in aggregates, which allows partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.sql import quoted


def herfindahl(weight_col: str, condition: str = "true") -> Column:
    """Compute the Herfindahl index (sum of squared shares), with one category per row matching ``condition``.

    The index measures concentration: 1 for a single category, 1/k for k equal ones. Null weights
    are ignored, and a total of zero returns null.
    """
    weight = f"if({condition}, cast({quoted(weight_col)} AS DOUBLE), NULL)"
    return F.expr(
        f"try_divide(sum({weight} * {weight}), sum({weight}) * sum({weight}))"
    )


def unbiased_herfindahl(count_col: str) -> Column:
    """Compute the probability that two distinct members share a category; null for fewer than two members.

    This is Simpson's index. It avoids the plain index's upward bias of up to ``1 / n`` on a sample of ``n``.
    """
    n = f"cast({quoted(count_col)} AS DOUBLE)"
    return F.expr(f"try_divide(sum({n} * ({n} - 1)), sum({n}) * (sum({n}) - 1))")


def pearson(x_col: str, y_col: str, weight_col: str | None = None) -> Column:
    """Compute the Pearson correlation of two non-null columns; null if either is constant.

    ``weight_col`` holds frequency weights. When it is set, the columns should be centred near zero
    to avoid precision loss. Constant columns are detected from their min and max, because merging
    partial moments can leave a constant column with a tiny variance.
    """

    def covariance(a: str, b: str) -> str:
        if weight_col is None:
            return f"covar_pop({a}, {b})"
        w = quoted(weight_col)
        return f"(sum({w} * {a} * {b}) - sum({w} * {a}) * sum({w} * {b}) / sum({w}))"

    x, y = quoted(x_col), quoted(y_col)
    r = f"try_divide({covariance(x, y)}, sqrt({covariance(x, x)} * {covariance(y, y)}))"
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return F.expr(f"CASE WHEN {both_vary} THEN greatest(-1D, least({r}, 1D)) END")
