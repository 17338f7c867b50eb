"""Linear and logistic regression. Spark aggregates the rows; only term-by-term matrices are collected.

Unlike MLlib's solvers, each fit detects cases with no unique solution, such as collinear terms or
perfect separation, and returns nulls instead of arbitrary estimates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from landfall.functions.sql import array_of, literal, quoted
from landfall.operators.moments import Moments, compute_moments
from landfall.runtime import materialize, create_local_df

# Components that explain less than this fraction of the variance are treated as zero.
_EPSILON = 1e-12
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 100


def fit_least_squares(
    df: DataFrame, outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept and return one row per ``term``.

    ``coefficient``, its classical ``std_error`` and ``r_squared`` are null if there are too few
    rows (``n_rows``), if the terms are collinear or if the outcome is constant.
    """
    terms = ["intercept", *predictors]
    moments = compute_moments(df, [*predictors, outcome])
    is_full_rank = np.linalg.eigvalsh(moments.correlation[:-1, :-1])[0] > _EPSILON
    if moments.n > len(terms) and is_full_rank and moments.deviation[-1] > 0:
        coefficients, std_errors, r_squared = _solve_least_squares(moments)
    else:
        coefficients, std_errors, r_squared = (
            [None] * len(terms),
            [None] * len(terms),
            None,
        )
    return create_local_df(
        df.sparkSession,
        [
            (*estimate, moments.n, r_squared)
            for estimate in zip(terms, coefficients, std_errors)
        ],
        "term STRING, coefficient DOUBLE, std_error DOUBLE, n_rows BIGINT, r_squared DOUBLE",
    )


def _solve_least_squares(moments: Moments) -> tuple[np.ndarray, np.ndarray, float]:
    """Regress the last column on the others in standardized units, then rescale to the original units."""
    corr_xx = moments.correlation[:-1, :-1]
    corr_xy = moments.correlation[:-1, -1]
    means = moments.mean[:-1]
    scale_factors = moments.deviation[-1] / moments.deviation[:-1]
    standardized_slopes = np.linalg.solve(corr_xx, corr_xy)
    slopes = standardized_slopes * scale_factors
    intercept = moments.mean[-1] - slopes @ means

    r_squared = min(standardized_slopes @ corr_xy, 1.0)
    residual_scale = (1 - r_squared) / (moments.n - len(slopes) - 1)
    slope_covariance = (
        residual_scale * np.linalg.inv(corr_xx) * np.outer(scale_factors, scale_factors)
    )
    intercept_variance = (
        residual_scale * moments.covariance[-1, -1] + means @ slope_covariance @ means
    )
    std_errors = np.sqrt([intercept_variance, *np.diag(slope_covariance)])
    return np.array([intercept, *slopes]), std_errors, r_squared


def logistic_probability(
    df: DataFrame, label_col: str, predictors: Sequence[str]
) -> Column:
    """Fit an unregularized logistic regression on a boolean label and return the fitted probability.

    Each Newton step is one aggregation, so ``df`` should be cheap to rescan. Collinear predictors
    are supported. If the classes are separable, no maximum likelihood estimate exists: the Hessian
    becomes singular while the steps stay large, and the probability is null.
    """
    moments = compute_moments(df, predictors)
    terms = ["1D"] + [
        f"(({quoted(name)} - {literal(mean)}) / {literal(scale)})"
        for name, mean, scale in zip(predictors, moments.mean, moments.scale)
    ]
    basis = _compute_whitening_matrix(moments)
    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_log_likelihood = -np.inf
    for _ in range(_MAX_NEWTON_STEPS if moments.n else 0):
        log_likelihood, gradient, neg_hessian = _compute_likelihood_and_derivatives(
            df, label_col, terms, weights + step
        )
        if log_likelihood < best_log_likelihood - _EPSILON * moments.n:
            step /= 2
            continue
        weights = weights + step
        best_log_likelihood = log_likelihood
        neg_hessian = basis.T @ neg_hessian @ basis
        if np.linalg.eigvalsh(neg_hessian)[0] < _EPSILON * moments.n:
            break
        whitened_step = np.linalg.solve(neg_hessian, basis.T @ gradient)
        step = basis @ whitened_step
        if np.linalg.norm(whitened_step) < _CONVERGENCE_TOLERANCE:
            return F.expr(f"1 / (1 + exp(-({_weighted_sum(terms, weights + step)})))")
    return F.lit(None).cast("double")


def _compute_whitening_matrix(moments: Moments) -> np.ndarray:
    """Return a matrix that maps the intercept and standardized predictors to uncorrelated terms."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    is_nonzero = eigenvalues > _EPSILON
    basis = np.zeros((len(eigenvalues) + 1, is_nonzero.sum() + 1))
    basis[0, 0] = 1
    basis[1:, 1:] = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    return basis


def _compute_likelihood_and_derivatives(
    df: DataFrame, label_col: str, terms: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood at ``weights``, its gradient and its negative Hessian."""
    term_cols = [f"term_{index}" for index in range(len(terms))]
    signed_df = df.selectExpr(f"if({quoted(label_col)}, 1, -1)", *terms).toDF(
        "sign", *term_cols
    )
    margins_df = signed_df.selectExpr(
        "*", f"sign * ({_weighted_sum(term_cols, weights)}) AS margin"
    )
    scored_df = margins_df.selectExpr(
        "*",
        "sign / (1 + exp(margin)) AS residual",
        "1 / (2 + 2 * cosh(margin)) AS variance",
    )
    log_likelihood, gradient, neg_hessian = scored_df.selectExpr(
        "sum(least(margin, 0) - log1p(exp(-abs(margin))))",
        array_of(f"sum(residual * {x})" for x in term_cols),
        array_of(
            f"sum(variance * {min(x, y)} * {max(x, y)})"
            for x in term_cols
            for y in term_cols
        ),
    ).first()
    return (
        log_likelihood,
        np.array(gradient),
        np.reshape(neg_hessian, (len(term_cols), len(term_cols))),
    )


def _weighted_sum(terms: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{literal(weight)} * {term}" for term, weight in zip(terms, weights)
    )


def fit_two_way_fixed_effects(
    panel_df: DataFrame,
    unit_col: str,
    period_col: str,
    predictor: str,
    outcomes: Sequence[str],
) -> DataFrame:
    """Estimate each ``outcome``'s ``slope`` on a predictor, with unit and period fixed effects.

    The panel has one row per unit and period and may be unbalanced. Values are demeaned by unit in
    Spark, so there may be any number of units; what remains is a system with one equation per
    period. The slope is null if the predictor is collinear with the fixed effects.
    """
    period_sums = _collect_period_sums(
        panel_df, unit_col, period_col, [predictor, *outcomes]
    )
    slopes = [None] * len(outcomes)
    if period_sums:
        # Partial the period fixed effects out of each cross product (the Frisch-Waugh theorem).
        dummy_gram = np.diag([row.n_rows for row in period_sums]) - np.array(
            [row.overlap for row in period_sums]
        )
        totals = np.array([row.totals for row in period_sums])
        products = np.sum([row.products for row in period_sums], axis=0)
        residual_products = (
            products
            - totals[:, 0] @ np.linalg.pinv(dummy_gram, 1e-10, hermitian=True) @ totals
        )
        rounding_error = _EPSILON * sum(row.magnitude for row in period_sums)
        if residual_products[0] > _EPSILON * max(products[0], rounding_error):
            slopes = residual_products[1:] / residual_products[0]
    counts = (
        sum(row.n_rows for row in period_sums),
        sum(row.n_new_units for row in period_sums),
        len(period_sums),
    )
    return create_local_df(
        panel_df.sparkSession,
        [(*estimate, *counts) for estimate in zip(outcomes, slopes)],
        "outcome STRING, slope DOUBLE, n_rows BIGINT, n_units BIGINT, n_periods BIGINT",
    )


def _collect_period_sums(
    panel_df: DataFrame, unit_col: str, period_col: str, columns: Sequence[str]
) -> list[Row]:
    """Demean the columns by unit and collect their sums, one row per period in sorted order.

    ``totals`` sums each column and ``products`` its product with the first. ``overlap`` counts the
    units shared with each period, weighting a unit observed in ``k`` periods by ``1 / k``.
    """
    unit_window = Window.partitionBy(unit_col)
    demeaned_df = materialize(
        panel_df.select(
            F.col(period_col).alias("period"),
            F.collect_list(period_col).over(unit_window).alias("periods"),
            F.array(
                [F.col(name) - F.avg(name).over(unit_window) for name in columns]
            ).alias("centred"),
            F.col(columns[0]).alias("level"),
        )
    )
    periods = sorted(
        row.period for row in demeaned_df.select("period").distinct().collect()
    )
    overlap_exprs = (
        f"sum(int(array_contains(periods, {literal(period)})) / size(periods))"
        for period in periods
    )
    indices = range(len(columns))
    sums_df = demeaned_df.groupBy("period").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(period = array_min(periods)) AS n_new_units"),
        F.expr("sum(level * level) AS magnitude"),
        F.expr(array_of(overlap_exprs)).alias("overlap"),
        F.expr(array_of(f"sum(centred[{i}])" for i in indices)).alias("totals"),
        F.expr(array_of(f"sum(centred[0] * centred[{i}])" for i in indices)).alias(
            "products"
        ),
    )
    return sorted(sums_df.collect())
