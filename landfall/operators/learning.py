"""Additive models on categorical features, trained from a single aggregation pass.

A model is a small table with one *effect* per level of each feature, and rows are scored by joining to it.
Null and unseen levels have no effect. Effects of rare levels are shrunk towards zero by smoothing each
level with ``prior_weight`` pseudo-observations at the global mean.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.sql import literal
from landfall.runtime import materialize


def predict_probability(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
    prior_weight: int = 20,
) -> DataFrame:
    """Add the naive Bayes probability of a boolean label to ``df``, or null if there is no training data.

    A level's effect is its shift in the log-odds. Effects are additive, so avoid redundant
    features.
    """
    levels = train_df.groupingSets([[feature] for feature in features], *features)
    counts = materialize(
        levels.agg(F.count(label).alias("n"), F.count_if(label).alias("hits"))
    )
    base_rate = counts.selectExpr("try_divide(sum(hits), sum(n))").first()[0]
    if base_rate in (None, 0, 1):
        return df.withColumn(output_col, F.lit(base_rate).cast("double"))
    prior_log_odds = log(base_rate / (1 - base_rate))
    odds = f"(hits + {prior_weight * base_rate}D) / (n - hits + {prior_weight * (1 - base_rate)}D)"
    effects = counts.withColumn("effect", F.log(F.expr(odds)) - prior_log_odds)
    scored = _add_feature_effects(
        df, dict.fromkeys(features, effects), prior_log_odds, output_col
    )
    return scored.withColumn(output_col, 1 / (1 + F.exp(-F.col(output_col))))


def predict_number(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
    prior_weight: int = 10,
    n_iterations: int = 2,
) -> DataFrame:
    """Add the expected value of a numeric label to ``df``, or null if there is no training data.

    Uses ridge regression by backfitting: each feature in turn is fitted to the mean residual left by
    the others. Training runs on one aggregated row per combination of levels, so use only a few
    low-cardinality features.
    """
    totals = [
        F.count(label).alias("n"),
        F.sum(F.col(label).cast("double")).alias("total"),
    ]
    group_stats = materialize(train_df.groupBy(*features).agg(*totals))
    mean = group_stats.selectExpr("try_divide(sum(total), sum(n))").first()[0]
    if mean is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))

    effect_cols: dict[str, str] = {}
    for feature in list(features) * n_iterations:
        other_terms = [
            literal(mean),
            *(effect for other, effect in effect_cols.items() if other != feature),
        ]
        level_window = Window.partitionBy(feature)
        residual_sum = F.expr(
            f"sum(nvl2({feature}, total - n * ({' + '.join(other_terms)}), 0))"
        )
        effect_cols[feature] = f"{feature}_effect"
        smoothed_effect = residual_sum.over(level_window) / (
            F.sum("n").over(level_window) + prior_weight
        )
        group_stats = group_stats.withColumn(effect_cols[feature], smoothed_effect)
    levels = group_stats.groupingSets([[feature] for feature in features], *features)
    model = materialize(
        levels.agg(*(F.max(effect).alias(effect) for effect in effect_cols.values()))
    )
    effects = {
        feature: model.withColumnRenamed(effect_cols[feature], "effect")
        for feature in features
    }
    return _add_feature_effects(df, effects, mean, output_col)


def _add_feature_effects(
    df: DataFrame, effects: Mapping[str, DataFrame], intercept: float, output_col: str
) -> DataFrame:
    """Add ``output_col`` as the intercept plus the ``effect`` of each of the row's feature levels."""
    scored = df
    for feature, lookup in effects.items():
        scored = scored.join(
            lookup.selectExpr(feature, f"effect AS {feature}_effect"), feature, "left"
        )
    terms = [
        literal(intercept),
        *(f"coalesce({feature}_effect, 0)" for feature in effects),
    ]
    return scored.select(*df.columns, F.expr(" + ".join(terms)).alias(output_col))
