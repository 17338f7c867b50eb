"""Bootstrap intervals and permutation tests. Seeds are derived from the data, so results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, count, product
from math import ceil, gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.measures import herfindahl
from landfall.functions.sql import array_of
from landfall.operators.moments import Moments, compute_moments
from landfall.operators.ordering import with_position
from landfall.runtime import materialize, register_pickle_by_value, create_local_df

_DRAWS_PER_BATCH = 1_000_000
_TRIALS_PER_ASSIGNMENT = 500
_TIE_TOLERANCE = 1e-10


def bootstrap_concentration_intervals(
    counts_df: DataFrame,
    keys: Sequence[str],
    confidence_level: float = 0.95,
    n_resamples: int = 1_000,
) -> DataFrame:
    """Compute each group's ``n_rows`` and ``concentration``, with a percentile bootstrap interval.

    ``counts_df`` has one row with a count ``n`` per group and category. Sampling a group's rows with
    replacement is equivalent to one multinomial draw over these counts, so the cost does not depend
    on the underlying row count. The interval runs from ``ci_low`` to ``ci_high``.
    """

    @F.pandas_udf("ci_low DOUBLE, ci_high DOUBLE")
    def compute_interval(groups: pd.Series) -> pd.DataFrame:
        quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
        bounds = [
            np.quantile(_bootstrap_herfindahl(counts, n_resamples), quantiles)
            for counts in groups
        ]
        return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])

    register_pickle_by_value()
    groups_df = counts_df.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        herfindahl("n").alias("concentration"),
        F.sort_array(F.collect_list("n")).alias("sizes"),
    )
    # The rows are small but CPU-intensive, so set the partition count explicitly instead of by data size.
    groups_df = groups_df.repartition(
        counts_df.sparkSession.sparkContext.defaultParallelism
    )
    intervals_df = groups_df.withColumn("interval", compute_interval("sizes"))
    return intervals_df.select(*keys, "n_rows", "concentration", "interval.*")


def _bootstrap_herfindahl(counts: np.ndarray, n_resamples: int) -> np.ndarray:
    rng = np.random.default_rng(counts)
    total = counts.sum()
    batch_size = max(_DRAWS_PER_BATCH // len(counts), 1)
    batches = (
        rng.multinomial(total, counts / total, min(batch_size, n_resamples - offset))
        for offset in range(0, n_resamples, batch_size)
    )
    return np.concatenate([np.square(batch / total).sum(axis=1) for batch in batches])


def permutation_test(
    df: DataFrame,
    features: Sequence[str],
    n_trials: int = 20_000,
    block_rows: int = 2_048,
) -> DataFrame:
    """Compute Pearson's ``r`` and its two-sided permutation ``p_value`` for each pair of features.

    Input rows must be distinct and have no null features. A trial permutes all rows in two steps:
    the two sides of a pair are assigned independently to equal-sized blocks of at most
    ``block_rows``, and one side is permuted within each block. Blocks are reassigned every few
    hundred trials, so any two rows can be paired. Both statistics are null for a constant feature.
    """
    df = materialize(df)
    moments = compute_moments(df, features)
    pairs = list(combinations(range(len(features)), 2))
    results = {}
    if testable_pairs := [
        (i, j) for i, j in pairs if moments.deviation[i] and moments.deviation[j]
    ]:
        blocks_df = _assign_blocks(
            df, features, moments.n, ceil(moments.n / block_rows), n_trials
        )
        permuted_df = _compute_permuted_correlations(
            blocks_df, features, moments, testable_pairs, n_trials
        )
        # Round because the last digits depend on Spark's floating-point summation order.
        observed_r = [
            round(float(moments.correlation[pair]), 12) for pair in testable_pairs
        ]
        is_as_extreme = (
            F.abs("r") >= F.abs(F.get(F.lit(observed_r), "pair")) - _TIE_TOLERANCE
        )
        p_values = (
            permuted_df.groupBy("pair").agg(F.avg(is_as_extreme.cast("int"))).collect()
        )
        results = {
            testable_pairs[pair]: (observed_r[pair], p_value)
            for pair, p_value in p_values
        }
    return create_local_df(
        df.sparkSession,
        [
            (features[i], features[j], moments.n, *results.get((i, j), (None, None)))
            for i, j in pairs
        ],
        "feature_x STRING, feature_y STRING, n_rows BIGINT, r DOUBLE, p_value DOUBLE",
    )


def _assign_blocks(
    df: DataFrame, features: Sequence[str], n: int, n_blocks: int, n_trials: int
) -> DataFrame:
    """Assign each row a ``block`` per trial batch (``first_trial``) and side (``moved`` or fixed).

    The rows are numbered once in random order, and each assignment applies its own affine
    permutation to those numbers. Both sides of a block therefore have the same number of rows.
    """
    rng = np.random.default_rng(n)

    def build_permutation_sql(first_trial: int, is_permuted: bool) -> str:
        stride = next(
            step
            for step in count(int(rng.integers(min(n, 2**62 // n))))
            if gcd(step, n) == 1
        )
        return f"({first_trial} AS first_trial, {is_permuted} AS moved, {stride}L AS a, {rng.integers(n)}L AS b)"

    assignments = [
        build_permutation_sql(*side)
        for side in product(range(0, n_trials, _TRIALS_PER_ASSIGNMENT), (False, True))
    ]
    hashed_df = df.select(*features, F.xxhash64(*df.columns).alias("_draw"))
    numbered_df = with_position(hashed_df, ["_draw", *features]).select(
        "position", F.struct(*features).alias("row")
    )
    replicated_df = numbered_df.selectExpr("*", f"inline({array_of(assignments)})")
    block_expr = f"(a * position + b) % {n} % {n_blocks} AS block"
    return replicated_df.selectExpr("row.*", "first_trial", "moved", block_expr)


def _compute_permuted_correlations(
    blocks_df: DataFrame,
    features: Sequence[str],
    moments: Moments,
    pairs: Sequence[tuple[int, int]],
    n_trials: int,
) -> DataFrame:
    """Compute ``r`` for each ``trial`` and ``pair`` index by summing the per-block partial results."""

    def permute_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, first_trial = key
        trial_ids = np.arange(
            first_trial, min(first_trial + _TRIALS_PER_ASSIGNMENT, n_trials)
        )
        z_scores = moments.standardize(
            block.sort_values(["moved", *features])[list(features)].to_numpy(float)
        )
        fixed, permuted = np.split(z_scores.T, 2, axis=1)
        indices = np.tile(np.arange(len(block) // 2), (len(trial_ids), 1))
        permutations = np.random.default_rng(key).permuted(indices, axis=1)
        return pd.concat(
            pd.DataFrame(
                {
                    "trial": trial_ids,
                    "pair": pair,
                    "part": permuted[j][permutations] @ fixed[i] / moments.n,
                }
            )
            for pair, (i, j) in enumerate(pairs)
        )

    register_pickle_by_value()
    # The rows are small but CPU-intensive, so set the partition count explicitly instead of by data size.
    n_partitions = int(blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = blocks_df.repartition(n_partitions, "block", "first_trial").groupBy(
        "block", "first_trial"
    )
    partials_df = grouped.applyInPandas(
        permute_block, "trial BIGINT, pair INT, part DOUBLE"
    )
    return partials_df.groupBy("trial", "pair").agg(F.sum("part").alias("r"))
