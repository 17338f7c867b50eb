"""Tests for mixing sources to target weights with Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    temperature_weights,
)
from landfall.runtime import create_local_df
from tests.comparing import assert_rows, collect_rows, to_pandas
from tests.llm.samples import get_executed_plan


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = "CASE WHEN id < 24000 THEN 'web' WHEN id < 28000 THEN 'spam' WHEN id < 29000 THEN 'books' END"
    return spark.range(30_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def test_poisson_quantile_matches_reference_inverse_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if mean
            else 0
        )

    cases = [
        (u, mean)
        for u in (1e-9, 0.1, 0.5, 0.93, 1 - 1e-7)
        for mean in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    cases_df = create_local_df(spark, cases, "u DOUBLE, mean DOUBLE")
    actual_df = cases_df.withColumn("k", poisson_quantile(F.col("u"), F.col("mean")))
    assert_rows(actual_df, [(*case, reference_quantile(*case)) for case in cases])


def test_sampling_rates_reflect_weights_and_source_sizes(skewed):
    rates_df = compute_sampling_rates(
        skewed, fixed_weights({"web": 2, "books": 1, None: 1, "absent": 9}), epochs=2
    )
    expected = [
        ("web", 0.5, 1.25),
        ("books", 0.25, 15.0),
        (None, 0.25, 15.0),
        ("spam", 0.0, 0.0),
    ]
    assert_rows(rates_df.drop("size"), expected)
    assert_rows(
        compute_sampling_rates(skewed, temperature_weights(1)).select("rate"),
        [(1.0,)] * 4,
    )
    assert mix_sources(skewed, fixed_weights({})).isEmpty()


def test_mix_matches_target_weights_with_poisson_counts_in_random_order(skewed):
    mixed_df = mix_sources(skewed, fixed_weights({"web": 0.6, "books": 0.3, None: 0.1}))
    assert "Python" not in get_executed_plan(
        mixed_df
    ) and "Arrow" not in get_executed_plan(mixed_df)
    mixed_pdf = to_pandas(mixed_df).fillna("none")
    for subset in (mixed_pdf, mixed_pdf[:5000], mixed_pdf[-5000:]):
        shares = subset.source.value_counts(normalize=True).to_dict()
        assert shares == pytest.approx(
            {"web": 0.6, "books": 0.3, "none": 0.1}, abs=0.025
        )
    counts = np.bincount(mixed_pdf.doc_id[mixed_pdf.source == "web"], minlength=24_000)
    assert (counts.mean(), counts.var()) == pytest.approx((0.75, 0.75), abs=0.03)


def test_output_depends_on_seed_but_not_partitioning(skewed):
    baseline, repartitioned = (
        collect_rows(mix_sources(df, temperature_weights(0.5)))
        for df in (skewed, skewed.repartition(5))
    )
    assert (
        baseline
        == repartitioned
        != collect_rows(mix_sources(skewed, temperature_weights(0.5), seed=1))
    )


def test_edge_case_rows_are_replicated_intact(odd_docs):
    mixed_df = mix_sources(odd_docs, temperature_weights(1), epochs=20, size=F.lit(1))
    assert mixed_df.columns == [*odd_docs.columns, "shuffle_key"]
    copy_counts = Counter(collect_rows(mixed_df.drop("copy", "shuffle_key")))
    assert copy_counts.keys() == set(collect_rows(odd_docs.drop("copy")))
    assert_rows(
        mixed_df.where("copy = 0").drop("copy", "shuffle_key"),
        collect_rows(odd_docs.drop("copy")),
    )


def test_empty_input_or_all_null_text_returns_no_rows(no_docs, odd_docs):
    assert mix_sources(no_docs, temperature_weights(0.5)).isEmpty()
    assert mix_sources(odd_docs.where("text IS NULL"), temperature_weights(0)).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"web": -1})
