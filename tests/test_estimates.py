"""Tests for sketches, resampling, regression and clustering against brute-force results on collected rows."""

from itertools import permutations
from math import ceil

import numpy as np
import pandas as pd
import pytest

from landfall.operators.clustering import cluster_vectors
from landfall.operators.regression import (
    fit_least_squares,
    logistic_probability,
    fit_two_way_fixed_effects,
)
from landfall.operators.resampling import (
    bootstrap_concentration_intervals,
    permutation_test,
)
from landfall.plans.diversity import correlations, origins, profiles
from landfall.plans.longitudinal import effects
from landfall.plans.quality.arrival_checks import ID_COLUMNS, approx_uniqueness_report
from landfall.runtime import create_local_df
from tests.comparing import (
    assert_rows,
    run_reference_statement,
    collect_rows,
    to_pandas,
)


def test_approx_median_age_is_within_rank_tolerance(spark, data_dir):
    travellers = run_reference_statement("travellers", data_dir).fillna({"port": ""})
    actual = collect_rows(profiles.approx_median_age(spark, data_dir))
    assert len(actual) == travellers.port.nunique()
    for port, n, median in actual:
        ages = sorted(travellers.age[travellers.port == (port or "")])
        median_rank = ceil(n / 2) - 1
        rank_tolerance = ceil(n / 10_000)
        assert n == len(ages)
        assert (
            median
            in ages[
                max(median_rank - rank_tolerance, 0) : median_rank + rank_tolerance + 1
            ]
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    values = run_reference_statement("arrival_values", data_dir)
    periods = {"all": values} | {
        str(year): rows for year, rows in values.groupby("i94yr")
    }
    actual = collect_rows(approx_uniqueness_report(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (p, c) for p in periods for c in ID_COLUMNS
    )
    for period, column, n_valid, estimate in actual:
        exact = periods[period][column].nunique()
        assert n_valid == periods[period][column].count()
        assert abs(estimate - exact) <= 0.05 * exact
        assert estimate <= n_valid


def test_intervals_match_larger_bootstrap_and_are_deterministic(spark, data_dir):
    counts = run_reference_statement("port_origin_counts", data_dir)
    actual = collect_rows(origins.origin_diversity_intervals(spark, data_dir))
    assert len(actual) == counts.port.nunique()
    for port, n, index, low, high in actual:
        shares = counts.share[counts.port == port].to_numpy()
        replicates = np.square(
            np.random.default_rng(1).multinomial(n, shares, 10_000) / n
        ).sum(axis=1)
        assert index == pytest.approx(np.square(shares).sum())
        assert 0 < low <= high <= 1
        if n >= 100:
            assert [low, high] == pytest.approx(
                np.quantile(replicates, [0.025, 0.975]), abs=replicates.std()
            )
    assert_rows(
        origins.origin_diversity_intervals(spark, data_dir), actual, tolerance=0
    )


def test_bootstrap_intervals_scale_to_very_large_groups(spark):
    counts_df = create_local_df(
        spark, [("one", 7), ("huge", 10**12), ("huge", 10**12)], "g STRING, n LONG"
    )
    expected = [("one", 7, 1.0, 1.0, 1.0), ("huge", 2 * 10**12, 0.5, 0.5, 0.5)]
    assert_rows(bootstrap_concentration_intervals(counts_df, ["g"]), expected)


def test_permutation_test_matches_exact_enumeration(spark):
    x = np.array([1.0, 2, 2, 4, 9, 3])
    y = np.array([5.0, 5, 1, 8, 7, 5])
    df = create_local_df(
        spark, zip(range(6), x, y, [3.0] * 6), "id INT, x DOUBLE, y DOUBLE, z DOUBLE"
    )
    r = np.corrcoef(x, y)[0, 1]
    expected_p_value = np.mean(
        [
            abs(np.corrcoef(x, permuted_y)[0, 1]) >= r - 1e-12
            for permuted_y in permutations(y)
        ]
    )
    actual = collect_rows(permutation_test(df, ["x", "y", "z"]))
    assert actual[0] == (
        "x",
        "y",
        6,
        pytest.approx(r),
        pytest.approx(expected_p_value, abs=0.015),
    )
    assert actual[1:] == [("x", "z", 6, None, None), ("y", "z", 6, None, None)]
    assert collect_rows(permutation_test(df.repartition(3), ["x", "y", "z"])) == actual


def _permutation_p_value(x: np.ndarray, y: np.ndarray) -> float:
    x_centred = x - x.mean()
    rng = np.random.default_rng(2)
    null_statistics = np.array([x_centred @ rng.permutation(y) for _ in range(40_000)])
    return np.mean(np.abs(null_statistics) >= abs(x_centred @ y))


def test_blockwise_permutation_matches_full_permutation(spark):
    x, y = np.random.default_rng(5).exponential(size=(2, 2_000))
    df = create_local_df(spark, zip(x, y), "x DOUBLE, y DOUBLE")
    actual = permutation_test(df, ["x", "y"], block_rows=400).first()
    assert actual.p_value == pytest.approx(_permutation_p_value(x, y), abs=0.02)


@pytest.mark.parametrize("labelling", range(3))
def test_single_outlier_is_permuted_across_all_blocks(spark, labelling):
    y = np.random.default_rng(labelling).permutation(10_000) - 4999.5
    x = (y == 2750.5) * 1e6
    df = create_local_df(
        spark, zip(range(10_000), x, y), "label INT, x DOUBLE, y DOUBLE"
    )
    expected_p_value = np.mean(np.abs(y) >= 2750.5)
    assert permutation_test(df, ["x", "y"]).first().p_value == pytest.approx(
        expected_p_value, abs=0.012
    )


def test_permutation_test_on_analysis_table_matches_reference(spark, data_dir):
    table = run_reference_statement("port_city_table", data_dir).dropna(
        subset="race_diversity"
    )
    table = table.drop_duplicates(["port", "city", "state"])
    actual = collect_rows(correlations.correlation_permutation_test(spark, data_dir))
    assert len(actual) == 3
    for x, y, n, r, p_value in actual:
        assert n == len(table)
        if table.empty:
            assert r is None and p_value is None
        else:
            expected_p_value = _permutation_p_value(
                table[x].to_numpy(), table[y].to_numpy()
            )
            assert r == pytest.approx(table[x].corr(table[y]))
            assert p_value == pytest.approx(expected_p_value, abs=0.02)


def test_regression_matches_the_normal_equations(spark, data_dir):
    table = (
        run_reference_statement("port_city_table", data_dir).dropna().drop_duplicates()
    )
    table = table.assign(
        intercept=1, log_total_immigrants=np.log(table.total_immigrants)
    )
    terms = [
        "intercept",
        *profiles.CITY_FEATURES,
        "immigrants_median_age",
        "log_total_immigrants",
    ]
    x = table[terms].to_numpy(float)
    y = table.origins_diversity.to_numpy()
    n = len(table)
    expected = [(term, None, None, 0, None) for term in terms]
    if n:
        coefficients, (rss,), _, _ = np.linalg.lstsq(x, y)
        std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (n - 5))
        expected = [
            (*row, n, 1 - rss / n / y.var())
            for row in zip(terms, coefficients, std_errors)
        ]
    assert_rows(correlations.diversity_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    "n, columns",
    [
        (3, ["id AS a", "id * id AS b", "sin(id) AS y"]),
        (9, ["id AS a", "0.1D * id + 3 AS b", "sin(id) AS y"]),
        (9, ["id AS a", "0.1D AS b", "sin(id) AS y"]),
        (9, ["id AS a", "id * id AS b", "0.1D AS y"]),
    ],
    ids=["too few rows", "dependent terms", "constant term", "constant outcome"],
)
def test_degenerate_regression_returns_nulls(spark, n, columns):
    estimates_df = fit_least_squares(
        spark.range(n).selectExpr(columns), "y", ["a", "b"]
    )
    assert_rows(
        estimates_df, [(term, None, None, n, None) for term in ("intercept", "a", "b")]
    )


def test_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    panel = run_reference_statement("port_year_panel", data_dir).dropna(
        subset="race_diversity"
    )
    design = pd.get_dummies(
        panel[["race_diversity", "port", "year"]], columns=["port", "year"]
    )
    outcomes = np.column_stack(
        [panel.origins_diversity, np.log(panel.total_immigrants)]
    )
    slopes = (
        [None, None]
        if panel.empty
        else np.linalg.lstsq(design.to_numpy(float), outcomes)[0][0]
    )
    sample_sizes = len(panel), panel.port.nunique(), panel.year.nunique()
    expected = [
        (*estimate, *sample_sizes) for estimate in zip(effects.OUTCOMES, slopes)
    ]
    assert_rows(effects.panel_fixed_effects(spark, data_dir), expected)


@pytest.mark.parametrize(
    "predictor, slope",
    [("sin(id)", 2.0), ("sin(u) + cos(t)", None), ("0.1D * u", None), ("0D", None)],
)
def test_fixed_effects_on_two_disconnected_unbalanced_panels(spark, predictor, slope):
    cells_df = spark.range(24).selectExpr(
        "id", "id DIV 3 AS u", "id % 3 + if(id < 12, 0, 10) AS t"
    )
    panel_df = cells_df.where("id NOT IN (1, 2, 17)").selectExpr(
        "u", "t", f"{predictor} AS x"
    )
    panel_df = panel_df.selectExpr("*", "2 * x + u * u - sqrt(t) AS y")
    assert_rows(
        fit_two_way_fixed_effects(panel_df, "u", "t", "x", ["y"]),
        [("y", slope, 21, 8, 6)],
    )


@pytest.mark.parametrize("data_dir", ["sample_data", "odd_data"], indirect=True)
def test_propensity_scores_solve_the_likelihood_equations(spark, data_dir):
    city_years = run_reference_statement("city_year_profile", data_dir).set_index(
        ["city", "state"]
    )
    baseline = city_years[city_years.year == 2013].drop(
        columns="previous_race_diversity"
    )
    baseline = baseline.assign(
        drop=baseline.race_diversity
        - city_years[city_years.year == 2016].race_diversity
    )
    baseline = baseline.dropna().query("total_population > 0")
    actual = to_pandas(effects.city_propensity_scores(spark, data_dir)).set_index(
        ["city", "state"]
    )
    assert sorted(actual.index) == sorted(baseline.index)
    actual = actual.loc[baseline.index]
    assert (actual.treated == (baseline["drop"] > 0.05)).all()

    population = baseline.total_population.astype(float)
    covariates = [
        population * 0 + 1,
        baseline.residents_median_age,
        np.log(population),
        baseline.foreign_born / population,
    ]
    design = np.column_stack(covariates).astype(float)
    odds = actual.propensity / (1 - actual.propensity)
    assert design.T @ (actual.treated - actual.propensity) == pytest.approx(0, abs=1e-8)
    assert np.linalg.lstsq(design, np.log(odds))[1] == pytest.approx(0, abs=1e-16)


def test_diversity_drop_equal_to_threshold_is_untreated(spark):
    baseline_by_port = {"exact": 0.55, "more": 0.5501}
    rows = [
        (port, year, baseline if year == 2013 else 0.5, 0.3, 10)
        for port, baseline in baseline_by_port.items()
        for year in range(2013, 2017)
    ]
    schema = "port STRING, year INT, race_diversity DOUBLE, origins_diversity DOUBLE, total_immigrants LONG"
    changes_df = effects.compute_port_changes(create_local_df(spark, rows, schema))
    assert_rows(
        changes_df.select("port", "treated"), [("exact", False), ("more", True)]
    )
    assert_rows(effects.match_controls(changes_df), [("more", "exact", 2.0, 0.0, 0.0)])
    assert_rows(
        effects.match_controls(changes_df.where("treated")),
        [("more", None, None, 0.0, None)],
    )


def test_empty_input_returns_no_propensity_scores(spark, empty_data):
    assert effects.city_propensity_scores(spark, empty_data).isEmpty()


@pytest.mark.parametrize(
    "labels, expected",
    [
        ("0001 0111", [0.25, 0.75]),
        ("0000 1111", [None, None]),
        ("0101 1111", [None, None]),
        ("1111 1111", [None, None]),
    ],
    ids=["overlap", "separated", "half separated", "one class"],
)
def test_logistic_fit_with_redundant_predictors(spark, labels, expected):
    rows = [
        (float(x), label == "1")
        for x, group in enumerate(labels.split())
        for label in group
    ]
    df = create_local_df(spark, rows, "x DOUBLE, y BOOLEAN").selectExpr(
        "*", "3 * x again", "0.1D fixed"
    )
    predictions_df = df.select(
        "x", logistic_probability(df, "y", ["x", "again", "fixed"])
    )
    assert_rows(predictions_df.distinct(), zip([0.0, 1.0], expected))


def test_each_port_is_assigned_to_nearest_centroid(spark, data_dir):
    counts = run_reference_statement("port_origin_counts", data_dir)
    clustered_df = origins.cluster_ports_by_origin(spark, data_dir)
    actual = to_pandas(clustered_df).set_index("port").sort_index()
    vectors = counts.pivot(index="port", columns="origin", values="share").fillna(0)
    centroids = vectors.groupby(actual.cluster).mean()
    assert (
        actual.n_travellers.to_dict()
        == counts.groupby("port").n_travellers.sum().to_dict()
    )
    assert len(centroids) == min(5, len(vectors))
    for port, row in actual.iterrows():
        distances = np.sqrt(np.square(centroids - vectors.loc[port]).sum(axis=1))
        assert row.distance == pytest.approx(distances[row.cluster])
        assert row.distance <= distances.min() + 1e-6
        assert row.cluster == actual.index[actual.cluster == row.cluster].min()
    assert_rows(
        origins.cluster_ports_by_origin(spark, data_dir),
        collect_rows(clustered_df),
        tolerance=0,
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_vectors(spark, distinct):
    vectors_df = spark.range(12).selectExpr(
        "id", "0 AS axis", f"pow(10, id % {distinct}) AS value"
    )
    clustered_df = cluster_vectors(vectors_df, "id", "axis", "value", k=5)
    assert clustered_df.count() == 12
    assert clustered_df.select("cluster").distinct().count() == min(distinct, 5)
