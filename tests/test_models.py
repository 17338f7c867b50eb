"""Tests that evaluate model predictions on held-out rows against simple baselines."""

import random
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path
from statistics import harmonic_mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from landfall import runtime
from landfall.plans.cleaning.arrivals import to_entries
from landfall.plans.models.forecast import forecast_arrivals, forecast_daily_arrivals
from landfall.plans.models.missing_values import (
    classify_business_visa,
    impute_missing_age,
)
from landfall.plans.persons import cohort_search, matching
from landfall.plans.persons.matching import (
    resolve_persons,
    match_persons_without_ids,
    person_match_accuracy,
    evaluate_matches,
)
from landfall.runtime import default_options, materialize
from tests.comparing import (
    assert_rows,
    run_reference_statement,
    collect_rows,
    to_pandas,
)
from tests.datasets import make_arrival, create_raw_df, write_raw_tables


def _area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_age_imputation_mae_beats_origin_mean_baseline(spark, sample_data):
    train_pdf = run_reference_statement("travellers", sample_data).query(
        "year < 2016 and 0 <= age <= 110"
    )
    test_pdf = to_pandas(impute_missing_age(spark, sample_data)).query(
        "0 <= age <= 110"
    )
    baseline = test_pdf.origin.map(train_pdf.groupby("origin").age.mean()).fillna(
        train_pdf.age.mean()
    )
    assert (test_pdf.predicted_age - test_pdf.age).abs().mean() < (
        baseline - test_pdf.age
    ).abs().mean()


def test_business_visa_auc_beats_origin_rate_baseline(spark, sample_data):
    train_pdf = run_reference_statement("entries", sample_data).dropna(
        subset=["year", "visa"]
    )
    train_pdf = train_pdf[train_pdf.year < 2016].assign(
        business=lambda pdf: pdf.visa == 1
    )
    test_pdf = to_pandas(classify_business_visa(spark, sample_data)).dropna(
        subset="visa"
    )
    origin_rates = train_pdf.groupby("origin").business.mean()
    baseline = test_pdf.origin.map(origin_rates).fillna(train_pdf.business.mean())
    is_business = test_pdf.visa == 1
    assert (
        _area_under_curve(test_pdf.p_business, is_business)
        > _area_under_curve(baseline, is_business) + 0.1
    )
    assert test_pdf.p_business.mean() == pytest.approx(is_business.mean(), abs=0.02)


def test_every_eligible_edge_case_row_gets_a_prediction(spark, odd_data):
    entries_pdf = run_reference_statement("entries", odd_data)
    scores_pdf = to_pandas(classify_business_visa(spark, odd_data))
    assert (
        len(scores_pdf)
        == (entries_pdf.year.eq(2016).fillna(False) | entries_pdf.visa.isna()).sum()
    )
    assert scores_pdf.p_business.between(0, 1).all()

    rejected_pdf = run_reference_statement("rejected_travellers", odd_data)
    n_travellers_2016 = (
        run_reference_statement("travellers", odd_data).year.eq(2016).sum()
    )
    ages_pdf = to_pandas(impute_missing_age(spark, odd_data))
    assert len(ages_pdf) == n_travellers_2016 + rejected_pdf.reason.eq("null_age").sum()
    assert ages_pdf.predicted_age.between(0, 110).all()


def test_predictions_are_null_only_without_training_rows(spark, tmp_path):
    no_training_dir = write_raw_tables(
        tmp_path / "untrained", arrivals=[make_arrival(1)]
    )
    assert impute_missing_age(spark, no_training_dir).first().predicted_age is None
    assert classify_business_visa(spark, no_training_dir).first().p_business is None

    one_row_dir = write_raw_tables(
        tmp_path / "one",
        arrivals=[make_arrival(1), make_arrival(2, i94yr=2015, i94bir=50)],
    )
    assert impute_missing_age(
        spark, one_row_dir
    ).first().predicted_age == pytest.approx(50)
    assert classify_business_visa(spark, one_row_dir).first().p_business == 1


def test_returning_traveller_age_is_imputed_from_earlier_entries_only(spark, tmp_path):
    arrivals = [
        make_arrival(1, i94yr=2013, i94bir=60, admnum=7),
        make_arrival(2, i94yr=2015, i94bir=20, admnum=8),
        make_arrival(3, i94yr=2015, i94bir=40, admnum=8),
        make_arrival(4, i94bir=5, admnum=7),
        make_arrival(5, i94bir=None, admnum=7),
        make_arrival(6, i94bir=99, admnum=8),
    ]
    imputed_df = impute_missing_age(
        spark, write_raw_tables(tmp_path, arrivals=arrivals)
    )
    assert_rows(
        imputed_df.select("cicid", "predicted_age"), [(4, 63.0), (5, 63.0), (6, 40.0)]
    )


def test_forecast_beats_trailing_four_week_mean(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    travellers_pdf = run_reference_statement("travellers", data_dir)
    recent_pdf = travellers_pdf[
        travellers_pdf.arrived_on.between("2016-11-06", "2016-12-03")
    ]
    pdf = to_pandas(forecast_daily_arrivals(spark, data_dir))
    baseline = pdf.port.map(recent_pdf.port.value_counts() / 28).fillna(0)
    assert (
        np.square(pdf.forecast - pdf.actual).sum()
        < np.square(baseline - pdf.actual).sum()
    )


def test_forecast_covers_every_known_port_and_day(spark, data_dir):
    travellers_pdf = run_reference_statement("travellers", data_dir).dropna(
        subset=["port", "arrived_on"]
    )
    ports = travellers_pdf.port[travellers_pdf.arrived_on <= "2016-12-03"].unique()
    daily_counts = (
        travellers_pdf.groupby(["port", travellers_pdf.arrived_on.dt.date])
        .size()
        .to_dict()
    )
    port_days = [(port, date(2016, 12, day)) for port in ports for day in range(4, 32)]
    forecast_df = forecast_daily_arrivals(spark, data_dir)
    assert_rows(
        forecast_df.drop("forecast"),
        [(*key, daily_counts.get(key, 0)) for key in port_days],
    )
    assert to_pandas(forecast_df).forecast.between(0, 1e9).all()


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    cutoff_date = date(2016, 12, 3)
    days_df = spark.range(-28, 700).selectExpr(
        "'P' port", f"DATE '{cutoff_date}' - int(id) arrived_on"
    )
    arrivals_df = days_df.selectExpr(
        "*", "explode(sequence(1, if(weekday(arrived_on) = 0, 20, 10)))"
    )
    forecast_df = forecast_arrivals(arrivals_df, cutoff_date, weeks=1).select(
        "day", "forecast"
    )
    expected = [
        (cutoff_date + timedelta(offset), 20 if offset == 2 else 10)
        for offset in range(1, 8)
    ]
    assert_rows(forecast_df, expected, tolerance=0.02)
    history_only_df = forecast_arrivals(
        arrivals_df.where(arrivals_df.arrived_on <= cutoff_date), cutoff_date, 1
    )
    assert_rows(history_only_df.select("day", "forecast"), collect_rows(forecast_df))


def test_forecast_uses_fifth_year_of_history(spark):
    cutoff_date = date(2016, 12, 3)
    days_df = spark.range(6 * 366).selectExpr(
        "id", "'P' port", f"DATE '{cutoff_date}' - int(id) arrived_on"
    )

    def forecast_first_day(historical_peak: int) -> float:
        count_expr = f"if(id BETWEEN 1819 AND 1825, {historical_peak}, 10)"
        arrivals_df = days_df.selectExpr("*", f"explode(sequence(1, {count_expr}))")
        return (
            forecast_arrivals(arrivals_df, cutoff_date, weeks=1)
            .orderBy("day")
            .first()
            .forecast
        )

    assert [forecast_first_day(10), forecast_first_day(60)] == pytest.approx(
        [10, 20], rel=0.05
    )


def test_rare_attributes_link_trips_unless_date_ranges_are_nested(spark):
    # Synthetic data: many travellers with identical attributes, plus four trips from one rare origin.
    background = [
        make_arrival(100 + n, i94res=101, arrdate=20460 + n, depdate=20460 + n)
        for n in range(300)
    ]
    rare_attrs = {"i94cit": 555, "i94res": 555, "i94bir": 71}
    trips = [
        make_arrival(1, arrdate=20460, depdate=20465, **rare_attrs),
        make_arrival(2, "BBB", arrdate=20500, depdate=20520, **rare_attrs, gender=None),
        make_arrival(3, arrdate=20510, depdate=20512, **rare_attrs),
        make_arrival(4, arrdate=20830, **rare_attrs | {"i94bir": 72}),
    ]
    entries_df = to_entries(
        create_raw_df(spark, "arrivals", [*background, *trips, trips[0], {}])
    )
    matches_pdf = to_pandas(resolve_persons(entries_df))
    ids_by_person = matches_pdf.groupby("person_id").cicid.apply(sorted)
    assert sorted(ids for ids in ids_by_person if len(ids) > 1) == [[1, 1, 2], [3, 4]]
    assert len(matches_pdf) == 306


def test_rare_route_links_trips_with_common_attributes(spark):
    # Synthetic data: thousands of travellers with identical attributes; two each make three trips on a unique route.
    background = [
        make_arrival(100 + n, i94res=101, arrdate=20460 + n // 10, airline="BIG")
        for n in range(3000)
    ]
    repeat_trips = [
        make_arrival(
            first_id + trip, port, i94res=101, arrdate=20470 + 30 * trip, airline=port
        )
        for first_id, port in [(1, "BBB"), (4, "CCC")]
        for trip in range(3)
    ]
    matches_pdf = to_pandas(
        resolve_persons(
            to_entries(create_raw_df(spark, "arrivals", [*background, *repeat_trips]))
        )
    )
    ids_by_person = matches_pdf.groupby("person_id").cicid.apply(sorted)
    assert sorted(ids for ids in ids_by_person if len(ids) > 1) == [
        [1, 2, 3],
        [4, 5, 6],
    ]
    assert matches_pdf.best_score.isna().sum() == 1


def test_links_trips_despite_intervening_travellers_on_same_route(spark):
    # Synthetic data: background travellers, plus a woman whose two trips are separated by five men on her route.
    background = [
        make_arrival(100 + n, i94res=101, arrdate=20460 + n, gender="MF"[n % 2])
        for n in range(300)
    ]
    rare_attrs = {"i94cit": 555, "i94res": 555, "i94bir": 71}
    trips = [
        make_arrival(
            n, arrdate=20460 + 5 * n, depdate=20461 + 5 * n, gender=gender, **rare_attrs
        )
        for n, gender in enumerate("FMMMMMF")
    ]
    entries_df = to_entries(create_raw_df(spark, "arrivals", [*background, *trips]))
    ids_by_person = (
        to_pandas(resolve_persons(entries_df)).groupby("person_id").cicid.apply(sorted)
    )
    assert sorted(ids for ids in ids_by_person if len(ids) > 1) == [
        [0, 6],
        [1, 2, 3, 4, 5],
    ]


def test_scores_and_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(matching, "_SPAN_TRIPS", 37)
    # Synthetic data: three cohorts with random dates and attributes, including nulls.
    rng = random.Random(0)
    field_values = {
        "gender": "MF",
        "i94port": "ABC",
        "airline": "DEFG",
        "i94addr": "HIJKL",
    }
    rows = [
        make_arrival(
            n,
            arrdate=day,
            depdate=rng.choice([None, day + 1, day + 9]),
            i94res=101 + n % 3,
        )
        | {name: rng.choice([None, *values]) for name, values in field_values.items()}
        for n, day in enumerate(rng.choices(range(20460, 20800), k=400))
    ]
    matches_df = materialize(
        resolve_persons(
            to_entries(create_raw_df(spark, "arrivals", rows)), min_score=0.01
        )
    )
    trips = sorted(
        matching._build_trips(matches_df).collect(),
        key=lambda trip: (trip.arrived_on, trip.entry_id),
    )

    def compute_match_odds(later, earlier) -> float:
        odds = (
            np.exp(-(later.arrived_on - earlier.arrived_on).days / 140)
            / 140
            / later.strangers
        )
        for field, (repeat_prob, _) in matching._COMPARISON_FIELDS.items():
            if None not in (later[field], earlier[field]):
                odds *= (
                    1
                    - repeat_prob
                    + repeat_prob
                    * (later[field] == earlier[field])
                    / later[f"{field}_share"]
                )
        return odds

    def has_date_conflict(later, earlier) -> bool:
        is_nested = (later.departed_on or date.max) <= (earlier.departed_on or date.min)
        return is_nested or later.arrived_on == earlier.arrived_on

    best_scores = {}
    candidates = []
    link_scores = {}
    matched_previous_ids = set()
    for index, later in enumerate(trips):
        cohort = [trip for trip in trips[:index] if trip.residence == later.residence]
        conflict_penalty = (
            0.1 if any(has_date_conflict(later, trip) for trip in cohort) else 1
        )
        scores = [
            1 - 1 / (1 + conflict_penalty * compute_match_odds(later, trip))
            for trip in cohort
        ]
        best_scores[later.entry_id] = max(scores, default=None)
        for score, trip in zip(scores, cohort):
            if score >= 0.01 and (
                score == max(scores) or not has_date_conflict(later, trip)
            ):
                candidates.append((score, later.entry_id, trip.entry_id))
    for score, entry_id, previous_id in sorted(candidates, reverse=True):
        if entry_id not in link_scores and previous_id not in matched_previous_ids:
            link_scores[entry_id] = score
            matched_previous_ids.add(previous_id)
    assert any(score < best_scores[entry_id] for entry_id, score in link_scores.items())
    expected = [
        (entry_id, score, link_scores.get(entry_id))
        for entry_id, score in best_scores.items()
    ]
    assert_rows(matches_df.select("entry_id", "best_score", "score"), expected)


def _random_entries(spark, n_entries: int, n_days: int):
    # Synthetic data: unevenly sized cohorts with random dates and attributes, plus some exact duplicates.
    rng = random.Random(1)
    field_values = {"gender": "MF", "i94port": "ABC", "airline": "DE", "i94addr": "HIJ"}
    rows = [
        make_arrival(n, arrdate=day, depdate=rng.choice([None, day + 1, day + 9]))
        | {"i94res": rng.choice([None, 101, 102, 102, 102, 103, 104, 104, 104])}
        | {name: rng.choice([None, *values]) for name, values in field_values.items()}
        for n, day in enumerate(rng.choices(range(20460, 20460 + n_days), k=n_entries))
    ]
    return to_entries(create_raw_df(spark, "arrivals", [*rows, *rows[:20], {}]))


def test_splitting_large_cohorts_preserves_matches_and_tie_breaking(spark, monkeypatch):
    entries_df = _random_entries(spark, n_entries=360, n_days=30)
    with default_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        monkeypatch.setattr(cohort_search, "_PAIRS_AT_ONCE", 50)
        unsplit_rows = resolve_persons(entries_df, min_score=0.002).collect()
    assert {row.contested for row in unsplit_rows if row.score} == {False, True}
    assert any(row.score < row.best_score for row in unsplit_rows if row.score)

    monkeypatch.setattr(matching, "_LARGE_COHORT_ENTRIES", 80)
    monkeypatch.setattr(matching, "_SPAN_TRIPS", 37)
    monkeypatch.setattr(matching, "_BROADCAST_COUNTS", 3)
    assert_rows(
        resolve_persons(entries_df, min_score=0.002),
        [tuple(row) for row in unsplit_rows],
    )


def test_matching_materializes_few_rows_per_entry(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(matching, "materialize", spy_materialize)
    n_entries = len(
        resolve_persons(_random_entries(spark, n_entries=1000, n_days=300)).collect()
    )
    assert sum(df.count() for df in materialized_dfs) < 3 * n_entries


def test_matching_disk_usage_per_entry_is_bounded(spark, tmp_path, monkeypatch):
    # Synthetic data: 200 cohorts with arrival dates spread across the year.
    n_entries = 100_000
    overrides = {
        "cicid": F.expr("id"),
        "origin": F.expr("int(id % 200)"),
        "arrived_on": F.expr("DATE '2016-01-01' + pmod(hash(id), 365)"),
    }
    template_df = to_entries(create_raw_df(spark, "arrivals", [make_arrival(1)]))
    entries_df = (
        spark.range(n_entries, numPartitions=1)
        .crossJoin(template_df)
        .withColumns(overrides)
        .drop("id")
    )
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for directory in (tmp_path, *local_dirs)
            for path in Path(directory).glob("*/*")
        ):
            # Spark may clean up shuffle files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    initial_sizes = get_file_sizes()
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    matches_df = resolve_persons(entries_df)
    assert matches_df.where("best_score IS NOT NULL").count() == n_entries - 200
    assert (
        sum(
            size for path, size in get_file_sizes().items() if path not in initial_sizes
        )
        < 15 * n_entries
    )


def test_exact_duplicates_do_not_affect_matches(spark):
    entries_df = _random_entries(spark, n_entries=100, n_days=300)
    initial_tables = spark.catalog.listTables()
    expected = collect_rows(resolve_persons(entries_df.distinct(), min_score=0.01))
    assert_rows(resolve_persons(entries_df, min_score=0.01).distinct(), expected)
    assert spark.catalog.listTables() == initial_tables


def test_entry_ids_distinguish_null_positions(spark):
    entries_df = to_entries(
        create_raw_df(
            spark, "arrivals", [{"i94cit": 101}, {"i94res": 101}, {"i94bir": 101}]
        )
    )
    assert resolve_persons(entries_df).select("entry_id").distinct().count() == 3


def test_matching_assigns_every_entry_to_one_person(spark, data_dir):
    matches_pdf = to_pandas(match_persons_without_ids(spark, data_dir))
    trips_pdf = matches_pdf.groupby(
        ["entry_id", "person_id"], as_index=False
    ).score.max()
    assert len(matches_pdf) == len(run_reference_statement("entries", data_dir))
    assert trips_pdf.entry_id.is_unique
    assert (trips_pdf.score.isna() == (trips_pdf.entry_id == trips_pdf.person_id)).all()


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def accuracies(request, spark, data_root):
    """Return precision and recall on held-out file numbers for the matcher and an exact-match baseline."""
    matches_df = materialize(
        match_persons_without_ids(spark, str(data_root / request.param))
    )
    baseline_id_expr = "to_json((origin, residence, gender, year - age)) AS person_id"
    dated_df = matches_df.where("arrived_on IS NOT NULL")
    cohorts_df = dated_df.selectExpr(
        "origin", "residence", "visa", "year(arrived_on) - bigint(age)"
    )
    return {
        "all": evaluate_matches(matches_df).first(),
        "uncontested": evaluate_matches(matches_df.where("NOT contested")).first(),
        "grouping": evaluate_matches(
            matches_df.selectExpr("entry_id", "insnum", baseline_id_expr)
        ).first(),
        "n_uncompared": dated_df.where("best_score IS NULL")
        .select("entry_id")
        .distinct()
        .count(),
        "n_cohorts": cohorts_df.distinct().count(),
    }


def test_matching_beats_exact_match_baseline(accuracies):
    metrics = accuracies["all"]
    baseline = accuracies["grouping"]
    assert (
        accuracies["uncontested"].precision
        > metrics.precision
        > max(0.5, baseline.precision)
    )
    assert harmonic_mean(metrics[-2:]) > harmonic_mean(baseline[-2:])


def test_only_first_entry_per_cohort_has_no_candidates(accuracies):
    assert accuracies["n_uncompared"] == accuracies["n_cohorts"]


def test_accuracy_is_null_for_empty_input(spark, empty_data):
    assert_rows(person_match_accuracy(spark, empty_data), [(0, 0, 0, None, None)])
