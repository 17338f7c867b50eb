"""Tests for raw value parsing, text helpers and aggregate measures."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.functions import values
from landfall.functions.measures import herfindahl
from landfall.functions.text import fold_spelling, split_part
from landfall.runtime import default_options, create_local_df
from tests.comparing import collect_rows

NON_FINITE_CASES = dict.fromkeys([None, math.nan, math.inf, -math.inf])
MALFORMED_CASES = dict.fromkeys(
    [None, "", " ", "n/a", "1,200", "1e3", "7\n", "\t7", "- 7", ".5", "5.", "٣"]
)

CASES = {
    values.whole_number: {1.9: 1, -1.9: -1, 2.0**31 - 0.5: 2**31 - 1, 2.0**31: None}
    | NON_FINITE_CASES,
    values.long_number: {4e10: 4 * 10**10, -(2.0**63): -(2**63), 2.0**63: None}
    | NON_FINITE_CASES,
    values.day_number: {
        -715509.5: -715509,
        -715510.0: None,
        2936549.5: 2936549,
        2936550.0: None,
    },
    values.present_text: {" a ": " a ", " ": " ", "": None},
    values.parse_whole: {"7": 7, " +007 ": 7, "-7": -7, "12.5": None, "9" * 20: None}
    | MALFORMED_CASES,
    values.parse_decimal: {"7": 7.0, " -12.50 ": -12.5, "NaN": None, "7d": None}
    | MALFORMED_CASES,
    values.parse_compact_date: {"20160229": date(2016, 2, 29), "00010101": date.min}
    | dict.fromkeys(
        ["20150229", "00000101", "2016041", "201604011", " 20160401", "16-04-01"]
    ),
    fold_spelling: {
        " Séaside ": "seaside",
        "Séa": "sea",
        "ŻØ": "zø",
        "": "",
        None: None,
    },
}


def _evaluate(spark, expression, inputs) -> list:
    data_type = "STRING" if isinstance(next(iter(inputs)), str) else "DOUBLE"
    return [
        row[0]
        for row in collect_rows(
            create_local_df(spark, zip(inputs), f"x {data_type}").select(expression)
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES)
def test_parses_edge_case_values_without_errors(spark, function, ansi):
    with default_options(spark, {"spark.sql.ansi.enabled": ansi}):
        assert _evaluate(spark, function("x"), CASES[function]) == list(
            CASES[function].values()
        )


@pytest.mark.parametrize("number", [-1, 0, 1, None])
def test_range_predicate_matches_integer_truncation(spark, number):
    inputs = [i / 2 for i in range(-5, 6)] + list(NON_FINITE_CASES)
    truncated_values = _evaluate(spark, values.whole_number("x"), inputs)
    matches = _evaluate(spark, values.whole_number_equals("x", number), inputs)
    assert [bool(match) for match in matches] == [
        value == number for value in truncated_values
    ]


def test_split_part_returns_second_token(spark):
    regions = {"US-CA": "CA", "US-U-A": "U", "US": None, "US-": "", None: None}
    assert _evaluate(spark, split_part("x", "-", 1), regions) == list(regions.values())


def _herfindahl_index(spark, weights) -> float | None:
    return (
        create_local_df(spark, zip(weights), "n BIGINT").agg(herfindahl("n")).first()[0]
    )


@pytest.mark.parametrize(
    "weights, expected",
    [
        ([5], 1),
        ([1] * 4, 0.25),
        ([0, 0], None),
        ([3, None, 1], 0.625),
        ([2**62] * 2, 0.5),
        ([], None),
    ],
)
def test_herfindahl(spark, weights, expected):
    assert _herfindahl_index(spark, weights) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    weights=st.lists(st.integers(1, 10**9), min_size=1, max_size=20),
    factor=st.integers(2, 10**6),
)
def test_herfindahl_is_bounded_and_scale_invariant(spark, weights, factor):
    index = _herfindahl_index(spark, weights)
    assert 1 / len(weights) - 1e-12 <= index <= 1
    assert _herfindahl_index(
        spark, [weight * factor for weight in weights]
    ) == pytest.approx(index)
