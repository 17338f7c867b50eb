"""Tests for the generic operators, using small datasets and brute-force reference implementations."""

import math
import random
from functools import cache

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import functions as F

from landfall.operators import neighbours
from landfall.operators.components import find_roots, connected_components
from landfall.operators.correlation import (
    assemble_features,
    correlation_matrix,
    weighted_correlation_matrix,
)
from landfall.operators.custom import apply_to_values, reduce_groups
from landfall.operators.neighbours import nearest_neighbours
from landfall.operators.ordering import with_position
from landfall.operators.profiles import profile_groups, sketch_median
from landfall.operators.quality import (
    DuplicateKeyError,
    assert_unique,
    profile_completeness,
    profile_uniqueness,
)
from landfall.operators.records import drop_placeholder, deduplicate_by_key
from landfall.operators.spelling import fuzzy_match_names
from landfall.runtime import default_options, create_local_df
from tests.comparing import assert_rows, collect_rows


def test_median_is_the_lower_middle_value(spark):
    rows = [
        (None, "a", 10),
        (None, "a", 20),
        (None, "b", 30),
        (None, None, 40),
        ("x", None, None),
    ]
    df = create_local_df(spark, rows, "g STRING, kind STRING, size INT")
    expected = [(None, 4, 2, 5 / 9, 20), ("x", 1, 0, None, None)]
    assert_rows(profile_groups(df, ["g"], "kind", "size"), expected)


def test_sketch_median_is_accurate_on_high_cardinality_column(spark):
    df = spark.range(0, 1_000_003, 1, 16).selectExpr("id * 7919 % 1000003 AS x")
    assert sketch_median(df, [], "x").first().median == pytest.approx(500_001, abs=100)


def test_correlations_match_mllib_on_complete_rows(spark):
    df = spark.range(50).selectExpr(
        "string(id) AS a",
        "if(id = 3, NULL, sin(id)) AS b",
        "if(id = 4, double('NaN'), id * id) AS c",
    )
    vectors_df = assemble_features(df, [], "abc").select(
        array_to_vector(F.col("features")).alias("v")
    )
    matrix = Correlation.corr(vectors_df, "v").first()[0]
    expected = [
        (x, y, matrix[i, j], 48)
        for i, x in enumerate("abc")
        for j, y in enumerate("abc")
    ]
    assert_rows(correlation_matrix(df, "abc"), expected)


def test_weighted_correlation_matches_repeated_rows_with_large_offset(spark):
    df = spark.range(20).selectExpr(
        "1e9 + id AS a", "0.5 + sin(id) / 1e6 AS b", "1 + id % 4 AS copies"
    )
    repeated_df = df.selectExpr("a", "b", "explode(sequence(1, copies))")
    expected = collect_rows(correlation_matrix(repeated_df, "ab"))
    assert_rows(
        weighted_correlation_matrix(df, "ab", "copies"), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_correlation_with_a_constant_is_null(spark, n):
    df = spark.range(0, n, 1, 7).selectExpr("id AS a", "0.1D AS b")
    expected = [(x, y, 1.0 if x == y else None, n) for x in "ab" for y in "ab"]
    assert_rows(correlation_matrix(df, "ab"), expected)
    assert_rows(
        weighted_correlation_matrix(df.selectExpr("*", "1L AS copies"), "ab", "copies"),
        expected,
    )


def test_null_keys_count_as_one_distinct_value(spark):
    df = create_local_df(
        spark, [("a", 1), ("b", 1), (None, 1), (None, 2)], "`a key` STRING, n INT"
    )
    assert_rows(profile_uniqueness(df, "a key"), [(3, 1, 1)])
    assert_rows(profile_completeness(df), [("a key", 4, 2, 2), ("n", 4, 4, 0)])
    assert_unique(df, ["a key", "n"])
    assert_unique(df.limit(0), "n")
    for key in ("a key", ["a key"]):
        with pytest.raises(DuplicateKeyError, match="a key"):
            assert_unique(df, key)


def test_numeric_values_never_match_string_placeholder(spark):
    df = create_local_df(
        spark, [(1, "none"), (None, "None"), (2, None)], "number INT, text STRING"
    )
    assert_rows(drop_placeholder(df, "number", "none"), [(1, "none"), (2, None)])
    assert_rows(drop_placeholder(df, "text", "none"), [(None, "None")])


def test_deduplication_does_not_mix_values_across_rows(spark):
    df = create_local_df(
        spark, [(None, 9, None), (None, None, 1), (1, 1, 1)], "k INT, a INT, b INT"
    )
    assert_rows(
        deduplicate_by_key(df, "k", ["b"], count_as="n"),
        [(None, None, 1, 2), (1, 1, 1, 1)],
    )


def test_applies_user_defined_functions_to_values_and_groups(spark):
    df = create_local_df(spark, [("a", 1), ("a", 5), (None, 2)], "g STRING, n INT")
    labelled_df = apply_to_values(df, "g", lambda value: f"<{value}>", "label")
    assert_rows(labelled_df.select("label"), [("<a>",), ("<a>",), ("<None>",)])
    assert_rows(
        reduce_groups(df, "g", "n", np.ptp, "span"), [("a", 2, 4.0), (None, 1, 0.0)]
    )


def test_positions_are_consecutive_across_range_partitions_with_duplicates(spark):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "if(id % 3 = 0, 50, nullif(id * 37 % 101, 7)) AS x"
    )
    with default_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(df, ["x"])
    sorted_values = sorted(
        (row[0] for row in collect_rows(df)), key=lambda x: -1 if x is None else x
    )
    assert_rows(numbered_df, enumerate(sorted_values, start=1))


@pytest.mark.parametrize("kind, name", [("BIGINT", int), ("STRING", str)])
def test_connected_components_on_path_star_and_cycle_graphs(spark, kind, name):
    path = random.Random(1).sample(range(-(2**62), 2**62, 2**40), 400)
    star = list(range(1, 300))
    cycle = [1001, 1002, 1003]
    edges = [
        *zip(path, path[1:]),
        *((node, 7) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = create_local_df(
        spark, [*edges, edges[0], (5000, 5000), (6000, None)], "a BIGINT, b BIGINT"
    )
    labels_df = connected_components(
        edges_df.selectExpr(f"{kind}(a) AS a", f"{kind}(b) AS b")
    )
    components_df = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(
        components_df, [(sorted(map(name, nodes)),) for nodes in (path, star, cycle)]
    )


def test_find_roots_resolves_every_node_in_a_chain(spark):
    edges_df = (
        spark.range(1, 200)
        .filter("id <> 100")
        .selectExpr("id AS node", "id - 1 AS head")
    )
    assert_rows(
        find_roots(edges_df),
        [(node, node // 100 * 100) for node in range(200) if node % 100],
    )


def _create_vectors_df(spark, points):
    sparse_rows = [
        (point_id, [(i, x) for i, x in enumerate(point) if x])
        for point_id, point in points.items()
    ]
    return create_local_df(
        spark, sparse_rows, "id STRING, vector ARRAY<STRUCT<i: INT, x: INT>>"
    )


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_neighbours_across_blocks_match_brute_force(spark, metric):
    rng = random.Random(3)
    points = {
        f"v{n}": [rng.choice([0, 0, 1, 2]) for _ in range(3)] + [0] for n in range(40)
    }
    points = {point_id: point for point_id, point in points.items() if any(point)} | {
        "É": [0, 0, 0, 5]
    }
    expected = []
    for query_id, query in points.items():
        candidates = []
        for candidate_id, point in points.items():
            n_shared_dims = sum(bool(a and b) for a, b in zip(query, point))
            cosine = np.dot(query, point) / math.hypot(*query) / math.hypot(*point)
            cost = -cosine if metric == "cosine" else math.dist(query, point)
            if candidate_id != query_id and (n_shared_dims or metric == "euclidean"):
                candidates.append(
                    (round(cost, 9), candidate_id, abs(cost), n_shared_dims)
                )
        expected += [
            (query_id, rank, *match[1:])
            for rank, match in enumerate(sorted(candidates)[:3], 1)
        ]
    vectors_df = _create_vectors_df(spark, points)
    assert_rows(
        nearest_neighbours(vectors_df, vectors_df, 3, metric, block_rows=5), expected
    )


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_neighbour_search_is_exact_and_prunes_ninety_percent_of_pairs(
    spark, monkeypatch, metric
):
    rng, n = np.random.default_rng(4), 3000
    if metric == "cosine":
        points = rng.multinomial(
            300, rng.dirichlet([0.1] * 40, 60)[rng.integers(60, size=n)]
        )
    else:
        points = rng.integers(30, size=(n, 3))
    points[::3] = points[0]
    dot_products = points @ points.T
    squared_norms = (points**2).sum(axis=1)
    if metric == "cosine":
        costs = -dot_products / np.sqrt(np.outer(squared_norms, squared_norms))
    else:
        costs = np.sqrt(squared_norms[:, None] + squared_norms - 2 * dot_products)
    np.fill_diagonal(costs, np.inf)
    top_k = costs.round(9).argsort(axis=1, kind="stable")[:, :5]

    original_tiles = neighbours._tiles
    pair_counts = []

    def spy_tiles(probes_df, members_df, block_rows):
        pair_counts.append(
            probes_df.select("cell").join(members_df.select("cell"), "cell").count()
        )
        return original_tiles(probes_df, members_df, block_rows)

    monkeypatch.setattr(neighbours, "_tiles", spy_tiles)
    vectors_df = _create_vectors_df(
        spark, {f"{index:04}": point for index, point in enumerate(points.tolist())}
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df, 5, metric)
    expected = [
        (query_id, rank + 1, neighbour_id)
        for (query_id, rank), neighbour_id in np.ndenumerate(top_k)
    ]
    assert_rows(
        neighbours_df.selectExpr("int(id)", "position", "int(neighbour)"), expected
    )
    assert sum(pair_counts) < n * n / 10


@cache
def _edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        _edit_distance(a[1:], b) + 1,
        _edit_distance(a, b[1:]) + 1,
        _edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_name_matching_agrees_with_brute_force(spark, max_edits):
    rng = random.Random(4)
    names, vocabulary = (
        {
            (rng.randrange(12), "".join(rng.choices("ab😀", k=rng.randrange(9))))
            for _ in range(n)
        }
        for n in (500, 100)
    )
    expected = []
    for area, name in names:
        distance, word = min(
            (_edit_distance(name, word), word)
            for word_area, word in vocabulary
            if word_area == area
        )
        expected += [(area, name, word, distance)] * (distance <= max_edits)
    input_dfs = (
        create_local_df(spark, rows, "area INT, name STRING")
        for rows in (names, vocabulary)
    )
    assert_rows(fuzzy_match_names(*input_dfs, max_edits), expected)
