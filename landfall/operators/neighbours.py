"""Exact k-nearest-neighbour search with pivot-based pruning.

Candidates are partitioned into Voronoi cells by their nearest pivot. A query first searches its own
cell to get an upper bound on the distance to its k-th neighbour, then searches only the cells that
the triangle inequality cannot prune. Cosine similarity is handled as Euclidean distance between
unit vectors. Pruning efficiency depends on the data and is low for uniformly distributed,
high-dimensional vectors, but the result is always exact.
"""

from __future__ import annotations

from math import isqrt
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.ordering import top_per_group
from landfall.runtime import materialize, register_pickle_by_value

_MATCH_SCHEMA = (
    "id STRING, neighbour STRING, score DOUBLE, cost DOUBLE, n_shared BIGINT"
)
_VECTOR_COLUMNS = ["name", "dimensions", "numbers"]
_MAX_PIVOTS = 1_024
_DISTANCE_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Literal["cosine", "euclidean"],
    decimals: int = 9,
    block_rows: int = 1_024,
) -> DataFrame:
    """Return the ``k`` nearest candidates per query ``id`` as ``position``, ``neighbour`` and ``score``.

    Both inputs hold sparse vectors as a unique string ``id`` and an array ``vector`` of (integer
    dimension, value) structs. Self-matches are excluded. Scores equal to ``decimals`` places are
    tied, and the lower id ranks first. ``n_shared`` counts the dimensions that are non-zero in both
    vectors; the cosine metric excludes candidates with no shared dimensions.

    Each task scores one block of queries against one block of a cell and keeps only the top ``k``
    per query, so its memory use and output size are bounded by the block size.
    """

    def search_cells(probes: DataFrame) -> DataFrame:
        def search_tile(
            query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            return _find_top_k_matches(query_pdf, candidate_pdf, k, metric, decimals)

        left, right = _tiles(
            probes.select("cell", *_VECTOR_COLUMNS),
            index_df.select("cell", *_VECTOR_COLUMNS),
            block_rows,
        )
        return (
            left.groupBy("tile")
            .cogroup(right.groupBy("tile"))
            .applyInPandas(search_tile, _MATCH_SCHEMA)
        )

    register_pickle_by_value()
    # Among duplicate vectors only the lowest ids can be selected. Keep k + 1, as one may be the query itself.
    eligible_df = materialize(
        top_per_group(_to_vectors(candidates), _VECTOR_COLUMNS[1:], ["name"], k + 1)
    )
    distances = _distances_to_pivots(eligible_df, metric)
    index_df = materialize(_assign_cells(eligible_df, distances).drop("distances"))
    query_cells = materialize(_assign_cells(_to_vectors(queries), distances))

    own_cell_matches = materialize(
        top_per_group(search_cells(query_cells), ["id"], ["cost", "neighbour"], k)
    )
    max_cost = F.col("cost") + 10.0**-decimals
    search_radius = F.sqrt(2 + 2 * max_cost) if metric == "cosine" else max_cost
    bounds = own_cell_matches.where(F.col("position") == k).select(
        F.col("id").alias("name"), search_radius.alias("reach")
    )
    other_cell_matches = search_cells(
        materialize(
            _find_candidate_cells(query_cells.join(bounds, "name", "left"), index_df)
        )
    )
    top_k_df = top_per_group(
        own_cell_matches.drop("position").union(other_cell_matches),
        ["id"],
        ["cost", "neighbour"],
        k,
    )
    return top_k_df.select("id", "position", "neighbour", "score", "n_shared")


def _to_vectors(df: DataFrame) -> DataFrame:
    entries_sql = "cast(vector AS ARRAY<STRUCT<dimension: BIGINT, value: DOUBLE>>)"
    return df.selectExpr("id", f"{entries_sql}.dimension", f"{entries_sql}.value").toDF(
        *_VECTOR_COLUMNS
    )


def _distances_to_pivots(candidates: DataFrame, metric: str) -> Column:
    """Return a column of distances to each pivot. The pivots are a bounded sample of the candidates."""
    n_pivots = min(isqrt(candidates.count()), _MAX_PIVOTS)
    pivots = (
        candidates.orderBy(F.xxhash64("name")).limit(n_pivots).toArrow().to_pandas()
    )

    @F.pandas_udf("array<double>")
    def compute_distances(vectors: pd.DataFrame) -> pd.Series:
        points = _to_dense_matrix(pd.concat([pivots, vectors]))
        if metric == "cosine":
            points /= np.maximum(
                np.linalg.norm(points, axis=1, keepdims=True), np.finfo(float).tiny
            )
        distances = [
            np.linalg.norm(points[n_pivots:] - pivot, axis=1)
            for pivot in points[:n_pivots]
        ]
        return pd.Series(list(np.reshape(distances, (n_pivots, len(vectors))).T))

    return compute_distances(F.struct(*_VECTOR_COLUMNS))


def _assign_cells(vectors: DataFrame, distances: Column) -> DataFrame:
    """Add the pivot ``distances``, the nearest pivot's ``cell`` and the distance to it as ``radius``."""
    distances_df = vectors.withColumn("distances", distances).withColumn(
        "radius", F.array_min("distances")
    )
    return distances_df.withColumn(
        "cell", F.expr("int(array_position(distances, radius)) - 1")
    )


def _find_candidate_cells(queries: DataFrame, index_df: DataFrame) -> DataFrame:
    """Pair each query with every other ``cell`` that may hold a candidate within its search radius.

    The lower bound on the distance to a cell uses two facts: its members lie within its maximum
    radius of its pivot, and on that pivot's side of the bisector with the query's pivot. No cells
    are pruned if the search radius (``reach``) is null.
    """
    extents = index_df.groupBy(F.col("cell").alias("other")).agg(
        F.max("radius").alias("extent")
    )
    cells = queries.select(
        "*", F.posexplode("distances").alias("other", "distance")
    ).join(extents, "other")
    lower_bound = f"greatest(distance - extent, (distance - radius) / 2) - {_DISTANCE_TOLERANCE} * (1 + distance)"
    return cells.where(
        f"other <> cell AND ({lower_bound} > reach) IS NOT TRUE"
    ).selectExpr("other cell", *_VECTOR_COLUMNS)


def _tiles(
    probes: DataFrame, members: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each cell's probes and members into blocks and replicate them per ``tile`` (block pair)."""

    def count_blocks(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias(alias))

    def assign_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        block_exprs = (
            f"pmod(xxhash64(name), n_{axis}) AS {axis}",
            f"explode(sequence(0, n_{other_axis} - 1)) AS {other_axis}",
        )
        replicated_df = df.join(block_counts, "cell").selectExpr("*", *block_exprs)
        return replicated_df.selectExpr(
            "concat_ws(',', cell, i, j) AS tile", *_VECTOR_COLUMNS
        )

    block_counts = count_blocks(probes, "n_i").join(
        count_blocks(members, "n_j"), "cell"
    )
    return assign_tiles(probes, "i", "j"), assign_tiles(members, "j", "i")


def _find_top_k_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int, metric: str, decimals: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("name")
    query_ids = queries["name"].to_numpy()
    candidate_ids = candidates["name"].to_numpy()
    left, right = np.split(
        _to_dense_matrix(pd.concat([queries, candidates])), [len(queries)]
    )
    n_shared = (left != 0).astype(np.float32) @ (right != 0).astype(np.float32).T
    if metric == "cosine":
        scores = (
            left
            @ right.T
            / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
        )
        costs = np.where(n_shared > 0, -scores.round(decimals), np.inf)
    else:
        scores = np.array([np.linalg.norm(right - vector, axis=1) for vector in left])
        costs = scores.round(decimals)
    costs[query_ids[:, None] == candidate_ids] = np.inf

    top_k_idx = np.argsort(costs, axis=1, kind="stable")[:, :k]
    row_idx = np.repeat(np.arange(len(query_ids)), top_k_idx.shape[1])
    col_idx = top_k_idx.ravel()
    matches = pd.DataFrame(
        {
            "id": query_ids[row_idx],
            "neighbour": candidate_ids[col_idx],
            "score": scores[row_idx, col_idx],
            "cost": costs[row_idx, col_idx],
            "n_shared": n_shared[row_idx, col_idx].astype(np.int64),
        }
    )
    return matches[np.isfinite(matches["cost"])]


def _to_dense_matrix(vectors: pd.DataFrame) -> np.ndarray:
    """Build a dense matrix with one row per vector and one column per dimension in use."""
    unique_dims, col_idx = np.unique(
        np.concatenate(vectors["dimensions"].tolist()), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(vectors)), vectors["dimensions"].map(len))
    matrix = np.zeros((len(vectors), len(unique_dims)))
    matrix[row_idx, col_idx] = np.concatenate(vectors["numbers"].tolist())
    return matrix
