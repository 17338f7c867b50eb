"""Deterministic k-means that runs to convergence and leaves no cluster empty."""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.ordering import with_position
from landfall.runtime import materialize, create_local_df

_POINTS_PER_TASK = 20_000
_MAX_STARTS = 50
_MAX_ITERATIONS = 10_000


def cluster_vectors(
    df: DataFrame, key: str, dimension: str, value: str, k: int
) -> DataFrame:
    """Group sparse vectors, given as one row per ``key`` and ``dimension``, into ``k`` clusters.

    Returns each key with its ``cluster``, identified by the smallest key in it, and its Euclidean
    ``distance`` from the centroid. With ``k`` or fewer distinct vectors, each forms its own cluster.
    ``df`` must contain no zero values and is read more than once. Only the ``k`` centroids are collected.
    """
    dimensions = with_position(df.select(dimension).distinct(), [dimension])
    entry = F.struct(
        F.expr("int(position - 1) AS index"), F.col(value).cast("double").alias("value")
    )
    vectors = materialize(
        df.join(dimensions, dimension)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(entry)).alias("vector"))
    )
    points = vectors.groupBy("vector").agg(
        F.count("*").alias("weight"), F.min(key).alias("cluster")
    )
    n_points, size = points.selectExpr(
        "count(*)", "max(array_max(vector.index)) + 1"
    ).first()
    if n_points <= k:
        return vectors.join(points, "vector").selectExpr(
            key, "cluster", "0D AS distance"
        )

    # Partitioning and sort order depend only on the data, so the random initialization is reproducible.
    partitioned = points.repartition(ceil(n_points / _POINTS_PER_TASK), "cluster")
    model = _fit_kmeans(
        partitioned.sortWithinPartitions("cluster").withColumn(
            "features", _to_sparse_vector(size)
        ),
        k,
    )
    predictions = model.transform(
        vectors.withColumn("features", _to_sparse_vector(size))
    )
    cluster_ids = predictions.groupBy("prediction").agg(F.min(key).alias("cluster"))
    centroids = create_local_df(
        df.sparkSession,
        [
            (i, centroid, np.cumsum(centroid**2)[-1])
            for i, centroid in enumerate(model.clusterCenters())
        ],
        "prediction INT, centre ARRAY<DOUBLE>, squared_length DOUBLE",
    )
    active_sq_dist = "aggregate(vector, 0D, (total, at) -> total + pow(at.value - centre[at.index], 2))"
    inactive_sq_dist = "squared_length - aggregate(vector, 0D, (total, at) -> total + pow(centre[at.index], 2))"
    joined = predictions.join(cluster_ids.join(centroids, "prediction"), "prediction")
    return joined.selectExpr(
        key,
        "cluster",
        f"sqrt({active_sq_dist} + greatest({inactive_sq_dist}, 0)) AS distance",
    )


def _to_sparse_vector(size: int) -> Column:
    """Convert the ``vector`` column to a sparse MLlib vector, using JSON to stay in the JVM."""
    fields = (
        f"(0 AS type, {size} AS size, vector.index AS indices, vector.value AS values)"
    )
    vector_json = F.expr(f"to_json(named_struct('sparse', {fields}))")
    return F.from_json(vector_json, StructType().add("sparse", VectorUDT()))["sparse"]


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed until all ``k`` clusters are non-empty."""
    for seed in range(_MAX_STARTS):
        init_mode = "random" if seed % 2 else "k-means||"
        model = KMeans(
            k=k,
            weightCol="weight",
            initMode=init_mode,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=1e-12,
        ).fit(points)
        if len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
            return model
    raise RuntimeError(
        f"No split into {k} non-empty clusters was found in {_MAX_STARTS} starts"
    )
