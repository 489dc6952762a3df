"""Clustering for sparse vectors of arbitrary dimensionality.

Vectors are a materialized table of ``item``, ``feature`` and ``weight``. Per-feature state is also
a table, so features are never dropped or hashed into a shared dimension. Only small matrices, on
the order of the number of clusters, are collected to the driver.
"""

import json
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr

from platewatch.algorithms.joins import broadcast_if_small, lookup_join
from platewatch.concurrency import run_concurrently
from platewatch.sources.scratch import materialize, release, stored

_NUM_STARTS = 3

# Oversampling makes the leading components converge in a few iterations.
_OVERSAMPLING_DIMENSIONS = 20
_CONVERGENCE_TOLERANCE = 0.02


def _weighted_sums(df: DataFrame, key: str, width: int) -> DataFrame:
    sums_sql = ", ".join(f"sum(weight * values[{i}])" for i in range(width))
    return materialize(df.groupBy(key).agg(expr(f"array({sums_sql}) AS values")))


def _mean_and_covariance(
    scores: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and covariance matrix of the ``values`` column."""
    products = ", ".join(f"avg(value * values[{i}])" for i in range(width))
    moments = (
        scores.selectExpr("values", "posexplode(values) AS (at, value)")
        .groupBy("at")
        .agg(avg("value"), expr(f"array({products})"))
    )
    _, mean, products = map(np.array, zip(*sorted(moments.collect())))
    return mean, products - np.outer(mean, mean)


def _center_and_project(mean: np.ndarray, directions: np.ndarray) -> Column:
    """Subtract ``mean`` from ``values`` and project onto the columns of ``directions``."""
    affine_matrix = np.column_stack([directions.T, -mean @ directions])
    return expr(
        f"""transform(from_json('{json.dumps(affine_matrix.tolist())}', 'array<array<double>>'), row ->
            aggregate(zip_with(row, values, (a, b) -> a * nvl(b, 1)), 0D, (a, b) -> a + b))"""
    ).alias("values")


def compute_pca_scores(vectors: DataFrame, dimensions: int, seed: int) -> DataFrame:
    """Return each ``item`` with its scores on the leading principal components as ``values``.

    Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011): random directions are
    projected between feature and item space until their variances converge. ``vectors`` must
    contain at least one item.
    """
    width = dimensions + _OVERSAMPLING_DIMENSIONS
    random_sql = ", ".join(f"hash({seed}, {i}, feature) / 2e9" for i in range(width))
    basis = (
        vectors.select("feature")
        .distinct()
        .selectExpr("*", f"array({random_sql}) AS values")
    )
    basis, prev_variances = materialize(basis), np.inf
    while True:
        scores = _weighted_sums(
            lookup_join(vectors, basis, ["feature"], "inner"), "item", width
        )
        release(basis)
        mean, covariance = _mean_and_covariance(scores, width)
        directions, variances, _ = np.linalg.svd(covariance, hermitian=True)
        is_nonzero = variances > 1e-10 * (variances[0] + mean @ mean)
        stddevs = np.sqrt(np.where(is_nonzero, variances, np.inf))
        top_variances = (variances * is_nonzero)[:dimensions]
        if np.all(
            np.abs(top_variances - prev_variances)
            <= _CONVERGENCE_TOLERANCE * top_variances
        ):
            # After a full iteration, a score's standard deviation is the square of its component's.
            return scores.select(
                "item",
                _center_and_project(mean, (directions / stddevs**0.5)[:, :dimensions]),
            )
        prev_variances = top_variances
        whitened = broadcast_if_small(
            scores.select("item", _center_and_project(mean, directions / stddevs))
        )
        basis = _weighted_sums(vectors.join(whitened, "item"), "feature", width)
        release(scores)


@stored
def clusters(vectors: DataFrame, k: int, dimensions: int, seed: int) -> DataFrame:
    """Run k-means on `compute_pca_scores` and materialize each ``item`` with its ``cluster``.

    Uses the lowest-cost of several fits, since a single fit can converge to a poor local optimum.
    """
    if k < 2 or vectors.isEmpty():
        return vectors.selectExpr("item", "0 AS cluster").distinct()
    # Sort and round so that seeded runs are reproducible despite floating-point summation error.
    features = array_to_vector(col("values").cast("array<float>")).alias("features")
    scores = compute_pca_scores(vectors, dimensions, seed).select("item", features)
    scores = materialize(scores.repartition("item").sortWithinPartitions("item"))
    estimators = [
        KMeans(k=k, seed=seed + i, maxIter=50, predictionCol="cluster")
        for i in range(_NUM_STARTS)
    ]
    models = run_concurrently(
        vectors.sparkSession, *[partial(kmeans.fit, scores) for kmeans in estimators]
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
    )
    return best_model.transform(scores).select("item", "cluster")
