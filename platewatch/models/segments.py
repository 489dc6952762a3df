"""Restaurant segmentation by violation profile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from platewatch.algorithms.joins import lookup_join
from platewatch.models.clustering import clusters
from platewatch.sources.scratch import materialize, release

_CONVERGENCE_FRACTION = 0.02


def build_violation_profiles(citations: DataFrame, min_citations: int = 5) -> DataFrame:
    """Materialize each restaurant's total ``citations`` and each violation code's ``share``."""
    return materialize(
        citations.groupBy("camis", "violation_code")
        .count()
        .withColumn("citations", F.sum("count").over(Window.partitionBy("camis")))
        .filter(f"citations >= {min_citations}")
        .selectExpr(
            "camis", "citations", "violation_code", "count / citations AS share"
        )
    )


def _assign_nearest_segments(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each restaurant the ``segment`` of its nearest centroid and materialize the result."""
    # Safe to collect: one row per segment.
    squared_norms = sorted(
        centroids.groupBy("segment").agg(expr("sum(pow(mean_share, 2))")).collect()
    )
    distances_sql = ", ".join(
        f"""struct(round({squared_norm}D - 2 * sum(IF(segment = {segment}, share * mean_share, 0)), 12)
                   AS gap, {segment} AS segment)"""
        for segment, squared_norm in squared_norms
    )
    return materialize(
        lookup_join(profiles, centroids, ["violation_code"], "inner")
        .groupBy("camis")
        .agg(expr(f"array_min(array({distances_sql})).segment AS segment"))
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` to the output of `build_violation_profiles` and materialize it.

    Segments are initialized by clustering the leading principal components, then refined with
    Lloyd's algorithm over all violation codes until few restaurants are reassigned.
    """
    vectors = profiles.selectExpr(
        "camis AS item", "violation_code AS feature", "share AS weight"
    )
    assignments = clusters(vectors, num_segments, 2 * num_segments, seed).toDF(
        "camis", "segment"
    )
    num_reassigned = num_restaurants = assignments.count()
    while num_reassigned > _CONVERGENCE_FRACTION * num_restaurants:
        centroids = materialize(centers(profiles.join(assignments, "camis")))
        new_assignments = _assign_nearest_segments(profiles, centroids)
        num_reassigned = new_assignments.join(
            assignments, ["camis", "segment"], "left_anti"
        ).count()
        release(centroids, assignments)
        assignments = new_assignments
    return materialize(profiles.join(assignments, "camis"))


def centers(assignments: DataFrame) -> DataFrame:
    """Compute each segment's size (``members``) and centroid (``mean_share`` per code)."""
    sizes = assignments.groupBy("segment").agg(expr("count(DISTINCT camis) AS members"))
    return (
        assignments.groupBy("segment", "violation_code")
        .agg(expr("sum(share) AS shares"))
        # Safe to broadcast: one row per segment.
        .join(broadcast(sizes), "segment")
        .selectExpr(
            "segment", "members", "violation_code", "shares / members AS mean_share"
        )
    )


def compute_center_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each restaurant's Euclidean ``distance`` to its segment's centroid, over all codes.

    The centroid's squared norm accounts for the codes that a restaurant was never cited for.
    """
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean_share * mean_share) AS squared")
    )
    return (
        lookup_join(assignments, centroids, ["segment", "violation_code"], "inner")
        .groupBy("camis", "citations", "segment")
        .agg(expr("sum(share * (share - 2 * mean_share)) AS own"))
        # Safe to broadcast: one row per segment.
        .join(broadcast(squared_norms), "segment")
        .withColumn("distance", expr("sqrt(greatest(own + squared, 0D))"))
        .select("camis", "citations", "segment", "distance")
    )
