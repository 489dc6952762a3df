"""K-nearest-neighbors classifier that predicts a restaurant's neighborhood."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.nearest import find_nearest_neighbors
from platewatch.sources.scratch import materialize

# Added to every distance so that one very close, mislabeled neighbor cannot dominate the vote.
_DISTANCE_SMOOTHING_M = 30


def predict(
    restaurants: DataFrame,
    training: DataFrame,
    num_neighbors: int = 5,
    radius_m: float = 2000.0,
) -> DataFrame:
    """Add ``predicted_nta`` by an inverse-distance-weighted vote of the nearest ``training`` rows.

    Falls back to the most common code if there are no neighbors within ``radius_m``. Both inputs
    must be materialized tables with ``latitude`` and ``longitude``.
    """
    location_exprs = ("0 AS kind", "latitude AS lat", "longitude AS lng")
    labeled = training.selectExpr(*location_exprs, "struct(camis, nta) AS id")
    predictions = (
        find_nearest_neighbors(
            restaurants.selectExpr(*location_exprs), labeled, num_neighbors, radius_m
        )
        .groupBy("lat", "lng", "id.nta")
        .agg(
            expr(f"sum(bigint(1e9 / (distance_m + {_DISTANCE_SMOOTHING_M}))) AS votes")
        )
        .groupBy(col("lat").alias("latitude"), col("lng").alias("longitude"))
        .agg(expr("max(struct(votes, nta)).nta AS predicted_nta"))
    )
    most_common = (
        training.groupBy("nta")
        .count()
        .selectExpr("max(struct(count, nta)).nta")
        .scalar()
    )
    joined = lookup_join(
        restaurants, materialize(predictions), ["latitude", "longitude"]
    )
    return joined.withColumn("predicted_nta", coalesce("predicted_nta", most_common))
