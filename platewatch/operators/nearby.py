"""Spatial queries: nearest-neighbor search and hotspot detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewatch.algorithms.components import with_component
from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.nearest import find_nearest_neighbors
from platewatch.functions.geo import has_valid_coordinates
from platewatch.schema import LETTER_GRADES, POOR_GRADES
from platewatch.sources.scratch import materialize


def _filter_graded_and_located(restaurants: DataFrame) -> DataFrame:
    return restaurants.filter(f"camis IS NOT NULL AND grade IN {LETTER_GRADES}").filter(
        has_valid_coordinates()
    )


def find_nearest_grade_a(
    restaurants: DataFrame, count: int = 3, radius_m: float = 2000
) -> DataFrame:
    """Find the nearest grade A restaurants of the same cuisine for each restaurant graded B or C."""
    points = materialize(
        _filter_graded_and_located(restaurants)
        .filter("cuisine <> ''")
        .selectExpr(
            "camis", "grade", "cuisine AS kind", "latitude AS lat", "longitude AS lng"
        )
    )
    query_points = points.filter(f"grade IN {POOR_GRADES}")
    candidates = points.filter("grade = 'A'").withColumnRenamed("camis", "id")
    alternatives = materialize(
        find_nearest_neighbors(query_points, candidates, count, radius_m)
    )
    return lookup_join(
        query_points, alternatives, ["kind", "lat", "lng"], "inner"
    ).selectExpr(
        "camis", "position", "id AS alternative_camis", "kind AS cuisine", "distance_m"
    )


def find_hygiene_hotspots(
    restaurants: DataFrame, cells_per_degree: int = 256, min_poor_share: float = 0.25
) -> DataFrame:
    """Find grid cells with a high share of poor grades and cluster adjacent cells into hotspots."""
    # Every hotspot cell has a poorly graded restaurant, so the lowest such ID serves as the cell ID.
    hotspot_cells = materialize(
        _filter_graded_and_located(restaurants)
        .groupBy(
            expr(f"int(floor({cells_per_degree} * latitude))").alias("cell_y"),
            expr(f"int(floor({cells_per_degree} * longitude))").alias("cell_x"),
        )
        .agg(
            expr("count(*) AS graded"),
            expr(f"count_if(grade IN {POOR_GRADES}) AS poor"),
            expr(f"min(IF(grade IN {POOR_GRADES}, camis, NULL)) AS cell"),
        )
        .filter(f"poor > 0 AND poor >= {min_poor_share} * graded")
    )
    # Edges are undirected, so only four of the eight neighbor offsets are needed.
    neighbors = hotspot_cells.selectExpr(
        "*", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (up, across)"
    ).selectExpr("cell AS a", "cell_y + up AS cell_y", "cell_x + across AS cell_x")
    edges = neighbors.join(
        hotspot_cells.selectExpr("cell AS b", "cell_y", "cell_x"), ["cell_y", "cell_x"]
    )
    clustered_cells = materialize(
        with_component(hotspot_cells, "cell", edges).withColumnRenamed(
            "component", "hotspot_id"
        )
    )
    sizes = clustered_cells.groupBy("hotspot_id").agg(
        expr("count(*) AS hotspot_cells"), expr("sum(poor) AS hotspot_poor")
    )
    return lookup_join(clustered_cells, sizes, ["hotspot_id"], "inner").drop("cell")
