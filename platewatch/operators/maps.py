"""Restaurant map data: pins, bounding boxes, tile aggregates and neighborhood names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, upper

from platewatch.algorithms.joins import lookup_join
from platewatch.functions import geo
from platewatch.functions.labels import grade_color, or_empty


def apply_centroid_fallback(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace both ``lat`` and ``lng`` with the centroid of the row's ``boro`` if either is null.

    Adds ``origin``: ``own``, ``centroid``, or ``none`` with both coordinates null if the borough
    is unknown. Zero is treated as a valid coordinate.
    """
    has_coords = "lat IS NOT NULL AND lng IS NOT NULL"
    origin = f"CASE WHEN {has_coords} THEN 'own' WHEN centroid_lat IS NULL THEN 'none' ELSE 'centroid' END"
    keyed = df.withColumn("_borough", upper("boro"))
    return (
        lookup_join(
            keyed, centroids.withColumnRenamed("boro", "_borough"), ["_borough"]
        )
        .withColumns(
            {
                "lat": expr(f"IF({has_coords}, lat, centroid_lat)"),
                "lng": expr(f"IF({has_coords}, lng, centroid_lng)"),
                "origin": expr(origin),
            }
        )
        .drop("_borough", "centroid_lat", "centroid_lng")
    )


def with_pin_position(restaurants: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``lat``, ``lng``, ``origin`` and ``drawn``, which is false if either coordinate is zero."""
    with_coords = restaurants.selectExpr("*", "latitude AS lat", "longitude AS lng")
    return apply_centroid_fallback(with_coords, centroids).withColumn(
        "drawn", expr("lat <> 0 AND lng <> 0")
    )


def pins(positioned: DataFrame) -> DataFrame:
    """Select pin columns for the restaurants whose coordinates `with_pin_position` resolved."""
    return positioned.filter("origin <> 'none'").select(
        "camis",
        "lat",
        "lng",
        expr("origin = 'centroid' AS from_centroid"),
        "drawn",
        or_empty("dba").alias("name"),
        or_empty("cuisine").alias("cuisine"),
        or_empty("shown_grade").alias("grade"),
        grade_color("shown_grade").alias("color"),
    )


def build_map_pins(restaurants: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build a pin for every restaurant that has coordinates or a known borough."""
    return pins(with_pin_position(restaurants, centroids))


def compute_map_bounds(
    restaurants: DataFrame, centroids: DataFrame, padding: float = geo.MAP_PADDING
) -> DataFrame:
    """Compute padded marker bounding boxes for the city, each borough and each neighborhood."""
    areas = "stack(3, 'city', 'ALL', 'borough', boro, 'neighborhood', upper(nta)) AS (level, area)"
    return (
        with_pin_position(restaurants, centroids)
        .filter("drawn")
        .selectExpr(areas, "lat", "lng")
        .filter("area <> ''")
        .groupBy("level", "area")
        .agg(expr("count(*) AS markers"), *geo.padded_extent("lat", "lng", padding))
    )


def count_markers_by_tile(
    pins: DataFrame, min_zoom: int = 12, max_zoom: int = 19
) -> DataFrame:
    """Compute marker counts by grade and the mean position for each map tile and zoom level."""
    # Each tile splits into four at the next zoom level, so all levels derive from one projection.
    projected = pins.filter(
        "drawn AND abs(lat) < 85 AND lng >= -180 AND lng < 180"
    ).select(
        "lat",
        "lng",
        "grade",
        geo.tile_x(col("lng"), max_zoom).alias("x"),
        geo.tile_y(col("lat"), max_zoom).alias("y"),
    )
    return (
        projected.selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            expr(f"shiftright(x, {max_zoom} - zoom)").alias("tile_x"),
            expr(f"shiftright(y, {max_zoom} - zoom)").alias("tile_y"),
        )
        .agg(
            expr("count(*) AS markers"),
            expr("count_if(grade = 'A') AS grade_a"),
            expr("count_if(grade = 'B') AS grade_b"),
            expr("count_if(grade = 'C') AS grade_c"),
            expr("count_if(grade NOT IN ('A', 'B', 'C')) AS grade_other"),
            expr("avg(lat) AS mean_lat"),
            expr("avg(lng) AS mean_lng"),
        )
    )


def with_neighborhood(restaurants: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Add ``nta_code`` and ``nta_name`` by case-insensitive lookup on ``nta``, or nulls if unmatched.

    Codes that differ only in case are deduplicated, keeping the smallest, to avoid join fan-out.
    """
    nta_lookup = neighborhoods.groupBy(upper("nta_code").alias("_code")).agg(
        expr("min(nta_code) AS nta_code"),
        expr("min_by(nta_name, nta_code) AS nta_name"),
    )
    keyed = restaurants.withColumn("_code", upper("nta"))
    return lookup_join(keyed, nta_lookup, ["_code"]).drop("_code")
