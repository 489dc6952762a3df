"""Geospatial jobs over restaurant locations."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import maps, nearby, places
from platewatch.plans.inputs import Inputs
from platewatch.sources import lookups
from platewatch.sources.scratch import new_scratch_path
from platewatch.sources.tables import publish, table_path


def map_pins(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write restaurant pins as JSON, using the borough centroid when coordinates are missing."""
    inputs = Inputs(spark, source)
    return publish(
        maps.build_map_pins(inputs.restaurants(), inputs.centroids),
        target,
        "pins",
        "json",
    )


def map_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Compute padded bounding boxes for the city, each borough and each neighborhood."""
    inputs = Inputs(spark, source)
    return maps.compute_map_bounds(inputs.restaurants(), inputs.centroids)


def map_tile_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write marker counts per map tile for each zoom level, so a map can show all restaurants."""
    inputs = Inputs(spark, source)
    tiles = maps.count_markers_by_tile(
        maps.build_map_pins(inputs.restaurants(), inputs.centroids)
    )
    return publish(tiles, target, "tiles", partition_by=["zoom"])


def load_neighborhood_lookup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the neighborhood lookup as a JSON file and a table, then join it to restaurants."""
    target = target or new_scratch_path(spark)
    inputs = Inputs(spark, source)
    lookup_file = table_path(target, "neighborhood_lookup", "json")
    lookups.write_json_lookup(inputs.neighborhoods, lookup_file)
    lookup = publish(
        lookups.read_json_lookup(spark, lookup_file), target, "neighborhood_lookup"
    )
    return maps.with_neighborhood(
        inputs.restaurants(["nta"]).select("camis", "nta"), lookup
    )


def coalesce_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Coalesce each place record's alternative coordinate fields into one position."""
    inputs = Inputs(spark, source)
    records = places.from_documents(inputs.table("place_documents"))
    return places.coalesce_coordinates(records, inputs.centroids)


def document_markers(spark: SparkSession, source: str) -> DataFrame:
    """Convert place records, including GeoJSON points, to markers with a title and color."""
    records = places.from_documents(Inputs(spark, source).table("place_documents"))
    return places.markers(records)


def nearest_grade_a(
    spark: SparkSession, source: str, count: int = 3, radius_m: float = 2000.0
) -> DataFrame:
    """Find the nearest A-graded alternatives of the same cuisine to each B or C restaurant."""
    return nearby.find_nearest_grade_a(
        Inputs(spark, source).restaurants(), count, radius_m
    )


def hygiene_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Find contiguous areas with a high rate of poor grades."""
    return nearby.find_hygiene_hotspots(Inputs(spark, source).restaurants())
