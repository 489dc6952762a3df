"""Small lookup tables for neighborhood names and borough centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat, explode, expr, from_json, lit

from platewatch.schema import INPUT_SCHEMAS
from platewatch.sources.scratch import materialize
from platewatch.sources.tables import write_full_refresh

# Center latitude and longitude of the five boroughs of New York City.
NEW_YORK_CENTROIDS = (
    ("MANHATTAN", 40.7831, -73.9712),
    ("QUEENS", 40.7282, -73.7949),
    ("BROOKLYN", 40.6782, -73.9442),
    ("BRONX", 40.8448, -73.8648),
    ("STATEN ISLAND", 40.5795, -74.1502),
)


def get_default_centroids(spark: SparkSession) -> DataFrame:
    """Return the fallback centroids used when the source folder does not provide any."""
    return materialize(
        spark.createDataFrame(NEW_YORK_CENTROIDS, INPUT_SCHEMAS["centroids"])
    )


def write_json_lookup(neighborhoods_df: DataFrame, path: str) -> None:
    """Write the lookup as a single UTF-8 JSON object mapping code to name, one entry per line."""
    entries_df = neighborhoods_df.selectExpr(
        "to_json(map(nta_code, nta_name)) AS entry"
    )
    lines = expr(
        "sort_array(collect_list(concat('  ', substr(entry, 2, length(entry) - 2))))"
    )
    json_text = concat(lit("{\n"), array_join(lines, ",\n"), lit("\n}"))
    write_full_refresh(entries_df.select(json_text.alias("value")), path, "text")


def read_json_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object mapping code to name into ``nta_code`` and ``nta_name`` columns."""
    entries = from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.select(explode(entries).alias("nta_code", "nta_name"))
