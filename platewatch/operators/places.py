"""Resolve coordinates and markers for place records with inconsistent field names.

A record can have field names that differ only in case, which are ambiguous as Spark columns. Its
values are therefore stored in one map column, ``fields``, built by `from_documents` or `from_columns`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    transform,
)
from pyspark.sql.types import StructType

from platewatch.algorithms.hints import where_computed
from platewatch.functions.json_values import extract_json_values
from platewatch.functions.labels import grade_color, or_empty
from platewatch.functions.parsing import decimal_number
from platewatch.operators.maps import apply_centroid_fallback

# Field aliases in priority order. Pins and markers use different priorities.
PIN_LAT_FIELDS = ("Latitude", "LAT", "lat", "latitude")
PIN_LNG_FIELDS = ("Longitude", "LNG", "lng", "longitude")
MARKER_LAT_FIELDS = ("lat", "latitude", "LAT", "Latitude")
MARKER_LNG_FIELDS = ("lng", "longitude", "LNG", "Longitude")
TITLE_FIELDS = ("name", "DBA", "dba")
CUISINE_FIELDS = ("cuisine", "CUISINE DESCRIPTION", "CUISINE_DESCRIPTION")
GRADE_FIELDS = ("grade", "GRADE")
BOROUGH_FIELD = "BORO"

_NUMERIC_FIELDS = PIN_LAT_FIELDS + PIN_LNG_FIELDS
_TEXT_FIELDS = (*TITLE_FIELDS, *CUISINE_FIELDS, *GRADE_FIELDS, BOROUGH_FIELD)

# GeoJSON coordinates are ordered [longitude, latitude].
_GEOJSON_POINT_PATHS = {
    "point_lng": ("location", "coordinates", 0),
    "point_lat": ("location", "coordinates", 1),
}


def from_documents(documents: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` with a ``fields`` map, which is null unless the body is a single object."""
    paths = {
        name: name for name in _NUMERIC_FIELDS + _TEXT_FIELDS
    } | _GEOJSON_POINT_PATHS
    string_values = extract_json_values(
        "body", list(paths.values()), strings_only=_TEXT_FIELDS
    )
    return documents.withColumn(
        "fields", map_from_arrays(lit(list(paths)), string_values)
    ).drop("body")


def from_columns(df: DataFrame, keep_columns: Sequence[str] = ("camis",)) -> DataFrame:
    """Select ``keep_columns`` and build a ``fields`` map from the columns with recognized names."""
    by_position = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    columns = {name: col(f"_{i}") for i, name in enumerate(df.columns)}
    values = {
        name: columns[name]
        for name in _NUMERIC_FIELDS + _TEXT_FIELDS
        if name in columns
    }
    values.setdefault(BOROUGH_FIELD, columns.get("boro", lit(None)))
    if "location" in columns and isinstance(df.schema["location"].dataType, StructType):
        for name, (column, field, index) in _GEOJSON_POINT_PATHS.items():
            values[name] = get(columns[column][field], index)
    string_values = array(*[value.cast("string") for value in values.values()])
    return by_position.select(
        *[columns[name].alias(name) for name in keep_columns],
        map_from_arrays(lit(list(values)), string_values).alias("fields"),
    )


def _values(names: Sequence[str]) -> Column:
    """Return the non-null ``fields`` values for ``names``, in the given order."""
    lookups = ", ".join(f"fields['{name}']" for name in names)
    return expr(f"array_compact(array({lookups}))")


def _first_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return get(F.filter(values, predicate), 0)


def _first_number(names: Sequence[str]) -> Column:
    return _first_matching(
        transform(_values(names), decimal_number), lambda number: number.isNotNull()
    )


def _first_non_zero(names: Sequence[str], fallback_field: str) -> Column:
    non_zero = _first_matching(
        transform(_values(names), decimal_number), lambda number: number != 0
    )
    return coalesce(non_zero, _first_number([fallback_field]))


def _first_text(names: Sequence[str]) -> Column:
    return or_empty(_first_matching(_values(names), lambda text: text != ""))


def coalesce_coordinates(places: DataFrame, centroids: DataFrame) -> DataFrame:
    """Resolve each record's ``lat``, ``lng`` and ``origin``, falling back to its borough centroid."""
    with_coords = places.withColumns(
        {
            "lat": _first_number(PIN_LAT_FIELDS),
            "lng": _first_number(PIN_LNG_FIELDS),
            "boro": col("fields")[BOROUGH_FIELD],
        }
    )
    return apply_centroid_fallback(with_coords.drop("fields"), centroids).drop("boro")


def resolve_marker_coordinates(places: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lng``, dropping records where either cannot be resolved.

    Zero in a named coordinate field is treated as missing. The GeoJSON point is the final fallback.
    """
    with_coords = places.withColumns(
        {
            "lat": _first_non_zero(MARKER_LAT_FIELDS, "point_lat"),
            "lng": _first_non_zero(MARKER_LNG_FIELDS, "point_lng"),
        }
    )
    return where_computed(with_coords, "lat IS NOT NULL AND lng IS NOT NULL")


def markers(places: DataFrame) -> DataFrame:
    """Build a marker with a title and color for each record with resolvable coordinates."""
    labeled = resolve_marker_coordinates(places).withColumns(
        {
            "title": _first_text(TITLE_FIELDS),
            "cuisine": _first_text(CUISINE_FIELDS),
            "grade": _first_text(GRADE_FIELDS),
        }
    )
    return labeled.withColumn("color", grade_color("grade")).drop("fields")


def build_map_markers(pins: DataFrame, rows: DataFrame) -> DataFrame:
    """Build markers from a result's ``pins``, falling back to its ``rows`` if there are no pins."""
    return markers(from_columns(rows if pins.isEmpty() else pins))
