"""Exact geospatial k-nearest-neighbor search whose cost does not grow with point density.

Places are indexed in an octree, with cubes halving in width at each level. Each query point gets
an initial search radius (``reach``) guaranteed to contain k places, derived from the smallest
enclosing cube that holds that many. Only cubes within that radius are probed. For dense cubes, the
search descends into the child cubes, tightening the radius and pruning children outside it.
Euclidean distance increases monotonically with great-circle distance, so it is safe for pruning.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from platewatch.algorithms.joins import salt_bucket_count, lookup_join
from platewatch.algorithms.ordered import top_per_group
from platewatch.functions.geo import distance_m, cartesian_coordinates
from platewatch.settings import MAX_GROUP_ROWS
from platewatch.sources.scratch import materialize

_AXES = "xyz"
_LOCATION_KEYS = ("kind", "lat", "lng")
_QUERY_COLUMNS = (*_LOCATION_KEYS, *_AXES)
_CUBE_KEYS = ("kind", "level", "cube_x", "cube_y", "cube_z")

_MAX_LEVEL = 27
# Padding in meters added to every search radius, well above floating-point error.
_TOLERANCE_M = 1e-6


def _norm_sql(axis_template: str) -> str:
    return f"sqrt({' + '.join(f'pow({axis_template.format(a=axis)}, 2)' for axis in _AXES)})"


# Minimum and maximum distance from a query point to the bounding box of a cube's places.
_MIN_DISTANCE_SQL = _norm_sql("greatest(low_{a} - {a}, {a} - high_{a}, 0)")
_MAX_DISTANCE_SQL = _norm_sql("greatest({a} - low_{a}, high_{a} - {a})")


def _cube_index_sql(coordinate_sql: str, radius_m: float) -> str:
    return f"floor(({coordinate_sql}) / {radius_m}D * shiftleft(1L, level))"


def _assign_cubes(points: DataFrame, levels: range, radius_m: float) -> DataFrame:
    """Assign each point to its enclosing cube at each of the given ``levels``."""
    return points.selectExpr(
        "*", f"explode(sequence({levels.start}, {levels[-1]}, {levels.step})) AS level"
    ).selectExpr(
        "*", *[f"{_cube_index_sql(axis, radius_m)} AS cube_{axis}" for axis in _AXES]
    )


def _choose_index_levels(places: DataFrame, radius_m: float, crowded: int) -> range:
    """Return the levels to index, ending a few below the deepest level with a dense cube."""
    step = 3
    cubes = (
        _assign_cubes(places, range(0, _MAX_LEVEL, step), radius_m)
        .groupBy(*_CUBE_KEYS)
        .count()
    )
    max_dense_level = cubes.filter(f"count > {crowded}").agg(F.max("level")).first()[0]
    return range(1 if max_dense_level is None else max_dense_level + step + 1)


def _initial_probes(
    queries: DataFrame, cubes: DataFrame, levels: range, count: int, radius_m: float
) -> DataFrame:
    """Compute each query's search radius (``reach``) and the similarly sized cubes it overlaps."""
    enclosing_cubes = _assign_cubes(queries, levels, radius_m)
    probes = (
        lookup_join(enclosing_cubes, cubes.filter(f"places >= {count}"), _CUBE_KEYS)
        .groupBy(*_QUERY_COLUMNS)
        .agg(
            expr(
                f"least(min({_MAX_DISTANCE_SQL}), {radius_m}D) + {_TOLERANCE_M} AS reach"
            )
        )
        .selectExpr(
            "*", f"least(int(log2({radius_m}D / reach)), {levels[-1]}) AS level"
        )
    )
    for axis in _AXES:
        first = _cube_index_sql(f"{axis} - reach", radius_m)
        last = _cube_index_sql(f"{axis} + reach", radius_m)
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    return probes


def _child_probes(frontier: DataFrame) -> DataFrame:
    """Generate probes for the eight children of each cube in ``frontier``."""
    children = frontier.drop("places").withColumn("level", expr("level + 1"))
    for axis in _AXES:
        child_idx = expr(f"explode(array(2 * cube_{axis}, 2 * cube_{axis} + 1))")
        children = children.withColumn(f"cube_{axis}", child_idx)
    return children


def _probe_cubes(probes: DataFrame, cubes: DataFrame, count: int) -> DataFrame:
    """Tighten each search radius and keep the probed cubes that may contain a nearest neighbor."""
    radius_bound = expr(
        f"min(IF(places >= {count}, {_MAX_DISTANCE_SQL} + {_TOLERANCE_M}, NULL))"
    )
    return materialize(
        lookup_join(probes, cubes, _CUBE_KEYS, "inner")
        .filter(f"{_MIN_DISTANCE_SQL} <= reach")
        .withColumn(
            "reach",
            least("reach", radius_bound.over(Window.partitionBy(*_LOCATION_KEYS))),
        )
        .filter(f"{_MIN_DISTANCE_SQL} <= reach")
        .select(*_QUERY_COLUMNS, "reach", *_CUBE_KEYS[1:], "places")
    )


def _should_descend(frontier: DataFrame) -> bool:
    """Check if computing distances to all places in these cubes costs more than another pass."""
    spark = frontier.sparkSession
    num_pairs, max_places = frontier.selectExpr(
        "zeroifnull(sum(places))", "zeroifnull(max(places))"
    ).first()
    return max_places > MAX_GROUP_ROWS.of(spark) or num_pairs > MAX_GROUP_ROWS.of(
        spark
    ) * salt_bucket_count(spark)


def find_nearest_neighbors(
    queries: DataFrame,
    places: DataFrame,
    count: int,
    radius_m: float,
    crowded: int = 128,
) -> DataFrame:
    """Find the ``count`` nearest places of the same ``kind`` within ``radius_m`` of each query.

    Both inputs have ``kind``, ``lat`` and ``lng``; ``places`` also has a unique ``id``. Ties are
    broken by lowest ``id``. Returns the query location, ``position``, ``id`` and ``distance_m``.
    """
    # Among places at the same location, only the first ``count`` by id can be nearest neighbors.
    places = top_per_group(places, _LOCATION_KEYS, ["id"], count)
    places = materialize(
        places.select(*_LOCATION_KEYS, "id", *cartesian_coordinates("lat", "lng"))
    )
    queries = (
        queries.select(*_LOCATION_KEYS)
        .distinct()
        .select("*", *cartesian_coordinates("lat", "lng"))
    )

    levels = _choose_index_levels(places, radius_m, crowded)
    indexed_places = materialize(_assign_cubes(places, levels, radius_m))
    bbox_exprs = [f"min({axis}) AS low_{axis}" for axis in _AXES]
    bbox_exprs += [f"max({axis}) AS high_{axis}" for axis in _AXES]
    cubes = materialize(
        indexed_places.groupBy(*_CUBE_KEYS).agg(
            *map(expr, ["count(*) AS places", *bbox_exprs])
        )
    )

    is_splittable = expr(f"places > {crowded} AND level < {levels[-1]}")
    frontier = _probe_cubes(
        _initial_probes(queries, cubes, levels, count, radius_m), cubes, count
    )
    leaves = []
    while _should_descend(frontier.filter(is_splittable)):
        leaves.append(frontier.filter(~is_splittable))
        frontier = _probe_cubes(
            _child_probes(frontier.filter(is_splittable)), cubes, count
        )

    candidate_cubes = functools.reduce(DataFrame.unionByName, leaves, frontier)
    indexed_places = indexed_places.withColumnsRenamed(
        {name: f"place_{name}" for name in ("lat", "lng", *_AXES)}
    )
    within_radius = (
        lookup_join(candidate_cubes, indexed_places, _CUBE_KEYS, "inner")
        .filter(f"{_norm_sql('{a} - place_{a}')} <= reach")
        .withColumn("distance_m", distance_m("lat", "lng", "place_lat", "place_lng"))
        .select(*_LOCATION_KEYS, "id", "distance_m")
        .filter(f"distance_m <= {radius_m}D")
    )
    return top_per_group(within_radius, _LOCATION_KEYS, ["distance_m", "id"], count)
