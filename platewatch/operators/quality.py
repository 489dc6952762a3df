"""Data quality checks: column profiling, invalid values, duplicates and bad coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, struct, translate, when, xxhash64

from platewatch.algorithms.hints import where_computed
from platewatch.algorithms.joins import join_on, lookup_join
from platewatch.algorithms.ordered import median_per_group, with_row_number
from platewatch.algorithms.screening import split_by_bloom_filter
from platewatch.functions.geo import distance_m
from platewatch.functions.text import tidy
from platewatch.operators import cleaning
from platewatch.operators.maps import with_neighborhood
from platewatch.operators.visits import VISIT_KEY, visit_rows
from platewatch.schema import CATEGORY_COLUMNS, COLUMNS, DATE_COLUMNS, ROW_KEY
from platewatch.sources.scratch import materialize

_PARSED_COLUMNS = (*DATE_COLUMNS, "score", "latitude", "longitude")
_NORMALIZED_COLUMNS = (*CATEGORY_COLUMNS, "zipcode")
_OUTCOME_COLUMNS = ("action", "score", "grade", "grade_date")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count the values in each column that are missing, unparseable, usable or altered by cleaning.

    Values are aggregated first, so each distinct value is cleaned only once.
    """
    stack_args = ", ".join(f"'{name}', string({name})" for name in COLUMNS)
    value_counts = (
        raw.selectExpr(f"stack({len(COLUMNS)}, {stack_args}) AS (column_name, text)")
        .groupBy("column_name", "text")
        .count()
    )
    # Add a zero count for every column so the report is complete even for empty input.
    zero_counts = raw.sparkSession.range(1).selectExpr(
        f"explode(array{COLUMNS}) AS column_name", "string(NULL) AS text", "0L AS count"
    )
    column_value = expr(f"coalesce({', '.join(f'string({name})' for name in COLUMNS)})")
    cleaned_values = (
        value_counts.unionByName(zero_counts)
        .selectExpr(
            "*", *[f"IF(column_name = '{name}', text, NULL) {name}" for name in COLUMNS]
        )
        .transform(cleaning.null_missing)
        .withColumn("given", column_value.isNotNull())
        .transform(cleaning.clean)
        .withColumn("value", column_value)
    )
    metrics = {
        "total": "true",
        "missing": "NOT given",
        "unreadable": "given AND value IS NULL",
        "usable": "value IS NOT NULL",
        "altered": f"column_name IN {_NORMALIZED_COLUMNS} AND value <> text",
    }
    return cleaned_values.groupBy("column_name").agg(
        *[
            expr(f"sum(IF({condition}, count, 0)) AS {name}")
            for name, condition in metrics.items()
        ],
        expr("count(DISTINCT value) AS distinct_values"),
    )


def find_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows with a missing id or an unparseable value, with the failure ``reasons``."""
    reason_exprs = ["IF(camis IS NULL, 'missing camis', NULL)"]
    reason_exprs += [
        f"IF(given.{name} IS NOT NULL AND {name} IS NULL, 'unreadable {name}', NULL)"
        for name in _PARSED_COLUMNS
    ]
    return (
        raw.withColumn("raw", struct(*raw.columns))
        .transform(cleaning.null_missing)
        .withColumn("given", struct(*_PARSED_COLUMNS))
        .transform(cleaning.parse_numbers)
        .transform(cleaning.parse_dates)
        .selectExpr("raw.*", f"concat_ws(', ', {', '.join(reason_exprs)}) AS reasons")
        .transform(where_computed, "reasons <> ''")
    )


def dedupe(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate rows, counting each row's ``copies`` and raw variants (``spellings``).

    Duplicates share a hash of the violation they record, and nearly all other hashes are unique.
    Only the hashes are shuffled at first, and full rows are compared only for candidate
    duplicates. ``raw`` is scanned more than once, so it should be materialized.
    """
    rows = cleaning.clean(raw.select(*COLUMNS, struct(*COLUMNS).alias("raw")))
    rows = rows.withColumn("fingerprint", xxhash64(*ROW_KEY, "violation_description"))
    duplicate_hashes = materialize(
        rows.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    candidates, unique_rows = split_by_bloom_filter(
        rows, duplicate_hashes, ["fingerprint"]
    )
    return (
        cleaning.clean(candidates.select("raw.*").groupBy(*COLUMNS).count())
        .groupBy(*COLUMNS)
        .agg(expr("sum(count) AS copies"), expr("count(*) AS spellings"))
        .unionByName(
            unique_rows.selectExpr(*COLUMNS, "1L AS copies", "1L AS spellings")
        )
    )


def find_conflicting_inspections(cleaned: DataFrame) -> DataFrame:
    """Return inspections whose rows have conflicting values, listing the affected ``fields``.

    Nulls do not count as conflicts.
    """
    conflict_exprs = ", ".join(
        f"IF(min({name}) <> max({name}), '{name}', NULL)" for name in _OUTCOME_COLUMNS
    )
    return (
        visit_rows(cleaned)
        .groupBy(*VISIT_KEY, "inspection_type")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"concat_ws(',', {conflict_exprs}) AS fields"),
            expr("min(score) AS min_score"),
            expr("max(score) AS max_score"),
        )
        .filter("fields <> ''")
    )


def suggest_coordinate_repairs(
    raw: DataFrame,
    restaurants: DataFrame,
    centroids: DataFrame,
    max_distance_m: int = 50_000,
) -> DataFrame:
    """Suggest a corrected ``lat`` and ``lng`` for restaurants not near their borough centroid.

    The suggestion comes from the restaurant's latest row that has the same address (ignoring case
    and spacing) and coordinates near the centroid. Decimal commas are parsed as decimal points, and
    latitude and longitude are ``swapped`` if necessary.
    Restaurants with an unknown borough are skipped, as there is no centroid to compare against.
    """

    def is_near_centroid(lat: str, lng: str) -> Column:
        return (
            distance_m(lat, lng, "centroid_lat", "centroid_lng") <= max_distance_m
        ).eqNullSafe(True)

    def build_candidate(lat: str, lng: str, swapped: bool) -> Column:
        return expr(
            f"struct(inspection_date seen_on, {lat} lat, {lng} lng, {swapped} swapped)"
        )

    normalized_address = {name: tidy(name) for name in ("building", "street")}
    join_keys = ("camis", *normalized_address)
    normalized_coords = {
        axis: translate(axis, ",", ".") for axis in ("latitude", "longitude")
    }
    candidate = when(
        is_near_centroid("latitude", "longitude"),
        build_candidate("latitude", "longitude", False),
    ).when(
        is_near_centroid("longitude", "latitude"),
        build_candidate("longitude", "latitude", True),
    )
    latest_valid_coords = (
        lookup_join(
            cleaning.clean(raw.withColumns(normalized_coords)),
            centroids,
            ["boro"],
            "inner",
        )
        .withColumns(normalized_address)
        .groupBy(*join_keys)
        .agg(F.max(candidate).alias("best"))
        .filter("best IS NOT NULL")
    )
    outliers = lookup_join(
        restaurants.filter("camis IS NOT NULL"), centroids, ["boro"], "inner"
    )
    outliers = outliers.filter(~is_near_centroid("latitude", "longitude")).withColumns(
        normalized_address
    )
    repaired = join_on(outliers, latest_valid_coords, join_keys, "inner")
    return repaired.select("camis", "latitude", "longitude", "best.*")


def audit_locations(
    restaurants: DataFrame, neighborhoods: DataFrame, max_distance_m: int = 2000
) -> DataFrame:
    """Flag coordinates that are missing, invalid or far from their neighborhood's median."""
    error_expr = """CASE WHEN latitude IS NULL AND longitude IS NULL THEN 'missing'
                    WHEN latitude IS NULL OR longitude IS NULL THEN 'half_missing'
                    WHEN latitude = 0 OR longitude = 0 THEN 'zero'
                    WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
                    WHEN nta_code IS NULL THEN 'unknown_nta' END"""
    positions = materialize(
        with_neighborhood(
            restaurants.filter("camis IS NOT NULL"), neighborhoods
        ).selectExpr(
            "camis",
            "upper(nta) AS nta",
            "latitude",
            "longitude",
            f"{error_expr} AS fault",
        )
    )
    coordinates = positions.filter("fault IS NULL").selectExpr(
        "nta", "stack(2, 'lat', latitude, 'lng', longitude) AS (axis, degrees)"
    )
    centers = materialize(
        median_per_group(coordinates, ["nta", "axis"], "degrees")
        .groupBy("nta")
        .agg(
            expr("max(IF(axis = 'lat', median, NULL)) AS center_lat"),
            expr("max(IF(axis = 'lng', median, NULL)) AS center_lng"),
        )
    )
    center_distance_m = F.round(
        distance_m("latitude", "longitude", "center_lat", "center_lng")
    )
    return (
        lookup_join(positions, centers, ["nta"])
        .withColumn(
            "distance_m", when(isnull("fault"), center_distance_m.cast("bigint"))
        )
        .withColumn(
            "status",
            expr(f"coalesce(fault, IF(distance_m > {max_distance_m}, 'far', 'ok'))"),
        )
        .select("camis", "nta", "status", "distance_m")
    )


def draw_stratified_sample(
    restaurants: DataFrame, seed: int = 0, sampling_interval: int = 20
) -> DataFrame:
    """Sample one in ``sampling_interval`` restaurants per borough and grade, rounding up.

    Each stratum is ordered by a hash of the seed and id, so the sample is deterministic.
    """
    strata_columns = ["boro", "grade"]
    population = materialize(
        restaurants.filter("camis IS NOT NULL").select("camis", "dba", *strata_columns)
    )
    sizes = population.groupBy(*strata_columns).agg(
        expr("count(*) AS stratum_size"),
        expr(
            f"(count(*) + {sampling_interval - 1}) DIV {sampling_interval} AS sample_size"
        ),
    )
    hashed = population.withColumn("lot", xxhash64(lit(seed), "camis"))
    return (
        lookup_join(
            with_row_number(hashed, strata_columns, ["lot", "camis"]),
            sizes,
            strata_columns,
            "inner",
        )
        .filter("position <= sample_size")
        .drop("lot", "position")
    )
