"""Individual steps of the site's jobs, each runnable standalone over the full tables.

Use them to inspect intermediate results, such as a filter's output or how a label was derived,
without running the whole job.
"""

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions import labels
from platewatch.operators import (
    cleaning,
    formatting,
    history,
    maps,
    pages,
    places,
    rollup,
    search,
)
from platewatch.plans.inputs import Inputs
from platewatch.schema import COLUMNS, RESTAURANT_COLUMNS
from platewatch.sources import csv_exports, documents, tables
from platewatch.sources.csv_records import list_files
from platewatch.sources.scratch import new_scratch_path


def _select_restaurant_columns(restaurants: DataFrame) -> DataFrame:
    return restaurants.select(*RESTAURANT_COLUMNS)


def scan_csv(spark: SparkSession, source: str) -> DataFrame:
    """Return the well-formed records of the CSV exports as raw strings, before any cleaning."""
    records = csv_exports.scan_csv(
        list_files(spark.read, Inputs(spark, source).csv_folder())
    )
    return records.filter("reason IS NULL").select("file_id", "export_date", *COLUMNS)


def copy_store(
    spark: SparkSession, source: str, target: str | None = None, format: str = "orc"
) -> DataFrame:
    """Overwrite the target store with the cleaned rows in the given format, and read it back."""
    return tables.publish(Inputs(spark, source).cleaned, target, "store", format)


def load_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the stored inspection rows."""
    return tables.count_records(Inputs(spark, source).cleaned)


def load_preview(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the first few stored inspection rows."""
    return tables.preview_records(Inputs(spark, source).cleaned, rows)


def export_json_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the restaurant records, without histories, as JSON, and read them back."""
    path = tables.table_path(
        target or new_scratch_path(spark), "restaurant_records", "json"
    )
    return documents.export_json_records(
        _select_restaurant_columns(Inputs(spark, source).restaurants()), path
    )


def coerce_types(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw rows with missing values set to null and numeric columns cast."""
    return cleaning.coerce_types(Inputs(spark, source).table("inspections"))


def normalize_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw rows with borough, cuisine and grade upper-cased and trimmed."""
    return cleaning.normalize_categories(Inputs(spark, source).table("inspections"))


def parse_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw rows with both date columns parsed."""
    return cleaning.parse_dates(Inputs(spark, source).table("inspections"))


def latest_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return each restaurant's attributes as of its latest row."""
    return rollup.get_latest_attributes(Inputs(spark, source).cleaned)


def latest_known_grade(spark: SparkSession, source: str) -> DataFrame:
    """Return each restaurant's latest grade and latest grade date."""
    return rollup.get_latest_known_grade(Inputs(spark, source).cleaned)


def regrade_by_grade_date(spark: SparkSession, source: str) -> DataFrame:
    """Return restaurants with their most recently issued grade."""
    return _select_restaurant_columns(
        rollup.regrade_by_grade_date(Inputs(spark, source).restaurants())
    )


def latest_inspection(spark: SparkSession, source: str) -> DataFrame:
    """Return each restaurant's latest dated history entry."""
    return rollup.get_latest_inspection(Inputs(spark, source).restaurants([]))


def overlay_latest_inspection(spark: SparkSession, source: str) -> DataFrame:
    """Return restaurants with the outcome of their latest inspection."""
    overlaid = rollup.overlay_latest_inspection(Inputs(spark, source).restaurants())
    return overlaid.drop(
        "latest_inspection", "latest_score", "shown_grade", "history_size"
    )


def filter_borough(spark: SparkSession, source: str, borough: str) -> DataFrame:
    """Filter restaurants by borough."""
    return _select_restaurant_columns(
        search.filter_borough(Inputs(spark, source).restaurants(), borough)
    )


def filter_cuisine(spark: SparkSession, source: str, cuisine: str) -> DataFrame:
    """Filter restaurants by cuisine."""
    return _select_restaurant_columns(
        search.filter_cuisine(Inputs(spark, source).restaurants(), cuisine)
    )


def filter_grade(spark: SparkSession, source: str, grade: str) -> DataFrame:
    """Filter restaurants by grade."""
    return _select_restaurant_columns(
        search.filter_grade(Inputs(spark, source).restaurants(), grade)
    )


def filter_grade_pending(spark: SparkSession, source: str) -> DataFrame:
    """Return restaurants whose grade is pending."""
    return _select_restaurant_columns(
        search.filter_grade_pending(Inputs(spark, source).restaurants())
    )


def filter_facets(
    spark: SparkSession,
    source: str,
    borough: str | None = None,
    cuisine: str | None = None,
    grade: str | None = None,
) -> DataFrame:
    """Filter restaurants by the borough, cuisine and grade facets combined."""
    restaurants = Inputs(spark, source).restaurants()
    return _select_restaurant_columns(
        search.filter_facets(restaurants, borough, cuisine, grade)
    )


def filter_zipcode(spark: SparkSession, source: str, zipcode: str) -> DataFrame:
    """Filter restaurants by the ZIP code facet."""
    return _select_restaurant_columns(
        search.filter_zipcode(Inputs(spark, source).restaurants(), zipcode)
    )


def filter_neighborhood(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Filter restaurants by the neighborhood facet."""
    inputs = Inputs(spark, source)
    return _select_restaurant_columns(
        search.filter_neighborhood(inputs.restaurants(), inputs.neighborhoods, name)
    )


def search_zipcode(spark: SparkSession, source: str, term: str) -> DataFrame:
    """Search restaurants, interpreting ``term`` as a ZIP code."""
    return _select_restaurant_columns(
        search.search_zipcode(Inputs(spark, source).restaurants(), term)
    )


def search_neighborhood(spark: SparkSession, source: str, term: str) -> DataFrame:
    """Search restaurants, interpreting ``term`` as a substring of a neighborhood name."""
    inputs = Inputs(spark, source)
    return _select_restaurant_columns(
        search.search_neighborhood(inputs.restaurants(), inputs.neighborhoods, term)
    )


def search_text(spark: SparkSession, source: str, term: str) -> DataFrame:
    """Return restaurants whose name, street, borough or cuisine contains ``term``."""
    return _select_restaurant_columns(
        search.search_text(Inputs(spark, source).restaurants(), term)
    )


def search_routed(spark: SparkSession, source: str, term: str) -> DataFrame:
    """Search restaurants, routing ``term`` to ZIP, neighborhood or text search as the site does."""
    inputs = Inputs(spark, source)
    return _select_restaurant_columns(
        search.search_routed(inputs.restaurants(), inputs.neighborhoods, term)
    )


def result_cap(
    spark: SparkSession, source: str, limit: int = search.RESULT_LIMIT
) -> DataFrame:
    """Return the first ``limit`` restaurants of the unfiltered list page."""
    return _select_restaurant_columns(
        search.limit_results(Inputs(spark, source).restaurants(), limit)
    )


def requested_restaurants(spark: SparkSession, source: str) -> DataFrame:
    """Return restaurants whose id appears in the detail request log."""
    inputs = Inputs(spark, source)
    ids = inputs.table("detail_requests").select("camis_text")
    return _select_restaurant_columns(search.lookup_by_ids(inputs.restaurants(), ids))


def centroid_fallback(spark: SparkSession, source: str) -> DataFrame:
    """Return each restaurant's map coordinates and their source."""
    inputs = Inputs(spark, source)
    with_coordinates = maps.with_pin_position(inputs.restaurants(), inputs.centroids)
    return with_coordinates.select("camis", "boro", "lat", "lng", "origin")


def marker_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Return the marker coordinates for each place record."""
    records = places.from_documents(Inputs(spark, source).table("place_documents"))
    return places.resolve_marker_coordinates(records).drop("fields")


def map_markers(spark: SparkSession, source: str) -> DataFrame:
    """Return the map markers for all restaurants."""
    inputs = Inputs(spark, source)
    restaurants = inputs.saved_restaurants()
    regraded = rollup.regrade_by_grade_date(restaurants)
    return places.build_map_markers(
        maps.build_map_pins(restaurants, inputs.centroids), regraded
    )


def grade_badge(spark: SparkSession, source: str) -> DataFrame:
    """Return the badge image for each restaurant's grade."""
    grades = rollup.get_latest_known_grade(Inputs(spark, source).cleaned)
    return grades.select("camis", "grade", labels.grade_badge("grade").alias("badge"))


def grade_color(spark: SparkSession, source: str) -> DataFrame:
    """Return the marker color for each restaurant's grade."""
    grades = rollup.get_latest_known_grade(Inputs(spark, source).cleaned)
    return grades.select("camis", "grade", labels.grade_color("grade").alias("color"))


def detail_header(spark: SparkSession, source: str) -> DataFrame:
    """Return each restaurant's address line and its phone, cuisine and grade labels."""
    header = pages.add_detail_header(Inputs(spark, source).restaurants())
    return header.select(
        "camis", "dba", "address", "phone_label", "cuisine_label", "grade_label"
    )


def sanitize_record(spark: SparkSession, source: str) -> DataFrame:
    """Return restaurant records formatted for the detail page, with dates as ISO strings."""
    return formatting.sanitize_record(
        _select_restaurant_columns(Inputs(spark, source).restaurants())
    )


def format_dates_nested(spark: SparkSession, source: str) -> DataFrame:
    """Return history entries with dates in the day-first export format."""
    histories = history.nest_history(Inputs(spark, source).cleaned)
    return history.explode_history(formatting.format_dates_nested(histories))


def explode_history(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per history entry, with the restaurant's current name and grade."""
    inputs = Inputs(spark, source)
    nested = history.build_restaurant_documents(
        inputs.saved_restaurants(), inputs.saved_histories()
    )
    return history.explode_history(
        nested.select(
            "camis", "dba", "grade", "grade_date", "first_position", "violations"
        )
    )


def violation_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the display labels for each row's violation code and description."""
    labeled = pages.violation_labels(Inputs(spark, source).cleaned)
    return labeled.select("camis", "inspection_date", "code_label", "description_label")


def flag_critical(spark: SparkSession, source: str) -> DataFrame:
    """Flag the rows that are highlighted as critical."""
    flagged = pages.flag_critical(Inputs(spark, source).cleaned)
    return flagged.select("camis", "inspection_date", "critical_flag", "is_critical")


def fill_placeholders(spark: SparkSession, source: str) -> DataFrame:
    """Return the display labels for each row's date, action, flag, score and type."""
    return pages.fill_placeholders(Inputs(spark, source).cleaned).select(
        "camis", "date_label", "action_label", "flag_label", "score_label", "type_label"
    )
