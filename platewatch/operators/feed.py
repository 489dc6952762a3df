"""Merge the feed of new and corrected inspection rows into existing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    isnotnull,
    spark_partition_id,
    struct,
    when,
)

from platewatch.algorithms.joins import join_on, lookup_join
from platewatch.algorithms.ordered import with_running_aggregates
from platewatch.algorithms.screening import matching
from platewatch.operators import rollup
from platewatch.operators.cleaning import clean
from platewatch.operators.pages import deduplicate_views
from platewatch.schema import COLUMNS, RESTAURANT_COLUMNS, ROW_KEY
from platewatch.sources.scratch import materialize


def deduplicate_updates(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``update_id`` and clean it.

    On a stream this keeps every ``update_id`` in state, as a redelivery may come at any time.
    """
    return clean(feed.dropDuplicates(["update_id"]))


def build_initial_records(cleaned: DataFrame) -> DataFrame:
    """Build restaurant records in their mergeable storage format, with ``feed_rows`` set to 0."""
    return rollup.to_mergeable_records(
        rollup.summarize(cleaned).withColumn("feed_rows", expr("0L"))
    )


def filter_to_restaurants(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Filter ``df`` to the restaurants in the materialized ``reference`` table."""
    ids = reference.select("camis").distinct()
    return matching(df, ids, ["camis"], spark_partition_id())


def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the materialized ``updates`` with ``existing`` and return only the affected records."""
    incoming = rollup.summarize(updates).withColumn("feed_rows", col("history_size"))
    affected = rollup.to_summaries(
        filter_to_restaurants(existing, updates), "feed_rows"
    )
    feed_rows = expr("sum(feed_rows) AS feed_rows")
    return rollup.to_mergeable_records(
        rollup.merge(incoming.unionByName(affected), also=[feed_rows])
    )


def with_merge_status(records: DataFrame) -> DataFrame:
    """Return restaurant records with a merge ``status``: untouched, inserted or updated."""
    status_sql = """CASE feed_rows WHEN 0 THEN 'untouched' WHEN history_size THEN 'inserted'
                ELSE 'updated' END"""
    return records.selectExpr(
        *RESTAURANT_COLUMNS, f"{status_sql} AS status", "feed_rows"
    )


def has_identity() -> Column:
    """Return whether a feed row has both a restaurant id and an inspection date."""
    return expr("camis IS NOT NULL AND inspection_date IS NOT NULL")


def to_unversioned_rows(cleaned: DataFrame) -> DataFrame:
    """Convert loaded rows to the upsert schema, with a null version that any update supersedes."""
    return cleaned.selectExpr(
        *COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "bigint(NULL) AS update_id",
        "'kept' AS status",
    )


def get_latest_versions(cleaned_feed: DataFrame) -> DataFrame:
    """Return the most recently sent feed row for each row key."""
    return (
        cleaned_feed.filter(has_identity())
        .withColumn("sent_at", expr("CAST(sent_at AS timestamp_ntz)"))
        .groupBy(*ROW_KEY)
        .agg(F.max(struct("sent_at", "update_id", *COLUMNS)).alias("row"))
        .select("row.*")
    )


def find_pending_upserts(latest: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows that are missing or outdated in ``target``, with their upsert ``status``.

    ``latest`` is the materialized output of `get_latest_versions`.
    """
    versions = target.select(*ROW_KEY, "sent_at", "update_id", "status")
    existing = (
        matching(versions, latest.select(*ROW_KEY), ROW_KEY, spark_partition_id())
        .groupBy(*ROW_KEY)
        .agg(
            expr("max(struct(sent_at, update_id)) AS stored_version"),
            expr("bool_or(status <> 'inserted') AS was_loaded"),
        )
    )
    return (
        join_on(latest, existing, ROW_KEY, "left")
        .filter("stored_version IS NULL OR struct(sent_at, update_id) > stored_version")
        .selectExpr(
            *COLUMNS,
            "sent_at",
            "update_id",
            "IF(was_loaded, 'replaced', 'inserted') AS status",
        )
    )


def join_grades_as_of_view(
    requests: DataFrame, cleaned: DataFrame, feed: DataFrame
) -> DataFrame:
    """For each page view, compare the stored grade with the latest grade known at view time.

    This is an as-of join. Views and feed updates are unioned into one timeline per restaurant,
    with updates first on ties. Each view takes the running update count and the latest grade.
    """
    grade_key = when(isnotnull("grade"), rollup.recency_key(["grade"]))
    stored_grades = materialize(
        cleaned.filter("camis IS NOT NULL")
        .groupBy("camis")
        .agg(F.max(grade_key).alias("stored"))
    )
    updates = deduplicate_updates(feed).select(
        "camis", col("sent_at").alias("moment"), grade_key.alias("graded")
    )
    views = deduplicate_views(requests).withColumnRenamed("requested_at", "moment")
    timeline = materialize(
        updates.unionByName(views, allowMissingColumns=True).filter("camis IS NOT NULL")
    )
    enriched_views = with_running_aggregates(
        timeline,
        ["camis"],
        ["moment", asc_nulls_first("view_id")],
        sums={"updates_known": expr("int(view_id IS NULL)")},
        maxima={"fed": col("graded")},
    ).filter("view_id IS NOT NULL")
    return (
        lookup_join(enriched_views, stored_grades, ["camis"], spread_by=col("view_id"))
        .selectExpr(
            "view_id",
            "camis",
            "stored.grade AS stored_grade",
            "greatest(stored, fed).grade AS known_grade",
            "updates_known",
        )
        .withColumn("stale", expr("NOT stored_grade <=> known_grade"))
    )
