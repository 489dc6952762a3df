"""Streaming transformations and aggregations over the inspection feed.

These streams have no watermark, so each update is counted once, however late it arrives or is
redelivered. Results are built from counts and maxima, so they are independent of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewatch.algorithms.joins import broadcast_if_small
from platewatch.functions.labels import is_critical
from platewatch.operators import rollup
from platewatch.operators.cleaning import clean
from platewatch.operators.feed import deduplicate_updates
from platewatch.schema import COLUMNS, LETTER_GRADES, POOR_GRADES, RESTAURANT_COLUMNS


def prepare_updates(feed_df: DataFrame) -> DataFrame:
    """Deduplicate and clean the updates, adding the UTC date on which each was sent."""
    return deduplicate_updates(feed_df).selectExpr(
        "update_id", "date(sent_at) AS sent_date", *COLUMNS
    )


def build_restaurant_state(feed_df: DataFrame) -> DataFrame:
    """Return each restaurant's current record, keeping only one summary per restaurant in state."""
    last_update_id = expr("max(update_id) AS last_update_id")
    summaries_df = rollup.summarize(deduplicate_updates(feed_df), also=[last_update_id])
    return rollup.to_current_records(summaries_df).select(
        *RESTAURANT_COLUMNS, "last_update_id"
    )


def count_critical_findings(feed_df: DataFrame) -> DataFrame:
    """Count updates, critical findings and the affected restaurants by sent date and borough.

    Streaming does not support distinct counts, so each row is unpivoted into an update row and,
    if it is critical, a restaurant row. Both are deduplicated by ID before aggregation.
    """
    deduplicated_df = (
        clean(feed_df)
        .withColumn("critical", is_critical())
        .selectExpr(
            "date(sent_at) AS sent_date",
            "boro",
            "critical",
            "score",
            "stack(2, true, update_id, false, IF(critical, camis, NULL)) AS (is_update, id)",
        )
        .filter("id IS NOT NULL")
        .dropDuplicates(["sent_date", "boro", "is_update", "id"])
    )
    return deduplicated_df.groupBy("sent_date", "boro").agg(
        expr("count_if(is_update) AS updates"),
        expr("count_if(is_update AND critical) AS critical_updates"),
        expr("count_if(NOT is_update) AS critical_restaurants"),
        expr("max(score) AS worst_score"),
    )


def build_alert_baseline(restaurants_df: DataFrame) -> DataFrame:
    """Return each restaurant's letter grade and latest inspection date for `detect_downgrades`."""
    return restaurants_df.filter(
        f"camis IS NOT NULL AND grade IN {LETTER_GRADES}"
    ).selectExpr(
        "camis",
        "grade AS old_grade",
        "dba",
        "boro",
        "latest_inspection.inspection_date AS as_of",
    )


def detect_downgrades(feed_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Emit one alert per restaurant, date and grade that is newer and worse than the baseline.

    Deduplicating before the join limits skew: each restaurant has at most two rows per day.
    """
    poor_grades_df = (
        clean(feed_df)
        .filter(
            f"camis IS NOT NULL AND inspection_date IS NOT NULL AND grade IN {POOR_GRADES}"
        )
        .selectExpr("camis", "inspection_date", "grade AS new_grade")
        .distinct()
    )
    return (
        poor_grades_df.join(broadcast_if_small(baseline_df), "camis")
        .filter("new_grade > old_grade AND (as_of IS NULL OR inspection_date > as_of)")
        .drop("as_of")
    )
