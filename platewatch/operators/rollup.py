"""Aggregate inspection rows into one current record per restaurant.

There are four definitions of "latest" here, and they can disagree:

* the *attributes* come from the most recent row, including nulls;
* ``grade`` and ``grade_date``, used for filtering, are each the most recent non-null value;
* ``shown_grade``, displayed in the result list, is the grade with the latest *grade* date;
* the *latest inspection* is the most recent row that has an inspection date.

Each is computed as the max of a struct whose fields are in sort priority order. Partial aggregation
runs in each task before the shuffle, so a restaurant with a third of all rows causes no skew. The
aggregates are also mergeable, so a saved result can be updated incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from platewatch.schema import (
    ATTRIBUTES,
    ENTRY_FIELDS,
    NOT_YET_INSPECTED,
    RECENCY_COLUMNS,
)

# The (row filter, sort fields) of each max aggregate other than "newest".
_RANKINGS = {
    "newest_graded": (
        "row.grade IS NOT NULL",
        "row.inspection_date, row.grade_date, row.grade",
    ),
    "newest_grade_dated": (
        "row.grade_date IS NOT NULL",
        "row.inspection_date, row.grade_date",
    ),
    "last_issued": (
        "row.grade <> ''",
        "row.grade_date, row.inspection_date, row.grade",
    ),
    "newest_scored": (
        f"row.score IS NOT NULL AND row.inspection_date <> DATE '{NOT_YET_INSPECTED}'",
        "row.inspection_date, row.score",
    ),
}
_MAX_COLUMNS = ("newest", *_RANKINGS)
_KNOWN_GRADE_EXPRS = (
    "newest_graded.grade AS grade",
    "newest_grade_dated.grade_date AS grade_date",
)
_OVERLAY_COLUMNS = (
    "inspection_date",
    "inspection_type",
    "action",
    "score",
    "critical_flag",
)


def recency_key(fields: Sequence[str]) -> Column:
    """Build a struct sort key that contains ``fields`` and is greater for more recent rows.

    Tie-breakers after the last requested field cannot affect its value, so they are not read.
    """
    sort_columns = RECENCY_COLUMNS[
        : max(RECENCY_COLUMNS.index(name) for name in fields) + 1
    ]
    return expr(f"struct({', '.join(sort_columns)})")


def summarize(
    cleaned: DataFrame,
    fields: Sequence[str] = RECENCY_COLUMNS,
    within: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each restaurant's latest ``fields``, the other max aggregates and those in ``also``.

    Spark prunes the aggregates that a query does not use. Supports streaming DataFrames.
    """
    max_aggs = [
        expr(f"max(IF({condition}, struct({sort_fields}), NULL)) AS {name}")
        for name, (condition, sort_fields) in _RANKINGS.items()
    ]
    return (
        cleaned.withColumn("row", recency_key(["score", *fields]))
        .groupBy(*within, "camis")
        .agg(
            expr("max(row) AS newest"),
            *max_aggs,
            expr("count(*) AS history_size"),
            *also,
        )
    )


def merge(summaries: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Merge the summaries of disjoint sets of rows into one per restaurant."""
    max_aggs = [expr(f"max({name}) AS {name}") for name in _MAX_COLUMNS]
    history_size = expr("sum(history_size) AS history_size")
    return summaries.groupBy("camis").agg(*max_aggs, history_size, *also)


def to_current_records(
    summaries: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Flatten summaries into restaurant records, preserving any other columns."""
    entry_fields = ", ".join(f"newest.{name} AS {name}" for name in ENTRY_FIELDS)
    return summaries.selectExpr(
        "*",
        *[f"newest.{name} AS {name}" for name in attributes],
        *_KNOWN_GRADE_EXPRS,
        "coalesce(last_issued.grade, newest_graded.grade) AS shown_grade",
        "newest_scored.score AS latest_score",
        f"IF(newest.inspection_date IS NOT NULL, struct({entry_fields}), NULL) AS latest_inspection",
    ).drop(*_MAX_COLUMNS)


def to_mergeable_records(summaries: DataFrame) -> DataFrame:
    """Apply `to_current_records`, keeping the state needed for incremental merges in ``maxima``."""
    entry_fields = ", ".join(f"newest.{name} AS {name}" for name in ENTRY_FIELDS)
    undated_entry = f"IF(newest.inspection_date IS NULL, struct({entry_fields}), NULL) AS undated_entry"
    merge_state = expr(f"struct({', '.join(_RANKINGS)}, {undated_entry})")
    return to_current_records(summaries.withColumn("maxima", merge_state))


def to_summaries(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert the output of `to_mergeable_records` back to summaries, keeping ``extra_columns``."""
    entry_exprs = [
        f"coalesce(latest_inspection, maxima.undated_entry).{name}"
        for name in ENTRY_FIELDS
    ]
    fields = ", ".join(
        f"{value} AS {name}"
        for value, name in zip([*entry_exprs, *ATTRIBUTES], RECENCY_COLUMNS)
    )
    max_columns = [f"maxima.{name}" for name in _RANKINGS]
    return records.selectExpr(
        "camis",
        f"struct({fields}) newest",
        *max_columns,
        "history_size",
        *extra_columns,
    )


def roll_up(
    cleaned: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per ``camis`` and ``within`` group; null ids count as one restaurant.

    The output has the ``attributes``, ``grade``, ``grade_date``, ``shown_grade``,
    ``history_size``, the ``latest_inspection`` struct and ``latest_score``, which comes from the
    most recent scored visit.
    """
    return to_current_records(
        summarize(cleaned, [*ENTRY_FIELDS, *attributes], within), attributes
    )


def get_latest_attributes(cleaned: DataFrame) -> DataFrame:
    """Return each restaurant's name, address, phone, cuisine and location from its latest row."""
    return roll_up(cleaned).select("camis", *ATTRIBUTES)


def get_latest_known_grade(cleaned: DataFrame) -> DataFrame:
    """Return each restaurant's latest non-null grade and grade date, possibly from different rows."""
    return summarize(cleaned, fields=[]).selectExpr("camis", *_KNOWN_GRADE_EXPRS)


def regrade_by_grade_date(restaurants: DataFrame) -> DataFrame:
    """Set ``grade`` to the last issued grade. Apply filters first, as they need the original."""
    return restaurants.withColumn("grade", col("shown_grade"))


def get_latest_inspection(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant's latest dated history entry, with null fields if it has none."""
    return restaurants.select("camis", "latest_inspection.*")


def overlay_latest_inspection(restaurants: DataFrame) -> DataFrame:
    """Copy the latest inspection's outcome onto each record, preferring its grade if non-null."""
    outcome_columns = {
        name: expr(f"latest_inspection.{name}") for name in _OVERLAY_COLUMNS
    }
    grade_columns = {
        name: expr(f"coalesce(latest_inspection.{name}, {name})")
        for name in ("grade", "grade_date")
    }
    return restaurants.withColumns(outcome_columns | grade_columns)


def find_grade_mismatches(cleaned: DataFrame) -> DataFrame:
    """Return restaurants whose filter grade and displayed grade differ, with the dates of both."""
    return (
        summarize(cleaned, ["dba"])
        .filter("newest_graded.grade <> last_issued.grade")
        .selectExpr(
            "camis",
            "newest.dba AS dba",
            "newest_graded.grade AS filter_grade",
            "newest_graded.inspection_date AS filter_inspected",
            "newest_graded.grade_date AS filter_graded",
            "last_issued.grade AS shown_grade",
            "last_issued.inspection_date AS shown_inspected",
            "last_issued.grade_date AS shown_graded",
        )
    )
