"""Aggregate violation rows into visits, the basis of all inspection history analysis.

A *visit* groups a restaurant's rows for one inspection date, excluding the placeholder date.
A *citation* is a distinct violation code within a visit. A restaurant has at most one visit per
calendar day regardless of its row count, which prevents skew in downstream windows and joins
keyed by restaurant.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, datediff, lag, lead, row_number

from platewatch.algorithms.hints import where_computed
from platewatch.functions.labels import is_critical, null_if_wrapped_nan
from platewatch.schema import NOT_YET_INSPECTED

VISIT_KEY = ("camis", "inspection_date")
VISIT_COLUMNS = (
    *VISIT_KEY,
    "visit_number",
    "days_since_previous",
    "citations",
    "critical_citations",
    "score",
    "grade",
)

# Selects the most recent non-empty grade among rows with the same inspection date.
_LATEST_GRADE_EXPR = "max(IF(grade <> '', struct(grade_date, grade), NULL))"

# Maps each findings column to its visit-level aggregate expression.
_VISIT_AGGREGATES = {
    "violation_code": "count(violation_code) AS citations",
    "critical": "count_if(critical AND violation_code IS NOT NULL) AS critical_citations",
    "score": "max(score) AS score",
    "issued": "max(issued).grade AS grade",
    "reinspection": "bool_or(reinspection) AS reinspection",
}


def visit_window() -> WindowSpec:
    """Return a window over each restaurant's visits, oldest first."""
    return Window.partitionBy("camis").orderBy("inspection_date")


def visit_rows(cleaned: DataFrame) -> DataFrame:
    """Keep rows that have a restaurant ID and a non-placeholder inspection date."""
    rows_with_id = cleaned.filter("camis IS NOT NULL")
    return where_computed(
        rows_with_id, f"inspection_date <> DATE '{NOT_YET_INSPECTED}'"
    )


def findings(cleaned: DataFrame) -> DataFrame:
    """Aggregate to one row per visit and ``violation_code``, grouping missing codes under null.

    Both `citations` and `visits` derive from this, so a job that needs both reads the rows once.
    """
    return (
        visit_rows(cleaned)
        .groupBy(
            *VISIT_KEY, null_if_wrapped_nan("violation_code").alias("violation_code")
        )
        .agg(
            bool_or(is_critical()).alias("critical"),
            F.expr("bool_or(inspection_type <=> 'Re-inspection') AS reinspection"),
            F.expr("max(score) AS score"),
            F.expr(f"{_LATEST_GRADE_EXPR} AS issued"),
        )
    )


def citations(findings: DataFrame) -> DataFrame:
    """Return findings with a violation code. Each is ``critical`` if any of its source rows is."""
    return findings.filter("violation_code IS NOT NULL").drop(
        "reinspection", "score", "issued"
    )


def visits(findings: DataFrame) -> DataFrame:
    """Aggregate findings to one row per visit, with `VISIT_COLUMNS` and a ``reinspection`` flag.

    Aggregates whose source column is missing from ``findings`` are omitted.
    """
    aggregates = [
        F.expr(expr)
        for name, expr in _VISIT_AGGREGATES.items()
        if name in findings.columns
    ]
    previous_date = lag("inspection_date").over(visit_window())
    sequence_columns = {
        "visit_number": row_number().over(visit_window()).cast("bigint"),
        "days_since_previous": datediff("inspection_date", previous_date),
    }
    return findings.groupBy(*VISIT_KEY).agg(*aggregates).withColumns(sequence_columns)


def outcomes(cleaned: DataFrame) -> DataFrame:
    """Return only each visit's ``score`` and ``grade``, using one fewer shuffle than `visits`."""
    return (
        visit_rows(cleaned)
        .groupBy(*VISIT_KEY)
        .agg(
            F.expr("max(score) AS score"),
            F.expr(f"{_LATEST_GRADE_EXPR}.grade AS grade"),
        )
    )


def collapse_runs(visits: DataFrame, value_col: str) -> DataFrame:
    """Collapse each restaurant's consecutive visits with equal non-null ``value_col`` into runs.

    Returns ``camis``, the value, the ``previous`` run's value, the number of ``visits``, the first
    and last visit dates as ``valid_from`` and ``last_confirmed``, and the start of the next run
    as ``valid_to``.
    """
    previous_value = lag(value_col).over(visit_window())
    run_id = F.expr(f"count_if(NOT {value_col} <=> previous)").over(visit_window())
    return (
        visits.select(
            *VISIT_KEY,
            value_col,
            previous_value.alias("previous"),
            lead("inspection_date").over(visit_window()).alias("next_date"),
        )
        .withColumn("run", run_id)
        .groupBy("camis", "run", value_col)
        .agg(
            F.expr("min_by(previous, inspection_date) AS previous"),
            F.expr("count(*) AS visits"),
            F.expr("min(inspection_date) AS valid_from"),
            F.expr("max(inspection_date) AS last_confirmed"),
            F.expr("max_by(next_date, inspection_date) AS valid_to"),
        )
    )
