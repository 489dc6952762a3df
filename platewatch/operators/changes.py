"""Change detection for restaurants, across exports and within their inspection history."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    expr,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
)

from platewatch.operators.rollup import recency_key, roll_up
from platewatch.operators.visits import VISIT_KEY, collapse_runs, visit_rows
from platewatch.schema import ATTRIBUTES

_COMPARED_COLUMNS = (*ATTRIBUTES, "grade")
_VERSIONED_COLUMNS = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine",
)

# Matches inspection actions that report a closure.
_CLOSURE_PATTERN = r"(?i)\b(shut|closed)\b"


def diff_exports(
    exports: DataFrame, export_dates: Sequence[datetime.date]
) -> DataFrame:
    """Return the restaurants added, removed or changed in each export since the previous one.

    ``export_dates`` must list all exports, since an empty export still removes every restaurant.
    """
    dates = sorted(export_dates)
    prev_dates, next_dates = (
        lit(part).cast("array<date>") for part in (dates[:-1], dates[1:])
    )
    records = roll_up(
        exports.filter("camis IS NOT NULL"), within=["export_date"]
    ).select(
        "camis",
        "export_date",
        try_element_at(map_from_arrays(prev_dates, next_dates), "export_date").alias(
            "next_date"
        ),
        struct(*_COMPARED_COLUMNS).alias("record"),
    )
    # Emit each record twice: as the new value for its own export and the old value for the next.
    stack_sql = "stack(2, export_date, NULL, record, next_date, record, NULL)"
    diff_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in _COMPARED_COLUMNS
    )
    return (
        records.selectExpr("camis", f"{stack_sql} AS (export_date, old, new)")
        .filter(array_contains(next_dates, col("export_date")))
        .groupBy("export_date", "camis")
        .agg(expr("max(old) AS old"), expr("max(new) AS new"))
        .filter("NOT old <=> new")
        .selectExpr(
            "export_date",
            "camis",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_sql})) AS changed_fields",
            "old.grade AS old_grade",
            "new.grade AS new_grade",
        )
    )


def find_closure_periods(cleaned: DataFrame) -> DataFrame:
    """Return each period from a restaurant's closure order to the visit that let it reopen.

    Visits without a recorded action are ignored, since their closure status is unknown.
    """
    is_closed = bool_or(col("action").rlike(_CLOSURE_PATTERN))
    states = (
        visit_rows(cleaned)
        .filter("trim(action) <> ''")
        .groupBy(*VISIT_KEY)
        .agg(is_closed.alias("shut"))
    )
    return (
        collapse_runs(states, "shut")
        .filter("shut")
        .selectExpr(
            "camis",
            "valid_from AS closed_on",
            "valid_to AS reopened_on",
            "datediff(valid_to, valid_from) AS days_closed",
            "visits AS failed_visits",
        )
    )


def build_restaurant_versions(cleaned: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each restaurant's name, address, phone and cuisine."""
    fields_sql = ", ".join(f"newest.{name} AS {name}" for name in _VERSIONED_COLUMNS)
    states = (
        visit_rows(cleaned)
        .groupBy(*VISIT_KEY)
        .agg(F.max(recency_key(_VERSIONED_COLUMNS)).alias("newest"))
        .selectExpr(*VISIT_KEY, f"struct({fields_sql}) AS state")
    )
    return collapse_runs(states, "state").selectExpr(
        "camis", "run AS version", "valid_from", "valid_to", "state.*", "visits"
    )
