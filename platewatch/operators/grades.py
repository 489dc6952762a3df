"""Grade history and inspection trends over time."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    datediff,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
)

from platewatch.algorithms.ordered import with_row_number
from platewatch.operators.visits import visit_window, collapse_runs
from platewatch.schema import LETTER_GRADES
from platewatch.sources.scratch import materialize

# Index months from year 0 so they can be used as integers in sequences and window range frames.
_MONTH_INDEX_EXPR = "year(inspection_date) * 12 + month(inspection_date) - 1"
_MONTH_START_EXPR = "make_date(int(month DIV 12), month % 12 + 1, 1)"


def _with_borough(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    return df.join(restaurants.select("camis", "boro"), "camis")


def build_grade_periods(visits: DataFrame) -> DataFrame:
    """Return one row per period in which a restaurant's grade was unchanged, ignoring ungraded visits."""
    return collapse_runs(visits.filter("grade IS NOT NULL"), "grade").selectExpr(
        "camis",
        "valid_from",
        "valid_to",
        "grade",
        "previous AS previous_grade",
        "last_confirmed",
        "visits",
        "datediff(valid_to, valid_from) AS days_held",
    )


def compute_grade_transitions(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute the frequency and mean elapsed days of each letter grade transition per borough."""
    transitions = (
        visits.filter(col("grade").isin(*LETTER_GRADES))
        .select(
            "camis",
            col("grade").alias("from_grade"),
            lead("grade").over(visit_window()).alias("to_grade"),
            datediff(
                lead("inspection_date").over(visit_window()), "inspection_date"
            ).alias("days"),
        )
        .filter("to_grade IS NOT NULL")
    )
    group_keys = ("boro", "from_grade", "to_grade")
    from_grade_total = F.sum("transitions").over(
        Window.partitionBy("boro", "from_grade")
    )
    return (
        _with_borough(transitions, restaurants)
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS transitions"),
            expr("count(DISTINCT camis) AS restaurants"),
            expr("avg(days) AS mean_days"),
        )
        .withColumn("share", col("transitions") / from_grade_total)
        .select(*group_keys, "transitions", "restaurants", "share", "mean_days")
    )


def count_month_end_grades(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count restaurants by borough and grade at the end of each month.

    Counts are a running sum of monthly deltas: +1 for the new grade and -1 for the previous one.
    This avoids exploding each restaurant into one row per month.
    """
    visit_grades = visits.select(
        "camis",
        "inspection_date",
        row_number().over(visit_window()).alias("visit_number"),
        expr(f"{_MONTH_INDEX_EXPR} AS month"),
        last("grade", ignorenulls=True).over(visit_window()).alias("held"),
    ).withColumn("left", lag("held").over(visit_window()))
    deltas = materialize(
        _with_borough(visit_grades, restaurants)
        .selectExpr(
            "boro",
            "month",
            "stack(2, held, 1, left, -int(visit_number > 1)) AS (grade, change)",
        )
        .groupBy("boro", "grade", "month")
        .agg(expr("sum(change) AS change"))
    )
    month_window = Window.partitionBy("boro", "grade").orderBy("month")
    last_month = deltas.selectExpr("max(month)").scalar()
    borough_total = F.sum("restaurants").over(Window.partitionBy("month_end", "boro"))
    return (
        deltas.withColumn("restaurants", F.sum("change").over(month_window))
        .withColumn("until", lead("month").over(month_window) - 1)
        .filter("restaurants > 0")
        .withColumn("until", coalesce("until", last_month))
        .withColumn("month", expr("explode(sequence(month, until))"))
        .selectExpr(
            f"last_day({_MONTH_START_EXPR}) AS month_end",
            "boro",
            "grade",
            "restaurants",
        )
        .withColumn("share", col("restaurants") / borough_total)
    )


def compute_monthly_trends(
    visits: DataFrame, restaurants: DataFrame, months: int = 12
) -> DataFrame:
    """Aggregate visits, scores and critical findings by borough and month, with a trailing critical rate."""
    trailing_window = (
        Window.partitionBy("boro").orderBy("month").rangeBetween(1 - months, 0)
    )
    critical_rate = F.sum("critical_visits").over(trailing_window) / F.sum(
        "visits"
    ).over(trailing_window)
    return (
        _with_borough(visits, restaurants)
        .groupBy("boro", expr(_MONTH_INDEX_EXPR).alias("month"))
        .agg(
            expr("count(*) AS visits"),
            expr("count(DISTINCT camis) AS restaurants"),
            expr("count_if(critical_citations > 0) AS critical_visits"),
            expr("count_if(citations = 0) AS spotless_visits"),
            expr("avg(score) AS mean_score"),
        )
        .withColumn("trailing_critical_rate", critical_rate)
        .withColumn("month", expr(_MONTH_START_EXPR))
        .withColumnRenamed("month", "month_start")
    )


def find_overdue_restaurants(
    visits: DataFrame, restaurants: DataFrame, as_of: datetime.date, max_days: int = 365
) -> DataFrame:
    """Return restaurants with no visit in the ``max_days`` up to ``as_of``, ranked within each borough."""
    as_of_date = lit(as_of)
    last_visits = (
        visits.filter(col("inspection_date") <= as_of_date)
        .groupBy("camis")
        .agg(expr("max(inspection_date) AS last_visit"))
    )
    overdue = materialize(
        restaurants.filter("camis IS NOT NULL")
        .select("camis", "dba", "boro", "grade")
        .join(last_visits, "camis", "left")
        .withColumn("days_since", datediff(as_of_date, "last_visit"))
        .filter(f"last_visit IS NULL OR days_since > {max_days}")
        .withColumn("reason", expr("IF(last_visit IS NULL, 'never', 'overdue')"))
    )
    return with_row_number(overdue, ["boro"], [asc_nulls_first("last_visit"), "camis"])
