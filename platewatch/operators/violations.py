"""Violation analytics: code catalog, repeats, re-inspections, rankings and frequent itemsets.

Functions that take ``findings`` scan it more than once and expect it to be materialized.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    hll_sketch_agg,
    row_number,
    year,
)

from platewatch.algorithms.itemsets import find_frequent_itemsets
from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.ordered import top_per_group
from platewatch.functions.labels import is_critical, null_if_wrapped_nan
from platewatch.operators.visits import VISIT_KEY, citations, visit_rows, visits
from platewatch.sources.scratch import materialize


def build_code_catalog(cleaned: DataFrame) -> DataFrame:
    """Return each cited code with its most common description and citation statistics."""
    visit_descriptions = materialize(
        visit_rows(cleaned)
        .groupBy(
            *VISIT_KEY,
            null_if_wrapped_nan("violation_code").alias("violation_code"),
            null_if_wrapped_nan("violation_description").alias("wording"),
        )
        .agg(bool_or(is_critical()).alias("critical"))
        .filter("violation_code IS NOT NULL")
    )
    code_descriptions = (
        visit_descriptions.filter("wording IS NOT NULL")
        .groupBy("violation_code", "wording")
        .count()
        .groupBy("violation_code")
        .agg(
            expr("min(struct(-count AS rarity, wording)).wording AS description"),
            expr("count(*) AS wordings"),
        )
    )
    citation_stats = (
        visit_descriptions.groupBy(*VISIT_KEY, "violation_code")
        .agg(expr("bool_or(critical) AS critical"))
        .groupBy("violation_code")
        .agg(
            expr("count(*) AS citations"),
            expr("count_if(critical) AS critical_citations"),
            expr("count(DISTINCT camis) AS restaurants"),
            expr("min(inspection_date) AS first_cited"),
            expr("max(inspection_date) AS last_cited"),
        )
    )
    return code_descriptions.join(citation_stats, "violation_code", "right").fillna(
        {"wordings": 0}
    )


def find_repeat_violations(findings: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive visits to a restaurant that cite the same code."""
    last_visit_number = F.max("visit_number").over(Window.partitionBy("camis"))
    numbered_visits = visits(findings).select(
        *VISIT_KEY,
        "visit_number",
        (col("visit_number") == last_visit_number).alias("is_last"),
    )
    # Gaps and islands: the visit number minus the citation number is constant within a run.
    citation_number = row_number().over(
        Window.partitionBy("camis", "violation_code").orderBy("visit_number")
    )
    return (
        citations(findings)
        .join(numbered_visits, list(VISIT_KEY))
        .withColumn("run", col("visit_number") - citation_number)
        .groupBy("camis", "violation_code", "run")
        .agg(
            expr("min(inspection_date) AS first_date"),
            expr("max(inspection_date) AS last_date"),
            expr("count(*) AS visits"),
            expr("count_if(critical) AS critical_visits"),
            expr("bool_or(is_last) AS still_open"),
        )
        .filter("visits > 1")
        .drop("run")
    )


def compute_reinspection_outcomes(
    findings: DataFrame, within_days: int = 120
) -> DataFrame:
    """Each visit with critical citations, and what its re-inspection found fixed, left or new."""
    later_visits_window = (
        Window.partitionBy("camis")
        .orderBy(desc("inspection_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_reinspection = expr(
        "min(IF(reinspection, struct(inspection_date, score, citations), NULL))"
    )
    within_time_limit = (
        f"datediff(followup.inspection_date, inspection_date) <= {within_days}"
    )
    critical_visits = materialize(
        visits(findings)
        .withColumn("followup", next_reinspection.over(later_visits_window))
        .select(*VISIT_KEY, "critical_citations", "score", "followup")
        .filter("critical_citations > 0")
        .withColumn("followup", expr(f"IF({within_time_limit}, followup, NULL)"))
        .withColumn("followup_date", col("followup.inspection_date"))
    )
    all_citations = citations(findings)
    followup_citations = all_citations.selectExpr(
        "camis", "inspection_date AS followup_date", "violation_code"
    )
    repeat_counts = (
        all_citations.join(
            critical_visits.filter("followup_date IS NOT NULL"), list(VISIT_KEY)
        )
        .join(followup_citations, followup_citations.columns, "left_semi")
        .groupBy(*VISIT_KEY)
        .agg(expr("count(*) AS again"), expr("count_if(critical) AS critical_again"))
    )
    return (
        critical_visits.join(repeat_counts, list(VISIT_KEY), "left")
        .withColumn(
            "persisting", expr("nvl2(followup_date, coalesce(critical_again, 0), NULL)")
        )
        .selectExpr(
            *VISIT_KEY,
            "critical_citations",
            "followup_date",
            "persisting",
            "critical_citations - persisting AS resolved",
            "followup.citations - coalesce(again, 0) AS new_codes",
            "bigint(followup.score) - score AS score_change",
        )
    )


def rank_codes_by_cuisine(
    findings: DataFrame, restaurants: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank each cuisine's most cited codes, with per-visit rate and lift over the citywide rate."""
    # Add one row per visit with a null code, so one aggregation counts visits and citations.
    events = citations(findings).unionByName(
        findings.select(*VISIT_KEY).distinct(), allowMissingColumns=True
    )
    counts = materialize(
        events.groupBy("camis", "violation_code")
        .count()
        .join(restaurants.select("camis", "cuisine"), "camis")
        .groupBy("cuisine", "violation_code")
        .agg(expr("sum(count) AS citations"), expr("count(*) AS restaurants"))
    )
    citation_counts = counts.filter("violation_code IS NOT NULL")
    visit_counts = counts.filter("violation_code IS NULL").selectExpr(
        "cuisine", "citations AS visits"
    )
    city_counts = citation_counts.groupBy("violation_code").agg(
        expr("sum(citations) AS city_citations")
    )
    city_rate = col("city_citations") / visit_counts.selectExpr("sum(visits)").scalar()
    sort_order = [desc("citations"), "violation_code"]
    top_codes = top_per_group(
        citation_counts.filter("cuisine <> ''"), ["cuisine"], sort_order, limit
    )
    return (
        lookup_join(
            top_codes.join(visit_counts, "cuisine"), city_counts, ["violation_code"]
        )
        .withColumn("rate", expr("citations / visits"))
        .withColumn("lift", col("rate") / city_rate)
        .select(
            "cuisine",
            "position",
            "violation_code",
            "citations",
            "restaurants",
            "rate",
            "lift",
        )
    )


def find_frequent_code_sets(
    findings: DataFrame,
    max_size: int = 4,
    min_visits: int = 3,
    support_denominator: int = 500,
) -> DataFrame:
    """Find sets of codes frequently cited together, with their support and lift.

    A set needs at least ``min_visits`` visits and support of at least ``1 / support_denominator``.
    """
    total_visits = findings.select(*VISIT_KEY).distinct().count()
    items = citations(findings).selectExpr(*VISIT_KEY, "violation_code AS item")
    itemsets = find_frequent_itemsets(
        items,
        VISIT_KEY,
        max(min_visits, math.ceil(total_visits / support_denominator)),
        max_size,
    )
    expected_support = f"aggregate(singles, 1D, (product, single) -> product * (single / {total_visits}))"
    return itemsets.selectExpr(
        "array_join(items, ',') AS codes",
        "size(items) AS set_size",
        "baskets AS visits",
        f"baskets / {total_visits} AS support",
        f"baskets / {total_visits} / {expected_support} AS lift",
    )


def build_yearly_sketches(cleaned: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of cited restaurants per violation code and year.

    Sketches ignore duplicates, so the input is not deduplicated first. Each sketch has
    ``2 ** precision`` registers; the default gives a standard error of about 0.8%.
    """
    return (
        visit_rows(cleaned)
        .groupBy(
            null_if_wrapped_nan("violation_code").alias("violation_code"),
            year("inspection_date").alias("inspection_year"),
        )
        .agg(hll_sketch_agg("camis", precision).alias("sketch"))
        .filter("violation_code IS NOT NULL")
    )


def estimate_cited_restaurants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``restaurants`` per code and year; a null year covers all years."""
    return (
        sketches.withColumn(
            "inspection_year", expr("explode(array(inspection_year, NULL))")
        )
        .groupBy("violation_code", "inspection_year")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS restaurants"))
    )
