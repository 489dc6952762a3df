"""Jobs that analyze the inspection history: visits, grades, violations and scorecards."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import changes, grades, scorecards, violations
from platewatch.operators.visits import VISIT_COLUMNS
from platewatch.plans.inputs import Inputs
from platewatch.sources.tables import publish


def inspection_visits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one row per restaurant and inspection date."""
    return publish(
        Inputs(spark, source).visits.select(*VISIT_COLUMNS), target, "visits"
    )


def restaurant_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each restaurant's name, address and other changes as effective-dated versions."""
    versions = changes.build_restaurant_versions(Inputs(spark, source).cleaned)
    return publish(versions, target, "restaurant_versions")


def closure_periods(spark: SparkSession, source: str) -> DataFrame:
    """List the periods when a restaurant was ordered closed, and when it was allowed to reopen."""
    return changes.find_closure_periods(Inputs(spark, source).cleaned)


def grade_periods(spark: SparkSession, source: str) -> DataFrame:
    """List the periods during which each restaurant's grade was unchanged."""
    return grades.build_grade_periods(Inputs(spark, source).outcomes)


def grade_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute letter grade transition frequencies per borough."""
    inputs = Inputs(spark, source)
    return grades.compute_grade_transitions(
        inputs.outcomes, inputs.restaurants(["boro"])
    )


def month_end_grade_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count restaurants by borough and grade as of each month end."""
    inputs = Inputs(spark, source)
    return grades.count_month_end_grades(inputs.outcomes, inputs.restaurants(["boro"]))


def monthly_inspection_trends(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate visits, scores and critical findings by borough and month."""
    inputs = Inputs(spark, source)
    return grades.compute_monthly_trends(inputs.visits, inputs.restaurants(["boro"]))


def overdue_restaurants(
    spark: SparkSession, source: str, as_of: datetime.date = datetime.date(2025, 1, 1)
) -> DataFrame:
    """List restaurants that had not been visited for over a year on the ``as_of`` date."""
    inputs = Inputs(spark, source)
    return grades.find_overdue_restaurants(
        inputs.outcomes, inputs.restaurants(["dba", "boro"]), as_of
    )


def violation_code_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each violation code with its most common description and citation statistics."""
    catalog = violations.build_code_catalog(Inputs(spark, source).cleaned)
    return publish(catalog, target, "violation_codes")


def repeat_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find violations cited at consecutive visits to the same restaurant."""
    return violations.find_repeat_violations(Inputs(spark, source).findings("critical"))


def reinspection_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Follow each visit with critical violations to its re-inspection and tell what was fixed."""
    findings = Inputs(spark, source).findings("critical", "score", "reinspection")
    return violations.compute_reinspection_outcomes(findings)


def top_violations_by_cuisine(spark: SparkSession, source: str) -> DataFrame:
    """Rank the ten most cited violations per cuisine, with lift over the citywide rate."""
    inputs = Inputs(spark, source)
    return violations.rank_codes_by_cuisine(
        inputs.findings(), inputs.restaurants(["cuisine"])
    )


def frequent_violation_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of two to four violations cited at the same visit."""
    return violations.find_frequent_code_sets(Inputs(spark, source).findings())


def approx_cited_restaurants(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write yearly HyperLogLog sketches and estimate the distinct restaurants cited per code."""
    sketches = violations.build_yearly_sketches(Inputs(spark, source).cleaned)
    return violations.estimate_cited_restaurants(
        publish(sketches, target, "citation_sketches")
    )


def neighborhood_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compare neighborhoods by their grades, typical score and most common cuisine."""
    inputs = Inputs(spark, source)
    restaurants = inputs.restaurants(["cuisine", "nta"])
    return scorecards.build_neighborhood_scorecard(restaurants, inputs.neighborhoods)


def chain_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Group restaurants into chains by business name and compare their inspection results."""
    inputs = Inputs(spark, source)
    return scorecards.build_chain_scorecard(inputs.visits, inputs.restaurants(["dba"]))


def cleanest_by_neighborhood(spark: SparkSession, source: str) -> DataFrame:
    """List the ten cleanest grade A restaurants in each neighborhood."""
    inputs = Inputs(spark, source)
    restaurants = inputs.restaurants(["dba", "nta"])
    return scorecards.rank_cleanest_by_neighborhood(
        inputs.outcomes, restaurants, inputs.neighborhoods
    )


def score_peer_percentile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each restaurant's cleanliness percentile within its peer group and citywide."""
    return scorecards.compute_peer_percentiles(
        Inputs(spark, source).restaurants(["boro", "cuisine"])
    )


def approx_score_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate inspection score quantiles for every borough and cuisine."""
    inputs = Inputs(spark, source)
    return scorecards.estimate_score_quantiles(
        inputs.outcomes, inputs.restaurants(["boro", "cuisine"])
    )
