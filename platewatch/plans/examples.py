"""Example searches on the sample tables that show how to call the search jobs.

This is the only module that hardcodes the sample city's boroughs, neighborhoods or ZIP codes.
"""

from pyspark.sql import DataFrame, SparkSession

from platewatch.plans import searches, steps


def marrowgate_response(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Example: write the full search response for the first page of Marrowgate results."""
    return searches.publish_search_response(spark, source, target, borough="marrowgate")


def grade_a_grills(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Example: return the results page for grade A grills in Marrowgate."""
    return searches.search_restaurants(
        spark, source, target, borough="marrowgate", grade="a", search=" grill "
    )


def pending_in_the_folds(spark: SparkSession, source: str) -> DataFrame:
    """Example: find all restaurants with a pending grade in neighborhoods named "...fold"."""
    return searches.search_all_matches(spark, source, grade="z", search="fold")


def in_marrowgate(spark: SparkSession, source: str) -> DataFrame:
    """Example: filter by the borough facet."""
    return steps.filter_borough(spark, source, "Marrowgate")


def serving_italian(spark: SparkSession, source: str) -> DataFrame:
    """Example: filter by the cuisine facet."""
    return steps.filter_cuisine(spark, source, "Italian")


def graded_b(spark: SparkSession, source: str) -> DataFrame:
    """Example: filter by the grade facet."""
    return steps.filter_grade(spark, source, "b")


def grade_a_american_in_marrowgate(spark: SparkSession, source: str) -> DataFrame:
    """Example: combine the borough, cuisine and grade facets."""
    return steps.filter_facets(spark, source, "Marrowgate", "American", "A")


def in_zip_21307(spark: SparkSession, source: str) -> DataFrame:
    """Example: filter by the ZIP code facet."""
    return steps.filter_zipcode(spark, source, "21307")


def in_myravfold(spark: SparkSession, source: str) -> DataFrame:
    """Example: filter by the neighborhood facet."""
    return steps.filter_neighborhood(spark, source, "Myravfold")


def found_by_21305(spark: SparkSession, source: str) -> DataFrame:
    """Example: search by ZIP code."""
    return steps.search_zipcode(spark, source, "21305")


def found_by_thorpe(spark: SparkSession, source: str) -> DataFrame:
    """Example: search by partial neighborhood name."""
    return steps.search_neighborhood(spark, source, "thorpe")


def found_by_pizza(spark: SparkSession, source: str) -> DataFrame:
    """Example: run a free-text search."""
    return steps.search_text(spark, source, "pizza")


def found_by_wick(spark: SparkSession, source: str) -> DataFrame:
    """Example: route a term to the appropriate search type automatically."""
    return steps.search_routed(spark, source, "wick")
