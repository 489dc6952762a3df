"""Jobs that check data quality before downstream use."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.operators import quality, rollup
from platewatch.plans.inputs import Inputs
from platewatch.sources.scratch import new_scratch_path
from platewatch.sources.tables import publish


def validate_inspections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report missing, unparseable and altered values per column, and write the invalid rows."""
    target = target or new_scratch_path(spark)
    raw = Inputs(spark, source).table("inspections")
    report, _ = run_concurrently(
        spark,
        lambda: publish(quality.profile_columns(raw), target, "column_report"),
        lambda: publish(
            quality.find_invalid_rows(raw).hint("rebalance"), target, "faulty_rows"
        ),
    )
    return report


def dedupe_inspections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate inspection rows on their cleaned values and write the result."""
    raw = Inputs(spark, source).table("inspections")
    return publish(quality.dedupe(raw), target, "distinct_inspections")


def conflicting_inspections(spark: SparkSession, source: str) -> DataFrame:
    """List inspections whose rows have conflicting outcomes that require a tie-break."""
    return quality.find_conflicting_inspections(Inputs(spark, source).cleaned)


def position_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Suggest repairs for missing, swapped or mistyped restaurant coordinates."""
    inputs = Inputs(spark, source)
    raw = inputs.table("inspections")
    return quality.suggest_coordinate_repairs(
        raw, inputs.restaurants(), inputs.centroids
    )


def grade_disagreements(spark: SparkSession, source: str) -> DataFrame:
    """Find restaurants whose displayed grade differs from the one the grade filter matches."""
    return rollup.find_grade_mismatches(Inputs(spark, source).cleaned)


def location_audit(spark: SparkSession, source: str) -> DataFrame:
    """Classify each restaurant's coordinates as valid, missing or misplaced."""
    inputs = Inputs(spark, source)
    return quality.audit_locations(inputs.restaurants(), inputs.neighborhoods)


def audit_sample(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 5% sample, stratified by borough and grade, for manual review."""
    return quality.draw_stratified_sample(
        Inputs(spark, source).restaurants(["dba", "boro"]), seed
    )
