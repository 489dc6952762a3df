"""Record linkage and entity resolution jobs for restaurants."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import linkage
from platewatch.operators.cleaning import clean
from platewatch.operators.rollup import roll_up
from platewatch.operators.visits import findings, visits
from platewatch.plans.inputs import Inputs
from platewatch.sources.scratch import materialize, new_scratch_path
from platewatch.sources.tables import publish


def linked_restaurant_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group restaurants linked by a shared phone number or address, directly or transitively."""
    return linkage.find_linked_groups(Inputs(spark, source).restaurants())


def similar_restaurant_names(
    spark: SparkSession, source: str, threshold: float = 0.7
) -> DataFrame:
    """Find near-duplicate restaurant names, such as misspellings."""
    return linkage.find_similar_names(
        Inputs(spark, source).restaurants(["dba"]), threshold
    )


def resolve_same_business(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    with_new_permits: bool = False,
) -> DataFrame:
    """Link the permits of each reopened, renamed or relocated business and merge their visits.

    Writes the links with their evidence, the businesses, and the merged histories.
    If ``with_new_permits`` is set, rows from ``new_permit_inspections`` are also included.
    """
    target = target or new_scratch_path(spark)
    inputs = Inputs(spark, source)
    cleaned = inputs.cleaned
    restaurants = inputs.restaurants(linkage.PERMIT_ATTRIBUTES)
    if with_new_permits:
        cleaned = cleaned.unionByName(clean(inputs.table("new_permit_inspections")))
        restaurants = roll_up(cleaned, linkage.PERMIT_ATTRIBUTES)
    all_visits = materialize(visits(findings(cleaned)))
    permits = linkage.permits(restaurants, all_visits)
    links = publish(linkage.permit_links(permits), target, "permit_links")
    businesses = publish(linkage.businesses(permits, links), target, "businesses")
    publish(
        linkage.business_histories(all_visits, businesses), target, "business_histories"
    )
    return businesses
