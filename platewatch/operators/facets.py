"""Counts and result lists for many combinations of facets at once.

Restaurants with the same values for all facets form a *cell*. Results are pre-aggregated per cell
and then exploded to the matching filter combinations, so the unfiltered page never has to shuffle
all restaurants into one group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from platewatch.algorithms.joins import broadcast_if_small
from platewatch.algorithms.ordered import top_per_group
from platewatch.operators.pages import card_columns
from platewatch.operators.search import RESULT_LIMIT, facet_grade, list_order

FACETS = ("boro", "cuisine", "grade")

# The cuisines and grades that have a filter button.
BUTTON_CUISINES = ("ITALIAN", "JAPANESE", "INDIAN", "AMERICAN", "CHINESE", "MEXICAN")
BUTTON_GRADES = ("A", "B", "C", "Z")


def explode_facet_combinations(
    df: DataFrame, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Emit each row once per matching combination of ``facets``. Null means "not filtered"."""
    for facet in facets:
        filter_values = expr(
            f"explode(IF({facet} <> '', array({facet}, NULL), array(NULL)))"
        )
        df = df.withColumn(facet, filter_values)
    return df


def count_by_facets(restaurants: DataFrame) -> DataFrame:
    """Count ``restaurants`` per non-empty facet combination, always including the grand total."""
    cell_counts = restaurants.groupBy(
        "boro", "cuisine", facet_grade().alias("grade")
    ).count()
    zero_row = restaurants.sparkSession.range(1).selectExpr("0L AS count")
    return (
        explode_facet_combinations(
            cell_counts.unionByName(zero_row, allowMissingColumns=True)
        )
        .groupBy(*FACETS)
        .agg(expr("sum(count) AS restaurants"))
    )


def landing_pages(
    restaurants: DataFrame,
    centroids: DataFrame,
    cuisines: Sequence[str] = BUTTON_CUISINES,
    limit: int = RESULT_LIMIT,
) -> DataFrame:
    """Return the top cards for every combination of the borough, cuisine and grade filters."""
    page_key = ("page_borough", "page_cuisine", "page_grade")
    boroughs = broadcast_if_small(centroids.selectExpr("boro AS page_borough"))
    cards = restaurants.join(boroughs, expr("boro = page_borough"), "left").select(
        "page_borough",
        when(col("cuisine").isin(*cuisines), col("cuisine")).alias("page_cuisine"),
        when(facet_grade().isin(*BUTTON_GRADES), facet_grade()).alias("page_grade"),
        *card_columns(),
    )
    top_per_cell = top_per_group(cards, page_key, [list_order()], limit)
    pages = top_per_group(
        explode_facet_combinations(top_per_cell, page_key),
        page_key,
        [list_order()],
        limit,
    )
    return pages.selectExpr(
        *page_key,
        "bigint(position) AS position",
        "camis",
        "name",
        "grade_label",
        "badge",
    )
