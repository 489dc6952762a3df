"""Run a single search: apply facet filters, route the search term and limit the results.

All filters take restaurant records rather than inspection rows, so they match current values and
never historical ones. A missing or empty argument applies no filter.
"""

import functools
import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, upper

from platewatch.algorithms.joins import broadcast_if_small
from platewatch.functions.parsing import parse_integer
from platewatch.functions.text import WHITE_SPACE
from platewatch.schema import PENDING_GRADE, SEARCHED_COLUMNS

# Maximum number of restaurants shown on the list page.
RESULT_LIMIT = 200


def facet_grade() -> Column:
    """Return the grade used for facet filtering, treating null as pending."""
    return coalesce("grade", lit(PENDING_GRADE))


def _normalize_term(search: str) -> str:
    return search.strip(WHITE_SPACE).upper()


def _filter_category(
    restaurants: DataFrame, column: str, value: str | None
) -> DataFrame:
    # Cleaning already upper-cased the column, and comparing it directly allows predicate pushdown.
    return restaurants.filter(col(column) == value.upper()) if value else restaurants


def filter_borough(restaurants: DataFrame, borough: str | None) -> DataFrame:
    """Filter restaurants by borough (case-insensitive)."""
    return _filter_category(restaurants, "boro", borough)


def filter_cuisine(restaurants: DataFrame, cuisine: str | None) -> DataFrame:
    """Filter restaurants by full cuisine name (case-insensitive)."""
    return _filter_category(restaurants, "cuisine", cuisine)


def filter_grade(restaurants: DataFrame, grade: str | None) -> DataFrame:
    """Filter restaurants by grade; the pending grade also matches null grades."""
    if grade and grade.upper() == PENDING_GRADE:
        return restaurants.filter(
            col("grade").isNull() | (col("grade") == PENDING_GRADE)
        )
    return _filter_category(restaurants, "grade", grade)


def filter_grade_pending(restaurants: DataFrame) -> DataFrame:
    """Return restaurants whose grade is pending or null."""
    return filter_grade(restaurants, PENDING_GRADE)


def filter_facets(
    restaurants: DataFrame,
    borough: str | None = None,
    cuisine: str | None = None,
    grade: str | None = None,
) -> DataFrame:
    """Return restaurants that match all the given facets."""
    return filter_grade(
        filter_cuisine(filter_borough(restaurants, borough), cuisine), grade
    )


def filter_zipcode(restaurants: DataFrame, zipcode: str | None) -> DataFrame:
    """Filter restaurants by an exact string match on ZIP code."""
    return restaurants.filter(col("zipcode") == zipcode) if zipcode else restaurants


def filter_neighborhood(
    restaurants: DataFrame, neighborhoods: DataFrame, name: str | None
) -> DataFrame:
    """Filter restaurants by full neighborhood name (case-insensitive).

    If several codes share the name, the smallest is used. An unknown name applies no filter.
    """
    if not name:
        return restaurants
    matches = neighborhoods.filter(upper("nta_name") == name.upper())
    code = matches.agg(F.min(upper("nta_code"))).first()[0]
    return restaurants if code is None else restaurants.filter(upper("nta") == code)


def resolve_neighborhoods(neighborhoods: DataFrame, search: str) -> DataFrame:
    """Return neighborhoods whose name contains the search term (case-insensitive)."""
    return neighborhoods.filter(upper("nta_name").contains(_normalize_term(search)))


def search_zipcode(restaurants: DataFrame, search: str) -> DataFrame:
    """Return restaurants whose ZIP code equals the search term."""
    return restaurants.filter(col("zipcode") == _normalize_term(search))


def search_neighborhood(
    restaurants: DataFrame, neighborhoods: DataFrame, search: str
) -> DataFrame:
    """Return restaurants in any neighborhood whose name contains the search term."""
    codes = resolve_neighborhoods(neighborhoods, search).selectExpr(
        "upper(nta_code) AS _code"
    )
    return restaurants.join(
        broadcast_if_small(codes), expr("upper(nta) = _code"), "left_semi"
    )


def search_text(restaurants: DataFrame, search: str) -> DataFrame:
    """Return restaurants whose name, street, borough or cuisine contains the literal search term."""
    conditions = [
        upper(column).contains(_normalize_term(search)) for column in SEARCHED_COLUMNS
    ]
    return restaurants.filter(functools.reduce(operator.or_, conditions))


def search_routed(
    restaurants: DataFrame, neighborhoods: DataFrame, search: str | None
) -> DataFrame:
    """Search by ZIP code if the term is all digits, by neighborhood if any matches, else by text.

    Routes are mutually exclusive: a partial neighborhood match does not also search restaurant names.
    """
    if not search:
        return restaurants
    if re.fullmatch("[0-9]+", _normalize_term(search)):
        return search_zipcode(restaurants, search)
    if resolve_neighborhoods(neighborhoods, search).isEmpty():
        return search_text(restaurants, search)
    return search_neighborhood(restaurants, neighborhoods, search)


def list_order() -> Column:
    """Return the sort order for all result lists: ascending id, nulls last."""
    return asc_nulls_last("camis")


def limit_results(
    restaurants: DataFrame, limit: int | None = RESULT_LIMIT
) -> DataFrame:
    """Return the first ``limit`` restaurants in `list_order`, or all of them if ``limit`` is None."""
    return (
        restaurants if limit is None else restaurants.orderBy(list_order()).limit(limit)
    )


def find_restaurants(
    restaurants: DataFrame,
    neighborhoods: DataFrame | None,
    borough: str | None = None,
    cuisine: str | None = None,
    grade: str | None = None,
    search: str | None = None,
    limit: int | None = RESULT_LIMIT,
) -> DataFrame:
    """Return the restaurants shown on the list page for the given facets and search term.

    ``neighborhoods`` is only needed when ``search`` is given.
    """
    filtered = filter_facets(restaurants, borough, cuisine, grade)
    return limit_results(search_routed(filtered, neighborhoods, search), limit)


def lookup_by_id(df: DataFrame, camis: int | str) -> DataFrame:
    """Return the rows for one restaurant, or no rows if the id is unknown or non-numeric.

    The predicate is pushed down to the file scan, even through a roll-up.
    """
    return df.filter(col("camis") == parse_integer(lit(str(camis))))


def lookup_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows for all restaurants in ``ids``, a single-column DataFrame of string ids."""
    parsed_ids = ids.select(parse_integer(ids.columns[0]).alias("camis")).distinct()
    return df.join(parsed_ids, "camis", "left_semi")
