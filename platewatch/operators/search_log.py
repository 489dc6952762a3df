"""Evaluate a search log in batch, with the same semantics as `platewatch.operators.search`.

Requests and restaurants both grow, so they are never cross joined. Requests are deduplicated into
distinct searches, and searches into distinct terms. Each term is resolved to its *targets* (a ZIP
code, neighborhood codes, or the field values that contain it). Restaurants are pre-aggregated into
*cells*, with a count per target and facet combination, and the two sides are equi-joined. A term
that matches a whole borough thus joins one row per cuisine and grade rather than per restaurant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, upper

from platewatch.algorithms import substrings
from platewatch.algorithms.joins import broadcast_if_small, join_on, lookup_join
from platewatch.algorithms.ordered import top_per_group
from platewatch.concurrency import run_concurrently
from platewatch.functions.geo import padded_extent
from platewatch.functions.text import null_if_empty, normalize_search_term
from platewatch.operators.facets import FACETS, explode_facet_combinations
from platewatch.operators.maps import with_pin_position
from platewatch.operators.search import RESULT_LIMIT, facet_grade, list_order
from platewatch.schema import SEARCHED_COLUMNS
from platewatch.sources.scratch import materialize

SEARCH_KEY = ("term", *FACETS)
_AREA_FACETS = ("nta", "zipcode")


def _search_columns() -> list[Column]:
    """Return a request's term and facet columns, normalized for comparison."""
    return [
        normalize_search_term("search").alias("term"),
        upper(null_if_empty("borough")).alias("boro"),
        upper(null_if_empty("cuisine")).alias("cuisine"),
        upper(null_if_empty("grade")).alias("grade"),
    ]


def _materialize_search_fields(
    restaurants: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Materialize the searchable restaurant columns, plus the ``extra`` columns."""
    return materialize(
        restaurants.select(
            "camis",
            *SEARCHED_COLUMNS,
            "zipcode",
            upper("nta").alias("nta"),
            facet_grade().alias("grade"),
            *extra,
        )
    )


def count_terms(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per distinct ``term`` and materialize the result."""
    terms = requests.select(normalize_search_term("search").alias("term")).filter(
        "term IS NOT NULL"
    )
    return materialize(terms.groupBy("term").agg(expr("count(*) AS requests")))


def _with_neighborhoods(terms: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    names = neighborhoods.selectExpr("nta_code", "nta_name", "upper(nta_name) AS text")
    return substrings.join_few_texts(terms, names).drop("text")


def _route_terms(terms: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Add the ``route`` and matching neighborhood ``codes`` to each distinct term."""
    # The collected set is bounded by the lookup table, which does not grow with the data.
    codes = (
        _with_neighborhoods(terms.select("term"), neighborhoods)
        .groupBy("term")
        .agg(expr("collect_set(upper(nta_code)) AS codes"))
    )
    route_expr = r"""CASE WHEN term IS NULL THEN 'none'
                     WHEN term RLIKE r'\A[0-9]+\z' THEN 'zip'
                     WHEN codes IS NOT NULL THEN 'neighborhood'
                     ELSE 'text' END"""
    return materialize(
        terms.join(codes, "term", "left").withColumn("route", expr(route_expr))
    )


def prepare(
    terms: DataFrame, restaurants: DataFrame, neighborhoods: DataFrame
) -> list[DataFrame]:
    """Materialize both join inputs concurrently: routed terms and searchable restaurants."""
    return run_concurrently(
        terms.sparkSession,
        lambda: _route_terms(terms, neighborhoods),
        lambda: _materialize_search_fields(restaurants),
    )


def _get_area_targets(routes: DataFrame) -> DataFrame:
    """Return the ``target`` values for terms that are not routed to text search."""
    return routes.filter("route <> 'text'").selectExpr(
        "term",
        "route",
        "explode(IF(route = 'neighborhood', codes, array(term))) AS target",
    )


def find_text_targets(terms: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Match each term to every distinct searchable value (``target``) that contains it."""
    value_exprs = ", ".join(f"upper({column})" for column in SEARCHED_COLUMNS)
    texts = restaurants.selectExpr(f"explode(array({value_exprs})) AS text").distinct()
    matches = substrings.join_many_texts(terms.select("term"), texts)
    return matches.selectExpr("term", "'text' AS route", "text AS target")


def _postings(restaurants: DataFrame, facets: Sequence[str], *extra: str) -> DataFrame:
    """Build one posting per restaurant and cell, with a cell for each target it can match.

    Restaurants in a ``cell`` share the same ``facets``, and a term matches all of them or none. A
    term that matches several fields is counted only for the broadest, so the cell key also includes
    the values of all ``broader`` fields.
    """
    target_exprs = [
        "'none', string(NULL), 0",
        "'zip', zipcode, 0",
        "'neighborhood', nta, 0",
    ]
    target_exprs += [
        f"'text', upper({column}), {i}" for i, column in enumerate(SEARCHED_COLUMNS)
    ]
    text_exprs = ", ".join(f"upper({column})" for column in SEARCHED_COLUMNS[:-1])
    cell_key = f"struct(route, target, slice(array({text_exprs}), 1, field) AS broader, {', '.join(facets)})"
    return (
        restaurants.selectExpr(
            "*",
            f"stack({len(target_exprs)}, {', '.join(target_exprs)}) AS (route, target, field)",
        )
        .filter("target IS NOT NULL OR route = 'none'")
        .selectExpr(f"{cell_key} AS cell", "camis", *extra)
    )


def _match_postings(postings: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each ``term`` to every matching ``cell``, with its ``matches`` count and ``first_camis``."""
    cells = (
        postings.groupBy("cell")
        .agg(expr("count(*) AS matches"), expr("min(camis) AS first_camis"))
        .select("*", "cell.*")
    )
    in_broader_field = " OR ".join(
        f"contains(get(broader, {i}), term)" for i in range(len(SEARCHED_COLUMNS) - 1)
    )
    return (
        lookup_join(
            cells, materialize(targets), ["route", "target"], "inner", col("cell")
        )
        .filter(f"({in_broader_field}) IS NOT TRUE")
        .drop("target", "broader")
    )


class SearchBatch:
    """A batch of searches evaluated together against the restaurants.

    ``searches`` has ``term`` and the ``facets`` (null means no filter) and may contain duplicates.
    The ``extra`` restaurant columns are passed through to the results.
    """

    def __init__(
        self,
        searches: DataFrame,
        restaurants: DataFrame,
        neighborhoods: DataFrame,
        facets: Sequence[str] = FACETS,
        extra: Sequence[str] = (),
    ):
        self._facets = facets
        self._keys = ["term", *facets]
        self._extra = extra
        self._searches, self._routes, restaurants = run_concurrently(
            searches.sparkSession,
            lambda: materialize(searches.select(*self._keys).distinct()),
            lambda: _route_terms(
                materialize(searches.select("term").distinct()), neighborhoods
            ),
            lambda: _materialize_search_fields(restaurants, extra),
        )
        text_targets = find_text_targets(
            self._routes.filter("route = 'text'"), restaurants
        )
        targets = _get_area_targets(self._routes).unionByName(text_targets)
        self._postings = _postings(restaurants, facets, *extra)
        self.matches = materialize(_match_postings(self._postings, targets))

    def _per_search(self, cell_matches: DataFrame) -> DataFrame:
        searches = broadcast_if_small(self._searches)
        return join_on(
            explode_facet_combinations(cell_matches, self._facets),
            searches,
            self._keys,
            "left_semi",
        )

    def counts(self) -> DataFrame:
        """Return the ``route``, ``matches`` count and ``first_camis`` for each distinct search."""
        aggs = expr("sum(matches) AS matches"), expr("min(first_camis) AS first_camis")
        partial_counts = self.matches.groupBy(*self._keys).agg(*aggs)
        match_counts = self._per_search(partial_counts).groupBy(*self._keys).agg(*aggs)
        routed_searches = lookup_join(
            self._searches, self._routes.select("term", "route"), ["term"]
        )
        return join_on(routed_searches, match_counts, self._keys, "left").fillna(
            {"matches": 0}
        )

    def shown(self, limit: int = RESULT_LIMIT) -> DataFrame:
        """Return the restaurants listed for each distinct search, with their ``position``.

        Each search expands only the ``limit`` cells with the lowest minimum ids. Every preceding
        cell contributes at least one result, so fewer rows are needed from later cells.
        """
        cell_order = [asc_nulls_last("first_camis")]
        cells = self._per_search(
            self.matches.select(*self._keys, "cell", "first_camis")
        )
        top_cells = top_per_group(cells, self._keys, cell_order, limit).selectExpr(
            *self._keys, "cell", f"{limit} + 1 - position AS places"
        )
        top_postings = top_per_group(self._postings, ["cell"], [list_order()], limit)
        candidates = top_cells.join(top_postings.hint("merge"), "cell").filter(
            "position <= places"
        )
        candidates = candidates.select(*self._keys, "camis", *self._extra)
        return top_per_group(candidates, self._keys, [list_order()], limit)


def parse_logged_searches(requests: DataFrame) -> DataFrame:
    """Return each ``request_id`` with its normalized search term and facets."""
    return requests.select("request_id", *_search_columns())


def answer_requests(
    searches: DataFrame, counts: DataFrame, results: DataFrame
) -> DataFrame:
    """Add result counts and the result id range to each row from `parse_logged_searches`."""
    result_stats = results.groupBy(*SEARCH_KEY).agg(
        expr("count(*) AS shown"), expr("max(camis) AS last_camis")
    )
    search_stats = materialize(
        join_on(counts, result_stats, SEARCH_KEY, "left").fillna({"shown": 0})
    )
    return lookup_join(searches, search_stats, SEARCH_KEY).select(
        "request_id", "term", "route", "matches", "shown", "first_camis", "last_camis"
    )


def compute_map_views(
    requests: DataFrame,
    restaurants: DataFrame,
    neighborhoods: DataFrame,
    centroids: DataFrame,
    limit: int = RESULT_LIMIT,
) -> DataFrame:
    """Compute the pin count, marker count and map bounding box for each request's results."""
    searches = parse_logged_searches(requests)
    restaurants_with_pins = with_pin_position(restaurants, centroids)
    views = (
        SearchBatch(
            searches,
            restaurants_with_pins,
            neighborhoods,
            extra=("lat", "lng", "drawn"),
        )
        .shown(limit)
        .groupBy(*SEARCH_KEY)
        .agg(
            expr("count(*) AS shown"),
            expr("count(lat) AS pins"),
            expr("count_if(drawn) AS markers"),
            *padded_extent(expr("IF(drawn, lat, NULL)"), expr("IF(drawn, lng, NULL)")),
        )
    )
    request_views = lookup_join(searches, materialize(views), SEARCH_KEY)
    return request_views.drop(*SEARCH_KEY).fillna(0, ["shown", "pins", "markers"])


def answer_with_area_facets(
    requests: DataFrame, restaurants: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """For requests with a neighborhood or ZIP facet, count matches before and after applying it."""
    nta_lookup = neighborhoods.groupBy(upper("nta_name").alias("area")).agg(
        expr("min(upper(nta_code)) AS nta")
    )
    area_requests = requests.filter("neighborhood <> '' OR zipcode <> ''").select(
        "request_id",
        *_search_columns(),
        upper(null_if_empty("neighborhood")).alias("area"),
        null_if_empty("zipcode").alias("zipcode"),
    )
    area_searches = lookup_join(area_requests, nta_lookup, ["area"])
    all_searches = area_searches.unionByName(
        area_requests.select(*SEARCH_KEY), allowMissingColumns=True
    )
    batch = SearchBatch(all_searches, restaurants, neighborhoods, FACETS + _AREA_FACETS)
    counts = materialize(batch.counts())
    counts_without_area = counts.filter("nta IS NULL AND zipcode IS NULL")
    baseline = counts_without_area.selectExpr(*SEARCH_KEY, "matches AS matches_before")
    return lookup_join(
        lookup_join(area_searches, baseline, SEARCH_KEY),
        counts,
        SEARCH_KEY + _AREA_FACETS,
    ).select(
        "request_id",
        col("nta").alias("nta_code"),
        "matches_before",
        "matches",
        "first_camis",
    )


def resolve_terms(
    requests: DataFrame, restaurants: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Match each term to neighborhoods whose name contains it, with request and restaurant counts."""
    restaurant_counts = restaurants.groupBy(upper("nta").alias("code")).count()
    neighborhood_stats = neighborhoods.join(
        restaurant_counts, expr("upper(nta_code) = code"), "left"
    ).selectExpr(
        "nta_code",
        "nta_name",
        "upper(nta_name) AS text",
        "coalesce(count, 0) AS restaurants",
    )
    return substrings.join_few_texts(count_terms(requests), neighborhood_stats).select(
        "term", "nta_code", "nta_name", "requests", "restaurants"
    )


def count_hidden_text_matches(
    requests: DataFrame, restaurants: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Count the text matches missed by routing a term to ZIP code or neighborhood search."""
    routes, restaurants = prepare(count_terms(requests), restaurants, neighborhoods)
    routes = routes.filter("route <> 'text' AND term <> ''")
    targets = _get_area_targets(routes).unionByName(
        find_text_targets(routes, restaurants)
    )
    counts = (
        _match_postings(_postings(restaurants, _AREA_FACETS), targets)
        # An area route matches all or none of the restaurants sharing a ZIP code and neighborhood.
        .groupBy("term", "zipcode", "nta")
        .agg(
            expr("sum(IF(route <> 'text', matches, 0)) AS routed"),
            expr("sum(IF(route = 'text', matches, 0)) AS by_text"),
        )
        .groupBy("term")
        .agg(
            expr("sum(routed) AS routed_matches"),
            expr("sum(by_text) AS text_matches"),
            expr("sum(IF(routed = 0, by_text, 0)) AS hidden"),
        )
    )
    return (
        routes.select("term", "route", "requests")
        .join(counts, "term", "left")
        .fillna(0)
    )
