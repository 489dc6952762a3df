"""Jobs that run single searches, process the search log and build supporting tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.ordered import with_row_number
from platewatch.concurrency import run_concurrently
from platewatch.functions.geo import padded_extent
from platewatch.operators import (
    facets,
    history,
    maps,
    pages,
    search_index,
    search_log,
    search_terms,
)
from platewatch.operators.formatting import format_dates_nested
from platewatch.operators.search import (
    RESULT_LIMIT,
    find_restaurants,
    list_order,
    limit_results,
)
from platewatch.plans.inputs import Inputs
from platewatch.schema import ENTRY_FIELDS
from platewatch.sources.scratch import materialize, new_scratch_path
from platewatch.sources.tables import publish, read_store, staged, table_path


def _materialize_search_results(
    inputs: Inputs,
    facet_values: Sequence[str | None],
    search: str | None,
    limit: int | None,
) -> DataFrame:
    """Materialize matching saved restaurants with their result ``position`` and pin coordinates."""
    neighborhoods = inputs.neighborhoods if search else None
    matches = find_restaurants(
        inputs.saved_restaurants(), neighborhoods, *facet_values, search, None
    )
    matches = maps.with_pin_position(matches, inputs.centroids).withColumn(
        "page", lit(0)
    )
    if limit is None:
        ranked = with_row_number(materialize(matches), ["page"], [list_order()])
    else:
        position = row_number().over(Window.partitionBy("page").orderBy(list_order()))
        ranked = limit_results(matches, limit).withColumn(
            "position", position.cast("bigint")
        )
    return materialize(ranked.drop("page"))


def search_restaurants(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    borough: str | None = None,
    cuisine: str | None = None,
    grade: str | None = None,
    search: str | None = None,
    limit: int | None = RESULT_LIMIT,
) -> DataFrame:
    """Run one search and write the ranked result cards and their pins as JSON."""
    target = target or new_scratch_path(spark)
    matches = _materialize_search_results(
        Inputs(spark, source), (borough, cuisine, grade), search, limit
    )
    cards = matches.select("position", *pages.card_columns(), "lat", "lng").drop(
        "shown_grade"
    )
    results, _ = run_concurrently(
        spark,
        lambda: publish(cards, target, "search_results", "json"),
        lambda: publish(maps.pins(matches), target, "search_pins", "json"),
    )
    return results


def publish_search_response(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    borough: str | None = None,
    cuisine: str | None = None,
    grade: str | None = None,
    search: str | None = None,
    limit: int | None = RESULT_LIMIT,
) -> DataFrame:
    """Write the full search response as JSON: restaurants with histories, pins and bounding box.

    Returns the response as read back, one row per history entry.
    """
    target = target or new_scratch_path(spark)
    inputs = Inputs(spark, source)
    matches, histories = run_concurrently(
        spark,
        lambda: _materialize_search_results(
            inputs, (borough, cuisine, grade), search, limit
        ),
        inputs.saved_histories,
    )
    extent = matches.filter("drawn").agg(*padded_extent("lat", "lng")).dropna()
    documents = format_dates_nested(
        history.build_restaurant_documents(matches, histories, "position")
    )
    outputs = {
        "search_response": documents,
        "search_pins": maps.pins(matches),
        "search_box": extent,
    }
    with staged(spark, target) as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(publish, outputs[name], staging_dir, name, "json")
                for name in outputs
            ),
        )

    documents, pins, bbox = (
        read_store(spark, table_path(target, name, "json"), "json", df.schema)
        for name, df in outputs.items()
    )
    with_coordinates = lookup_join(
        documents, pins.select("camis", "lat", "lng"), ["camis"]
    )
    bounds = bbox.first() or [None] * len(bbox.columns)
    return history.explode_history(
        with_coordinates.withColumnRenamed("position", "rank")
    ).select(
        col("rank").alias("position"),
        col("position").alias("entry_position"),
        "camis",
        "dba",
        col("latest_grade").alias("shown_grade"),
        "lat",
        "lng",
        *ENTRY_FIELDS,
        *(
            lit(bound).cast("double").alias(name)
            for name, bound in zip(bbox.columns, bounds)
        ),
    )


def search_all_matches(
    spark: SparkSession,
    source: str,
    borough: str | None = None,
    cuisine: str | None = None,
    grade: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """Return every restaurant matching a search, without the list page's result limit."""
    inputs = Inputs(spark, source)
    neighborhoods = inputs.neighborhoods if search else None
    matches = find_restaurants(
        inputs.restaurants(), neighborhoods, borough, cuisine, grade, search, limit=None
    )
    return matches.select(
        "camis", "dba", "boro", "zipcode", "cuisine", "nta", "grade", "shown_grade"
    )


def answer_search_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    limit: int = RESULT_LIMIT,
) -> DataFrame:
    """Run every logged search and write the results for each distinct query."""
    inputs = Inputs(spark, source)
    searches = search_log.parse_logged_searches(inputs.table("search_requests"))
    batch = search_log.SearchBatch(searches, inputs.restaurants(), inputs.neighborhoods)
    counts, results = run_concurrently(
        spark,
        lambda: materialize(batch.counts()),
        lambda: publish(batch.shown(limit), target, "search_lists"),
    )
    return search_log.answer_requests(searches, counts, results)


def search_map_views(spark: SparkSession, source: str) -> DataFrame:
    """Compute the map view for every logged search: pins, markers and bounding box."""
    inputs = Inputs(spark, source)
    requests = inputs.table("search_requests")
    return search_log.compute_map_views(
        requests, inputs.restaurants(), inputs.neighborhoods, inputs.centroids
    )


def filter_area_facets(spark: SparkSession, source: str) -> DataFrame:
    """Run the logged searches that specify a neighborhood or ZIP with those facets enabled."""
    inputs = Inputs(spark, source)
    return search_log.answer_with_area_facets(
        inputs.table("search_requests"), inputs.restaurants(), inputs.neighborhoods
    )


def resolve_neighborhoods(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every search term to the neighborhoods whose names contain it."""
    inputs = Inputs(spark, source)
    return search_log.resolve_terms(
        inputs.table("search_requests"),
        inputs.restaurants(["nta"]),
        inputs.neighborhoods,
    )


def hidden_text_matches(spark: SparkSession, source: str) -> DataFrame:
    """Count text matches missed because a search term is interpreted as a ZIP or neighborhood."""
    inputs = Inputs(spark, source)
    return search_log.count_hidden_text_matches(
        inputs.table("search_requests"), inputs.restaurants(), inputs.neighborhoods
    )


def facet_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count restaurants for every combination of borough, cuisine and grade."""
    return facets.count_by_facets(
        Inputs(spark, source).restaurants(["boro", "cuisine"])
    )


def facet_landing_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write precomputed results for every facet combination.

    Output is partitioned by cuisine and sorted, so filtering on all three facets reads one page.
    """
    inputs = Inputs(spark, source)
    landing_pages = facets.landing_pages(inputs.restaurants(), inputs.centroids)
    sorted_pages = landing_pages.sortWithinPartitions(
        "page_cuisine", "page_borough", "page_grade", "position"
    )
    return publish(sorted_pages, target, "landing_pages", partition_by=["page_cuisine"])


def search_word_index(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write an inverted index from word to restaurants, sorted so that lookups skip most files."""
    index = search_index.build_inverted_index(Inputs(spark, source).restaurants())
    return publish(index.orderBy("word", "camis"), target, "word_index")


def search_suggestions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the top five restaurant name suggestions for each autocomplete prefix."""
    restaurants = Inputs(spark, source).restaurants(["dba"])
    return publish(
        search_index.build_prefix_suggestions(restaurants), target, "suggestions"
    )


def search_spelling_fixes(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the closest known word for logged single-word searches with no results."""
    inputs = Inputs(spark, source)
    return search_index.suggest_spelling_corrections(
        inputs.table("search_requests"), inputs.restaurants(), inputs.neighborhoods
    )


def approx_top_search_terms(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate which search terms are frequent enough to cache, using a fixed-size sketch."""
    return search_terms.estimate_frequent_terms(
        Inputs(spark, source).table("search_requests"), min_share
    )
