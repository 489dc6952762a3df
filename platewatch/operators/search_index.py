"""Search support tables: an inverted index, typeahead suggestions and spelling corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from platewatch.algorithms.edit_distance import find_fuzzy_matches
from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.ordered import top_per_group
from platewatch.functions.text import normalize_name, extract_words
from platewatch.operators import search_log
from platewatch.schema import SEARCHED_COLUMNS
from platewatch.sources.scratch import materialize


def _postings(restaurants: DataFrame) -> DataFrame:
    """Tokenize the searched columns into one posting per ``word`` and restaurant."""
    stack_args = ", ".join(
        f"{column}, {column == 'dba'}" for column in SEARCHED_COLUMNS
    )
    return (
        restaurants.filter("camis IS NOT NULL")
        .selectExpr(
            "camis", f"stack({len(SEARCHED_COLUMNS)}, {stack_args}) AS (text, in_name)"
        )
        .select("camis", "in_name", explode(extract_words("text")).alias("word"))
        .groupBy("word", "camis")
        .agg(expr("count(*) AS occurrences"), expr("bool_or(in_name) AS in_name"))
    )


def _build_vocabulary(postings: DataFrame) -> DataFrame:
    return postings.groupBy("word").agg(expr("count(*) AS restaurants"))


def build_inverted_index(restaurants: DataFrame) -> DataFrame:
    """Build a word-to-restaurant index with each word's document frequency (``restaurants``)."""
    postings = materialize(_postings(restaurants))
    return lookup_join(
        postings, materialize(_build_vocabulary(postings)), ["word"], "inner"
    )


def count_names(restaurants: DataFrame) -> DataFrame:
    """Count ``restaurants`` per name after `normalize_name`, excluding empty names."""
    return (
        restaurants.filter("camis IS NOT NULL")
        .groupBy(normalize_name("dba").alias("name"))
        .agg(expr("count(*) AS restaurants"))
        .filter("name <> ''")
    )


def build_prefix_suggestions(
    restaurants: DataFrame,
    max_suggestions: int = 5,
    min_prefix_len: int = 2,
    max_prefix_len: int = 8,
) -> DataFrame:
    """Return the most common restaurant names for each typeahead prefix."""
    prefixes = (
        count_names(restaurants)
        .selectExpr(
            "*", f"explode(sequence({min_prefix_len}, {max_prefix_len})) AS typed"
        )
        .filter("typed <= len(name)")
        .selectExpr("left(name, typed) AS prefix", "name", "restaurants")
    )
    suggestions = top_per_group(
        prefixes, ["prefix"], [desc("restaurants"), "name"], max_suggestions
    )
    return suggestions.select("prefix", "position", "name", "restaurants")


def suggest_spelling_corrections(
    requests: DataFrame,
    restaurants: DataFrame,
    neighborhoods: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Suggest the closest, then most common, known word for one-word text searches with no results."""
    single_word_terms = search_log.count_terms(requests).filter(
        col("term").rlike(r"\A\p{L}{4,}\z")
    )
    routes, restaurants = search_log.prepare(
        single_word_terms, restaurants, neighborhoods
    )
    text_terms = routes.filter("route = 'text'")
    matched_terms = (
        search_log.find_text_targets(text_terms, restaurants).select("term").distinct()
    )
    unmatched_terms = materialize(
        text_terms.select("term", "requests").join(matched_terms, "term", "left_anti")
    )
    vocabulary = materialize(_build_vocabulary(_postings(restaurants)))
    corrections = (
        find_fuzzy_matches(unmatched_terms.select("term"), vocabulary, max_edits)
        .groupBy("term")
        .agg(expr("min(struct(edits, -restaurants AS rarity, word)) AS best"))
    )
    return unmatched_terms.join(corrections, "term", "left").selectExpr(
        "term",
        "requests",
        "best.word AS suggestion",
        "best.edits AS edits",
        "-best.rarity AS restaurants",
    )
