"""Topic modeling of violation descriptions with latent semantic analysis and k-means.

Inspectors append the same notes and locations to all kinds of findings, so words that occur under
many different codes are dropped as stop words. Most variants of a description then reduce to the
same word set. The model is fitted on the distinct word sets rather than the rows, so the most
cited violation does not dominate it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    xxhash64,
)

from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.ordered import top_per_group
from platewatch.functions.labels import null_if_wrapped_nan
from platewatch.functions.text import extract_words
from platewatch.models.clustering import clusters
from platewatch.operators.visits import VISIT_KEY, visit_rows
from platewatch.sources.scratch import materialize

# A stop word occurs under more violation codes than both this share and this count.
_STOP_WORD_SHARE = 0.1
_STOP_WORD_CODE_COUNT = 8


def get_visit_descriptions(cleaned: DataFrame) -> DataFrame:
    """Return a materialized table of each visit's distinct violation codes and descriptions."""
    findings = visit_rows(cleaned).select(
        *VISIT_KEY,
        null_if_wrapped_nan("violation_code").alias("violation_code"),
        null_if_wrapped_nan("violation_description").alias("description"),
    )
    return materialize(findings.filter("description IS NOT NULL").distinct())


def _tokenize_descriptions(findings: DataFrame) -> DataFrame:
    """Tokenize each distinct ``description`` into a sorted set of ``words`` without stop words."""
    descriptions = materialize(
        findings.select("violation_code", "description").distinct()
    )
    tokens = descriptions.withColumn(
        "word", explode(array_distinct(extract_words("description")))
    )
    num_codes = descriptions.selectExpr("count(DISTINCT violation_code)").scalar()
    stop_words = (
        tokens.groupBy("word")
        .agg(expr("count(DISTINCT violation_code) AS codes"))
        .filter(
            col("codes")
            > greatest(_STOP_WORD_SHARE * num_codes, lit(_STOP_WORD_CODE_COUNT))
        )
    )
    return materialize(
        lookup_join(
            tokens.filter("len(word) > 2"),
            materialize(stop_words),
            ["word"],
            "left_anti",
        )
        .groupBy("description")
        .agg(expr("sort_array(collect_set(word)) AS words"))
    )


def assign_topics(findings: DataFrame, num_topics: int = 5, seed: int = 0) -> DataFrame:
    """Assign a ``topic`` number to each ``description`` that has ``words`` left after filtering."""
    tokenized = _tokenize_descriptions(findings)
    word_sets = (
        tokenized.select("words").distinct().withColumn("item", xxhash64("words"))
    )
    word_sets = materialize(word_sets)
    tokens = word_sets.selectExpr(
        "item", "size(words) AS size", "explode(words) AS feature"
    )
    doc_frequencies = materialize(tokens.groupBy("feature").count())
    # Weight by inverse document frequency so that small topics count as much as large ones.
    joined = lookup_join(tokens, doc_frequencies, ["feature"], "inner")
    vectors = materialize(
        joined.selectExpr("item", "feature", "pow(size * count, -0.5) weight")
    )
    assignments = clusters(vectors, num_topics, num_topics - 1, seed).join(
        word_sets, "item"
    )
    assignments = materialize(assignments.selectExpr("words", "cluster AS topic"))
    return lookup_join(tokenized, assignments, ["words"], "inner")


def extract_keywords(assignments: DataFrame, num_keywords: int = 6) -> DataFrame:
    """Return each ``topic`` with its most frequent words as ``keywords``."""
    word_sets = assignments.select("topic", "words").distinct()
    word_counts = (
        word_sets.selectExpr("topic", "explode(words) AS word")
        .groupBy("topic", "word")
        .count()
    )
    ranked_words_sql = "sort_array(collect_list(struct(position, word))).word"
    return (
        top_per_group(word_counts, ["topic"], [desc("count"), "word"], num_keywords)
        .groupBy("topic")
        .agg(expr(f"lower(array_join({ranked_words_sql}, ', ')) AS keywords"))
    )


def count_topics_by_restaurant(
    findings: DataFrame, assignments: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Count findings per restaurant and topic. Those with no informative words get a null topic."""
    with_topics = lookup_join(
        findings, assignments.select("description", "topic"), ["description"]
    )
    return (
        with_topics.groupBy("camis", "topic")
        .agg(expr("count(*) AS findings"), expr("max(inspection_date) AS last_found"))
        .withColumn("share", expr("findings / sum(findings) OVER (PARTITION BY camis)"))
        # Safe to broadcast: one row per topic.
        .join(broadcast(keywords), "topic", "left")
        .select("camis", "topic", "keywords", "findings", "share", "last_found")
    )
