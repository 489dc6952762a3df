"""Naive Bayes classifier that predicts a restaurant's cuisine from the words in its name.

The model is a table with one row per observed word and cuisine pair. It grows with the vocabulary,
so it is applied with a join and never has to fit in one machine's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from platewatch.algorithms.hints import spread
from platewatch.algorithms.joins import lookup_join
from platewatch.functions.text import normalize_name
from platewatch.sources.scratch import materialize

# Features are the individual words plus the full name, which identifies the branches of a chain.
_NAME_FEATURES_SQL = "array_distinct(array_append(split(name, ' '), '=' || name))"
# Added to every name so that the most common cuisine is a candidate even when no word is known.
_WILDCARD_FEATURE = "*"
# Decimal sums are order-independent, so near ties resolve deterministically.
_DECIMAL_TYPE = "decimal(18, 9)"


def fit(training: DataFrame, smoothing: float = 4.0) -> DataFrame:
    """Return the log ``weight`` and log ``prior`` per feature (``clue``) and ``cuisine``.

    Each feature gets ``smoothing`` pseudo-counts, split by the overall cuisine distribution.
    Names are deduplicated per cuisine so that chains do not inflate the weights of their words.
    """
    names = materialize(
        training.select(normalize_name("dba").alias("name"), "cuisine").distinct()
    )
    total = names.selectExpr("count(*)").scalar()
    priors = materialize(
        names.groupBy("cuisine").agg((count("*") / total).alias("share"))
    )
    features = names.selectExpr(f"explode({_NAME_FEATURES_SQL}) AS clue", "cuisine")
    most_common = priors.orderBy(desc("share"), "cuisine").limit(1)
    return (
        lookup_join(features.groupBy("clue", "cuisine").count(), priors, ["cuisine"])
        .unionByName(
            most_common.selectExpr("*", f"'{_WILDCARD_FEATURE}' AS clue", "0L AS count")
        )
        .selectExpr(
            "clue",
            "cuisine",
            f"CAST(log1p(count / ({smoothing} * share)) AS {_DECIMAL_TYPE}) AS weight",
            f"CAST(ln(share) AS {_DECIMAL_TYPE}) AS prior",
        )
    )


def predict(restaurants: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_cuisine`` based on ``dba``. It is null only if the saved model is empty."""
    normalized = restaurants.withColumn("name", normalize_name("dba"))
    features = (
        normalized.select("name")
        .distinct()
        .transform(spread, "name")
        .selectExpr(
            "name",
            f"explode(array_append({_NAME_FEATURES_SQL}, '{_WILDCARD_FEATURE}')) AS clue",
        )
    )
    predictions = (
        lookup_join(features, model, ["clue"], "inner")
        .groupBy("name", "cuisine")
        .agg(expr("max(prior) + sum(weight) AS likelihood"))
        .groupBy("name")
        .agg(expr("max(struct(likelihood, cuisine)).cuisine AS predicted_cuisine"))
    )
    return lookup_join(normalized, materialize(predictions), ["name"]).drop("name")
