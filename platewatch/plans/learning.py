"""Jobs that train models on inspection data. Each saves its model and an evaluation report."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from platewatch.functions.geo import has_valid_coordinates
from platewatch.models import (
    cuisine,
    holdout,
    neighborhood,
    next_visit,
    segments,
    topics,
)
from platewatch.operators import maps, visits
from platewatch.plans.inputs import Inputs
from platewatch.sources.scratch import materialize, new_scratch_path
from platewatch.sources.tables import publish

logger = logging.getLogger(__name__)

# Visits on or after this date are excluded from training and used as the test set.
CUTOFF = datetime.date(2024, 1, 1)


def _publish_metrics(metrics: DataFrame, target: str, name: str) -> None:
    logger.info("%s: %s", name, publish(metrics, target, name, "json").first().asDict())


def predict_critical_visit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train a critical violation risk model and apply it to visits on or after ``cutoff``.

    Also writes ``next_visit_risk``, the predicted risk for each inspected restaurant's next visit.
    """
    target = target or new_scratch_path(spark)
    examples = materialize(next_visit.build_examples(Inputs(spark, source).visits))
    train_set, _ = next_visit.split(examples, cutoff)
    model = publish(next_visit.fit_risk(train_set), target, "risk_model")
    predictions = next_visit.predict_risk(examples, model)
    next_visit_risk = predictions.filter("inspection_date IS NULL").select(
        "camis", "last_visit", "probability"
    )
    publish(next_visit_risk, target, "next_visit_risk")
    _, test_predictions = next_visit.split(predictions, cutoff)
    _publish_metrics(next_visit.risk_quality(test_predictions), target, "risk_quality")
    return test_predictions.select(
        "camis", "inspection_date", "had_critical", "probability"
    )


def forecast_visit_score(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train a model and forecast scores from ``cutoff`` onward, with 80% prediction intervals."""
    target = target or new_scratch_path(spark)
    history = materialize(Inputs(spark, source).visits)
    train_set, test_set = next_visit.split(
        materialize(next_visit.build_examples(history)), cutoff
    )
    model = publish(next_visit.fit_score(train_set), target, "score_model")
    forecasts = next_visit.forecast_score(test_set.filter("score IS NOT NULL"), model)
    train_visits, _ = next_visit.split(history, cutoff)
    _publish_metrics(
        next_visit.evaluate_score_forecast(forecasts, train_visits),
        target,
        "score_quality",
    )
    return forecasts.select(
        "camis", "inspection_date", "score", "forecast", "low", "high"
    )


def infer_cuisine_from_name(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a classifier on restaurant names and predict missing or held-out cuisines."""
    target = target or new_scratch_path(spark)
    named_restaurants = (
        Inputs(spark, source).restaurants(["dba", "cuisine"]).filter("dba IS NOT NULL")
    )
    examples = holdout.with_holdout_split(named_restaurants, "cuisine <> ''").select(
        "camis", "role", "dba", "cuisine"
    )
    train_set, inference_set = holdout.split(materialize(examples))
    model = publish(cuisine.fit(train_set), target, "cuisine_model")
    predictions = publish(
        cuisine.predict(inference_set, model), target, "inferred_cuisines"
    )
    _publish_metrics(
        holdout.accuracy(predictions, "cuisine"), target, "cuisine_quality"
    )
    return predictions


def infer_neighborhood(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Infer neighborhoods from coordinates where the code is missing, unknown or held out.

    Inferred codes are written to a separate table so they are not mistaken for source values.
    """
    target = target or new_scratch_path(spark)
    inputs = Inputs(spark, source)
    geocoded = maps.with_neighborhood(
        inputs.restaurants().filter(has_valid_coordinates()), inputs.neighborhoods
    )
    examples = holdout.with_holdout_split(geocoded, "nta_code IS NOT NULL").select(
        "camis", "role", upper("nta").alias("nta"), "latitude", "longitude"
    )
    train_set, inference_set = holdout.split(materialize(examples))
    inferred = neighborhood.predict(inference_set, train_set).drop(
        "latitude", "longitude"
    )
    predictions = publish(inferred, target, "inferred_neighborhoods")
    _publish_metrics(
        holdout.accuracy(predictions, "nta"), target, "neighborhood_quality"
    )
    return predictions


def violation_profile_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster restaurants into ``count`` segments by violation profile."""
    citations = visits.citations(visits.findings(Inputs(spark, source).cleaned))
    assignments = segments.assign_segments(
        segments.build_violation_profiles(citations), count, seed
    )
    centers = publish(segments.centers(assignments), target, "segment_centers")
    return segments.compute_center_distances(assignments, centers)


def violation_topics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Extract ``count`` topics from violation descriptions and count them per restaurant."""
    target = target or new_scratch_path(spark)
    descriptions = topics.get_visit_descriptions(Inputs(spark, source).cleaned)
    assignments = publish(
        topics.assign_topics(descriptions, count, seed), target, "description_topics"
    )
    keywords = publish(topics.extract_keywords(assignments), target, "topics")
    return publish(
        topics.count_topics_by_restaurant(descriptions, assignments, keywords),
        target,
        "restaurant_topics",
    )
