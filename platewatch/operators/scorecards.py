"""Hygiene scorecards for neighborhoods, chains and peer groups. Lower scores are better."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, percentile_approx, upper

from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.ordered import (
    median_per_group,
    with_running_aggregates,
    top_per_group,
)
from platewatch.functions.text import normalize_name
from platewatch.operators.search import facet_grade
from platewatch.schema import PENDING_GRADE
from platewatch.sources.scratch import materialize


def _with_nta_join_key(neighborhoods: DataFrame) -> DataFrame:
    return neighborhoods.selectExpr("upper(nta_code) AS nta", "nta_code", "nta_name")


def build_neighborhood_scorecard(
    restaurants: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compute each neighborhood's grade distribution, median latest score and most common cuisine."""
    nta_restaurants = materialize(
        restaurants.filter("camis IS NOT NULL AND nta IS NOT NULL").select(
            upper("nta").alias("nta"),
            "cuisine",
            facet_grade().alias("grade"),
            "latest_score",
        )
    )
    grades = {"grade_a": "A", "grade_b": "B", "grade_c": "C", "pending": PENDING_GRADE}
    count_columns = ["restaurants", *grades]
    nta_stats = (
        nta_restaurants.groupBy("nta", "cuisine")
        .agg(
            expr("count(*) AS restaurants"),
            *[
                expr(f"count_if(grade = '{grade}') AS {name}")
                for name, grade in grades.items()
            ],
        )
        .groupBy("nta")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            expr(
                "min(IF(cuisine <> '', struct(-restaurants AS rarity, cuisine), NULL)).cuisine"
                " AS top_cuisine"
            ),
        )
    )
    return (
        _with_nta_join_key(neighborhoods)
        .join(
            nta_stats.join(
                median_per_group(nta_restaurants, ["nta"], "latest_score"),
                "nta",
                "left",
            ),
            "nta",
            "left",
        )
        .fillna(0, count_columns)
        .selectExpr(
            "nta_code",
            "nta_name",
            *count_columns,
            "try_divide(grade_a, grade_a + grade_b + grade_c) AS a_share",
            "median AS median_score",
            "top_cuisine",
        )
    )


def build_chain_scorecard(
    visits: DataFrame, restaurants: DataFrame, min_locations: int = 3
) -> DataFrame:
    """Compute the critical violation rate and worst location per chain (same normalized name)."""
    visit_counts = visits.groupBy("camis").agg(
        expr("count(*) AS visits"),
        expr("count_if(critical_citations > 0) AS critical_visits"),
    )
    return (
        restaurants.filter("camis IS NOT NULL")
        .select("camis", normalize_name("dba").alias("chain"), "grade", "latest_score")
        .filter("chain <> ''")
        .join(visit_counts, "camis", "left")
        .groupBy("chain")
        .agg(
            expr("count(*) AS locations"),
            expr("count_if(grade = 'A') AS grade_a"),
            expr("coalesce(sum(visits), 0) AS visits"),
            expr("sum(critical_visits) / sum(visits) AS critical_rate"),
            expr("max(latest_score) AS worst_score"),
            expr(
                "min(nvl2(latest_score, struct(-bigint(latest_score) AS hygiene, camis), NULL))"
                ".camis AS worst_camis"
            ),
        )
        .filter(f"locations >= {min_locations}")
    )


def rank_cleanest_by_neighborhood(
    visits: DataFrame,
    restaurants: DataFrame,
    neighborhoods: DataFrame,
    limit: int = 10,
    num_recent_visits: int = 3,
) -> DataFrame:
    """Return each neighborhood's A-graded restaurants with the lowest mean recent score."""
    scored_visits = visits.select("camis", "inspection_date", "score").filter(
        "score >= 0"
    )
    mean_scores = (
        top_per_group(
            scored_visits, ["camis"], [desc("inspection_date")], num_recent_visits
        )
        .groupBy("camis")
        .agg(expr("avg(score) AS mean_score"), expr("int(count(*)) AS scored_visits"))
    )
    graded_a = restaurants.filter("grade = 'A'").selectExpr(
        "camis", "dba", "upper(nta) AS nta"
    )
    order_by = ["mean_score", desc("scored_visits"), "camis"]
    return (
        top_per_group(graded_a.join(mean_scores, "camis"), ["nta"], order_by, limit)
        .join(_with_nta_join_key(neighborhoods), "nta")
        .select(
            "nta_code",
            "position",
            "nta_name",
            "camis",
            "dba",
            "mean_score",
            "scored_visits",
        )
    )


def _compute_percentile_ranks(
    histogram: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """For each group and score, compute the peer count (``others``) and the ``share`` scoring worse."""
    peer_counts = histogram.groupBy(*group_keys).agg(expr("sum(count) - 1 AS others"))
    cumulative = with_running_aggregates(
        histogram, group_keys, [desc("score")], {"no_better": col("count")}
    )
    return lookup_join(cumulative, peer_counts, group_keys, "inner").selectExpr(
        *group_keys, "score", "others", "try_divide(no_better - count, others) AS share"
    )


def compute_peer_percentiles(restaurants: DataFrame) -> DataFrame:
    """Compute the share of restaurants scoring worse, citywide and in the same borough and cuisine.

    Percentile ranks are computed from a score histogram, so no task has to rank an entire group.
    """
    scored = materialize(
        restaurants.filter("camis IS NOT NULL AND latest_score IS NOT NULL").selectExpr(
            "camis", "boro", "cuisine", "latest_score AS score"
        )
    )
    grouping_sets = (
        "stack(2, false, boro, cuisine, true, NULL, NULL) AS (citywide, boro, cuisine)"
    )
    group_keys = ["citywide", "boro", "cuisine"]
    histogram = materialize(
        scored.selectExpr(grouping_sets, "score").groupBy(*group_keys, "score").count()
    )
    percentile_ranks = materialize(_compute_percentile_ranks(histogram, group_keys))
    peer_ranks = percentile_ranks.filter("NOT citywide").selectExpr(
        "boro", "cuisine", "score", "others AS peers", "share AS cleaner_than_peers"
    )
    city_ranks = percentile_ranks.filter("citywide").selectExpr(
        "score", "share AS cleaner_than_city"
    )
    with_peer_ranks = lookup_join(scored, peer_ranks, ["boro", "cuisine", "score"])
    return lookup_join(with_peer_ranks, city_ranks, ["score"])


def estimate_score_quantiles(
    visits: DataFrame, restaurants: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate visit score quantiles per borough and cuisine, with rank error within 1/``accuracy``."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return (
        visits.filter("score IS NOT NULL")
        .join(restaurants.select("camis", "boro", "cuisine"), "camis")
        .groupBy("boro", "cuisine")
        .agg(
            expr("count(*) AS visits"),
            expr("min(score) AS min_score"),
            percentile_approx("score", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
            expr("max(score) AS max_score"),
        )
        .selectExpr(
            "boro",
            "cuisine",
            "visits",
            "min_score",
            *[f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)],
            "max_score",
        )
    )
