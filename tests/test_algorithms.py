"""Compare each distributed algorithm with a brute-force reference on skewed and edge-case input."""

import collections
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from platewatch.algorithms import ordered, substrings
from platewatch.algorithms.components import connected_components
from platewatch.algorithms.edit_distance import find_fuzzy_matches
from platewatch.algorithms.itemsets import find_frequent_itemsets
from platewatch.algorithms.joins import lookup_join
from platewatch.algorithms.nearest import find_nearest_neighbors
from platewatch.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    physical_plan,
    collect_rows,
)

EIGHT_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def skewed(dice):
    keys = [None] * 300 + ["busy"] * 500 + [f"rare {i // 3}" for i in range(200)]
    return [
        {"id": i, "key": key, "value": dice.randint(-50, 50)}
        for i, key in enumerate(keys)
    ]


def make_materialized_df(spark, rows, schema="id bigint, key string, value bigint"):
    return materialize(make_df(spark, rows, schema))


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("either_size")
def test_running_sums_and_maxima(spark, skewed):
    expected = []
    totals = collections.Counter()
    maxima = collections.defaultdict(int)
    for row in sorted(skewed, key=lambda row: (-row["value"], row["id"])):
        totals[row["key"]] += row["value"]
        maxima[row["key"]] = max(maxima[row["key"]], row["id"])
        expected.append(row | {"total": totals[row["key"]], "peak": maxima[row["key"]]})
    result = ordered.with_running_aggregates(
        make_materialized_df(spark, skewed),
        ["key"],
        [desc("value"), "id"],
        sums={"total": col("value")},
        maxima={"peak": col("id")},
    )
    assert_same_rows(collect_rows(result.drop(ordered.SLICE)), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_row_number_distributes_identical_rows_across_partitions(spark):
    with configured(spark, EIGHT_PARTITIONS_CONF):
        numbered_df = ordered.with_row_number(
            make_materialized_df(spark, [{"value": 1}] * 2000), ["key"], ["value"]
        )
        assert sorted(row["position"] for row in collect_rows(numbered_df)) == list(
            range(1, 2001)
        )
        assert get_max_partition_size(numbered_df.filter("position > 0")) < 700


@pytest.mark.usefixtures("either_size")
def test_median_per_group(spark, skewed):
    groups = collections.defaultdict(list)
    for row in skewed:
        groups[row["key"]].append(row["value"])
    result = ordered.median_per_group(
        make_materialized_df(spark, [*skewed, {"key": "unscored"}]), ["key"], "value"
    )
    assert dict(result.collect()) == {
        key: statistics.median(groups[key]) for key in groups
    }


@pytest.mark.parametrize("limit", [2, 5000])
def test_top_per_group(spark, skewed, limit):
    top_df = ordered.top_per_group(
        make_materialized_df(spark, skewed), ["key"], ["id"], limit
    )
    expected = [
        row | {"position": position}
        for _, rows in itertools.groupby(skewed, key=lambda row: row["key"])
        for position, row in zip(range(1, limit + 1), rows)
    ]
    assert_same_rows(collect_rows(top_df), expected)


def test_top_per_group_applies_limit_before_shuffle(spark, skewed):
    plan = physical_plan(
        ordered.top_per_group(make_materialized_df(spark, skewed), ["key"], ["id"], 2)
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe(spark, skewed, how):
    facts_df = make_materialized_df(spark, skewed)
    lookup_rows = [
        {"key": key, "label": "x"} for key in (None, None, "rare 1", "unused")
    ]
    lookup_df = make_materialized_df(spark, lookup_rows, "key string, label string")
    expected_df = facts_df.join(
        lookup_df.withColumnRenamed("key", "other"), expr("key <=> other"), how
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df.drop("other")))


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    facts_df = make_materialized_df(
        spark, [{"id": i, "key": "busy"} for i in range(2000)]
    )
    lookup_df = make_materialized_df(spark, [{"key": "busy"}], "key string")
    with configured(spark, EIGHT_PARTITIONS_CONF):
        joined_df = lookup_join(facts_df, lookup_df, ["key"])
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert get_max_partition_size(joined_df) < 700


@pytest.mark.usefixtures("either_size")
def test_connected_components_on_chain_star_and_random_edges(spark, dice):
    chain = dice.sample(range(-100, 100), 150)
    edges = list(itertools.pairwise(chain)) + [(1000, 900 + i) for i in range(60)] * 2
    edges += [tuple(dice.sample(range(2000, 2100), 2)) for _ in range(50)]
    rows = [{"a": a, "b": b} for a, b in [*edges, (5000, 5000)]]
    result = connected_components(make_df(spark, rows, "a bigint, b bigint"))
    assert dict(result.collect()) == brute_force.components(edges)


@pytest.mark.parametrize(
    "join", [substrings.join_few_texts, substrings.join_many_texts]
)
def test_substring_joins(spark, dice, join):
    texts = {
        "".join(dice.choices("ab%🍕", k=dice.randint(0, 70))) for _ in range(80)
    } | {""}
    terms = {
        text[dice.randint(0, 9) :][: dice.randint(0, 60)]
        for text in texts
        for _ in range(3)
    }
    terms |= {term + "a" for term in terms}
    pairs_df = join(
        make_materialized_df(
            spark, [{"term": term} for term in [*terms, None]], "term string"
        ),
        make_materialized_df(
            spark, [{"text": text} for text in [*texts, None]], "text string"
        ),
    )
    expected = [
        {"term": term, "text": text} for term in terms for text in texts if term in text
    ]
    assert_same_rows(collect_rows(pairs_df), expected)


def test_fuzzy_matches_across_word_lengths(spark, dice):
    def apply_random_edit(word: str) -> str:
        index = dice.randint(0, len(word))
        return (
            word[:index]
            + dice.choice(["", "a", "É"])
            + word[index + dice.randint(0, 1) :]
        )

    words = {"".join(dice.choices("abcÉ𝒜", k=length)) for length in [*range(1, 30)] * 3}
    terms = {apply_random_edit(apply_random_edit(word)) for word in words}
    terms |= {apply_random_edit(term) for term in terms}
    pairs_df = find_fuzzy_matches(
        make_df(spark, [{"term": term} for term in terms], "term string"),
        make_df(spark, [{"word": word} for word in words], "word string"),
        edits=2,
    )
    expected = [
        {"term": term, "word": word, "edits": edits}
        for term, word in itertools.product(terms, words)
        if (edits := brute_force.edit_distance(term, word)) <= 2
    ]
    assert_same_rows(collect_rows(pairs_df.distinct()), expected)


@pytest.mark.usefixtures("either_size")
def test_nearest_neighbors_near_dense_cluster_pole_and_antimeridian(spark, dice):
    def generate_points(
        lat: float, lng: float, spread_deg: float, count: int
    ) -> list[dict]:
        return [
            {
                "kind": dice.choice("pq"),
                "lat": lat - dice.uniform(0, spread_deg),
                "lng": (lng + dice.uniform(-spread_deg, spread_deg) + 180) % 360 - 180,
            }
            for _ in range(count)
        ]

    def generate_global_points(count: int) -> list[dict]:
        polar_points = [
            generate_points(90, lng, 0.03, 1)[0] for lng in range(0, 360, 20)
        ]
        return (
            generate_points(36.42, -47.6, 0.05, count)
            + generate_points(0, 180, 0.02, 20)
            + polar_points
        )

    points = (
        generate_global_points(60)
        + generate_points(36.4, -47.6, 0.0005, 400)
        + generate_points(36.41, -47.6, 0, 40)
    )
    places = [point | {"id": i} for i, point in enumerate(points)]
    queries = (
        generate_global_points(120)
        + generate_points(36.4, -47.6, 0.001, 40)
        + generate_points(36.41, -47.6, 0, 1)
    )
    expected = []
    for query in queries:
        ranked = sorted(
            (
                brute_force.distance_m(query["lat"], query["lng"], p["lat"], p["lng"]),
                p["id"],
            )
            for p in places
            if p["kind"] == query["kind"]
        )
        expected += [
            query | {"id": place_id, "distance_m": distance_m, "position": position}
            for position, (distance_m, place_id) in enumerate(ranked[:3], start=1)
            if distance_m <= 2000
        ]
    schema = "kind string, lat double, lng double, id bigint"
    inputs = make_df(spark, queries, schema), make_df(spark, places, schema)
    neighbors_df = find_nearest_neighbors(*inputs, count=3, radius_m=2000, crowded=16)
    assert_same_rows(collect_rows(neighbors_df), expected)


def test_frequent_itemsets_with_baskets_containing_all_items(spark, dice):
    items = "abcdefghijkl"
    baskets = [items] * 3 + [
        dice.sample(items[:9], dice.randint(1, 6)) for _ in range(80)
    ]
    counts = collections.Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in itertools.combinations(sorted(basket), size)
    )
    rows = [
        {"id": i, "item": item} for i, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        make_materialized_df(spark, rows, "id bigint, item string"),
        ["id"],
        7,
        max_size=4,
    )
    assert {
        tuple(row["items"]): row["baskets"] for row in collect_rows(itemsets_df)
    } == {subset: count for subset, count in counts.items() if count >= 7}
