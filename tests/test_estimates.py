"""Check that sketches, samples and approximate searches stay within their error bounds."""

import collections
import itertools
import math
import random
import statistics

import pytest

from platewatch.operators import search_terms
from platewatch.plans import analytics, audits, identity, searches
from tests.brute_force import trigrams
from tests.support import (
    make_inspection_row,
    collect_by_key,
    collect_rows,
    collect_sql_rows,
    write_tables,
)


@pytest.fixture(params=["city", "messy_city"])
def source(request):
    return request.getfixturevalue(request.param)


def test_cited_restaurants(spark, source):
    cited_restaurants = collections.defaultdict(set)
    for row in collect_sql_rows(source, "cited"):
        for year in (row["inspection_date"].year, None):
            cited_restaurants[row["violation_code"], year].add(row["camis"])
    estimates = analytics.approx_cited_restaurants(spark, source).collect()
    assert sorted((row[:2] for row in estimates), key=str) == sorted(
        cited_restaurants, key=str
    )
    for code, year, estimate in estimates:
        assert estimate == pytest.approx(
            len(cited_restaurants[code, year]), rel=0.03, abs=1
        )


def test_score_quantiles(spark, source):
    group_key_by_camis = {
        row["camis"]: (row["boro"], row["cuisine"])
        for row in collect_sql_rows(source, "named")
    }
    groups = collections.defaultdict(list)
    for visit in collect_sql_rows(source, "inspection_visits"):
        if visit["score"] is not None:
            groups[group_key_by_camis[visit["camis"]]].append(visit["score"])
    rows = collect_rows(analytics.approx_score_quantiles(spark, source))
    assert len(rows) == len(groups)
    for row in rows:
        scores = groups[row["boro"], row["cuisine"]]
        n = len(scores)
        assert (row["visits"], row["min_score"], row["max_score"]) == (
            n,
            min(scores),
            max(scores),
        )
        for percentile in (25, 50, 75, 95):
            estimate = row[f"p{percentile}"]
            assert estimate in scores
            assert sum(score < estimate for score in scores) <= math.ceil(
                (percentile + 1) * n / 100
            )
            assert (
                sum(score <= estimate for score in scores)
                >= (percentile - 1) * n // 100
            )


def _assert_frequent_terms(estimates: dict, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        term for term, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for term, row in estimates.items():
        assert row["total"] == total
        assert exact_counts[term] >= 0.0025 * total
        assert abs(row["requests"] - exact_counts[term]) <= math.ceil(0.0025 * total)


def test_top_search_terms(spark, source):
    exact_counts = {
        row["term"]: row["requests"]
        for row in collect_sql_rows(source, "terms")
        if row["term"]
    }
    _assert_frequent_terms(
        collect_by_key(searches.approx_top_search_terms(spark, source), "term"),
        exact_counts,
    )


def test_top_search_terms_when_long_tail_exceeds_sketch_capacity(spark):
    requests_df = spark.range(400_000).selectExpr(
        "NULL AS requested_at",
        "string(IF(id % 2 = 0, id, -int(sqrt(id / 20)))) AS search",
    )
    exact_counts = dict(requests_df.groupBy("search").count().toPandas().values)
    _assert_frequent_terms(
        collect_by_key(search_terms.estimate_frequent_terms(requests_df), "term"),
        exact_counts,
    )


def test_audit_sample_draws_five_percent_of_each_stratum(spark, source):
    population = {row["camis"]: row for row in collect_sql_rows(source, "named")}
    stratum_sizes = collections.Counter(
        (row["boro"], row["grade"]) for row in population.values()
    )
    sample = collect_by_key(audits.audit_sample(spark, source))
    sample_sizes = collections.Counter(
        (row["boro"], row["grade"]) for row in sample.values()
    )
    assert sample_sizes == {
        stratum: math.ceil(size / 20) for stratum, size in stratum_sizes.items()
    }
    for camis, row in sample.items():
        stratum = row["boro"], row["grade"]
        assert (row.pop("stratum_size"), row.pop("sample_size")) == (
            stratum_sizes[stratum],
            sample_sizes[stratum],
        )
        assert row.items() <= population[camis].items()


def test_audit_sample_is_uniform_and_depends_only_on_seed(spark, tmp_path, request):
    rows = [make_inspection_row(camis) for camis in range(4000)]
    sorted_source = write_tables(tmp_path / "a", inspections=rows)
    shuffled_source = write_tables(
        tmp_path / "b", inspections=random.Random(0).sample(rows, len(rows))
    )
    sampled_ids = set(collect_by_key(audits.audit_sample(spark, sorted_source, seed=1)))
    assert 0.4 < statistics.mean(camis < 2000 for camis in sampled_ids) < 0.6
    assert (
        set(collect_by_key(audits.audit_sample(spark, sorted_source, seed=2)))
        != sampled_ids
    )
    request.getfixturevalue("as_if_huge")
    assert (
        set(collect_by_key(audits.audit_sample(spark, shuffled_source, seed=1)))
        == sampled_ids
    )


def test_similar_names(spark, source, monkeypatch):
    monkeypatch.setattr("platewatch.algorithms.near_copies._ORDERS", 1)
    counts = collections.Counter(
        row["name"] or "" for row in collect_sql_rows(source, "named")
    )
    shingles = {name: trigrams(name) for name in counts if len(name) >= 3}
    similarity_by_pair = {
        (a, b): similarity
        for a, b in itertools.permutations(shingles, 2)
        if (
            similarity := len(shingles[a] & shingles[b])
            / len(shingles[a] | shingles[b])
        )
        >= 0.7
    }
    matches = collect_by_key(identity.similar_restaurant_names(spark, source), "name")
    for name, row in matches.items():
        assert row["similarity"] == similarity_by_pair[name, row["similar_name"]]
        assert row["restaurants"] == counts[name]
    assert set(matches) == {name for name, _ in similarity_by_pair}
