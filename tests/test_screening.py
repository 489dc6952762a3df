"""Test that joins against large key sets are exact and avoid shuffling unmatched rows."""

from collections import Counter
from datetime import datetime

import pytest

from platewatch.algorithms.screening import matching, without
from platewatch.plans import updates
from platewatch.settings import MAX_BROADCAST_ROWS
from platewatch.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    configured,
    make_inspection_row,
    shuffled_facts,
    stopped_before_recording,
    write_tables,
)


@pytest.fixture
def few_corrections(tmp_path) -> str:
    """Write a source with 1,000 restaurants and a feed that updates ten and inserts two."""
    rows = [
        make_inspection_row(camis, "10-03-2024", boro="X")
        for camis in [None, 0, 1, *range(1000)]
    ]
    feed = [
        make_inspection_row(
            camis,
            "10-03-2024",
            grade="A",
            update_id=camis,
            sent_at=datetime(2025, 1, 1),
        )
        for camis in range(0, 1200, 100)
    ]
    centroids = [{"boro": "X", "centroid_lat": 1.0, "centroid_lng": 2.0}]
    return write_tables(
        tmp_path, inspections=rows, inspection_feed=feed, centroids=centroids
    )


@pytest.mark.parametrize("filter_words", [1, 20])
def test_prefiltered_joins_handle_saturated_filter_nulls_and_mixed_key_types(
    spark, filter_words
):
    facts_df = spark.range(600).selectExpr("int(nullif(id % 300, 0)) AS key")
    lookup_df = materialize(spark.range(0, 600, 3).selectExpr("nullif(id, 0) AS key"))
    with configured(spark, {MAX_BROADCAST_ROWS.key: filter_words}):
        matched, unmatched = (
            join(facts_df, lookup_df, ["key"]).collect() for join in (matching, without)
        )
    assert Counter(key for (key,) in matched) == Counter([None, *range(3, 300, 3)] * 2)
    assert Counter(key for (key,) in unmatched) == {
        key: 2 for key in range(300) if key % 3
    }


def test_upsert_shuffles_few_unaffected_rows(spark, few_corrections):
    with shuffled_facts(spark) as shuffled_row_counts:
        store_df = updates.upsert_inspection_rows(spark, few_corrections)
    assert_matches_sql(store_df, few_corrections, "upsert_inspection_rows")
    assert max(shuffled_row_counts) < 100


def test_republish_batch_shuffles_few_unaffected_rows(spark, few_corrections, tmp_path):
    target = str(tmp_path / "site")
    with stopped_before_recording(1):
        updates.republish_site_from_feed(spark, few_corrections, target)
    with shuffled_facts(spark) as shuffled_row_counts:
        site_df = updates.republish_site_from_feed(spark, few_corrections, target)
    assert_matches_sql(site_df, few_corrections, "republish_site_from_feed")
    assert max(shuffled_row_counts) < 100
