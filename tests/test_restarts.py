"""Test that restarted and incremental runs produce the same result as a single full run."""

import random

import pytest

from platewatch.errors import CountMismatch
from platewatch.operators import pages
from platewatch.plans import loading, site, streams, updates
from platewatch.streaming import exports
from tests import messy
from tests.support import (
    append_rows,
    assert_matches_sql,
    configured,
    stopped_before_recording,
    write_tables,
)


def remove_last_commit(target) -> None:
    """Delete the last checkpoint commit to simulate a crash just after its batch was written."""
    last_commit = max(
        target.glob("checkpoints/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def deliveries(tmp_path):
    """Return a source with only the stored rows, plus the pending rows for each streamed table."""
    rng = random.Random(2)
    stored_rows = messy.generate_inspection_rows(rng, 100)
    pending_rows = {
        "inspection_feed": messy.generate_feed_rows(rng, stored_rows),
        "search_requests": messy.generate_search_rows(rng),
        "export_files": messy.generate_export_rows(rng),
    }
    return (
        write_tables(tmp_path / "source", inspections=stored_rows, neighborhoods=[]),
        pending_rows,
    )


def test_refresh_resumes_without_mixing_exports(spark, messy_city, tmp_path):
    with stopped_before_recording(2):
        loading.refresh_store(spark, messy_city, str(tmp_path))
    log_df = loading.refresh_store(spark, messy_city, str(tmp_path))
    assert_matches_sql(log_df, messy_city, "refresh_store")
    store_df = spark.read.parquet(f"{tmp_path}/store.parquet")
    assert {str(day) for (day,) in store_df.select("export_date").collect()} == {
        "2024-04-28"
    }


def test_site_build_resumes_without_rerunning_completed_stages(
    spark, messy_city, tmp_path
):
    with stopped_before_recording(3):
        site.rebuild_site_from_export(spark, messy_city, str(tmp_path))
    completed_files = {
        *tmp_path.glob("store.*/part-*"),
        *tmp_path.glob("restaurants.*/part-*"),
    }
    summary_df = site.rebuild_site_from_export(spark, messy_city, str(tmp_path))
    assert_matches_sql(summary_df, messy_city, "rebuild_site_from_export")
    assert completed_files and all(path.exists() for path in completed_files)


def test_site_build_fails_on_row_count_mismatch(spark, messy_city, monkeypatch):
    monkeypatch.setattr(pages, "list_cards", lambda restaurants: restaurants.limit(1))
    with pytest.raises(CountMismatch, match="cards"):
        site.rebuild_site_from_export(spark, messy_city)


@pytest.mark.parametrize(
    "job", [updates.merge_feed_into_restaurants, updates.upsert_inspection_rows]
)
def test_feed_is_applied_incrementally_across_restarts(
    spark, deliveries, tmp_path, job
):
    source, pending_rows = deliveries
    target = str(tmp_path / "target")
    append_rows(source, "inspection_feed", pending_rows["inspection_feed"][::2])
    job(spark, source, target)
    append_rows(source, "inspection_feed", pending_rows["inspection_feed"][1::2])
    with stopped_before_recording(1):
        job(spark, source, target)
    job(spark, source, target)
    assert_matches_sql(job(spark, source, target), source, job.__name__)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_export_files, "export_files"),
        (streams.stream_feed_ingest, "inspection_feed"),
        (streams.stream_restaurant_state, "inspection_feed"),
        (streams.stream_critical_counts, "inspection_feed"),
        (streams.stream_downgrade_alerts, "inspection_feed"),
        (streams.stream_trending_searches, "search_requests"),
    ],
)
def test_stream_output_is_independent_of_batching_and_restarts(
    spark, deliveries, tmp_path, job, table
):
    source, pending_rows = deliveries
    target = tmp_path / "target"
    files_per_batch = 4 if table == "export_files" else 1
    append_rows(source, table, pending_rows[table][::3])
    job(spark, source, str(target), files_per_batch)
    remove_last_commit(target)
    append_rows(source, table, pending_rows[table][1::3])
    append_rows(source, table, pending_rows[table][2::3])
    result_df = job(spark, source, str(target), files_per_batch)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, source, job.__name__)
    if table == "export_files":
        store_df = exports.read_streamed_table(
            spark, str(target), "streamed_store"
        ).drop("file")
        assert_matches_sql(store_df, source, "ingest_csv_exports")


def test_stream_interrupted_mid_batch_does_not_double_count(
    spark, messy_city, tmp_path
):
    with stopped_before_recording(1):
        streams.stream_critical_counts(spark, messy_city, str(tmp_path))
    counts_df = streams.stream_critical_counts(spark, messy_city, str(tmp_path))
    assert_matches_sql(counts_df, messy_city, "stream_critical_counts")
