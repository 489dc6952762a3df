"""Test that a reused target reflects the latest input and is consistent across jobs."""

import json
from datetime import date, datetime

import pytest

from platewatch.operators import history, pages
from platewatch.plans import loading, searches, site, updates
from platewatch.sources import tables
from platewatch.sources.files import move
from platewatch.sources.saved_tables import get_saved_table
from tests.support import (
    assert_matches_sql,
    to_csv_bytes,
    ids,
    make_inspection_row,
    collect_by_key,
    stopped_before_recording,
    write_tables,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
FAILING_EXPR = "string(raise_error('disk full')) AS violations"
CENTROIDS = [{"boro": "X", "centroid_lat": 1.0, "centroid_lng": 2.0}]


def write_export_source(folder, *files: tuple[date, int]) -> str:
    """Write a source with one export file per (export date, restaurant ID) pair."""
    rows = [
        {
            "file_id": camis,
            "export_date": day,
            "content": to_csv_bytes([make_inspection_row(camis)]),
        }
        for day, camis in files
    ]
    return write_tables(folder, export_files=rows, centroids=CENTROIDS)


def write_document_source(folder, *documents: dict) -> str:
    bodies = [*map(json.dumps, documents), '{"CAMIS": 99']
    rows = [{"document_id": doc_id, "body": body} for doc_id, body in enumerate(bodies)]
    return write_tables(folder, store_documents=rows)


def make_update_row(update_id: int, month: int, camis: int, day: str, **values) -> dict:
    sent_at = datetime(2025, month, 1)
    return {
        "update_id": update_id,
        "sent_at": sent_at,
        **make_inspection_row(camis, day, **values),
    }


def test_files_removed_from_source_are_removed_from_target(spark, tmp_path):
    target = str(tmp_path / "target")
    loading.ingest_csv_exports(
        spark, write_export_source(tmp_path / "a", (JANUARY, 1), (FEBRUARY, 2)), target
    )
    source = write_export_source(tmp_path / "b", (JANUARY, 3), (FEBRUARY, 4))
    assert ids(loading.ingest_csv_exports(spark, source, target)) == {3, 4}
    changes_df = loading.export_changes(spark, source, target)
    assert dict(changes_df.select("camis", "change").collect()) == {
        3: "removed",
        4: "added",
    }


def test_refresh_handles_late_arriving_and_deleted_files(spark, tmp_path):
    target = tmp_path / "target"

    def refresh(name: str, *files: tuple[date, int]) -> list[tuple]:
        log_df = loading.refresh_store(
            spark, write_export_source(tmp_path / name, *files), str(target)
        )
        return sorted(row[:3] for row in log_df.collect())

    assert refresh("a", (JANUARY, 1), (FEBRUARY, 2)) == [
        (JANUARY, 0, 1),
        (FEBRUARY, 1, 1),
    ]
    with_late_file = [(JANUARY, 1), (FEBRUARY, 2), (FEBRUARY, 3)]
    assert (
        refresh("b", *with_late_file)
        == refresh("c", *with_late_file)
        == [(JANUARY, 0, 1), (FEBRUARY, 1, 2)]
    )
    assert len(list(target.glob("loads/[0-9]*.json"))) == 3
    assert refresh("d", (JANUARY, 1)) == [(JANUARY, 0, 1)]
    assert ids(spark.read.parquet(f"{target}/store.parquet")) == {1}


def test_site_is_rebuilt_when_same_day_file_is_added_or_removed(spark, tmp_path):
    source = write_tables(tmp_path, centroids=CENTROIDS)
    export_dir = tmp_path / "exports/2024-01-31"
    export_dir.mkdir(parents=True)
    for camis in (1, 2):
        (export_dir / f"{camis}.csv").write_bytes(
            to_csv_bytes([make_inspection_row(camis)])
        )
        assert ids(site.rebuild_site_from_export(spark, source, source)) == {1, camis}
    (export_dir / "2.csv").unlink()
    assert ids(site.rebuild_site_from_export(spark, source, source)) == {1}


@pytest.mark.parametrize("store_format", ["parquet", "orc", "json"])
def test_document_rebuild_replaces_tables_atomically(
    spark, tmp_path, monkeypatch, store_format
):
    target = str(tmp_path / "target")
    source = write_document_source(
        tmp_path / "a", {"CAMIS": 7, "BORO": " "}, {"CAMIS": "7.0"}, {"DBA": "Anon"}
    )
    restaurants_df = site.rebuild_restaurants_from_documents(
        spark, source, target, store_format
    )
    actual = {
        row.camis: (row.boro, row.history_size) for row in restaurants_df.collect()
    }
    assert actual == {7: ("", 2), None: (None, 1)}

    monkeypatch.setattr(history, "nest_history", lambda df: df.selectExpr(FAILING_EXPR))
    with pytest.raises(Exception, match="disk full"):
        site.rebuild_restaurants_from_documents(
            spark, write_document_source(tmp_path / "b", {"CAMIS": 8}), target
        )
    assert ids(site.list_cards(spark, target)) == {7, None}
    assert site.restaurant_report(spark, target, camis="7").count() == 2


def test_feed_merge_updates_saved_restaurants_and_search_results(spark, tmp_path):
    rows = [
        make_inspection_row(1, "10-03-2024", grade="A"),
        make_inspection_row(2, grade="A", dba="Old", score="9"),
    ]
    feed = [
        make_update_row(1, 1, 1, "05-01-2025", grade="C"),
        make_update_row(2, 2, 2, None, grade="A", dba="Zed"),
    ]
    target = write_tables(
        tmp_path / "target", inspection_feed=feed, centroids=CENTROIDS
    )
    site.build_restaurants(
        spark, write_tables(tmp_path / "source", inspections=rows), target
    )
    updates.merge_feed_into_restaurants(spark, target, target)
    merged = collect_by_key(updates.merge_feed_into_restaurants(spark, target, target))
    assert (merged[1]["grade"], merged[1]["history_size"], merged[2]["dba"]) == (
        "C",
        2,
        "Old",
    )
    assert collect_by_key(site.list_cards(spark, target))[1]["grade_label"] == "C"
    assert ids(searches.search_restaurants(spark, target, grade="a")) == {2}


def test_store_upsert_invalidates_derived_tables(spark, tmp_path):
    rows = [make_inspection_row(1, "10-03-2024", grade="C")]
    feed = [make_update_row(1, 1, 1, "10-03-2024", grade="A")]
    folder = write_tables(tmp_path, inspections=rows, inspection_feed=feed)
    site.build_restaurants(spark, folder, folder)
    updates.upsert_inspection_rows(spark, folder, folder)
    assert collect_by_key(site.list_cards(spark, folder))[1]["grade_label"] == "A"


def test_republish_recomputes_only_affected_restaurants_in_atomic_batches(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_inspection_row(camis, "10-03-2024", grade="C", boro="X")
        for camis in (1, 2, 3)
    ]
    feed = [
        make_update_row(1, 1, 1, "10-03-2024", grade="A", boro="Unknown"),
        make_update_row(2, 1, 2, "10-03-2024", grade="C", boro="X", phone="not shown"),
        make_update_row(3, 2, 4, "01-02-2025", boro="X"),
        make_update_row(4, 2, 3, None),
    ]
    source = write_tables(
        tmp_path, inspections=rows, inspection_feed=feed, centroids=CENTROIDS
    )
    target = str(tmp_path / "site")
    with stopped_before_recording(1):
        updates.republish_site_from_feed(spark, source, target)
    assert (
        collect_by_key(get_saved_table(spark, target, "cards").read())[1]["grade_label"]
        == "C"
    )

    original_list_cards = pages.list_cards
    recomputed_ids = []

    def spy_list_cards(restaurants):
        recomputed_ids.append(ids(restaurants))
        return original_list_cards(restaurants)

    monkeypatch.setattr(pages, "list_cards", spy_list_cards)
    result_df = updates.republish_site_from_feed(spark, source, target)
    assert_matches_sql(result_df, source, "republish_site_from_feed")
    assert {
        row.camis: (row.status, row.grade_label, row.lat) for row in result_df.collect()
    } == {
        1: ("changed", "A", None),
        2: ("unchanged", "C", 1.0),
        3: ("unchanged", "C", 1.0),
        4: ("added", "N/A", 1.0),
    }
    assert recomputed_ids == [{1, 2}, {4}]
    assert ids(searches.search_restaurants(spark, target, grade="a")) == {1}
    assert (
        collect_by_key(site.restaurant_report(spark, target, camis="1"))[1]["badge"]
        == "A.jpeg"
    )


def write_regraded_source(folder) -> str:
    """Write a source whose feed regrades restaurant 1 to A and adds restaurant 3 a month later."""
    rows = [make_inspection_row(camis, "10-03-2024", boro="X") for camis in (1, 2)]
    feed = [
        make_update_row(1, 1, 1, "10-03-2024", grade="A"),
        make_update_row(2, 2, 3, "01-02-2025", grade="A"),
    ]
    return write_tables(
        folder, inspections=rows, inspection_feed=feed, centroids=CENTROIDS
    )


@pytest.mark.parametrize(
    ("job", "table", "grade"),
    [
        (updates.merge_feed_into_restaurants, "restaurants", "grade"),
        (updates.upsert_inspection_rows, "store", "grade"),
        (updates.republish_site_from_feed, "cards", "grade_label"),
    ],
)
def test_feed_updates_are_visible_to_plain_parquet_reader(
    spark, tmp_path, job, table, grade
):
    job(spark, write_regraded_source(tmp_path), str(tmp_path / "target"))
    saved_df = spark.read.parquet(f"{tmp_path}/target/{table}.parquet")
    assert (saved_df.count(), ids(saved_df.filter(f"{grade} = 'A'"))) == (3, {1, 3})


def test_merge_applies_updates_exactly_once_after_failure_or_target_change(
    spark, tmp_path, monkeypatch
):
    def fail_after_first_move(spark, moves):
        move(spark, *moves[0])
        raise OSError("cut off")

    folder = write_regraded_source(tmp_path)
    original_move_all = tables._move_all
    site.build_restaurants(spark, folder, folder)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(
            tables,
            "_move_all",
            lambda _, moves: (
                fail_after_first_move if moves[1:] else original_move_all
            )(spark, moves),
        )
        updates.merge_feed_into_restaurants(spark, folder, folder)
    for target in (folder, str(tmp_path / "elsewhere")):
        merged_df = updates.merge_feed_into_restaurants(spark, folder, target)
        assert_matches_sql(merged_df, folder, "merge_feed_into_restaurants")
    assert len(list(tmp_path.glob("batches/*.json"))) == 2
