"""Tests for table storage, intermediate materialization and the commit log."""

from types import SimpleNamespace

import pytest

from platewatch.plans import loading, site
from platewatch.plans.inputs import Inputs
from platewatch.schema import COLUMNS
from platewatch.sources import files, scratch, tables
from platewatch.sources.journal import CommitLog
from platewatch.sources.keyed_table import KeyedTable
from tests.support import (
    append_rows,
    configured,
    make_df,
    ids,
    make_inspection_row,
    write_tables,
)

SCHEMA = "key string, value bigint"


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    df = scratch.materialize(session.range(3))
    assert all(str(tmp_path) in path for path in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_full_refresh_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.write_full_refresh(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_publish_removes_stale_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for key in ("old", "new"):
            df = make_df(spark, [{"key": key, "value": 1}], SCHEMA)
            published_df = tables.publish(
                df, str(tmp_path), "table", partition_by=["key"]
            )
    assert dict(published_df.collect()) == {"new": 1}


def test_commit_log_runs_each_step_once(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "journal"))
    assert commit_log.once("load", lambda: {"rows": 1}) == {"rows": 1}
    assert commit_log.once("load", lambda: {"rows": 2}) == {"rows": 1}
    assert commit_log.finished() == ["load"]


def test_keyed_table_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, max_changes=2)
    expected = {}
    assert table.read().isEmpty()
    for batch_id, keys in enumerate(
        [["a", "b", None], ["a"], [None, "c"], ["a", "d"], [], ["b"]]
    ):
        updates_df = make_df(
            spark, [{"key": key, "value": batch_id} for key in keys], SCHEMA
        )
        table.upsert(updates_df, f"batch-{batch_id}")
        table.upsert(updates_df.selectExpr("key", "-1L AS value"), f"batch-{batch_id}")
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_saved_restaurants_are_used_until_newer_rows_arrive(spark, tmp_path):
    source = write_tables(tmp_path, inspections=[make_inspection_row(1)])
    site.build_restaurants(spark, source, source)
    assert "restaurants.parquet" in Inputs(spark, source).restaurants().inputFiles()[0]
    append_rows(source, "inspections", [make_inspection_row(2)])
    assert ids(Inputs(spark, source).restaurants()) == {1, 2}


def test_cleaning_drops_extra_columns_and_restores_schema_order(spark, tmp_path):
    string_exprs = [f"md5(string(id)) AS {name}" for name in reversed(COLUMNS[1:])]
    raw_df = spark.range(2500, numPartitions=1).selectExpr(
        *string_exprs, "id AS camis", "0 AS ward"
    )
    tables.publish(raw_df, str(tmp_path), "inspections")
    cleaned_df = Inputs(spark, str(tmp_path)).cleaned
    assert (tuple(cleaned_df.columns), ids(cleaned_df)) == (COLUMNS, set(range(2500)))


def test_detects_unrelated_file_among_many_part_files(monkeypatch):
    file_names = [*(f"part-{index}" for index in range(5000)), "notes.txt"]
    monkeypatch.setattr(files, "names_in", lambda spark, folder: file_names)
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.require_replaceable(None, "table")


def test_failed_write_preserves_existing_store_and_leaves_no_staging_dir(
    spark, tmp_path
):
    valid_source = write_tables(
        tmp_path / "good", inspections=[make_inspection_row(1, "10-03-2024")]
    )
    invalid_source = write_tables(
        tmp_path / "bad", inspections=[make_inspection_row(2, "31-02-2024")]
    )
    target = tmp_path / "target"
    loading.clean_inspections(spark, valid_source, str(target))
    with pytest.raises(Exception, match="not a dd-MM-yyyy date"):
        loading.clean_inspections(spark, invalid_source, str(target), strict=True)
    assert [path.name for path in target.iterdir()] == ["store.parquet"]
    assert ids(site.list_cards(spark, str(target))) == {1}


def test_staged_write_replaces_all_tables_or_none_and_keeps_backups(spark, tmp_path):
    def replace_tables(row_count: int) -> None:
        with tables.staged(spark, str(tmp_path)) as staging_dir:
            for name in ("a", "b"):
                tables.publish(spark.range(row_count), staging_dir, name)

    replace_tables(1)
    replace_tables(2)
    (tmp_path / "b.parquet" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        replace_tables(3)
    assert spark.read.parquet(f"{tmp_path}/a.parquet").count() == 2
    assert spark.read.parquet(f"{tmp_path}/_replaced/*/a.parquet").count() == 1


def test_ignores_table_without_success_marker(spark, tmp_path):
    source = write_tables(tmp_path, inspections=[make_inspection_row(1)])
    for name in ("store.parquet", "store.orc", "restaurants.parquet"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-00000").write_text("cut off")
    assert ids(site.list_cards(spark, source)) == {1}


def test_release_deletes_only_materialized_intermediate_tables(spark, tmp_path):
    intermediate_df = scratch.materialize(spark.range(3))
    published_df = tables.publish(intermediate_df, str(tmp_path), "table")
    intermediate_file = intermediate_df.inputFiles()[0]
    scratch.release(intermediate_df, published_df)
    assert not files.exists(spark, intermediate_file) and published_df.count() == 3


def test_stored_decorator_deletes_intermediates_and_keeps_input_and_result(spark):
    intermediate_files = []

    @scratch.stored
    def double_rows(df, times):
        intermediate_df = (
            double_rows(df, times - 1) if times > 1 else scratch.materialize(df)
        )
        intermediate_files.append(intermediate_df.inputFiles()[0])
        return intermediate_df.union(intermediate_df)

    input_df = scratch.materialize(spark.range(3))
    assert (double_rows(input_df, 2).count(), input_df.count()) == (12, 3)
    assert [files.exists(spark, path) for path in intermediate_files] == [False, False]


def test_keyed_table_deletes_superseded_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, max_changes=0)
    for batch_id in range(4):
        table.upsert(
            make_df(spark, [{"key": str(batch_id % 2), "value": batch_id}], SCHEMA),
            str(batch_id),
        )
    assert dict(table.read().collect()) == {"0": 2, "1": 3}
    assert sorted(path.name[-6:] for path in tmp_path.glob("*-full-*")) == [
        "full-2",
        "full-3",
    ]
