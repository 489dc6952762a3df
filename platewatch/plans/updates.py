"""Jobs that apply the inspection feed in batches. Each is safe to interrupt and rerun."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_json, xxhash64

from platewatch.algorithms.joins import join_on
from platewatch.concurrency import run_concurrently
from platewatch.operators import feed, history, maps, pages
from platewatch.operators.cleaning import clean
from platewatch.plans.inputs import Inputs
from platewatch.plans.site import publish_restaurants
from platewatch.schema import ROW_KEY
from platewatch.sources.saved_tables import (
    SavedTable,
    recover_committed_batches,
    get_saved_table,
    staged_batch,
)
from platewatch.sources.scratch import materialize, new_scratch_path, release
from platewatch.sources.tables import publish, staged

_SITE_TABLES = ("restaurants", "histories", "cards", "pins", "reports")

# Sidecar tables for restaurants and cards respectively, carried forward to each new version.
_MERGED_IDS = "merged_ids"
_STARTING_SITE = "starting_site"


def _split_by_month(updates: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a (label, DataFrame) pair for each calendar month in the materialized ``updates``."""
    month = expr("trunc(date(sent_at), 'MM')")
    for (month_start,) in sorted(updates.select(month).distinct().collect()):
        yield f"{month_start:%Y-%m}", updates.filter(month == month_start)


def _recover_target(spark: SparkSession, target: str | None) -> str:
    """Recover interrupted batches and return ``target``, defaulting to a scratch directory."""
    target = target or new_scratch_path(spark)
    recover_committed_batches(spark, target)
    return target


def _initialize_restaurants(inputs: Inputs, target: str) -> SavedTable:
    """Return the restaurants table in ``target``, first overwriting it if the source is newer."""
    target_table = get_saved_table(inputs.spark, target, "restaurants")
    source_table = get_saved_table(inputs.spark, inputs.folder, "restaurants")
    if target_table.changed_at() < source_table.changed_at() >= inputs.rows_changed_at:
        with staged(inputs.spark, target) as staging_dir:
            publish(source_table.read(), staging_dir, "restaurants")
            if (merged_ids := source_table.attached(_MERGED_IDS)) is not None:
                get_saved_table(inputs.spark, staging_dir, "restaurants").attach(
                    _MERGED_IDS, merged_ids
                )
    elif target_table.changed_at() < inputs.rows_changed_at:
        publish_restaurants(inputs.cleaned, target)
    return target_table


def merge_feed_into_restaurants(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally merge the feed into the saved restaurants table in monthly batches.

    Each batch recomputes only the affected records and reads no inspection rows. Merged update ids
    are saved with the table, so a later run merges only new updates, including late arrivals for
    months already processed.
    """
    target = _recover_target(spark, target)
    inputs = Inputs(spark, source)
    table = _initialize_restaurants(inputs, target)
    updates = feed.deduplicate_updates(inputs.table("inspection_feed"))
    if (merged_ids := table.attached(_MERGED_IDS)) is not None:
        updates = updates.join(merged_ids, "update_id", "left_anti")
    for month, batch in _split_by_month(materialize(updates)):
        update_ids = batch.select("update_id")
        if (merged_ids := table.attached(_MERGED_IDS)) is not None:
            update_ids = update_ids.union(merged_ids)
        with staged_batch(spark, target, month) as staging_dir:
            records = feed.merge_updates(table.read(), batch)
            publish(table.upserted(records, batch), staging_dir, "restaurants")
            get_saved_table(spark, staging_dir, "restaurants").attach(
                _MERGED_IDS, update_ids
            )
    return feed.with_merge_status(table.read())


def _supports_upserts(store: SavedTable, inputs: Inputs) -> bool:
    """Return whether ``store`` tracks row versions and was initialized from the current load."""
    return (
        store.changed_at() >= inputs.rows_changed_at
        and "update_id" in store.read().columns
    )


def _quarantine_unkeyed_updates(inputs: Inputs, target: str) -> DataFrame:
    """Return the cleaned feed; rows missing a restaurant id or date go to ``unplaced_updates``."""
    updates = materialize(clean(inputs.table("inspection_feed")))
    publish(
        updates.filter(~feed.has_identity()).hint("rebalance"),
        target,
        "unplaced_updates",
    )
    return updates.filter(feed.has_identity())


def upsert_inspection_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected rows into the saved store, keeping the latest version."""
    target = _recover_target(spark, target)
    inputs = Inputs(spark, source)
    if not _supports_upserts(get_saved_table(spark, target, "store"), inputs):
        publish(feed.to_unversioned_rows(inputs.cleaned), target, "store")
    store = get_saved_table(spark, target, "store")
    latest = materialize(
        feed.get_latest_versions(_quarantine_unkeyed_updates(inputs, target))
    )
    changes = materialize(feed.find_pending_upserts(latest, store.read()))
    if not changes.isEmpty():
        with staged_batch(spark, target, "feed") as staging_dir:
            publish(store.upserted(changes, changes), staging_dir, "store")
    return store.read().drop("sent_at")


def _build_site_tables(
    restaurants: DataFrame, rows: DataFrame, centroids: DataFrame
) -> dict:
    """Return derived tables by name for materialized ``restaurants`` and all their ``rows``."""
    histories, reports = run_concurrently(
        rows.sparkSession,
        lambda: history.nest_history(rows),
        lambda: pages.report(restaurants, rows),
    )
    return {
        "histories": histories,
        "cards": pages.list_cards(restaurants),
        "pins": maps.build_map_pins(restaurants, centroids),
        "reports": reports,
    }


def _republish(
    updates: DataFrame, month: str, target: str, centroids: DataFrame
) -> None:
    """Recompute restaurants changed by ``updates``. Committing the batch publishes all tables."""
    spark = updates.sparkSession
    store = get_saved_table(spark, target, "store")
    existing = store.read()
    latest = materialize(feed.get_latest_versions(updates))
    changes = materialize(feed.find_pending_upserts(latest, existing))
    if changes.isEmpty():
        return
    updated_store = store.upserted(changes, changes)

    def recompute() -> tuple[DataFrame, dict]:
        inspections = materialize(feed.filter_to_restaurants(updated_store, changes))
        restaurants = materialize(feed.build_initial_records(inspections))
        return inspections, {
            "restaurants": restaurants,
            **_build_site_tables(restaurants, inspections, centroids),
        }

    def upsert_table(name: str, staging_dir: str) -> None:
        table = get_saved_table(spark, target, name)
        publish(
            table.upserted(recomputed[name], recomputed["restaurants"]),
            staging_dir,
            name,
        )

    with staged_batch(spark, target, month) as staging_dir:
        # Write the store first, because any table older than it is considered stale.
        _, (inspections, recomputed) = run_concurrently(
            spark, partial(publish, updated_store, staging_dir, "store"), recompute
        )
        run_concurrently(
            spark, *(partial(upsert_table, name, staging_dir) for name in recomputed)
        )
        get_saved_table(spark, staging_dir, "cards").attach(
            _STARTING_SITE, _get_initial_site_state(spark, target)
        )
    release(latest, changes, inspections, recomputed["restaurants"])


def _read_site_state(spark: SparkSession, target: str) -> DataFrame:
    """Return the published card, pin and report summary per ``camis`` as a ``site`` struct."""
    cards = (
        get_saved_table(spark, target, "cards")
        .read()
        .selectExpr("camis", "struct(*) AS card")
    )
    pins = (
        get_saved_table(spark, target, "pins")
        .read()
        .selectExpr("camis", "struct(*) AS pin")
    )
    reports = (
        get_saved_table(spark, target, "reports")
        .read()
        .withColumn("hash", xxhash64(to_json(struct("*"))))
        .groupBy("camis")
        .agg(
            expr("count(*) AS entries"),
            expr("count_if(is_critical) AS critical_entries"),
            expr("bit_xor(hash) AS digest"),
        )
    )
    joined = join_on(
        join_on(cards, pins, ["camis"], "left"), reports, ["camis"], "left"
    )
    return joined.selectExpr("camis", "struct(* EXCEPT (camis)) AS site")


def _get_initial_site_state(spark: SparkSession, target: str) -> DataFrame:
    """Return the `_read_site_state` snapshot from before the first batch."""
    snapshot = get_saved_table(spark, target, "cards").attached(_STARTING_SITE)
    return _read_site_state(spark, target) if snapshot is None else snapshot


def republish_site_from_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Propagate the feed's new and corrected rows to the published site in monthly batches.

    Each batch recomputes only the affected restaurants and is committed to all tables together.
    Returns each restaurant's published state and how it differs from the initial snapshot.
    """
    target = _recover_target(spark, target)
    inputs = Inputs(spark, source)
    store = get_saved_table(spark, target, "store")
    centroids = inputs.centroids
    oldest_changed_at = min(
        get_saved_table(spark, target, name).changed_at() for name in _SITE_TABLES
    )
    if not _supports_upserts(store, inputs) or oldest_changed_at < store.changed_at():
        with staged(spark, target) as staging_dir:
            inspections = publish(
                feed.to_unversioned_rows(inputs.cleaned), staging_dir, "store"
            )
            tables = _build_site_tables(
                publish_restaurants(inspections, staging_dir), inspections, centroids
            )
            run_concurrently(
                spark,
                *(partial(publish, tables[name], staging_dir, name) for name in tables),
            )
    for month, updates in _split_by_month(_quarantine_unkeyed_updates(inputs, target)):
        _republish(updates, month, target, centroids)

    current_state = _read_site_state(spark, target)
    initial_state = _get_initial_site_state(spark, target)
    return join_on(
        current_state, initial_state.toDF("camis", "old"), ["camis"], "left"
    ).selectExpr(
        "camis",
        "CASE WHEN old IS NULL THEN 'added' WHEN old = site THEN 'unchanged'"
        " ELSE 'changed' END AS status",
        "site.card.name",
        "old.card.grade_label AS old_grade_label",
        "site.card.grade_label",
        "site.pin.lat",
        "site.pin.lng",
        "site.entries",
        "site.critical_entries",
    )


def grade_at_view_time(spark: SparkSession, source: str) -> DataFrame:
    """Compare each page view's displayed grade with the feed's grade as of the view time."""
    inputs = Inputs(spark, source)
    return feed.join_grades_as_of_view(
        inputs.table("detail_requests"), inputs.cleaned, inputs.table("inspection_feed")
    )
