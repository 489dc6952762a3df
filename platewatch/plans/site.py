"""Jobs that build the serving tables: restaurant records, histories, cards and detail pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platewatch.algorithms.joins import join_on
from platewatch.concurrency import run_concurrently
from platewatch.errors import require_same_count
from platewatch.functions.labels import PLACEHOLDER
from platewatch.operators import feed, history, maps, pages, search
from platewatch.plans import loading
from platewatch.plans.inputs import Inputs
from platewatch.schema import RESTAURANT_COLUMNS
from platewatch.sources import csv_exports
from platewatch.sources.csv_exports import Export
from platewatch.sources.documents import export_json_records
from platewatch.sources.scratch import new_scratch_path, release
from platewatch.sources.tables import publish, read_store, staged, table_path

_SITE_SUMMARY_SCHEMA = (
    "camis bigint, export_date date, name string, grade_label string, badge string, "
    "lat double, lng double, entries bigint, critical_entries bigint"
)


def publish_restaurants(inspections: DataFrame, output_dir: str) -> DataFrame:
    """Write restaurants sorted by borough and id, so that searches and lookups skip most files."""
    records = feed.build_initial_records(inspections).repartitionByRange(
        "boro", "camis"
    )
    return publish(
        records.sortWithinPartitions("boro", "camis"), output_dir, "restaurants"
    )


def build_restaurants(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one current record per restaurant and a separate table of full histories."""
    target = target or new_scratch_path(spark)
    inspections = Inputs(spark, source).stored_rows()
    with staged(spark, target) as staging_dir:
        restaurants, _ = run_concurrently(
            spark,
            lambda: publish_restaurants(inspections, staging_dir),
            lambda: publish(
                history.nest_history(inspections), staging_dir, "histories"
            ),
        )
    release(inspections)
    published = read_store(
        spark, table_path(target, "restaurants"), schema=restaurants.schema
    )
    return published.select(*RESTAURANT_COLUMNS)


def rebuild_restaurants_from_documents(
    spark: SparkSession, source: str, target: str | None = None, format: str = "orc"
) -> DataFrame:
    """Rebuild the store, restaurants and histories from the document store dump, all or nothing."""
    target = target or new_scratch_path(spark)
    with staged(spark, target) as staging_dir:
        loading.scan_documents(spark, source, staging_dir, format)
        build_restaurants(spark, staging_dir, staging_dir)
    return read_store(spark, table_path(target, "restaurants")).select(
        *RESTAURANT_COLUMNS
    )


def violation_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each restaurant's history as an ordered array and return the output exploded."""
    histories = history.nest_history(Inputs(spark, source).cleaned)
    return history.explode_history(publish(histories, target, "histories"))


def export_restaurant_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export all restaurants with their histories as JSON, and summarize the files written."""
    inputs = Inputs(spark, source)
    restaurants, histories = run_concurrently(
        spark, inputs.saved_restaurants, inputs.saved_histories
    )
    documents = history.build_restaurant_documents(restaurants, histories)
    path = table_path(target or new_scratch_path(spark), "restaurants", "json")
    return history.summarize_documents(export_json_records(documents, path))


def list_cards(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the list card for every restaurant."""
    return publish(
        pages.list_cards(Inputs(spark, source).restaurants()), target, "cards"
    )


def restaurant_profiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the detail page header for every restaurant."""
    return publish(
        pages.profiles(Inputs(spark, source).restaurants()), target, "profiles"
    )


def _publish_reports(report: DataFrame, target: str | None) -> DataFrame:
    return publish(report.sortWithinPartitions("camis", "position"), target, "reports")


def restaurant_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    camis: str | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Write restaurant histories with display labels, optionally filtered to one ``camis`` id."""
    inputs = Inputs(spark, source)
    restaurants, histories = inputs.restaurants(), inputs.saved("histories")
    build_report = pages.report if histories is None else pages.report_from_histories
    history_df = inputs.cleaned if histories is None else histories
    if camis is not None:
        restaurants, history_df = (
            search.lookup_by_id(df, camis) for df in (restaurants, history_df)
        )
    return _publish_reports(build_report(restaurants, history_df, placeholder), target)


def answer_detail_requests(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every logged detail page request; an invalid or unknown id yields "not found"."""
    inputs = Inputs(spark, source)
    return pages.answer_detail_requests(
        inputs.table("detail_requests"), inputs.restaurants()
    )


class SiteBuild:
    """Resumable pipeline that builds and publishes the site from one CSV export.

    Each stage reads the upstream outputs, reconciles its row count against them, and is then
    recorded in a journal, so that a restarted build skips completed stages. If the export's files
    have changed, all stages run again.
    """

    def __init__(
        self, spark: SparkSession, export: Export, target: str, centroids: DataFrame
    ):
        self._spark = spark
        self._export = export
        self._target = target
        self._centroids = centroids
        self._journal = csv_exports.get_build_journal(spark, target, export)

    def run(self) -> DataFrame:
        """Run the pending stages and return one row per restaurant from the published tables."""
        for stages in (
            [self.store],
            [self.restaurants],
            [self.cards, self.pins, self.reports],
        ):
            tasks = [
                partial(self._journal.once, stage.__name__, stage) for stage in stages
            ]
            run_concurrently(self._spark, *tasks)
        entry_counts = (
            self._read("reports")
            .groupBy("camis")
            .agg(
                expr("count(*) AS entries"),
                expr("count_if(is_critical) AS critical_entries"),
            )
        )
        cards = self._read("cards").selectExpr(
            "camis",
            f"DATE '{self._export.day}' AS export_date",
            "name",
            "grade_label",
            "badge",
        )
        with_coordinates = join_on(
            cards, self._read("pins").select("camis", "lat", "lng"), ["camis"], "left"
        )
        return join_on(with_coordinates, entry_counts, ["camis"], "left")

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(table_path(self._target, name))

    def _rows(self, stage: str) -> int:
        return self._journal.facts(stage)["rows"]

    def store(self) -> dict:
        return {
            "rows": csv_exports.load_store(
                self._spark, self._export.folder, self._target
            ).rows
        }

    def restaurants(self) -> dict:
        published = publish_restaurants(self._read("store"), self._target)
        row_count, entry_count = published.selectExpr(
            "count(*)", "coalesce(sum(history_size), 0)"
        ).first()
        require_same_count("rows rolled up", entry_count, self._rows("store"))
        return {"rows": row_count}

    def cards(self) -> dict:
        row_count = publish(
            pages.list_cards(self._read("restaurants")), self._target, "cards"
        ).count()
        require_same_count("cards", row_count, self._rows("restaurants"))
        return {"rows": row_count}

    def pins(self) -> dict:
        with_coordinates = maps.with_pin_position(
            self._read("restaurants"), self._centroids
        )
        row_count = publish(maps.pins(with_coordinates), self._target, "pins").count()
        missing_coords_count = with_coordinates.filter("origin = 'none'").count()
        require_same_count(
            "pins", row_count, self._rows("restaurants") - missing_coords_count
        )
        return {"rows": row_count}

    def reports(self) -> dict:
        report = pages.report(self._read("restaurants"), self._read("store"))
        row_count = _publish_reports(report, self._target).count()
        require_same_count("report entries", row_count, self._rows("store"))
        return {"rows": row_count}


def rebuild_site_from_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the store, restaurants, cards, pins and reports from the latest export. Resumable."""
    inputs = Inputs(spark, source)
    exports = inputs.exports()
    if not exports:
        return spark.createDataFrame([], _SITE_SUMMARY_SCHEMA)
    return SiteBuild(
        spark, exports[-1], target or new_scratch_path(spark), inputs.centroids
    ).run()
