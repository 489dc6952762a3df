"""Structured Streaming jobs over file sources.

Each reads ``files_per_batch`` files per micro-batch and returns once all available files are
processed. Rerunning with the same ``target`` resumes from the checkpoint. With a trigger
``interval`` such as ``"1 minute"``, the job keeps polling for new files instead of returning.
"""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import search_terms
from platewatch.plans.inputs import Inputs
from platewatch.sources.scratch import materialize, new_scratch_path
from platewatch.streaming import exports, feed
from platewatch.streaming.runner import FILES_PER_BATCH, StreamRunner


def stream_export_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each new CSV file into the store exactly once and return a per-file report."""
    runner = StreamRunner(
        spark, target or new_scratch_path(spark), files_per_batch, interval
    )
    csv_dir = Inputs(spark, source).csv_folder(landing=f"{runner.target}/exports")
    exports.ingest_new_files(runner, csv_dir)
    return exports.build_file_report(spark, runner.target)


def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Clean, deduplicate and append incoming feed updates, partitioned by ``sent_date``."""
    runner = StreamRunner(
        spark, target or new_scratch_path(spark), files_per_batch, interval
    )
    updates = feed.prepare_updates(runner.read_input(source, "inspection_feed"))
    return runner.append(updates, "feed_updates", partition_by=["sent_date"])


def stream_restaurant_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each restaurant's current record from the feed, handling out-of-order rows."""
    runner = StreamRunner(
        spark, target or new_scratch_path(spark), files_per_batch, interval
    )
    records = feed.build_restaurant_state(runner.read_input(source, "inspection_feed"))
    return runner.upsert(records, "live_restaurants", ["camis"])


def stream_critical_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert daily counts of feed updates and critical findings per borough."""
    runner = StreamRunner(
        spark, target or new_scratch_path(spark), files_per_batch, interval
    )
    counts = feed.count_critical_findings(runner.read_input(source, "inspection_feed"))
    return runner.upsert(counts, "daily_critical_counts", ["sent_date", "boro"])


def stream_downgrade_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append one alert whenever a restaurant's grade in the feed is worse than its stored grade."""
    runner = StreamRunner(
        spark, target or new_scratch_path(spark), files_per_batch, interval
    )
    baseline = materialize(
        feed.build_alert_baseline(Inputs(spark, source).restaurants(["dba", "boro"]))
    )
    alerts = feed.detect_downgrades(
        runner.read_input(source, "inspection_feed"), baseline
    )
    return runner.append(alerts, "downgrade_alerts")


def stream_trending_searches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert term counts over one-week sliding windows and return the top ten per window."""
    runner = StreamRunner(
        spark, target or new_scratch_path(spark), files_per_batch, interval
    )
    counts = search_terms.count_weekly_terms(
        runner.read_input(source, "search_requests")
    )
    return search_terms.rank_trending_terms(
        runner.upsert(counts, "weekly_terms", ["week_start", "term"])
    )
