"""Incremental ingestion of CSV files from a landing folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platewatch.concurrency import run_concurrently
from platewatch.sources import csv_exports, files
from platewatch.sources.csv_records import list_files, scan_files
from platewatch.sources.scratch import materialize, release
from platewatch.sources.tables import read_store, table_path, write_full_refresh
from platewatch.streaming.runner import StreamRunner

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_SCHEMAS = {
    "streamed_store": f"file string, {csv_exports.STORE_SCHEMA}",
    "streamed_rejects": csv_exports.REJECTED_SCHEMA,
    "streamed_files": "file string, file_id bigint, export_date date",
}


def ingest_new_files(
    runner: StreamRunner, csv_folder: str, encoding: str = csv_exports.LATIN_1
) -> None:
    """Ingest new files into ``streamed_store``, routing malformed records to ``streamed_rejects``.

    The checkpoint tracks the files in each micro-batch, and each batch writes its own partition of
    every table. A replayed batch overwrites its partitions, so ingestion is idempotent.
    """

    def write_batch(
        df: DataFrame, name: str, batch_id: int, *partition_by: str
    ) -> None:
        path = f"{table_path(runner.target, name)}/batch={batch_id}"
        write_full_refresh(df, path, partition_by=partition_by)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the stream contains only paths, and the runner caps the files per batch.
        paths = [
            _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path)
            for (path,) in batch_df.collect()
        ]
        files_df = list_files(batch_df.sparkSession.read, paths)
        records_df = materialize(csv_exports.scan_csv(files_df, encoding))
        accepted_df = csv_exports.get_accepted_rows(records_df)
        file_metadata_df = files_df.select(
            "file", *csv_exports.file_identity_columns()
        ).hint("rebalance")
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_batch(accepted_df, "streamed_store", batch_id, "export_date"),
            lambda: write_batch(
                csv_exports.get_rejected_records(records_df),
                "streamed_rejects",
                batch_id,
            ),
            lambda: write_batch(file_metadata_df, "streamed_files", batch_id),
        )
        release(records_df)

    path_stream = scan_files(runner.reader(), csv_folder).select("path")
    runner.run(path_stream.writeStream.foreachBatch(process_batch), "streamed_store")


def read_streamed_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a table written by `ingest_new_files`; it is empty until a file has been ingested."""
    path = table_path(target, name)
    if not files.exists(spark, path):
        return spark.createDataFrame([], _SCHEMAS[name])
    return read_store(spark, path, schema=_SCHEMAS[name]).drop("batch")


def build_file_report(spark: SparkSession, target: str) -> DataFrame:
    """Return statistics for each file ingested so far, including files with no records."""
    accepted_stats_df = (
        read_streamed_table(spark, target, "streamed_store")
        .groupBy("file")
        .agg(
            expr("count(*) AS accepted"),
            expr("count(DISTINCT camis) AS restaurants"),
            expr("max(inspection_date) AS newest_inspection"),
        )
    )
    rejected_df = read_streamed_table(spark, target, "streamed_rejects")
    count_columns = ["accepted", "rejected", "restaurants"]
    return (
        read_streamed_table(spark, target, "streamed_files")
        .join(accepted_stats_df, "file", "left")
        .join(
            rejected_df.groupBy("file").agg(csv_exports.rejected_record_count()),
            "file",
            "left",
        )
        .fillna(0, count_columns)
        .select("file_id", "export_date", *count_columns, "newest_inspection")
    )
