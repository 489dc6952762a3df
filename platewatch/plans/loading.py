"""Jobs that ingest and export inspection rows: CSV files, raw tables and JSON documents."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from platewatch.operators import changes, cleaning, history
from platewatch.plans.inputs import Inputs
from platewatch.schema import COLUMNS, DAY_FIRST_FORMAT, MISSING_MARKERS
from platewatch.sources import csv_exports, documents
from platewatch.sources.csv_records import list_files
from platewatch.sources.journal import CommitLog
from platewatch.sources.scratch import materialize, new_scratch_path
from platewatch.sources.tables import publish, staged, table_path

logger = logging.getLogger(__name__)

_LOAD_LOG_SCHEMA = "export_date date, rows_before bigint, rows_after bigint, rejected bigint, restaurants bigint"


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    format: str = "parquet",
    encoding: str = csv_exports.LATIN_1,
) -> DataFrame:
    """Overwrite the store with the CSV file, or folder of CSV files, at ``source``.

    Writes malformed records to ``rejected_records``, and row counts plus five sample rows to
    ``load_report``. Returns the store as read back after the write.
    """
    load = csv_exports.load_store(spark, source, target, format, encoding)
    logger.info("stored %d records and rejected %d", load.rows, load.rejected)
    sample = spark.createDataFrame(load.store.limit(5).toArrow(), load.store.schema)
    report = sample.selectExpr(
        f"{load.rows}L AS stored",
        f"{load.rejected}L AS rejected",
        "collect_list(struct(*)) AS sample",
    )
    publish(report, target, "load_report", "json")
    return load.store


def ingest_csv_exports(
    spark: SparkSession, source: str, target: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Load all CSV exports into a typed store, quarantining malformed records."""
    target = target or new_scratch_path(spark)
    return ingest(spark, Inputs(spark, source).csv_folder(), target, format)


def _get_active_loads(log: CommitLog) -> list[dict]:
    """Return the logged loads in order, excluding superseded ones.

    A load is superseded by any later load with the same or an earlier export date.
    """
    loads = []
    for entry in map(log.facts, log.finished()):
        loads = [
            *(load for load in loads if load["export_date"] < entry["export_date"]),
            entry,
        ]
    return loads


def refresh_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load exports starting at the first new or changed one, overwriting the store each time.

    A load is logged only after its rows are read back and counted, so an interrupted load is
    rerun in full and rows from two exports never mix. Returns the log with one row per export.
    """
    target = target or new_scratch_path(spark)
    exports = Inputs(spark, source).exports()
    log = CommitLog(spark, f"{target}/loads")
    loaded_keys = {
        (load["export_date"], load["fingerprint"]) for load in _get_active_loads(log)
    }
    pending_exports = list(
        dropwhile(
            lambda export: (export.day, export.fingerprint) in loaded_keys, exports
        )
    )
    if (
        exports
        and not csv_exports.get_build_journal(spark, target, exports[-1]).finished()
    ):
        pending_exports = pending_exports or exports[-1:]
    for export in pending_exports:
        load = csv_exports.load_store(spark, export.folder, target)
        entry = {
            "export_date": export.day,
            "fingerprint": export.fingerprint,
            "rows_after": load.rows,
            "rejected": load.rejected,
            "restaurants": load.store.select(count_distinct("camis")).first()[0],
        }
        log.record(f"{len(log.finished()):08d}", entry)
        csv_exports.get_build_journal(spark, target, export).record(
            "store", {"rows": load.rows}
        )

    loads = _get_active_loads(log)
    rows = [
        load
        | {
            "export_date": date.fromisoformat(load["export_date"]),
            "rows_before": rows_before,
        }
        for load, rows_before in zip(
            loads, [0, *(load["rows_after"] for load in loads)]
        )
    ]
    return spark.createDataFrame(rows, _LOAD_LOG_SCHEMA)


def export_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a change log of the restaurants added, removed or updated by each full export."""
    csv_folder = Inputs(spark, source).csv_folder()
    export_dates = [
        date.fromisoformat(day)
        for day in csv_exports.list_export_dates(spark, csv_folder)
    ]
    accepted_rows = csv_exports.get_accepted_rows(
        csv_exports.scan_csv(list_files(spark.read, csv_folder))
    )
    change_log = changes.diff_exports(accepted_rows, export_dates)
    return publish(change_log, target, "export_changes", partition_by=["export_date"])


def clean_inspections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    date_format: str = DAY_FIRST_FORMAT,
    markers: Sequence[str] = MISSING_MARKERS,
    strict: bool = False,
) -> DataFrame:
    """Clean the raw inspection rows and write the typed store used by downstream jobs.

    With ``strict``, an unparseable date fails the job instead of becoming null.
    """
    raw = Inputs(spark, source).table("inspections")
    return publish(cleaning.clean(raw, date_format, markers, strict), target, "store")


def recency_sort(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write inspection rows to globally sorted files, newest first, and return them numbered."""
    sorted_rows = history.sort_by_recency(Inputs(spark, source).cleaned)
    return history.add_global_position(
        publish(sorted_rows, target, "inspections_by_recency")
    )


def rows_to_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write every inspection row as a JSON document for a document store, and read it back.

    The files are UTF-8 JSON Lines; with ``compression`` set to ``none`` they are plain text.
    """
    path = table_path(target or new_scratch_path(spark), "inspection_documents", "json")
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in COLUMNS)
    return documents.write_documents(
        Inputs(spark, source).cleaned, path, compression
    ).selectExpr(
        "camis",
        "dba",
        "inspection_date",
        "violation_description",
        f"{null_count_expr} AS null_fields",
        "document",
    )


def scan_documents(
    spark: SparkSession, source: str, target: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Parse the document store dump into typed rows and quarantine malformed documents.

    If ``target`` is given, the valid documents overwrite its store. The returned DataFrame
    includes both valid and malformed documents.
    """
    parsed = documents.parse_documents(Inputs(spark, source).table("store_documents"))
    parsed = materialize(parsed.withColumn("body", expr("IF(readable, NULL, body)")))
    malformed = parsed.filter("NOT readable").select("document_id", "body")
    with staged(spark, target or new_scratch_path(spark)) as staging_path:
        publish(malformed.hint("rebalance"), staging_path, "unreadable_documents")
        if target:
            publish(
                parsed.filter("readable").select(*COLUMNS),
                staging_path,
                "store",
                format,
            )
    return parsed.drop("body")


def infer_document_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer the fields and types of all stored documents to reveal schema inconsistencies."""
    return documents.infer_schema(Inputs(spark, source).table("store_documents"))
