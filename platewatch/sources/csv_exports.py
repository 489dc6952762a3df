"""Land CSV exports as files and load them into typed rows.

An export is a folder named by date, containing any number of files that each have their own
header row: ``2024-12-31/17.csv`` is file 17 of the export for 31 December 2024. Files that do not
follow this layout are still read, with a null ``export_date`` or ``file_id``.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
)

from platewatch.concurrency import run_concurrently
from platewatch.operators.cleaning import clean
from platewatch.schema import CLEANED_ROW_SCHEMA, COLUMNS, HEADERS
from platewatch.sources import files
from platewatch.sources.csv_records import (
    CONTINUED,
    list_files,
    read_records,
    scan_files,
)
from platewatch.sources.csv_text import resolve_file_system
from platewatch.sources.journal import CommitLog
from platewatch.sources.scratch import materialize, release
from platewatch.sources.tables import (
    BUILDS_FOLDER,
    publish,
    read_store,
    staged,
    table_path,
    write_with_count_check,
)

LATIN_1 = "ISO-8859-1"
STORE_SCHEMA = f"file_id bigint, export_date date, {CLEANED_ROW_SCHEMA}"
REJECTED_SCHEMA = "file string, file_id bigint, export_date date, start bigint, reason string, record string"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def land_exports(export_files: DataFrame, folder: str) -> str:
    """Write each row of ``export_files`` as a CSV file under ``folder`` and return the folder.

    Executors write each file to a temporary path and rename it when complete, so neither a
    retried task nor a stream watching the folder ever sees a partial file.
    """
    root_uri = files.qualify_path(export_files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_file_system(root_uri)
        for batch in batches:
            for file_id, export_date, content in zip(*batch.columns):
                export_folder = f"{base_path}/{export_date.as_py().isoformat()}"
                temp_path = f"{export_folder}/.{uuid.uuid4().hex}"
                filesystem.create_dir(export_folder)
                with filesystem.open_output_stream(temp_path) as stream:
                    # Spark skips zero-byte files, so write a newline to keep empty files listed.
                    stream.write(content.as_py() or b"\n")
                filesystem.move(temp_path, f"{export_folder}/{file_id.as_py()}.csv")
            yield batch.select(["file_id"])

    files.create_folder(export_files.sparkSession, folder)
    contents_df = export_files.select("file_id", "export_date", "content")
    contents_df.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
    return folder


def list_export_dates(spark: SparkSession, folder: str) -> list[str]:
    """Return the export dates in ``folder``, oldest first."""
    return sorted(
        name
        for name in files.names_in(spark, folder)
        if re.fullmatch(_DATE_PATTERN, name)
    )


class Export(NamedTuple):
    """A daily export. Its ``fingerprint`` changes when a file is added, removed or rewritten."""

    day: str
    folder: str
    fingerprint: str


def list_exports(
    spark: SparkSession, folder: str, landed_df: DataFrame | None = None
) -> list[Export]:
    """Return the exports in ``folder``, oldest first.

    Fingerprints hash each file's path, size and modification time, or its ID and content if the
    files were just landed from ``landed_df``.
    """
    if landed_df is None:
        date_col = regexp_extract("path", rf".*/({_DATE_PATTERN})/", 1)
        files_df = scan_files(spark.read, folder)
        hash_columns = "path, length, modificationTime"
    else:
        files_df = landed_df
        date_col = col("export_date").cast("string")
        hash_columns = "file_id, content"
    fingerprint = expr(f"hex(bit_xor(xxhash64({hash_columns})))")
    fingerprints = dict(files_df.groupBy(date_col).agg(fingerprint).collect())
    export_dates = list_export_dates(spark, folder)
    return [
        Export(date, f"{folder}/{date}", fingerprints.get(date, "0"))
        for date in export_dates
    ]


def file_identity_columns() -> list[Column]:
    """Return ``file_id`` and ``export_date`` columns parsed from the path in ``file``."""
    file_id = regexp_substr("file", lit(r"(?i)(?<=/)-?[0-9]+(?=\.csv\z)"))
    export_date = regexp_substr("file", lit(rf"(?<=/){_DATE_PATTERN}(?=/[^/]*\z)"))
    return [
        file_id.try_cast("bigint").alias("file_id"),
        export_date.try_cast("date").alias("export_date"),
    ]


def scan_csv(files_df: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Read every record in the files from `list_files`, with all twenty columns as raw strings.

    ``reason`` is null for valid records and describes the error for a malformed ``record``.
    """
    headers = {name: HEADERS[name] for name in COLUMNS}
    return read_records(
        files_df.select("*", *file_identity_columns()), headers, encoding
    )


def get_accepted_rows(records_df: DataFrame) -> DataFrame:
    """Return the valid records from `scan_csv`, cleaned and typed."""
    return clean(records_df.filter("reason IS NULL").drop("start", "reason", "record"))


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return malformed records with their rejection reasons, rebalanced into few partitions."""
    columns = [field.split()[0] for field in REJECTED_SCHEMA.split(", ")]
    return records_df.filter("reason IS NOT NULL").select(columns).hint("rebalance")


def rejected_record_count() -> Column:
    """Return an aggregate that counts rejected records, excluding their continuation rows."""
    return count_if(col("reason") != CONTINUED).alias("rejected")


@dataclass(frozen=True)
class LoadResult:
    """Result of `load_store`: the store as read back, with accepted and rejected record counts."""

    store: DataFrame
    rows: int
    rejected: int


def load_store(
    spark: SparkSession,
    csv_path: str,
    target: str,
    format: str = "parquet",
    encoding: str = LATIN_1,
) -> LoadResult:
    """Overwrite the ``store`` and ``rejected_records`` tables in ``target`` from the CSV files.

    The files are parsed once. Both tables are left unchanged if the row count read back from the
    new store does not match the number of accepted rows.
    """
    observation = Observation()
    records_df = scan_csv(list_files(spark.read, csv_path), encoding).observe(
        observation, rejected_record_count()
    )
    records_df = materialize(records_df)
    accepted_df = get_accepted_rows(records_df).drop("file")
    with staged(spark, target) as staging_path:
        (_, row_count), _ = run_concurrently(
            spark,
            lambda: write_with_count_check(
                accepted_df, table_path(staging_path, "store", format), format
            ),
            lambda: publish(
                get_rejected_records(records_df), staging_path, "rejected_records"
            ),
        )
    release(records_df)
    store_df = read_store(
        spark, table_path(target, "store", format), format, accepted_df.schema
    )
    return LoadResult(store_df, row_count, observation.get.get("rejected", 0))


def get_build_journal(spark: SparkSession, target: str, export: Export) -> CommitLog:
    """Return the commit log of builds from ``export``.

    The log is kept inside the store folder, so any new load resets it.
    """
    builds_folder = f"{table_path(target, 'store')}/{BUILDS_FOLDER}"
    return CommitLog(spark, f"{builds_folder}/{export.day}-{export.fingerprint}")
