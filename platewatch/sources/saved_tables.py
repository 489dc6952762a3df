"""Saved tables that support batch upserts while remaining plain Parquet for any reader.

Each batch writes the next version of its tables to a staging folder, records a single commit
marker, and then promotes the staged tables. Concurrent writers are not supported.
"""

import contextlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from platewatch.algorithms.screening import without
from platewatch.schema import ROW_KEY
from platewatch.sources import files
from platewatch.sources.journal import CommitLog
from platewatch.sources.tables import (
    UPDATES_FOLDER,
    get_completion_time,
    promote_staged_tables,
    publish,
    read_store,
    table_path,
)


class SavedTable:
    """A Parquet table at ``path`` whose rows are upserted by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._attachments = f"{path}/{UPDATES_FOLDER}"

    def changed_at(self) -> int:
        """Return the last write time in epoch milliseconds, or 0 if the table does not exist."""
        return get_completion_time(self._spark, self._path)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return read_store(self._spark, self._path)

    def upserted(self, updates_df: DataFrame, replaced_df: DataFrame) -> DataFrame:
        """Return the table with the keys in ``replaced_df`` removed and ``updates_df`` appended.

        ``replaced_df`` should already be materialized.
        """
        keys_df = replaced_df.select(*self._keys).distinct()
        return without(self.read(), keys_df, self._keys).unionByName(updates_df)

    def attach(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as a sidecar table that describes this version and is replaced with it."""
        publish(df, self._attachments, name)

    def attached(self, name: str) -> DataFrame | None:
        """Read the sidecar table that `attach` saved as ``name``, or return None if missing."""
        path = table_path(self._attachments, name)
        return (
            read_store(self._spark, path)
            if get_completion_time(self._spark, path)
            else None
        )


def get_saved_table(spark: SparkSession, folder: str, name: str) -> SavedTable:
    """Return a job's saved table. The store is keyed by `ROW_KEY` and all others by ``camis``."""
    keys = ROW_KEY if name == "store" else ["camis"]
    return SavedTable(spark, table_path(folder, name), keys)


def _get_batch_commit_log(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder}/batches")


def _get_staging_path(folder: str, batch_id: str) -> str:
    return f"{folder}/_draft-{batch_id}"


@contextlib.contextmanager
def staged_batch(spark: SparkSession, folder: str, label: str) -> Iterator[str]:
    """Yield a staging folder whose tables replace those in ``folder`` as one batch on success.

    A failure before the commit marker is written leaves the tables unchanged. After that point,
    `recover_committed_batches` completes the promotion.
    """
    batch_id = f"{label}-{uuid.uuid4().hex[:12]}"
    staging_path = _get_staging_path(folder, batch_id)
    try:
        yield staging_path
    except BaseException:
        files.remove_folder(spark, staging_path)
        raise
    _get_batch_commit_log(spark, folder).record(batch_id, {"batch": batch_id})
    promote_staged_tables(
        spark, staging_path, files.names_in(spark, staging_path), folder, batch_id
    )
    files.remove_folder(spark, staging_path)


def recover_committed_batches(spark: SparkSession, folder: str) -> None:
    """Promote tables that committed batches left in staging, unless the target table is newer."""
    for batch_id in _get_batch_commit_log(spark, folder).finished():
        staging_path = _get_staging_path(folder, batch_id)
        pending_tables = [
            name
            for name in files.names_in(spark, staging_path)
            if get_completion_time(spark, f"{staging_path}/{name}")
            >= get_completion_time(spark, f"{folder}/{name}")
        ]
        promote_staged_tables(spark, staging_path, pending_tables, folder, batch_id)
