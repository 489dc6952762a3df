"""Merge-on-read table for streaming aggregates that avoids a full rewrite per micro-batch."""

import functools
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from platewatch.algorithms.joins import lookup_join
from platewatch.sources import files
from platewatch.sources.journal import CommitLog
from platewatch.sources.tables import write_full_refresh

_VERSION_PATTERN = re.compile(r"[0-9]{8}-(?P<kind>changes|full)-(?P<batch>.+)")


class KeyedTable:
    """A table stored as Parquet folders: a full snapshot followed by one delta per batch.

    A folder is visible only once its batch is in the commit log, so interrupted writes are
    ignored. After ``max_changes`` deltas, the next batch compacts them into a new snapshot to keep
    reads cheap. Concurrent writers are not supported. A reader sees the table as of the time the
    reader was created and must finish before the second compaction after that, when the writer
    deletes the superseded folders that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str | None,
        max_changes: int = 8,
    ):
        self.folder = folder
        self._spark = spark
        self._keys = list(keys)
        self._schema = schema
        self._max_changes = max_changes
        self._journal = CommitLog(spark, f"{folder}/journal")
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    def _versions(self) -> list[re.Match]:
        names = sorted(files.names_in(self._spark, self.folder))
        committed_batches = set(self._journal.finished()) if names else ()
        versions = filter(None, map(_VERSION_PATTERN.fullmatch, names))
        return [
            version for version in versions if version["batch"] in committed_batches
        ]

    def _live_folders(self) -> list[str]:
        """Return the paths of the latest snapshot and the deltas committed after it."""
        active_paths = []
        for version in self._versions():
            active_paths = [
                *(active_paths if version["kind"] == "changes" else ()),
                f"{self.folder}/{version[0]}",
            ]
        return active_paths

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches."""
        return self._journal.finished()

    def read(self) -> DataFrame:
        """Read the current rows. Filters are pushed down to the Parquet scans."""
        active_paths = self._live_folders()
        return (
            self._overlay(active_paths)
            if active_paths
            else self._spark.createDataFrame([], self._schema)
        )

    def prepare(self, updates_df: DataFrame, batch_id: str) -> None:
        """Stage ``updates_df`` to replace all rows with matching keys once ``batch_id`` commits."""
        active_paths = self._live_folders()
        version_prefix = f"{self.folder}/{len(self.batches()):08d}"
        delta_path = f"{version_prefix}-changes-{batch_id}"
        snapshot_path = f"{version_prefix}-full-{batch_id}"
        self._written |= {delta_path, snapshot_path}
        write_full_refresh(updates_df, delta_path if active_paths else snapshot_path)
        if len(active_paths) > self._max_changes:
            write_full_refresh(
                self._overlay([*active_paths, delta_path]), snapshot_path
            )
            for folder in self._superseded & self._written - {
                *active_paths,
                delta_path,
            }:
                files.remove_folder(self._spark, folder)
            self._superseded = {*active_paths, delta_path}

    def upsert(self, updates_df: DataFrame, batch_id: str) -> None:
        """Stage and commit a batch, skipping it if it is already committed."""
        if batch_id not in self.batches():
            self.prepare(updates_df, batch_id)
            self._journal.record(batch_id, {"batch": batch_id})

    def _scan(self, folder: str) -> DataFrame:
        self._schema = self._schema or self._spark.read.parquet(folder).schema
        return self._spark.read.schema(self._schema).parquet(folder)

    def _overlay(self, folders: list[str]) -> DataFrame:
        if len(folders) == 1:
            return self._scan(folders[0])
        versioned_rows = [
            self._scan(folder).selectExpr(
                "*", f"{version} AS _age", "_metadata.row_index AS _line"
            )
            for version, folder in enumerate(folders)
        ]
        updated_keys = [
            self._scan(folder).select(self._keys).withColumn("_age", lit(version))
            for version, folder in enumerate(folders[1:], 1)
        ]
        versioned_rows, updated_keys = (
            functools.reduce(DataFrame.union, dfs)
            for dfs in (versioned_rows, updated_keys)
        )
        latest_versions = updated_keys.groupBy(self._keys).agg(
            F.max("_age").alias("_newest")
        )
        return (
            lookup_join(
                versioned_rows, latest_versions, self._keys, spread_by=col("_line")
            )
            .filter("_age >= coalesce(_newest, 0)")
            .drop("_age", "_line", "_newest")
        )
