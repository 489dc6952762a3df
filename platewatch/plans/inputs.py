"""Access to the input tables used by jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import history, visits
from platewatch.operators.cleaning import clean
from platewatch.operators.rollup import roll_up
from platewatch.schema import ATTRIBUTES, CLEANED_ROW_SCHEMA, COLUMNS
from platewatch.sources import files, lookups
from platewatch.sources.csv_exports import Export, land_exports, list_exports
from platewatch.sources.saved_tables import get_saved_table
from platewatch.sources.scratch import materialize, new_scratch_path
from platewatch.sources.tables import (
    get_completion_time,
    read_input,
    read_store,
    table_path,
)


@dataclass(frozen=True)
class Inputs:
    """The input tables in a source folder and the DataFrames derived from them.

    If an earlier job has finished writing a table to the folder (``restaurants``, ``histories``,
    or a ``store`` in any file format), that table is read, including any batches applied since.
    If the table is missing or older than its source rows, it is recomputed.
    """

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the named input table exists in the folder."""
        return files.exists(self.spark, table_path(self.folder, name))

    def table(self, name: str) -> DataFrame:
        """Read the named input table without transforming it."""
        return read_input(self.spark, self.folder, name)

    @cached_property
    def _store_times(self) -> dict[str, int]:
        timestamps = {
            "parquet": get_saved_table(self.spark, self.folder, "store").changed_at()
        }
        return timestamps | {
            format: get_completion_time(
                self.spark, table_path(self.folder, "store", format)
            )
            for format in ("orc", "json", "csv")
        }

    @cached_property
    def rows_changed_at(self) -> int:
        """The latest modification time of the raw rows or any ``store`` table.

        On object stores, only a table's completion marker has a timestamp, not its folder.
        """
        raw_path = table_path(self.folder, "inspections")
        raw_time = get_completion_time(
            self.spark, raw_path
        ) or files.get_modification_time(self.spark, raw_path)
        return max(1, raw_time, *self._store_times.values())

    def saved(self, name: str) -> DataFrame | None:
        """Read a saved table, or return None if it is missing, incomplete or stale."""
        table = get_saved_table(self.spark, self.folder, name)
        return table.read() if table.changed_at() >= self.rows_changed_at else None

    @cached_property
    def _store(self) -> DataFrame | None:
        format = max(self._store_times, key=self._store_times.get)
        if format == "parquet" or self._store_times[format] < self.rows_changed_at:
            return self.saved("store")
        path = table_path(self.folder, "store", format)
        schema = CLEANED_ROW_SCHEMA
        if format == "csv":
            # CSV columns are matched by position, and a store may have more than the standard 20.
            column_types = dict(map(str.split, CLEANED_ROW_SCHEMA.split(", ")))
            header = read_store(self.spark, path, format).columns or COLUMNS
            schema = ", ".join(
                f"{name} {column_types.get(name, 'string')}" for name in header
            )
        return read_store(self.spark, path, format, schema)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned, typed inspection rows."""
        if self._store is None:
            return clean(self.table("inspections"))
        return self._store.select(*COLUMNS)

    def stored_rows(self) -> DataFrame:
        """Return the cleaned rows, materializing them to scratch if the folder has no store."""
        return materialize(self.cleaned) if self._store is None else self.cleaned

    @cached_property
    def _restaurants(self) -> DataFrame | None:
        saved = self.saved("restaurants")
        return None if saved is None else saved.drop("maxima", "feed_rows")

    def restaurants(self, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
        """Return the current restaurant records. Pass fewer ``attributes`` to read fewer columns."""
        return (
            roll_up(self.cleaned, attributes)
            if self._restaurants is None
            else self._restaurants
        )

    def saved_restaurants(self) -> DataFrame:
        """Return the saved restaurant records, or compute and materialize them to scratch."""
        return (
            materialize(self.restaurants())
            if self._restaurants is None
            else self._restaurants
        )

    def saved_histories(self) -> DataFrame:
        """Return the saved nested histories, or compute and materialize them to scratch."""
        saved = self.saved("histories")
        return (
            materialize(history.nest_history(self.cleaned)) if saved is None else saved
        )

    @property
    def visits(self) -> DataFrame:
        """One row per restaurant and inspection date."""
        return visits.visits(visits.findings(self.cleaned))

    @property
    def outcomes(self) -> DataFrame:
        """The score and grade of each visit."""
        return visits.outcomes(self.cleaned)

    def findings(self, *columns: str) -> DataFrame:
        """Materialize one row per visit and violation code, with only the keys and ``columns``."""
        all_findings = visits.findings(self.cleaned)
        return materialize(
            all_findings.select(*visits.VISIT_KEY, "violation_code", *columns)
        )

    @property
    def neighborhoods(self) -> DataFrame:
        """The code-to-name lookup, from ``neighborhoods.json`` if there is no such table."""
        if self.has("neighborhoods"):
            return self.table("neighborhoods")
        lookup_file = table_path(self.folder, "neighborhoods", "json")
        return lookups.read_json_lookup(self.spark, lookup_file)

    @property
    def centroids(self) -> DataFrame:
        """The borough centroids, defaulting to New York City's if the table is missing."""
        if self.has("centroids"):
            return self.table("centroids")
        return lookups.get_default_centroids(self.spark)

    def csv_folder(self, landing: str | None = None) -> str:
        """Return the folder containing the CSV exports.

        If the ``export_files`` table exists, it is written out as files to ``landing``, or by
        default to a new scratch folder to avoid files left by earlier runs. Without that table,
        the ``exports`` subfolder is used.
        """
        if self.has("export_files"):
            return land_exports(
                self.table("export_files"), landing or new_scratch_path(self.spark)
            )
        return f"{self.folder}/exports"

    def exports(self) -> list[Export]:
        """List the exports in `csv_folder`, oldest first."""
        export_files = self.table("export_files") if self.has("export_files") else None
        return list_exports(self.spark, self.csv_folder(), export_files)
