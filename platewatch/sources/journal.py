"""Commit log of completed steps, used to resume an interrupted job."""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from platewatch.sources import files


class CommitLog:
    """A log stored as a folder with one small JSON file per committed step."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _path(self, step: str) -> str:
        return f"{self._folder}/{step}.json"

    def finished(self) -> list[str]:
        """Return the sorted names of the committed steps."""
        names = files.names_in(self._spark, self._folder)
        return sorted(
            name.removesuffix(".json") for name in names if name.endswith(".json")
        )

    def facts(self, step: str) -> dict:
        """Return the metadata recorded for a committed step."""
        return json.loads(files.read_text(self._spark, self._path(step)))

    def record(self, step: str, metadata: dict) -> None:
        """Commit ``step`` with its ``metadata``."""
        files.create_text_file(self._spark, self._path(step), json.dumps(metadata))

    def once(self, step: str, run_step: Callable[[], dict]) -> dict:
        """Run and commit ``step`` unless it is already committed, then return its metadata."""
        if not files.exists(self._spark, self._path(step)):
            self.record(step, run_step())
        return self.facts(step)

    def recorded_at(self, step: str) -> int:
        """Return the commit time of ``step`` in epoch milliseconds."""
        return files.get_modification_time(self._spark, self._path(step))
