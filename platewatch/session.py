"""SparkSession defaults for these jobs. Library users can also supply their own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "platewatch",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs share the cleaning stage; caching its generated code avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cleaning is expensive per byte, so even a file of a few MB benefits from a task per row group.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the defaults."""
    return SparkSession.builder.config(
        map=_DEFAULTS | dict(settings or {})
    ).getOrCreate()
