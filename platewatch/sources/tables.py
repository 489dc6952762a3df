"""Table reads and full-refresh writes.

A table called ``name`` is stored in its folder as ``name.parquet`` (or ``name.json``, etc.), so
one job's target folder can be the next job's source folder. A new table is written to a staging
folder and replaces the existing one only once complete. The previous version is never deleted: it
is archived under ``_replaced`` in the same folder, where its owner can restore or remove it.
"""

import contextlib
import re
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr
from pyspark.sql.types import StructType

from platewatch.errors import require_same_count
from platewatch.schema import DAY_FIRST_FORMAT, INPUT_SCHEMAS
from platewatch.sources import files, scratch

# Reader and writer options that make the text formats round-trip losslessly.
_LOSSLESS_FORMAT_OPTIONS = {
    "json": {
        "dateFormat": DAY_FIRST_FORMAT,
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    },
    "csv": {
        "dateFormat": DAY_FIRST_FORMAT,
        "header": "true",
        "escape": '"',
        "nullValue": "NULL",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Table subfolders that Spark's readers ignore. They are replaced along with the table.
UPDATES_FOLDER = "_updates"
BUILDS_FOLDER = "_builds"

_TABLE_ENTRY_PATTERN = re.compile(
    rf"\.?(part-|_SUCCESS|_temporary|spark-staging)|\w+=|({UPDATES_FOLDER}|{BUILDS_FOLDER})$"
)


def table_path(folder: str, name: str, format: str = "parquet") -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.{format}"


def get_completion_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of the table's ``_SUCCESS`` marker, or 0 if it is missing."""
    return files.get_modification_time(spark, f"{path}/_SUCCESS")


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a `ValueError` listing any ``columns`` missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, validate that it has the expected columns and select only those."""
    columns = [field.split()[0] for field in INPUT_SCHEMAS[name].split(", ")]
    df = spark.read.parquet(table_path(folder, name))
    require_columns(df, columns, name)
    return df if df.columns == columns else df.select(*columns)


def read_store(
    spark: SparkSession,
    path: str | None,
    format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a store in any format that Spark has a data source for.

    Pass ``path=None`` for connectors configured only through options, such as ``mongodb``.
    If ``schema`` is omitted, Spark infers it.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (
        reader.format(format)
        .options(**_LOSSLESS_FORMAT_OPTIONS.get(format, {}) | options)
        .load(path)
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if ``path`` contains anything but a table written by Spark."""
    for name in files.names_in(spark, path):
        if not _TABLE_ENTRY_PATTERN.match(name):
            raise FileExistsError(f"{path} holds {name}, which is not part of a table")


def _move_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Apply all ``moves``, rolling back the completed ones if any fails."""
    with contextlib.ExitStack() as rollback:
        for source_path, target_path in moves:
            files.move(spark, source_path, target_path)
            rollback.callback(files.move, spark, target_path, source_path)
        rollback.pop_all()


def promote_staged_tables(
    spark: SparkSession, draft: str, names: Iterable[str], folder: str, run: str
) -> None:
    """Move staged tables from ``draft`` to ``folder``, archiving replaced ones under ``run``."""
    moves = []
    for name in sorted(
        names, key=lambda name: get_completion_time(spark, f"{draft}/{name}")
    ):
        if files.exists(spark, f"{folder}/{name}"):
            require_replaceable(spark, f"{folder}/{name}")
            moves.append((f"{folder}/{name}", f"{folder}/_replaced/{run}/{name}"))
        moves.append((f"{draft}/{name}", f"{folder}/{name}"))
    _move_all(spark, moves)


@contextlib.contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder and promote all its tables to ``folder`` if the block succeeds."""
    run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"
    staging_folder = f"{folder}/_draft-{run_id}"
    try:
        yield staging_folder
        promote_staged_tables(
            spark, staging_folder, files.names_in(spark, staging_folder), folder, run_id
        )
    finally:
        files.remove_folder(spark, staging_folder)


@contextlib.contextmanager
def _staging_path(spark: SparkSession, path: str | None) -> Iterator[str | None]:
    """Yield a staging path that `staged` promotes to ``path``, or None for pathless connectors."""
    if path is None:
        yield None
        return
    folder, _, name = files.qualify_path(spark, path).rpartition("/")
    with staged(spark, folder) as staging_folder:
        yield f"{staging_folder}/{name}"


def _write(
    df: DataFrame,
    path: str | None,
    format: str,
    partition_by: Sequence[str],
    options: dict,
) -> None:
    writer = df.write.format(format).options(
        **_LOSSLESS_FORMAT_OPTIONS.get(format, {}) | options
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path, mode="overwrite" if path is None else "error")


def write_full_refresh(
    df: DataFrame,
    path: str | None,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table.

    If the write fails, the existing table is left unchanged.
    """
    with _staging_path(df.sparkSession, path) as staging_path:
        _write(df, staging_path, format, partition_by, options)
    stored_df = read_store(df.sparkSession, path, format, df.schema, **options)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_with_count_check(
    df: DataFrame, path: str | None, format: str = "parquet", **options: str
) -> tuple[DataFrame, int]:
    """Like `write_full_refresh`, but verify the row count on read-back and return it too."""
    spark = df.sparkSession
    observation = Observation()
    with _staging_path(spark, path) as staging_path:
        _write(
            df.observe(observation, expr("count(*) AS rows")),
            staging_path,
            format,
            (),
            options,
        )
        row_count = read_store(
            spark, staging_path, format, df.schema, **options
        ).count()
        require_same_count(
            f"rows read back from {path}", row_count, observation.get.get("rows", 0)
        )
    return read_store(spark, path, format, df.schema, **options), row_count


def publish(
    df: DataFrame,
    folder: str | None,
    name: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` (scratch if None) and return the stored table."""
    path = table_path(folder or scratch.new_scratch_path(df.sparkSession), name, format)
    return write_full_refresh(df, path, format, partition_by)


def count_records(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``records``."""
    return df.selectExpr("count(*) AS records")


def preview_records(df: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` records, sorted by all columns for a deterministic preview."""
    return df.orderBy(*[asc_nulls_last(name) for name in df.columns]).limit(rows)
