"""Helpers for building small test inputs and comparing results."""

import contextlib
import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from platewatch import settings
from platewatch.algorithms import joins
from platewatch.operators.cleaning import clean
from platewatch.operators.rollup import roll_up
from platewatch.plans import sql
from platewatch.schema import COLUMNS, HEADERS, INPUT_SCHEMAS, RAW_ROW_SCHEMA
from platewatch.session import build_session
from platewatch.sources.journal import CommitLog

LARGE_SCALE_CONF = {
    settings.MAX_GROUP_ROWS.key: 5,
    settings.MAX_BROADCAST_BYTES.key: -1,
    settings.MAX_WHOLE_FILE_BYTES.key: 2000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 2,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_local_session(work_dir: Path) -> SparkSession:
    """Create a local SparkSession that stores its files under ``work_dir`` by default."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            # Test queries are too short to benefit from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "3g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        }
    )
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(work_dir / "checkpoints"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextlib.contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextlib.contextmanager
def stopped_before_recording(step_number: int):
    """Simulate a crash after a step completes but before it is written to the commit log."""
    original_record, steps = CommitLog.record, []

    def record_or_crash(commit_log, step, metadata):
        steps.append(step)
        if len(steps) == step_number:
            raise SimulatedCrash
        original_record(commit_log, step, metadata)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "record", record_or_crash)
        with pytest.raises((SimulatedCrash, StreamingQueryException)):
            yield


@contextlib.contextmanager
def shuffled_facts(spark: SparkSession) -> Iterator[list[int]]:
    """Disable lookup broadcasts and record the number of fact rows each join shuffles."""
    original_heavy_groups = joins.heavy_groups
    row_counts = []

    def record_row_count(facts_df, *args):
        row_counts.append(facts_df.count())
        return original_heavy_groups(facts_df, *args)

    with (
        pytest.MonkeyPatch.context() as patch,
        configured(spark, {settings.MAX_BROADCAST_BYTES.key: -1}),
    ):
        patch.setattr(joins, "heavy_groups", record_row_count)
        yield row_counts


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    fields = [field.split() for field in ddl.split(", ")]
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])


def append_rows(source_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append ``rows`` to an input table as a new Parquet file. Missing columns are null."""
    schema = _ddl_to_arrow_schema(INPUT_SCHEMAS[table])
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{file_index:04d}.parquet",
    )


def write_tables(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given input tables to ``source_dir`` and return its path."""
    for table, rows in tables.items():
        append_rows(source_dir, table, rows)
    return str(source_dir)


def make_inspection_row(camis: int | None, day: str | None = None, **values) -> dict:
    """Build a raw inspection row."""
    return {"camis": camis, "inspection_date": day, **values}


def to_csv_bytes(
    rows: Iterable[Mapping],
    columns: Sequence[str] = COLUMNS,
    line_terminator: str = "\n",
) -> bytes:
    """Serialize raw rows as a Latin-1 CSV export file."""
    records = [[HEADERS.get(column, column) for column in columns]]
    records += [[row.get(column) for column in columns] for row in rows]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode("latin-1", errors="replace")


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "camis") -> dict:
    """Collect a small DataFrame into a dict indexed by ``key``, which must be unique."""
    rows = collect_rows(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows), f"{key} repeats"
    return by_key


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``source_dir``."""
    with duckdb.connect() as db:
        for table in INPUT_SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                db.execute(f"CREATE TABLE {table} AS FROM '{files}'")
        return db.sql(query).to_arrow_table()


def collect_sql_rows(source_dir: str, name: str) -> list[dict]:
    """Run the library's SQL statement ``name`` and return its rows."""
    return run_sql(source_dir, sql.build_statement(name)).to_pylist()


def _sort_rows(rows: Sequence[Mapping]) -> list[Mapping]:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    float_columns = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }
    sort_columns = sorted(
        rows[0] if rows else (), key=lambda name: (name in float_columns, name)
    )
    return sorted(rows, key=lambda row: [repr(row[name]) for name in sort_columns])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    result = actual.toArrow()
    assert {f.name: f.type for f in result.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(result.to_pylist(), expected.to_pylist())


def assert_matches_sql(actual: DataFrame, source_dir: str, name: str) -> None:
    """Assert that ``actual`` matches the library's SQL statement ``name`` run on ``source_dir``."""
    assert_same_table(actual, run_sql(source_dir, sql.build_statement(name)))


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Create a small DataFrame from ``rows``. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), _ddl_to_arrow_schema(schema)), schema
    )


def cleaned(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a cleaned DataFrame from raw inspection rows."""
    return clean(make_df(spark, rows, RAW_ROW_SCHEMA))


def restaurants(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Clean raw inspection rows and roll them up by restaurant."""
    return roll_up(cleaned(spark, *rows))


def ids(df: DataFrame) -> set:
    """Collect the restaurant IDs from a small DataFrame."""
    return set(collect_by_key(df))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
