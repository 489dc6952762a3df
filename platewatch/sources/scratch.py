"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
import weakref
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from platewatch.sources import files

_MATERIALIZED_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_STEP_FOLDERS: ContextVar[list[str]] = ContextVar("folders_of_step")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@functools.lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temp_folder(spark, parent, "platewatch")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return (
        f"{_get_application_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return a DataFrame that reads it back.

    The result survives executor loss, has its lineage truncated, and has a known size, so later
    joins can use the actual size to decide whether to broadcast it.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _MATERIALIZED_FOLDERS[materialized_df] = path
    _STEP_FOLDERS.get([]).append(path)
    return materialized_df


def stored[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``step`` to `materialize` its result and then delete its intermediate tables."""

    @functools.wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        intermediate_folders: list[str] = []
        token = _STEP_FOLDERS.set(intermediate_folders)
        try:
            result_df = step(*args, **kwargs)
        finally:
            _STEP_FOLDERS.reset(token)
        materialized_df = materialize(result_df)
        for folder in intermediate_folders:
            files.remove_folder(materialized_df.sparkSession, folder)
        return materialized_df

    return wrapper


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize` that will not be read again.

    Other DataFrames are ignored, so only folders created by this module are ever deleted.
    """
    for df in dfs:
        if (folder := _MATERIALIZED_FOLDERS.pop(df, None)) is not None:
            files.remove_folder(df.sparkSession, folder)
