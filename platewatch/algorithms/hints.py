"""Query planning helpers for cases where Spark's defaults are inefficient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from platewatch.settings import get_shuffle_parallelism


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a materialized table's size from its files, adjusted for column pruning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame, *unique_key: Column | str) -> DataFrame:
    """Repartition across all tasks before a step that explodes rows or is expensive per row.

    By default Spark sizes partitions by input bytes, which gives such steps too little parallelism.
    """
    return df.repartition(
        get_shuffle_parallelism(df.sparkSession), xxhash64(*unique_key)
    )


def where_computed(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    Spark would push a plain filter below the projection and recompute those columns for every
    reference in ``condition``. A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", expr(f"explode(IF({condition}, array(1), NULL))")
    ).drop("_kept")
