"""Skew-tolerant ranks, running aggregates and medians per group.

A window function processes each group in a single task. To avoid that, skewed groups are first
range-partitioned into slices by the sort order. The window runs within each slice, and offsets
from the preceding slices are joined in from a table with one row per slice.

Except for `top_per_group`, these functions scan their input more than once and need the same row
order on task retries. Pass a materialized table or a row-wise selection from one.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from platewatch.algorithms.joins import (
    heavy_groups,
    join_on,
    salt_bucket_count,
    lookup_join,
)
from platewatch.sources.scratch import materialize

Order = Sequence[Column | str]

SLICE = "_slice"


class Slices(NamedTuple):
    """All ``rows`` with their `SLICE` id, plus the subset in skewed groups, if any."""

    rows: DataFrame
    heavy_rows: DataFrame | None

    def copied_to_each(self, per_group: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row of ``per_group`` to every `SLICE` of its group."""
        if self.heavy_rows is None:
            return per_group.withColumn(SLICE, lit(-1))
        slices = broadcast(self.heavy_rows.select(*keys, SLICE).distinct())
        return join_on(per_group, slices, keys, "left").fillna({SLICE: -1})


def cut(
    df: DataFrame, keys: Sequence[str], order: Order, sizes: DataFrame | None = None
) -> Slices:
    """Range-partition skewed groups into at most 2 * `salt_bucket_count` slices in total."""
    skewed_keys = heavy_groups(df, keys, sizes)
    if skewed_keys is None:
        return Slices(df.withColumn(SLICE, lit(-1)), None)
    unskewed_rows = join_on(df, skewed_keys, keys, "left_anti").withColumn(
        SLICE, lit(-1)
    )
    # The row id lets a range boundary fall between tied rows. Boundaries are sampled, so
    # materialize the result to give all downstream steps the same slices.
    skewed_rows = materialize(
        join_on(df, skewed_keys, keys, "left_semi")
        .withColumn("_id", monotonically_increasing_id())
        .repartitionByRange(salt_bucket_count(df.sparkSession), *keys, *order, "_id")
        .withColumn(SLICE, spark_partition_id())
        .drop("_id")
    )
    return Slices(unskewed_rows.unionByName(skewed_rows), skewed_rows)


def with_slice_id(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add `SLICE` so that a window over ``keys`` and `SLICE` has no oversized partition."""
    return cut(df, keys, order).rows


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `SLICE` and a per-group running aggregate column for each of ``sums`` and ``maxima``.

    The window frame includes the current row. Summed values must not be null.
    """
    return running_aggregates_over_slices(
        cut(df, keys, order), keys, order, sums, maxima
    )


def running_aggregates_over_slices(
    slices: Slices,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the same aggregates as `with_running_aggregates` to rows already sliced by `cut`."""
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in (maxima or {}).items()}

    df, skewed_rows = slices
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumns(
        {name: value.over(running_window) for name, value in aggregates.items()}
    )
    if skewed_rows is None:
        return df

    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        skewed_rows.groupBy(*keys, SLICE)
        .agg(*[value.alias(name) for name, value in aggregates.items()])
        .select(
            *keys,
            SLICE,
            *[
                (F.sum if name in sums else F.max)(name)
                .over(preceding)
                .alias(f"_carried_{name}")
                for name in aggregates
            ],
        )
    )
    totals = {
        name: expr(
            f"{name} + coalesce(_carried_{name}, 0)"
            if name in sums
            else f"greatest({name}, _carried_{name})"
        )
        for name in aggregates
    }
    # Safe to broadcast: ranges and skewed groups each add at most `salt_bucket_count` rows.
    return (
        join_on(df, broadcast(slice_offsets), [*keys, SLICE], "left")
        .withColumns(totals)
        .drop(*[f"_carried_{name}" for name in aggregates])
    )


def with_row_number(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``position``, the 1-based row number within each group sorted by ``order``."""
    return with_running_aggregates(df, keys, order, {"position": lit(1)}).drop(SLICE)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    For limits up to ``windowGroupLimitThreshold``, Spark applies the per-group limit in each task
    before the shuffle, so no task has to receive an entire skewed group.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("position", position).filter(f"position <= {limit}")
    top_rows = with_row_number(materialize(df), keys, order).filter(
        f"position <= {limit}"
    )
    return top_rows.withColumn("position", expr("int(position)"))


def median_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, omitting all-null groups."""
    histogram = materialize(
        df.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    )
    group_sizes = histogram.groupBy(*keys).agg(expr("sum(count) AS _size"))
    cumulative = with_running_aggregates(
        histogram, keys, [value], {"_up_to": col("count")}
    )
    # The group's midpoint falls within one histogram bin or on the boundary between two.
    return (
        lookup_join(cumulative, group_sizes, keys, "inner")
        .filter("_size BETWEEN 2 * (_up_to - count) AND 2 * _up_to")
        .groupBy(*keys)
        .agg(avg(value).alias("median"))
    )
