"""Null-safe joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr, lit, pmod, sequence

from platewatch.algorithms.hints import estimate_size_bytes
from platewatch.settings import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    get_shuffle_parallelism,
)
from platewatch.sources.scratch import materialize

# Using several salt buckets per task smooths out imbalance from hash partitioning.
_SALT_BUCKETS_PER_TASK = 8


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    equals: str = "<=>",
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared ``keys``, null-safe by default."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` {equals} `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def is_broadcastable(df: DataFrame) -> bool:
    """Check if a materialized table, or a selection or aggregate of one, fits the broadcast limits.

    Compressed files can hold many rows in few bytes, so rows are also counted unless it is tiny.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    max_rows = MAX_BROADCAST_ROWS.of(spark)
    return size_bytes <= MAX_BROADCAST_BYTES.of(spark) and (
        size_bytes <= max_rows or df.count() <= max_rows
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table `is_broadcastable`, else a sort-merge join.

    An explicit hint in both cases stops Spark from broadcasting the other side, whose size it
    underestimates when that side is the output of an ``explode``.
    """
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the total number of salt buckets to divide among all skewed groups."""
    return _SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(spark)


def heavy_groups(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> DataFrame | None:
    """Return the ``keys`` of skewed groups (too large for one task), or None if there are none.

    ``_lanes`` is each group's share of the `salt_bucket_count`. The result has no more rows than
    there are salt buckets, so it is safe to broadcast. Any omitted group is smaller than those
    returned, and so well below the average row count per task. If precomputed ``sizes`` are
    provided (the keys followed by a row count column), ``df`` is not scanned.
    """
    spark = df.sparkSession
    num_buckets = salt_bucket_count(spark)
    skewed_groups = materialize(
        (df.groupBy(*keys).count() if sizes is None else sizes)
        .toDF(*keys, "_rows")
        .filter(f"_rows > {MAX_GROUP_ROWS.of(spark)}")
        .orderBy(desc("_rows"))
        .limit(num_buckets)
    )
    total_rows = sum(size for (size,) in skewed_groups.select("_rows").collect())
    if total_rows == 0:
        return None
    group_buckets = expr(f"int(ceil(_rows / {total_rows} * {num_buckets})) AS _lanes")
    return broadcast(skewed_groups.select(*keys, group_buckets))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Column | None = None,
    sizes: DataFrame | None = None,
    equals: str = "<=>",
) -> DataFrame:
    """Join potentially skewed ``facts`` to a materialized ``lookup`` table using `join_on`.

    A small lookup table is broadcast. Otherwise, fact rows with skewed keys are salted with a hash
    of ``spread_by`` (the whole row by default), and only the lookup rows for those keys are
    replicated to each salt bucket. The salt is deterministic, so task retries are safe.
    See `heavy_groups` for ``sizes``.
    """
    if is_broadcastable(lookup):
        return join_on(facts, broadcast(lookup), keys, how, equals)
    skewed_keys = heavy_groups(facts, keys, sizes)
    if skewed_keys is None:
        return join_on(facts, lookup.hint("merge"), keys, how, equals)

    num_buckets = expr("coalesce(_lanes, 1)")
    salt = F.hash(*facts.columns) if spread_by is None else F.hash(spread_by)

    def with_salt_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        return (
            join_on(df, skewed_keys, keys, "left")
            .withColumn("_lane", bucket)
            .drop("_lanes")
        )

    salted = with_salt_bucket(facts, pmod(salt, num_buckets))
    replicated = with_salt_bucket(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return join_on(
        salted, replicated.hint("merge"), [*keys, "_lane"], how, equals
    ).drop("_lane")


def id_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    spread_by: Column | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup_join` on an integer key that is never null in ``lookup``.

    Spark broadcasts a compact hash table for such keys; any other key takes a whole memory page.
    """
    return lookup_join(facts, lookup, [key], how, spread_by, sizes, equals="=")
