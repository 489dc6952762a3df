"""Apriori-style frequent itemset mining with a size limit (Agrawal and Srikant, VLDB 1994).

Spark's FP-growth cannot limit itemset size, and a few thousand baskets containing nearly every
item produce exponentially many large frequent itemsets. This implementation extends only itemsets
already known to be frequent, one item at a time, up to the requested size.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, sort_array

from platewatch.algorithms.hints import spread
from platewatch.algorithms.joins import broadcast_if_small
from platewatch.sources.scratch import materialize


def find_frequent_itemsets(
    df: DataFrame, basket_keys: Sequence[str], min_support_count: int, max_size: int
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that occur in at least ``min_support_count`` baskets.

    ``df`` must be materialized, with one row per ``basket_keys`` and ``item``. Returns the sorted
    ``items``, their support count (``baskets``) and the sorted per-item counts (``singles``).
    """
    frequent_items = materialize(
        df.groupBy("item")
        .agg(expr("count(*) AS n"))
        .filter(f"n >= {min_support_count}")
    )
    # Sort items by ascending frequency. Itemsets are extended only with later items, and frequent
    # itemsets end in common items, so few candidates remain. Identical baskets are processed once,
    # and basket length is bounded by the number of frequent items.
    baskets = materialize(
        df.join(broadcast_if_small(frequent_items), "item")
        .groupBy(*basket_keys)
        .agg(expr("sort_array(collect_list(struct(n, item))).item AS contents"))
        .filter("size(contents) > 1")
        .groupBy("contents")
        .agg(expr("count(*) AS copies"))
        .transform(spread, "contents")
    )

    candidates = baskets.selectExpr("*", "posexplode(contents) AS (last, item_1)")
    item_cols, results = ["item_1"], []
    for size in range(2, max_size + 1):
        item_cols = [*item_cols, f"item_{size}"]
        candidates = (
            candidates.filter("last + 1 < size(contents)")
            .withColumn("last", expr("explode(sequence(last + 1, size(contents) - 1))"))
            .withColumn(item_cols[-1], expr("contents[last]"))
        )
        counts = candidates.groupBy(*item_cols).agg(expr("sum(copies) AS baskets"))
        frequent = materialize(counts.filter(f"baskets >= {min_support_count}"))
        candidates = candidates.join(
            broadcast_if_small(frequent), item_cols, "left_semi"
        )
        results.append(
            frequent.select(sort_array(array(*item_cols)).alias("items"), "baskets")
        )

    return (
        functools.reduce(DataFrame.unionByName, results)
        .selectExpr("*", "explode(items) AS item")
        .join(broadcast_if_small(frequent_items), "item")
        .groupBy("items", "baskets")
        .agg(expr("sort_array(collect_list(n)) AS singles"))
    )
