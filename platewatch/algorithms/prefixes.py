"""Prefix filtering for set similarity joins (Chaudhuri et al., ICDE 2006).

Tokens are ordered globally by ascending frequency. If two sets have Jaccard similarity *t*, the
suffix starting at their first shared token covers at least a fraction *t* of each set. Joining
only on the prefix tokens that meet this bound finds every such pair and skips frequent tokens.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, explode, expr, row_number, size

from platewatch.algorithms.joins import lookup_join
from platewatch.sources.scratch import materialize, stored


@stored
def rare_pieces(sets: DataFrame, key: str, threshold: Column | float) -> DataFrame:
    """Explode ``sets`` into a materialized table with one row per prefix token (``piece``).

    ``sets`` must be materialized and unique on ``key``. ``rest`` is the suffix length, including
    the current token. ``size`` is the total token count and replaces the ``pieces`` array.
    """
    tokens = sets.select(key, explode("pieces").alias("piece"))
    frequencies = materialize(tokens.groupBy("piece").count())
    suffix_len = row_number().over(
        Window.partitionBy(key).orderBy(desc("count"), "piece")
    )
    ranked = lookup_join(tokens, frequencies, ["piece"], "inner").select(
        key, "piece", suffix_len.alias("rest")
    )
    sets_with_size = sets.withColumn("size", size("pieces")).drop("pieces")
    return ranked.join(sets_with_size, key).filter(expr("rest / size") >= threshold)
