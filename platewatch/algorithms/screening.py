"""Semi and anti joins that use a Bloom filter to shuffle only rows that may match.

A key set too large to broadcast still fits in a blocked Bloom filter: a table of 64-bit words in
which each key sets a few bits of one word. A row with any of its bits unset has no match and skips
the shuffle. The rest go through the exact join, so false positives affect only performance.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from platewatch.algorithms.joins import is_broadcastable, join_on, lookup_join
from platewatch.settings import MAX_BROADCAST_ROWS

_KEYS_PER_WORD = 4
# The low bits of a key's hash select its bit positions, six bits each. The rest select its word.
_BIT_SELECTION_BITS = 24


class BloomFilterSplit(NamedTuple):
    """Rows split into possible matches and definite non-matches."""

    possible: DataFrame
    unmatched: DataFrame


def split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> BloomFilterSplit:
    """Split ``facts`` by whether their ``keys`` may exist in the materialized ``lookup``.

    Matching is null-safe. ``facts`` is not shuffled, but each output scans it separately.
    """
    num_words = max(
        1,
        min(
            lookup.count() // _KEYS_PER_WORD, MAX_BROADCAST_ROWS.of(facts.sparkSession)
        ),
    )
    shifts = range(0, _BIT_SELECTION_BITS, 6)
    bit_masks = [
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in shifts
    ]

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        # Equal numbers hash to the same value only if they have the same data type.
        cast_keys = [col(key).try_cast(facts.schema[key].dataType) for key in keys]
        return df.withColumn("_hash", xxhash64(*cast_keys)).selectExpr(
            "* EXCEPT (_hash)",
            f"pmod(shiftright(_hash, {_BIT_SELECTION_BITS}), {num_words}) AS _word",
            f"{' | '.join(bit_masks)} AS _bits",
        )

    bloom_filter = (
        with_bloom_bits(lookup).groupBy("_word").agg(expr("bit_or(_bits) AS _set"))
    )
    probed = with_bloom_bits(facts).join(broadcast(bloom_filter), "_word", "left")
    may_match = expr("(coalesce(_set, 0L) & _bits) = _bits")
    return BloomFilterSplit(
        *(
            probed.filter(condition).select(*facts.columns)
            for condition in (may_match, ~may_match)
        )
    )


def matching(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | None = None,
) -> DataFrame:
    """Semi-join ``facts`` to a materialized ``lookup``, handling skew as in `lookup_join`."""
    if is_broadcastable(lookup):
        return join_on(facts, broadcast(lookup), keys, "left_semi")
    return lookup_join(
        split_by_bloom_filter(facts, lookup, keys).possible,
        lookup,
        keys,
        "left_semi",
        spread_by,
    )


def without(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``facts`` to a materialized ``lookup``. May scan ``facts`` more than once."""
    if is_broadcastable(lookup):
        return join_on(facts, broadcast(lookup), keys, "left_anti")
    candidates, unmatched = split_by_bloom_filter(facts, lookup, keys)
    return unmatched.unionByName(lookup_join(candidates, lookup, keys, "left_anti"))
