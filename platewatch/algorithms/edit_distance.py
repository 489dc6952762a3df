"""Fuzzy matching of terms to words within a maximum edit distance, using an equi-join.

Both sides get blocking keys such that every matching pair shares at least one. Short words use
symmetric deletion: they can match only if deleting a few characters from each yields the same
string. Long words have too many deletion variants, so they are split into ``edits + 1`` segments,
at least one of which must be unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein, xxhash64

from platewatch.algorithms.hints import spread
from platewatch.algorithms.joins import broadcast_if_small
from platewatch.sources.scratch import materialize

# Terms longer than this are joined on segments, which are then long enough to be selective.
_SHORT_TERM_LENGTH = 18


def _deletion_keys(df: DataFrame, column: str, edits: int) -> DataFrame:
    """Generate a join ``_key`` for each variant with up to ``edits`` characters deleted."""
    df = df.selectExpr("*", f"{column} AS _rest", "1 AS _at")
    for _ in range(edits):
        # Deleting left to right generates each combination once; deleting past the end is a no-op.
        df = df.withColumn("_at", expr("explode(sequence(_at, len(_rest) + 1))"))
        df = df.withColumn("_rest", expr("overlay(_rest, '', _at, 1)"))
    return df.withColumn("_key", xxhash64("_rest")).drop("_rest", "_at")


def _segment_keys(df: DataFrame, column: str, edits: int, slack: int) -> DataFrame:
    """Generate a join ``_key`` per segment, varying word length and offset by up to ``slack``."""
    num_segments = edits + 1
    return (
        df.selectExpr("*", f"len({column}) AS _own")
        .selectExpr("*", f"explode(sequence(_own - {slack}, _own + {slack})) AS _n")
        .selectExpr("*", f"explode(sequence(0, {edits})) AS _part")
        .selectExpr(
            "*",
            f"_n * _part DIV {num_segments} AS _from",
            f"_n * (_part + 1) DIV {num_segments} AS _to",
        )
        .selectExpr(
            "*",
            f"explode(sequence(greatest(_from - {slack}, 0), _from + {slack})) AS _at",
        )
        .selectExpr(
            "*", f"xxhash64(_n, _part, substr({column}, _at + 1, _to - _from)) AS _key"
        )
        .select(*df.columns, "_key")
    )


def find_fuzzy_matches(terms: DataFrame, words: DataFrame, edits: int) -> DataFrame:
    """Return (``term``, ``word``) pairs within Levenshtein distance ``edits``.

    The ``edits`` column holds the actual distance. A pair appears once per shared join key, so
    downstream aggregations must be insensitive to duplicates.
    """
    terms = spread(terms, "term")
    words = spread(words, "word")
    term_keys = _deletion_keys(
        terms.filter(f"len(term) <= {_SHORT_TERM_LENGTH}"), "term", edits
    ).union(
        _segment_keys(
            terms.filter(f"len(term) > {_SHORT_TERM_LENGTH}"),
            "term",
            edits,
            slack=edits,
        )
    )
    short_words = words.filter(f"len(word) <= {_SHORT_TERM_LENGTH + edits}")
    long_words = words.filter(f"len(word) > {_SHORT_TERM_LENGTH - edits}")
    word_keys = _deletion_keys(short_words, "word", edits).union(
        _segment_keys(long_words, "word", edits, slack=0)
    )
    return (
        word_keys.join(broadcast_if_small(materialize(term_keys)), "_key")
        .withColumn("edits", levenshtein("term", "word", edits))
        .filter("edits >= 0")
        .drop("_key")
    )
