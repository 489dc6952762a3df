"""Substring matching using an n-gram equi-join instead of a cross join.

Each term is split into n-grams of the largest supported width that fits. A text containing the
term contains all of its n-grams, so any one can serve as the join key; the full term is verified
after the join. ``terms`` must have a unique ``term`` column and be a materialized table or a
selection from one. ``texts`` must have a ``text`` column. Other columns of both are preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewatch.algorithms.hints import spread
from platewatch.algorithms.joins import broadcast_if_small, lookup_join
from platewatch.sources.scratch import materialize

_WIDTHS = (0, 1, 2, 4, 8, 16)
_TILE_WIDTH = (
    f"CASE {' '.join(f'WHEN len(term) >= {w} THEN {w}' for w in _WIDTHS[::-1])} END"
)


def _pieces(texts: DataFrame) -> DataFrame:
    """Explode each text into its distinct n-grams (``piece``) for every width in `_WIDTHS`."""
    return (
        texts.selectExpr(
            "*", "len(text) AS _length", f"explode(array{_WIDTHS}) AS _width"
        )
        .filter("_width <= _length")
        .selectExpr(
            "*",
            "explode(sequence(1, IF(_width = 0, 1, _length - _width + 1))) AS _start",
        )
        .selectExpr("*", "substr(text, _start, _width) AS piece")
        .filter("instr(text, piece) = _start")
        .drop("_length", "_width", "_start")
    )


def join_few_texts(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each text to the terms it contains, for a small, lookup-sized ``texts`` table."""
    term_prefixes = terms.selectExpr("*", f"left(term, {_TILE_WIDTH}) AS piece")
    candidates = _pieces(texts).join(broadcast_if_small(term_prefixes), "piece")
    return candidates.filter("contains(text, term)").drop("piece")


def join_many_texts(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each text to the terms it contains, when both inputs can be large.

    Each term uses its rarest n-gram as the join key. This avoids a join explosion when many terms
    end in a common word that also occurs in many texts.
    """
    term_ngrams = materialize(
        terms.selectExpr("*", f"{_TILE_WIDTH} AS _width")
        .selectExpr(
            "*",
            "explode(sequence(1, greatest(len(term), 1), greatest(_width, 1))) AS _at",
        )
        .selectExpr(
            "*", "substr(term, least(_at, len(term) - _width + 1), _width) AS piece"
        )
        .drop("_width", "_at")
    )
    ngram_keys = broadcast_if_small(term_ngrams.select("piece"))
    matches = materialize(
        _pieces(spread(texts, "text")).join(ngram_keys, "piece", "left_semi")
    )
    frequencies = materialize(matches.groupBy("piece").agg(expr("count(*) AS _texts")))
    rarest_ngrams = materialize(
        lookup_join(term_ngrams, frequencies, ["piece"])
        .groupBy(*terms.columns)
        .agg(expr("min_by(piece, coalesce(_texts, 0)) AS piece"))
    )
    return (
        lookup_join(matches, rarest_ngrams, ["piece"], "inner")
        .filter("contains(text, term)")
        .drop("piece")
    )
