"""License detection by canonical digest, using only DataFrame functions.

Texts are normalized loosely following the SPDX matching guidelines: lowercase, remove copyright
lines, standardize variant spellings, and keep only letters and digits. The SHA-256 of the result is
hash-joined to the digests of known license texts and notices. Matching the full text detects
license files, and matching each full line detects notices within a document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    unhex,
    when,
)

from platewatch.algorithms.joins import lookup_join
from platewatch.llm.license_catalog import known_licenses, long_license_digests
from platewatch.llm.rows import ROW_KEY, keyed_texts
from platewatch.sources.scratch import materialize

# Matches a line starting with a copyright mark followed by a year, a second mark or a placeholder.
# Does not match a wrapped sentence that happens to start a line with "copyright notice".
_COPYRIGHT_LINE = (
    r"(?md)^[ \t#*/;!<>%-]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9<\[{])|©|\(c\)[ \t]*+[0-9]).*"
    r"(?:\n[ \t#*/;%-]*+all rights reserved\.?[ \t]*+$)?"
)

# Variant spellings mapped to their canonical form.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}


def _replace(value: Column, old: str, new: str) -> Column:
    return replace(value, lit(old), lit(new))


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, remove copyright lines and keep only letters, digits and newlines."""
    lines = _replace(_replace(lower(text), "\r\n", "\n"), "\r", "\n")
    lines = regexp_replace(lines, _COPYRIGHT_LINE, "")
    # Literal replacement is far cheaper than a regular expression that matches at every space.
    without_spaces = _replace(_replace(lines, " ", ""), "&", "and")
    return regexp_replace(without_spaces, r"[^\p{L}\p{N}\n]+", "")


def _canonical_digest(normalized: Column) -> Column:
    """Return the canonical digest of one or more lines from `_normalize_lines`; null if empty."""
    canonical = joined = _replace(normalized, "\n", "")
    for variant, standard in _SPELLINGS.items():
        canonical = _replace(canonical, variant, standard)
    return when(joined != "", unhex(sha2(canonical, 256))).alias("digest")


def canonical_digests(catalog: DataFrame) -> DataFrame:
    """Replace each catalog ``text`` with its ``digest``, for storage and use in `scan_licenses`."""
    return catalog.select(
        _canonical_digest(_normalize_lines(col("text"))), "license", "permissive"
    )


def known_digests(spark: SparkSession) -> DataFrame:
    """Return the digests of all built-in license texts and notices."""
    return canonical_digests(known_licenses(spark)).unionByName(
        long_license_digests(spark)
    )


def scan_licenses(docs: DataFrame, digests: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses``, ``whole_text`` and ``permissive`` per document.

    ``digests`` holds a ``digest`` and a ``permissive`` flag for each variant of a ``license``; it
    defaults to `known_digests`. ``licenses`` is the sorted list of matches. ``whole_text`` is true
    if the entire document matches a license. ``license`` is the whole-text match, falling back to
    the first restrictive match and then the first match. ``permissive`` is true if all matches are.

    Documents with no match, including null and empty texts, get an empty list and null ``license``
    and ``permissive``. Rows are deduplicated on id and text, treating null ids as equal. Empty
    input returns an empty result.
    """
    digests = known_digests(docs.sparkSession) if digests is None else digests
    catalog = digests.select("digest", "license", "permissive").dropna(
        subset=["digest", "license"]
    )
    catalog = materialize(catalog.distinct())
    doc_digests = (
        keyed_texts(docs)
        .select(*ROW_KEY, _normalize_lines(col("text")).alias("bare"))
        .selectExpr(
            *ROW_KEY, r"posexplode(array(bare) || split(bare, '\n')) AS (line, unit)"
        )
        .select(*ROW_KEY, "line", _canonical_digest(col("unit")))
    )
    matches = (
        lookup_join(doc_digests, catalog, ["digest"])
        .groupBy(*ROW_KEY, "license", "permissive")
        .agg(expr("min(line) = 0 AND license IS NOT NULL AS whole"))
    )
    rank = "IF(license IS NOT NULL, struct(NOT whole, permissive, license), NULL)"
    return (
        matches.groupBy(*ROW_KEY)
        .agg(
            expr(f"min_by(license, {rank}) AS license"),
            expr("sort_array(collect_set(license)) AS licenses"),
            expr("bool_or(whole) AS whole_text"),
            expr("bool_and(permissive) AS permissive"),
        )
        .drop("text_hash")
    )
