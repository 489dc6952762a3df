"""Normalize search terms, names, phone numbers and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    btrim,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    size,
    substring,
    to_json,
    transform,
    trim,
    upper,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_PATTERN = r"[\p{L}0-9]+"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}0-9]+"


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_empty(text: Column | str) -> Column:
    """Return ``text``, or null if it is empty."""
    return nullif(text, lit(""))


def normalize_search_term(search_term: Column | str) -> Column:
    """Trim and uppercase a search term for matching, returning null for empty input.

    Whitespace-only input still counts as a search, so it returns an empty string rather than null.
    """
    return upper(btrim(null_if_empty(search_term), lit(WHITE_SPACE)))


def extract_words(text: Column | str) -> Column:
    """Extract uppercase alphanumeric tokens from ``text``, preserving accents."""
    return regexp_extract_all(upper(text), lit(_WORD_PATTERN), 0)


def normalize_name(name: Column | str) -> Column:
    """Normalize a business name to its `extract_words` tokens, joined by single spaces."""
    return trim(regexp_replace(upper(name), _WORD_SEPARATOR_PATTERN, " "))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of ``text``, or ``[text]`` if it is too short."""
    starts = sequence(lit(1), greatest(length(text) - 2, lit(1)))
    return array_distinct(transform(starts, lambda start: substring(text, start, 3)))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two non-empty, deduplicated arrays."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def phone_key(phone: Column | str) -> Column:
    """Return a ten-digit phone key; null for other lengths or placeholders like ``0000000000``."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return regexp_substr(digits, lit(r"\A(?!(.)\1{9}).{10}\z"))


def tidy(text: Column | str) -> Column:
    """Uppercase ``text``, collapse repeated spaces and trim surrounding spaces."""
    return trim(regexp_replace(upper(text), " +", " "))


def address_key(*parts: Column | str) -> Column:
    """Build an address key with normalized case and spacing; null if any part is blank."""
    normalized_parts = array(*map(tidy, parts))
    return when(~array_contains(normalized_parts, ""), to_json(normalized_parts))
