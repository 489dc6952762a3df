"""Parse numbers and dates from strings. Malformed input returns null instead of raising.

Spark's casts are too permissive for this data (they accept ``1d``, ``0x1p3`` or a leading tab),
so each function validates the format first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_substr,
    substring,
    try_to_date,
    when,
)

_PLAIN_INTEGER = r"\A *+[+-]?[0-9]++(?= *+\z)"
_WHOLE_NUMBER = r"\A *+[+-]?[0-9]++(?=(?:\.0)? *+\z)"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

_DATE_PARTS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_integer(text: Column | str) -> Column:
    """Parse digits as a ``bigint``, allowing a sign and surrounding spaces."""
    return regexp_substr(text, lit(_PLAIN_INTEGER)).try_cast("bigint")


def parse_whole_number(text: Column | str, sql_type: str) -> Column:
    """Parse like `parse_integer`, but allow the trailing ``.0`` left by a float conversion."""
    return regexp_substr(text, lit(_WHOLE_NUMBER)).try_cast(sql_type)


def decimal_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    number = when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double")
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates have the same string representation.
    return when(F.abs(number) < float("inf"), number + 0.0)


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a valid date that exactly matches ``date_format``, a Spark datetime pattern."""
    tokens = re.findall(r"[A-Za-z]+|.", date_format)
    if sorted(token for token in tokens if token not in "-/. ") != sorted(_DATE_PARTS):
        return try_to_date(text, date_format)
    # Fast path: slicing numeric formats by position is much cheaper than the general parser.
    pattern = "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)
    parts = [
        substring(text, date_format.index(part) + 1, len(part)) for part in _DATE_PARTS
    ]
    return when(text.rlike(rf"\A{pattern}\z"), concat_ws("-", *parts)).try_cast("date")
