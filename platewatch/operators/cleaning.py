"""Parse raw strings into typed inspection rows. Invalid values become null; no rows are dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from platewatch.functions.parsing import parse_date, decimal_number, parse_whole_number
from platewatch.functions.text import sql_string
from platewatch.schema import (
    CATEGORY_COLUMNS,
    COLUMNS,
    DATE_COLUMNS,
    DAY_FIRST_FORMAT,
    MISSING_MARKERS,
)


def _get_string_columns(df: DataFrame) -> set[str]:
    return {name for name, dtype in df.dtypes if dtype == "string" and name in COLUMNS}


def null_missing(raw: DataFrame, markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Replace empty strings and missing-value ``markers`` with null."""
    null_markers = ["", *markers]
    markers_sql = ", ".join(map(sql_string, null_markers))
    # Check the length first to avoid hashing long descriptions.
    max_bytes = max(len(marker.encode()) for marker in null_markers)
    string_columns = _get_string_columns(raw)
    return raw.selectExpr(
        *[
            (
                f"IF(octet_length({name}) <= {max_bytes} AND {name} IN ({markers_sql}), NULL, {name}) {name}"
                if name in string_columns
                else f"`{name}`"
            )
            for name in raw.columns
        ]
    )


def parse_numbers(df: DataFrame) -> DataFrame:
    """Parse the id, score and coordinates. The ZIP code stays a string to keep leading zeros."""
    string_columns = _get_string_columns(df)
    parsed = {
        "camis": parse_whole_number("camis", "bigint"),
        "zipcode": F.expr(
            "IF(endswith(zipcode, '.0'), left(zipcode, len(zipcode) - 2), zipcode)"
        ),
        "score": parse_whole_number("score", "int"),
        "latitude": decimal_number(col("latitude")),
        "longitude": decimal_number(col("longitude")),
    }
    return df.withColumns(
        {name: expr for name, expr in parsed.items() if name in string_columns}
    )


def coerce_types(raw: DataFrame, markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Apply `null_missing`, then `parse_numbers`. Dates remain strings."""
    return parse_numbers(null_missing(raw, markers))


def normalize_categories(df: DataFrame) -> DataFrame:
    """Uppercase and trim borough, cuisine and grade for consistent comparisons."""
    return df.withColumns(
        {name: F.expr(f"trim(upper({name}))") for name in CATEGORY_COLUMNS}
    )


def parse_dates(
    df: DataFrame, date_format: str = DAY_FIRST_FORMAT, strict: bool = False
) -> DataFrame:
    """Parse the inspection and grade dates. Invalid dates become null, or raise if ``strict``."""
    parsed = {}
    for name in _get_string_columns(df).intersection(DATE_COLUMNS):
        raw_value = col(name)
        parsed[name] = parse_date(raw_value, date_format)
        if strict:
            error_message = concat(
                lit(f"{name} is not a {date_format} date: "), raw_value
            )
            parsed[name] = coalesce(
                parsed[name], when(raw_value.isNotNull(), raise_error(error_message))
            )
    return df.withColumns(parsed)


def clean(
    raw: DataFrame,
    date_format: str = DAY_FIRST_FORMAT,
    markers: Sequence[str] = MISSING_MARKERS,
    strict: bool = False,
) -> DataFrame:
    """Apply all cleaning steps. Columns outside the inspection schema pass through unchanged."""
    return parse_dates(
        normalize_categories(coerce_types(raw, markers)), date_format, strict
    )
