"""Format DataFrames for JSON serialization and display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from platewatch.schema import DAY_FIRST_FORMAT, ISO_DATE_FORMAT

_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)
_FLOAT_TYPES = (FloatType, DoubleType)


def _format_date_values(value: Column, dtype: DataType, date_format: str) -> Column:
    if isinstance(dtype, _DATE_TYPES):
        return F.date_format(value, date_format)
    if isinstance(dtype, ArrayType):
        return transform(
            value,
            lambda item: _format_date_values(item, dtype.elementType, date_format),
        )
    if isinstance(dtype, MapType):
        return transform_values(
            value,
            lambda _, item: _format_date_values(item, dtype.valueType, date_format),
        )
    if isinstance(dtype, StructType):
        fields = [
            _format_date_values(value[field.name], field.dataType, date_format).alias(
                field.name
            )
            for field in dtype
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def format_dates_nested(
    df: DataFrame, date_format: str = DAY_FIRST_FORMAT
) -> DataFrame:
    """Format dates and timestamps as strings, recursing into arrays, map values and structs."""
    return df.withColumns(
        {
            field.name: _format_date_values(
                col(f"`{field.name}`"), field.dataType, date_format
            )
            for field in df.schema
        }
    )


def sanitize_record(df: DataFrame) -> DataFrame:
    """Convert top-level NaNs to null and dates to ISO strings. Nested values are unchanged."""
    replacements = {}
    for field in df.schema:
        if isinstance(field.dataType, _DATE_TYPES):
            replacements[field.name] = F.date_format(f"`{field.name}`", ISO_DATE_FORMAT)
        elif isinstance(field.dataType, _FLOAT_TYPES):
            replacements[field.name] = expr(f"nanvl(`{field.name}`, NULL)")
    return df.withColumns(replacements)
