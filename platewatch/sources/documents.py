"""Convert inspection rows to and from JSON documents keyed by header name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, sort_array, to_json

from platewatch.functions.json_values import json_field_types, extract_json_values
from platewatch.operators.cleaning import clean
from platewatch.operators.formatting import format_dates_nested
from platewatch.schema import COLUMNS, DAY_FIRST_FORMAT, HEADERS
from platewatch.sources.scratch import materialize
from platewatch.sources.tables import write_with_count_check, write_full_refresh

_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": DAY_FIRST_FORMAT}
_NUMBER_TYPES = {
    "camis": "bigint",
    "score": "int",
    "latitude": "double",
    "longitude": "double",
}
_DOCUMENT_SCHEMA = ", ".join(
    f"`{header}` {_NUMBER_TYPES.get(name, 'string')}"
    for name, header in HEADERS.items()
)
# Gzip files are not splittable, so cap the number of documents per file to keep reads parallel.
_JSON_WRITE_OPTIONS = {
    "maxRecordsPerFile": "250000",
    "zlib.compress.level": "BEST_SPEED",
}


def rows_to_documents(cleaned_df: DataFrame) -> DataFrame:
    """Serialize each row as a one-line JSON ``document`` with all 20 keys and day-first dates."""
    fields = ", ".join(f"{name} AS `{header}`" for name, header in HEADERS.items())
    return cleaned_df.select(
        to_json(expr(f"struct({fields})"), _JSON_OPTIONS).alias("document")
    )


def write_documents(
    cleaned_df: DataFrame, path: str, compression: str = "gzip"
) -> DataFrame:
    """Overwrite ``path`` with the rows as JSON Lines and validate the row count.

    Every line repeats all twenty keys, so the files are compressed unless ``compression`` is
    ``none``. Returns each ``document`` as read back, along with its twenty parsed columns.
    """
    documents_df = rows_to_documents(cleaned_df)
    written_df, _ = write_with_count_check(
        documents_df, path, "text", compression=compression, **_JSON_WRITE_OPTIONS
    )
    values = from_json("document", _DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    return (
        written_df.select("document", values.alias("values"))
        .select("document", "values.*")
        .toDF("document", *COLUMNS)
    )


def export_json_records(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as JSON Lines, with explicit nulls and day-first dates."""
    return write_full_refresh(format_dates_nested(df), path, "json")


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` column, adding a ``readable`` flag and the twenty cleaned columns.

    If a body is not a single well-formed object, ``readable`` is false and the columns are null.
    """
    parsed_df = documents_df.withColumn(
        "_texts", extract_json_values("body", list(HEADERS.values()))
    )
    column_exprs = [f"_texts[{i}] AS {name}" for i, name in enumerate(COLUMNS)]
    return clean(
        parsed_df.selectExpr("*", "_texts IS NOT NULL AS readable", *column_exprs).drop(
            "_texts"
        )
    )


def infer_schema(documents_df: DataFrame) -> DataFrame:
    """Count the ``documents`` for each top-level ``field`` and ``json_type``.

    ``absent`` counts the well-formed documents missing the field. ``merged_type`` is the common
    type of its values: the only observed type, ``double`` for mixed numerics, otherwise ``string``.
    """
    # Append one null entry per object so that the same pass also counts the objects.
    counts_df = (
        documents_df.select(json_field_types("body").alias("entries"))
        .selectExpr("explode(array_append(entries, string(NULL))) AS entry")
        .groupBy("entry")
        .agg(expr("count(*) AS documents"))
    )
    counts_df = materialize(counts_df)
    object_count = (
        counts_df.filter("entry IS NULL").selectExpr("sum(documents)").scalar()
    )
    field_window = Window.partitionBy("field")
    distinct_types = expr(
        "collect_set(IF(json_type IN ('null', 'nan'), NULL, json_type))"
    )
    return (
        counts_df.filter("entry IS NOT NULL")
        .selectExpr(
            "substr(entry, instr(entry, ':') + 1) AS field",
            "substring_index(entry, ':', 1) AS json_type",
            "documents",
        )
        .withColumn("types", sort_array(distinct_types.over(field_window)))
        .withColumn("present", F.sum("documents").over(field_window))
        .select(
            "field",
            "json_type",
            "documents",
            (object_count - col("present")).alias("absent"),
            expr("""CASE WHEN size(types) = 0 THEN 'null'
                        WHEN size(types) = 1 THEN types[0]
                        WHEN types = array('double', 'integer') THEN 'double'
                        ELSE 'string' END AS merged_type"""),
        )
    )
