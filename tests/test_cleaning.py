import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from platewatch.operators.cleaning import clean
from platewatch.operators.formatting import format_dates_nested, sanitize_record
from platewatch.plans import audits, site
from platewatch.schema import MISSING_MARKERS, RAW_ROW_SCHEMA
from tests.support import (
    make_df,
    make_inspection_row,
    collect_by_key,
    collect_rows,
    write_tables,
)

CASES = {
    "dba": dict.fromkeys(["", *MISSING_MARKERS])
    | {" NaN": " NaN", "NAN": "NAN", " ": " "},
    "grade": {" a ": "A", "a\t": "A\t", "  ": "", " na ": "NA", "é": "É", "ß": "SS"},
    "zipcode": {
        "10003.0": "10003",
        "01234": "01234",
        "1.0.0": "1.0",
        "1.0\n": "1.0\n",
        ".0": "",
    },
    "score": {
        "0": 0,
        " -12.0 ": -12,
        "+007": 7,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["2147483648", "12.5", "12.00", "12.", "1e1", "\t1", "1\n", "١"]
        ),
    },
    "latitude": {
        "0": 0.0,
        " -.5e1 ": -5.0,
        "1.": 1.0,
        **dict.fromkeys(["36,4", "1e999", "Infinity", "1d", "0x1p3", ".", "1\t"]),
    },
    "inspection_date": {
        "05-03-2024": datetime.date(2024, 3, 5),
        "29-02-2024": datetime.date(2024, 2, 29),
        "01-01-1900": datetime.date(1900, 1, 1),
        "10-10-1582": datetime.date(1582, 10, 10),
        **dict.fromkeys(
            ["5-3-2024", "31-02-2024", "03/05/2024", "2024-03-05", "05-03-2024 "]
        ),
        **dict.fromkeys(["05-03-2024\n", "01-01-0000", "00-01-2024", "01-02-+12024"]),
    },
}


@pytest.mark.parametrize("column", CASES)
def test_clean_converts_raw_text_to_expected_values(spark, column):
    raw_df = make_df(spark, [{column: text} for text in CASES[column]], RAW_ROW_SCHEMA)
    rows = collect_rows(clean(raw_df.withColumn("text", col(column))))
    assert {row["text"]: row[column] for row in rows} == CASES[column]


@pytest.mark.parametrize(
    ("date_format", "text"),
    [
        ("MM/dd/yyyy", "03/05/2024"),
        ("yyyy.MM.dd", "2024.03.05"),
        ("d MMM yyyy", "5 Mar 2024"),
    ],
)
def test_date_format_is_configurable(spark, date_format, text):
    raw_df = make_df(
        spark,
        [make_inspection_row(1, text), make_inspection_row(2, "05-03-2024")],
        RAW_ROW_SCHEMA,
    )
    rows = collect_by_key(clean(raw_df, date_format))
    assert rows[1]["inspection_date"] == datetime.date(2024, 3, 5)
    assert rows[2]["inspection_date"] is None


def test_missing_value_markers_are_configurable(spark):
    raw_df = make_df(
        spark,
        [make_inspection_row(1, dba="NaN", street="don't\\know", phone="")],
        RAW_ROW_SCHEMA,
    )
    [row] = collect_rows(clean(raw_df, markers=["don't\\know"]))
    assert (row["dba"], row["street"], row["phone"]) == ("NaN", None, None)


def test_strict_mode_raises_on_invalid_date_but_allows_missing_date(spark):
    raw_df = make_df(
        spark,
        [make_inspection_row(1, "NaN"), make_inspection_row(2, "31-02-2024")],
        RAW_ROW_SCHEMA,
    )
    assert len(clean(raw_df.filter("camis = 1"), strict=True).collect()) == 1
    with pytest.raises(PySparkException, match="31-02-2024"):
        clean(raw_df, strict=True).collect()


def test_source_with_missing_columns_raises(spark, tmp_path):
    make_df(spark, [{}], RAW_ROW_SCHEMA).drop("nta").write.parquet(
        str(tmp_path / "inspections.parquet")
    )
    with pytest.raises(ValueError, match="lacks the columns nta"):
        site.build_restaurants(spark, str(tmp_path))


def test_invalid_rows_are_reported_with_raw_values_and_reasons(spark, tmp_path):
    rows = [
        make_inspection_row(1, "NaN"),
        make_inspection_row(2, "soon", score="x"),
        make_inspection_row(None, dba="NaN"),
    ]
    source = write_tables(tmp_path, inspections=rows)
    audits.validate_inspections(spark, source, source)
    invalid_rows = collect_by_key(spark.read.parquet(f"{source}/faulty_rows.parquet"))
    assert {camis: row["reasons"] for camis, row in invalid_rows.items()} == {
        2: "unreadable inspection_date, unreadable score",
        None: "missing camis",
    }
    assert (invalid_rows[2]["score"], invalid_rows[None]["dba"]) == ("x", "NaN")


def test_dates_are_formatted_at_any_depth(spark):
    df = spark.sql(
        """SELECT TIMESTAMP '2024-03-05 23:00' AS `top.level`,
                  array(struct(map('k', DATE '2024-03-05') AS m, 1 AS n), NULL) AS nested"""
    )
    assert format_dates_nested(df).first().asDict(recursive=True) == {
        "top.level": "05-03-2024",
        "nested": [{"m": {"k": "05-03-2024"}, "n": 1}, None],
    }


def test_sanitize_record_only_changes_top_level_columns(spark):
    df = spark.sql(
        "SELECT double('NaN') AS a, 0D AS b, DATE '2024-03-05' AS c, array(DATE '2024-03-05') AS d"
    )
    assert tuple(sanitize_record(df).first()) == (
        None,
        0.0,
        "2024-03-05",
        [datetime.date(2024, 3, 5)],
    )
