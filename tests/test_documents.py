"""Tests for JSON parsing and export. The malformed documents are synthetic test data."""

import datetime
import gzip
import json

import pytest

from platewatch.plans import loading, mapping, site
from platewatch.schema import ENTRY_FIELDS, HEADERS, INPUT_SCHEMAS
from platewatch.sources import documents
from tests import messy
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    collect_rows,
    collect_sql_rows,
)

MALFORMED_DOCUMENTS = [
    '{"DBA": "a"} x',
    '{"DBA": "a"}{}',
    '{"DBA": "a",}',
    "{'DBA': 'a'}",
    '{"DBA": "a", "SCORE": NaN}',
    '{"DBA": "a", "SCORE": 01}',
    '{"DBA": "line\nbreak"}',
    '[{"DBA": "a"}]',
    '{"DBA": ' + "[" * 100_000,
]


def _scan(spark, bodies):
    rows = [{"body": body} for body in bodies]
    parsed_df = documents.parse_documents(
        make_df(spark, rows, INPUT_SCHEMAS["store_documents"])
    )
    return collect_by_key(parsed_df, "body")


def _format_dates_day_first(row: dict) -> dict:
    return {
        name: f"{value:%d-%m-%Y}" if isinstance(value, datetime.date) else value
        for name, value in row.items()
    }


def _read_json_lines(folder) -> list[dict]:
    return [
        json.loads(line) for part in folder.glob("part-*") for line in part.open("rb")
    ]


def test_malformed_documents_are_flagged_unreadable(spark):
    rows = _scan(spark, MALFORMED_DOCUMENTS).values()
    assert {(row["readable"], row["dba"]) for row in rows} == {(False, None)}


def test_parsed_values_preserve_source_text(spark):
    phone_cases = {
        "1007958558.0": "1007958558.0",
        "1.50": "1.50",
        "-1E+3": "-1E+3",
        '"true"': "true",
        '"\\u00e9\\ud800"': "é?",
        '"first", "PHONE": "last"': "last",
        '"first", "PHONE": null': None,
        "true": None,
        '{"$numberDouble": "NaN"}': None,
    }
    expected_by_body = {
        f' {{"PHONE": {value}, "phone": "x"}}\n': text
        for value, text in phone_cases.items()
    }
    assert {
        body: row["phone"] for body, row in _scan(spark, expected_by_body).items()
    } == expected_by_body


@pytest.mark.parametrize("folder", ["small_city", "messy_city"])
def test_documents_match_cleaned_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    documents_df = loading.rows_to_documents(spark, source)
    decoded_rows = []
    for row in collect_rows(documents_df):
        document = json.loads(row.pop("document"))
        assert list(document) == list(HEADERS.values())
        assert row.pop("null_fields") == list(document.values()).count(None)
        assert row == {name: document[HEADERS[name]] for name in row}
        decoded_rows.append(dict(zip(HEADERS, document.values())))
    cleaned_rows = collect_sql_rows(source, "clean_inspections")
    assert_same_rows(
        decoded_rows, [_format_dates_day_first(row) for row in cleaned_rows]
    )


def test_exported_restaurants_include_full_violation_history(
    spark, messy_city, tmp_path
):
    site.export_restaurant_json(spark, messy_city, str(tmp_path))
    entries = [
        {"camis": document["camis"], "position": position} | entry
        for document in _read_json_lines(tmp_path / "restaurants.json")
        for position, entry in enumerate(
            document["violations"], document["first_position"]
        )
    ]
    assert tuple(entries[0])[2:] == ENTRY_FIELDS
    history = collect_sql_rows(messy_city, "violation_history")
    assert_same_rows(entries, [_format_dates_day_first(row) for row in history])


def test_lookup_file_is_single_multiline_json_object(spark, messy_city, tmp_path):
    mapping.load_neighborhood_lookup(spark, messy_city, str(tmp_path))
    [part_file] = (tmp_path / "neighborhood_lookup.json").glob("part-*")
    assert json.loads(part_file.read_bytes()) == messy.NEIGHBORHOODS
    assert len(part_file.read_bytes().splitlines()) == len(messy.NEIGHBORHOODS) + 2


def test_documents_are_gzipped_json_lines_unless_compression_is_disabled(
    spark, messy_city, tmp_path
):
    documents_df = loading.rows_to_documents(spark, messy_city, f"{tmp_path}/packed")
    compressed_parts = [
        part.read_bytes() for part in tmp_path.glob("packed/*.json/part-*")
    ]
    lines = b"".join(map(gzip.decompress, compressed_parts)).splitlines()
    assert sorted(lines) == sorted(
        row["document"].encode() for row in collect_rows(documents_df)
    )
    assert 3 * sum(map(len, compressed_parts)) < sum(map(len, lines))

    loading.rows_to_documents(
        spark, messy_city, f"{tmp_path}/plain", compression="none"
    )
    uncompressed = b"".join(
        part.read_bytes() for part in tmp_path.glob("plain/*.json/part-*")
    )
    assert sorted(uncompressed.splitlines()) == sorted(lines)
