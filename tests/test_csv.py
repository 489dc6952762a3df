"""Tests for reading CSV exports. The malformed files are synthetic test data."""

import collections
import csv
import io
import random

import pytest

from platewatch import settings
from platewatch.plans import loading
from platewatch.plans.inputs import Inputs
from platewatch.sources import csv_text
from platewatch.sources.csv_exports import scan_csv
from platewatch.sources.csv_records import list_files
from tests import messy
from tests.support import (
    assert_same_rows,
    cleaned,
    configured,
    to_csv_bytes,
    collect_by_key,
    collect_rows,
)

# Use blocks small enough that nearly every quoted field spans a block boundary.
BLOCK_READ_CONF = {settings.MAX_WHOLE_FILE_BYTES.key: 7}


def scan_csv_folder(spark, folder):
    return scan_csv(list_files(spark.read, str(folder)))


@pytest.mark.parametrize("limits", [{}, BLOCK_READ_CONF], ids=["whole", "in_blocks"])
def test_parsing_matches_stdlib_csv_on_random_text(spark, tmp_path, limits):
    rng = random.Random(3)
    expected, too_wide_count = [], 0
    for file_id in range(6):
        random_text = "".join(
            rng.choices(["a", "é", " ", ",", '"', '""', "\n", "\r\n"], k=900)
        )
        # The last line closes any open quote; otherwise it is parsed as plain text.
        text = f'\r\n"DBA",Ward,STREET\n{random_text}\nx"\n'
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode("latin-1"))
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        too_wide_count += sum(len(record) > 3 for record in records)
        padded = [[*record, None, None] for record in records if len(record) <= 3]
        expected += [
            {"file_id": file_id, "dba": row[0], "street": row[2]} for row in padded
        ]

    with configured(spark, limits):
        rows = collect_rows(
            scan_csv_folder(spark, tmp_path).select(
                "file_id", "dba", "street", "reason"
            )
        )
    assert_same_rows([row for row in rows if row.pop("reason") is None], expected)
    assert len(rows) - len(expected) == too_wide_count > 0


def test_block_reads_return_each_record_exactly_once():
    def count_records(content: bytes) -> collections.Counter:
        rows = csv_text.parse(content, "latin-1", ["A", "B"]).to_pylist()
        return collections.Counter(tuple(row.values()) for row in rows)

    rng = random.Random(1)
    for _ in range(300):
        header = rng.choice(["A,B\n", '\r\n\nB,"A",C\r\n', '"A\nx",B\n', ""])
        tokens = rng.choices(
            ["a", "é", ",", '"', '""', "\n", "\r\n"], k=rng.randint(0, 25)
        )
        content = (header + "".join(tokens)).encode("latin-1")
        block_size = rng.randint(1, 9)
        in_quotes = False
        record_counts = collections.Counter()
        for start in range(0, len(content), block_size):
            block = start, start + block_size
            record_counts += count_records(
                csv_text.read_block_with_header(io.BytesIO(content), *block, in_quotes)
            )
            lines = csv_text.read_lines_between(io.BytesIO(content), *block)
            in_quotes = csv_text.ends_in_quotes(lines, in_quotes)
        assert record_counts == count_records(content)


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'DBA,STREET\r\na\rb,"c\rd"\r\ne\r\r\n')
    rows = scan_csv_folder(spark, tmp_path).select("dba", "street").collect()
    assert dict(rows) == {"a\rb": "c\rd", "e\r": None}


def test_malformed_records_are_rejected_with_file_and_reason(spark, tmp_path):
    export_dir = tmp_path / "in" / "2024-12-31"
    export_dir.mkdir(parents=True)
    (export_dir / "17.csv").write_bytes(
        b'CAMIS,DBA\n1,"Caf\xe9, ""Le""\r\nBon"\n2,a,\n3,"open\n4,b\n'
    )
    store_df = loading.ingest(spark, str(tmp_path / "in"), str(tmp_path))
    [row] = collect_rows(store_df)
    assert (row["file_id"], str(row["export_date"])) == (17, "2024-12-31")
    assert (row["camis"], row["dba"], row["boro"]) == (1, 'Café, "Le"\r\nBon', None)
    rejected = collect_by_key(
        spark.read.parquet(f"{tmp_path}/rejected_records.parquet"), "record"
    )
    assert {record: row["reason"] for record, row in rejected.items()} == {
        "2,a,": "more fields than the header",
        '3,"open\n4,b\n': "unclosed quote",
    }
    assert all(row["file"].endswith("/17.csv") for row in rejected.values())


@pytest.mark.parametrize(
    "limits", [{}, {settings.MAX_WHOLE_FILE_BYTES.key: 50_000}], ids=str
)
def test_large_field_is_read_intact_with_special_characters_in_filename(
    spark, tmp_path, limits
):
    description = 'said "no",\n' * 30_000
    row = {"camis": 1, "violation_description": description}
    (tmp_path / "all rows [v2].CSV").write_bytes(to_csv_bytes([row]))
    with configured(spark, limits):
        [record] = collect_rows(scan_csv_folder(spark, tmp_path))
    assert (record["file_id"], record["violation_description"]) == (None, description)


@pytest.mark.parametrize("store_format", ["parquet", "orc", "json", "csv"])
def test_reload_overwrites_store_in_every_format(spark, tmp_path, store_format):
    rows = messy.generate_inspection_rows(random.Random(5), 30)
    (tmp_path / "old.csv").write_bytes(to_csv_bytes(rows))
    new_rows = [row for row in rows[:60] if "🍕" not in (row["dba"] or "")]
    (tmp_path / "new.csv").write_bytes(to_csv_bytes(new_rows))
    for name in ("old.csv", "new.csv"):
        store_df = loading.ingest(
            spark, str(tmp_path / name), str(tmp_path / "out"), store_format
        )
    stored_rows = collect_rows(store_df.drop("file_id", "export_date"))
    assert_same_rows(stored_rows, collect_rows(cleaned(spark, *new_rows)))
    assert_same_rows(
        collect_rows(Inputs(spark, str(tmp_path / "out")).cleaned), stored_rows
    )


@pytest.mark.parametrize(
    "ending", ["", 'closed at last"\n3,after\n'], ids=["never", "too_late"]
)
def test_record_with_unclosed_quote_is_rejected_in_chunks_without_data_loss(
    spark, tmp_path, ending
):
    malformed_text = '2,"open\n' + "".join(
        f"{number},caf\xe9\n" for number in range(300)
    )
    (tmp_path / "1.csv").write_bytes(
        f"CAMIS,DBA\n1,before\n{malformed_text}{ending}".encode("latin-1")
    )
    with configured(
        spark,
        {settings.MAX_WHOLE_FILE_BYTES.key: 100, settings.MAX_RECORD_BYTES.key: 1000},
    ):
        store_df = loading.ingest(spark, str(tmp_path / "1.csv"), str(tmp_path))
    assert set(collect_by_key(store_df)) == ({1, 3} if ending else {1})
    chunks = (
        spark.read.parquet(f"{tmp_path}/rejected_records.parquet")
        .sort("start")
        .collect()
    )
    assert "".join(
        chunk.record for chunk in chunks
    ) == malformed_text + ending.removesuffix("3,after\n")
    assert max(len(chunk.record) for chunk in chunks) < 120
    assert spark.read.json(f"{tmp_path}/load_report.json").first().rejected == 1
