"""Executor-side CSV helpers that find record boundaries in raw bytes and parse records with Arrow.

A quote starts a quoted field only as the field's first character; elsewhere it is a literal.
Records end in LF or CRLF. The encoding must be ASCII-compatible for these characters.
"""

import io
import math
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ALL_QUOTES_CLOSED = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')
_FIRST_RECORD = re.compile(
    rb'(?:\r?\n)*+(?:[^"\n]++|(?<=[^,\n])"|"(?:[^"]++|"")*+"?+)*+\n?'
)

# The header is reread for every block, so fail the load if it does not end within this many bytes.
_HEADER_BYTES = 1 << 20

# Arrow treats a lone CR as a line terminator, so it is replaced with a Unicode noncharacter during
# parsing. A second noncharacter pads short records.
_LONE_CR = re.compile(rb"\r(?!\n)")
_CR_STAND_IN, _PADDING = chr(0xFDD0), chr(0xFDD1)


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path URI to an Arrow filesystem and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def ends_in_quotes(data: bytes, starts_in_quotes: bool) -> bool:
    """Return whether the complete lines in ``data`` end inside a quoted field."""
    return (
        _ALL_QUOTES_CLOSED.fullmatch(b'"' + data if starts_in_quotes else data) is None
    )


def open_file(path: str) -> io.BufferedReader:
    """Open a file for buffered random-access reads."""
    filesystem, fs_path = resolve_file_system(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path))


def read_lines_between(file: io.BufferedReader, start: int, stop: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, stop)``."""
    file.seek(max(start - 1, 0))
    if start > 0:
        file.readline()
    return (
        file.read(stop - 1 - file.tell()) + file.readline()
        if file.tell() < stop
        else b""
    )


def get_record_continuation(data: bytes) -> bytes:
    """Return the leading lines of ``data`` that continue a record with an open quoted field."""
    return _FIRST_RECORD.match(b'"' + data).group()[1:]


def _finish_record(
    file: io.BufferedReader, data: bytes, max_bytes: float = math.inf
) -> bytes:
    """Extend ``data`` with lines from ``file`` until its last quoted field closes or EOF."""
    lines = [data]
    max_offset = file.tell() + max_bytes
    while ends_in_quotes(lines[-1], len(lines) > 1) and (line := file.readline()):
        if file.tell() > max_offset:
            raise ValueError(
                f"a quote is still open {max_bytes} bytes after {data[:80]!r}"
            )
        lines.append(line)
    return b"".join(lines)


def read_block_with_header(
    file: io.BufferedReader,
    start: int,
    stop: int,
    starts_in_quotes: bool,
    read_past_stop: bool = True,
) -> bytes:
    """Read the file's header followed by the records that begin in this block.

    A final record that extends beyond the block is truncated unless ``read_past_stop`` is true.
    """
    file.seek(0)
    while (header := file.readline()) in (b"\n", b"\r\n"):
        pass
    header = _finish_record(file, header, _HEADER_BYTES)
    if start <= file.tell():
        start, starts_in_quotes = file.tell(), False
    data = read_lines_between(file, start, stop)
    if starts_in_quotes:
        data = data[len(get_record_continuation(data)) :]
    return header + (_finish_record(file, data) if read_past_stop else data)


def _read(
    utf8_bytes: bytes, columns: Sequence[str]
) -> tuple[pa.Table, list[csv.InvalidRow]]:
    """Return a table of the rows whose field count matches the header, and the invalid rows."""
    invalid_rows = []
    table = csv.read_csv(
        pa.BufferReader(utf8_bytes),
        csv.ReadOptions(use_threads=False, block_size=len(utf8_bytes)),
        csv.ParseOptions(
            newlines_in_values=True,
            invalid_row_handler=lambda row: invalid_rows.append(row) or "skip",
        ),
        csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            include_columns=columns,
            include_missing_columns=True,
            null_values=[_PADDING],
            strings_can_be_null=True,
        ),
    )
    return table, invalid_rows


def parse(content: bytes, encoding: str, columns: Sequence[str]) -> pa.Table:
    """Parse CSV bytes into ``columns``. Malformed rows get a ``reason`` and the raw ``record``."""
    utf8_bytes = content.decode(encoding).encode() + b"\n"
    utf8_bytes, lone_cr_count = _LONE_CR.subn(_CR_STAND_IN.encode(), utf8_bytes)
    header = _FIRST_RECORD.match(utf8_bytes).group()
    # The trailing sentinel line has too many fields on its own. After an unclosed quote, it
    # terminates that record instead.
    sentinel = 'x"' + "," * (header.count(b",") + 1)
    table, invalid_rows = _read(utf8_bytes + sentinel.encode() + b"\n", columns)

    padded_rows, rejected_rows = [], []
    for expected_fields, actual_fields, _, text in invalid_rows:
        if actual_fields < expected_fields:
            padded_rows.append(
                text + f",{_PADDING}" * (expected_fields - actual_fields) + "\n"
            )
        elif text.endswith("\n" + sentinel):
            rejected_rows.append(
                {
                    "reason": "unclosed quote",
                    "record": text.removesuffix("\n" + sentinel),
                }
            )
        elif text != sentinel:
            rejected_rows.append(
                {"reason": "more fields than the header", "record": text}
            )

    tables = (
        [table, _read(header + "".join(padded_rows).encode(), columns)[0]]
        if padded_rows
        else [table]
    )
    tables.append(
        pa.Table.from_pylist(
            rejected_rows, pa.schema({"reason": "string", "record": "string"})
        )
    )
    table = pa.concat_tables(tables, promote_options="default")
    if lone_cr_count:
        restored = [
            pc.replace_substring(column, _CR_STAND_IN, "\r") for column in table.columns
        ]
        return pa.table(restored, table.column_names)
    return table
