"""Distributed reader for CSV files of any size, each with its own header.

Spark's CSV source applies one header to all files, cannot split files with multiline fields,
and cannot distinguish an unclosed quote from a long field. The exports require all three.

Large files are split into blocks and read in parallel in two passes (Ge et al., SIGMOD 2019). A
task cannot tell whether its block starts inside a quoted field, so the first pass computes the
ending quote state for both cases. A prefix scan over those results, one row per block, gives the
second pass the actual starting state. Records are never shuffled.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lag,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from platewatch.algorithms.hints import spread
from platewatch.settings import (
    MAX_RECORD_BYTES,
    MAX_WHOLE_FILE_BYTES,
    get_shuffle_parallelism,
)
from platewatch.sources.csv_text import (
    read_block_with_header,
    ends_in_quotes,
    read_lines_between,
    open_file,
    parse,
    get_record_continuation,
)

CONTINUED = "continued"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}
_BATCH_ROWS = 10_000
_TASK_BYTES = 128 << 20


def scan_files(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Scan ``path`` recursively for CSV files. File content is read only if it is selected."""
    return (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**_FILE_OPTIONS)
        .load(path)
    )


def list_files(reader: DataFrameReader, path: str | list[str]) -> DataFrame:
    """List the CSV files at or under ``path`` as ``file``, ``length``, ``large`` and ``content``.

    ``content`` is null for large files, to avoid loading them whole in a single task.
    """
    files_df = scan_files(reader, path)
    is_large = f"length > {MAX_WHOLE_FILE_BYTES.of(files_df.sparkSession)}"
    return (
        files_df.filter(f"NOT {is_large}")
        .selectExpr("path AS file", "length", "false AS large", "content")
        .union(
            files_df.filter(is_large).selectExpr(
                "path", "length", "true", "binary(NULL)"
            )
        )
    )


def read_records(
    files_df: DataFrame, headers: Mapping[str, str], encoding: str
) -> DataFrame:
    """Parse the files from `list_files` into records with a string column for each of ``headers``.

    Columns are matched by header name and are null if missing from a file or a short record. A
    malformed record instead has a ``reason`` and its raw text in ``record``. If an unclosed quote
    extends it into later blocks, each adds a row with the reason `CONTINUED`. Every row keeps its
    ``file``, the ``start`` offset of its block, and any extra columns added to ``files_df``.
    """
    header_names = list(headers.values())
    string_columns = [*headers, "reason", "record"]
    files_df = files_df.withColumn("start", expr("0L"))
    metadata_types = dict(files_df.drop("length", "large", "content").dtypes)
    output_types = metadata_types | dict.fromkeys(string_columns, "string")

    def parse_splits(
        splits_df: DataFrame, parse_split: Callable[[dict], Iterator[pa.Table]]
    ) -> DataFrame:
        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, split in enumerate(batch.to_pylist()):
                    table = pa.concat_tables(parse_split(split))
                    metadata = [
                        pa.repeat(batch[name][i], table.num_rows)
                        for name in metadata_types
                    ]
                    yield from pa.table(
                        metadata + table.columns, list(output_types)
                    ).to_batches(_BATCH_ROWS)

        return splits_df.mapInArrow(
            parse_partition, ", ".join(map(" ".join, output_types.items()))
        )

    def parse_file(file: dict) -> Iterator[pa.Table]:
        yield parse(file["content"], encoding, header_names)

    def parse_block(block: dict) -> Iterator[pa.Table]:
        with open_file(block["file"]) as file:
            file_range = file, block["start"], block["stop"]
            if block["starts_broken"]:
                continuation = get_record_continuation(
                    read_lines_between(*file_range)
                ).decode(encoding)
                row = dict.fromkeys(header_names) | {
                    "reason": CONTINUED,
                    "record": continuation,
                }
                yield pa.Table.from_pylist(
                    [row], pa.schema(dict.fromkeys(row, "string"))
                )
            if block["has_start"]:
                content = read_block_with_header(
                    *file_range, block["starts_open"], not block["ends_broken"]
                )
                yield parse(content, encoding, header_names)

    # Spark plans a task per few dozen files however small they are, so coalesce by total size.
    file_stats_df = files_df.selectExpr(
        "count_if(large)", "zeroifnull(sum(length) FILTER (WHERE NOT large))"
    )
    large_file_count, small_file_bytes = file_stats_df.first()
    num_partitions = max(
        get_shuffle_parallelism(files_df.sparkSession), small_file_bytes // _TASK_BYTES
    )
    records_df = parse_splits(
        files_df.filter("NOT large").coalesce(num_partitions), parse_file
    )
    if large_file_count == 0:
        return records_df
    large_files_df = (
        files_df.filter("large").select(*metadata_types, "length").drop("start")
    )
    return records_df.union(
        parse_splits(_split_into_blocks(large_files_df), parse_block)
    )


def _split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split large files into byte ranges and resolve the quote state at each boundary.

    ``starts_open`` marks blocks that start inside a quoted field. ``starts_broken`` and
    ``ends_broken`` mark boundaries where that field never closes or exceeds `MAX_RECORD_BYTES`.
    """

    def compute_end_states(block: dict) -> dict:
        with open_file(block["file"]) as file:
            data = read_lines_between(file, block["start"], block["stop"])
        return {
            "if_closed": ends_in_quotes(data, False),
            "if_open": ends_in_quotes(data, True),
            "ends_record": not ends_in_quotes(get_record_continuation(data), True),
        }

    @arrow_udf("if_closed boolean, if_open boolean, ends_record boolean")
    def end_states_udf(blocks: pa.Array) -> pa.Array:
        return pa.array([compute_end_states(block) for block in blocks.to_pylist()])

    block_size = MAX_WHOLE_FILE_BYTES.of(files_df.sparkSession)
    blocks_df = (
        files_df.selectExpr(
            "*", f"explode(sequence(0L, length - 1, {block_size})) AS start"
        )
        .selectExpr("*", f"start + {block_size} AS stop")
        .transform(spread, "file", "start")
        .withColumn("endings", end_states_udf(struct("file", "start", "stop")))
        .select("*", "endings.*")
    )
    # A block with the same end state in both cases resets the quote state. Other blocks preserve or
    # flip it. The current state is thus the last known state, toggled once per flip since then.
    file_window = Window.partitionBy("file").orderBy("start")
    last_known_state = expr(
        "last(IF(if_closed = if_open, int(if_closed) + flips, NULL), true)"
    )
    # `stretch` groups a block where records can start with the blocks contained in its last record.
    block_group_window = Window.partitionBy("file", "stretch")
    max_record_blocks = MAX_RECORD_BYTES.of(files_df.sparkSession) // block_size + 1
    unclosed_at_eof = bool_or(expr("ends_open AND stop >= length")).over(
        block_group_window
    )
    return (
        blocks_df.withColumn(
            "flips", expr("count_if(if_closed AND NOT if_open)").over(file_window)
        )
        .withColumn(
            "ends_open",
            (zeroifnull(last_known_state.over(file_window)) + col("flips")) % 2 == 1,
        )
        .withColumn("starts_open", lag("ends_open", 1, False).over(file_window))
        .withColumn("has_start", expr("NOT starts_open OR ends_record"))
        .withColumn("stretch", count_if("has_start").over(file_window))
        .withColumn(
            "ends_broken",
            unclosed_at_eof | (count("*").over(block_group_window) > max_record_blocks),
        )
        .withColumn("starts_broken", lag("ends_broken", 1, False).over(file_window))
        .filter("has_start OR starts_broken")
        .transform(spread, "file", "start")
    )
