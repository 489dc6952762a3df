"""Order inspection rows by recency, either as nested per-restaurant histories or globally.

Ties are broken by input position, so the input must be read directly from files. Row order after
a shuffle is nondeterministic and can change when a task is retried.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
)

from platewatch.algorithms.joins import heavy_groups, is_broadcastable, lookup_join
from platewatch.algorithms.ordered import SLICE, cut, running_aggregates_over_slices
from platewatch.operators.rollup import regrade_by_grade_date
from platewatch.schema import ATTRIBUTES, ENTRY_FIELDS, RECENCY_COLUMNS
from platewatch.settings import get_shuffle_parallelism

# Nested histories are split into chunks of at most this many entries to bound row size.
ENTRIES_PER_CHUNK = 100

# monotonically_increasing_id stores the row index in these low bits and the partition ID above them.
_ROW_INDEX_BITS = 33


def _newest_first(fields: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(name) for name in fields]


def join_entries_to_headers(headers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Number history entries by ``position`` (1 is newest) and join them to their restaurant header.

    ``headers`` must be materialized and contain ``camis`` and ``history_size``, which is used to
    detect long histories. Each header is replicated to every slice of its history so the join
    reuses the window's partitioning and the entries are shuffled only once.
    """
    # A null-safe join would partition by different expressions than the window.
    key_exprs = {
        "_camis": expr("coalesce(camis, 0)"),
        "_anonymous": expr("camis IS NULL"),
    }
    keys = list(key_exprs)
    order = _newest_first(ENTRY_FIELDS)
    headers = headers.withColumns(key_exprs)
    entries = cleaned.withColumns(key_exprs).select(*keys, *ENTRY_FIELDS)
    slices = cut(entries, keys, order, headers.select(*keys, "history_size"))
    replicated = slices.copied_to_each(headers, keys).hint(
        "broadcast" if is_broadcastable(headers) else "merge"
    )
    numbered = running_aggregates_over_slices(slices, keys, order, {"position": lit(1)})
    return numbered.join(replicated, [*keys, SLICE]).drop(*keys, SLICE)


def nest_history(
    cleaned: DataFrame, piece_entries: int = ENTRIES_PER_CHUNK
) -> DataFrame:
    """Nest each history into rows of ``camis``, ``first_position`` and an ordered ``violations`` array.

    Long histories are chunked across multiple rows. Chunks are built within the slices used to
    number the entries, so nesting needs no extra shuffle. The single shuffle range-partitions by
    ID, so a lookup in the saved output can skip all but one file.
    """
    entry_fields = ", ".join(ENTRY_FIELDS)
    order = _newest_first(ENTRY_FIELDS)
    slices = cut(cleaned.select("camis", *ENTRY_FIELDS), ["camis"], order)
    partition_keys = ["camis"] if slices.heavy_rows is None else ["camis", SLICE]
    slices = slices._replace(rows=slices.rows.repartitionByRange(*partition_keys))
    return (
        running_aggregates_over_slices(slices, ["camis"], order, {"position": lit(1)})
        .withColumn("piece", expr(f"(position - 1) DIV {piece_entries}"))
        .groupBy("camis", SLICE, "piece")
        .agg(
            expr("min(position) AS first_position"),
            expr(
                f"sort_array(collect_list(struct(position, struct({entry_fields}) AS entry))).entry"
                " AS violations"
            ),
        )
        .select("camis", "first_position", "violations")
    )


def explode_history(histories: DataFrame) -> DataFrame:
    """Explode nested histories to one row per entry; an empty history yields a single null entry.

    Restaurant columns whose names collide with an entry field are renamed to ``latest_*``.
    """
    restaurant_columns = [
        f"{name} AS latest_{name}" if name in ENTRY_FIELDS else name
        for name in histories.columns
        if name not in ("first_position", "violations")
    ]
    return histories.selectExpr(
        "*", "posexplode_outer(violations) AS (_at, _entry)"
    ).selectExpr(*restaurant_columns, "first_position + _at AS position", "_entry.*")


def build_restaurant_documents(
    restaurants: DataFrame, histories: DataFrame, *extra: str
) -> DataFrame:
    """Join each stored history chunk to its restaurant's attributes and displayed grade."""
    columns = (*extra, "camis", *ATTRIBUTES, "grade", "grade_date")
    headers = regrade_by_grade_date(restaurants).select(*columns)
    chunks = lookup_join(
        histories, headers, ["camis"], "inner", spread_by=col("first_position")
    )
    return chunks.select(*headers.columns, "first_position", "violations")


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Summarize history length and date range per restaurant in `build_restaurant_documents` output."""
    chunks = documents.selectExpr(
        "camis",
        "first_position",
        "size(violations) AS entries",
        "array_compact(violations.inspection_date) AS dates",
        """struct(dba, grade, grade_date, violations[0].inspection_date AS newest_date,
                  violations[0].violation_description AS newest_description) AS head""",
    )
    return (
        chunks.groupBy("camis")
        .agg(
            expr("min_by(head, first_position) AS head"),
            expr("sum(entries) AS entries"),
            expr("sum(entries - size(dates)) AS undated_entries"),
            expr(
                "max_by(try_element_at(dates, -1), IF(size(dates) > 0, first_position, NULL))"
                " AS oldest_date"
            ),
        )
        .select(
            "camis",
            "head.dba",
            "head.grade",
            "head.grade_date",
            "entries",
            "undated_entries",
            "head.newest_date",
            "head.newest_description",
            "oldest_date",
        )
    )


def sort_by_recency(cleaned: DataFrame) -> DataFrame:
    """Sort rows newest first, adding the partition ID (``part``) and row number within it (``line``)."""
    # The ID is the final tiebreaker, so a long run of equal rows can span multiple partitions.
    order = [*_newest_first([*RECENCY_COLUMNS, "camis"]), "_id"]
    # Range boundaries are sampled. If every date fits in one task, sampling only needs the date column.
    partition_keys = (
        order[:1] if heavy_groups(cleaned, ["inspection_date"]) is None else order
    )
    return (
        cleaned.withColumn("_id", monotonically_increasing_id())
        .repartitionByRange(
            get_shuffle_parallelism(cleaned.sparkSession), *partition_keys
        )
        .sortWithinPartitions(*order)
        .withColumn("_id", monotonically_increasing_id())
        .selectExpr(
            f"shiftright(_id, {_ROW_INDEX_BITS}) AS part",
            f"_id % {1 << _ROW_INDEX_BITS} + 1 AS line",
            "*",
        )
        .drop("_id")
    )


def add_global_position(sorted_rows: DataFrame) -> DataFrame:
    """Replace ``part`` and ``line`` in materialized `sort_by_recency` output with a 1-based ``position``."""
    # Safe to collect: one row per partition, bounded by the number of shuffle tasks.
    sizes = dict(sorted_rows.groupBy("part").count().collect())
    partition_ids = range(max(sizes, default=0))
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in partition_ids), initial=0
    )
    offsets_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    columns = [name for name in sorted_rows.columns if name not in ("part", "line")]
    return sorted_rows.selectExpr(f"{offsets_expr}[part] + line AS position", *columns)
