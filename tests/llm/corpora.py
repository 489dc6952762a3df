"""Synthetic test corpora and brute-force reference implementations of the operators."""

import itertools
import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests import brute_force

type Rows = list[tuple[int | None, str | None]]

LABELS_SCHEMA = "doc_id bigint, label int"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash block bits count digest node kept score spans left start length ids label"
    " license turn _lane _right_doc_id a.b"
).split()

# Null, empty, blank, non-alphabetic and non-Latin texts, a duplicate row, duplicate and null IDs.
EDGE_CASE_ROWS: Rows = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "12 34 !!"),
    (
        -5,
        "日本語のテキスト 🍕 ΟΔΟΣ İß\x00\xa0▁ e\N{COMBINING ACUTE ACCENT} <|endoftext|>",
    ),
    (-6, "the same row twice"),
    (-6, "the same row twice"),
    (-7, "one id"),
    (-7, "with two texts"),
    (None, "a row without an id"),
    (2**63 - 1, "x" * 30_000),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with ID, text, string ``extra_columns`` and `CONFLICTING_COLUMN_NAMES`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(table).select("*", *conflicting_columns)


def to_sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Convert rows to sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def generate_words(
    rng: random.Random, count: int, syllables: str = "ba de ki lo mu ra si te vo"
):
    """Generate ``count`` random words of two to four ``syllables`` each."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        edited_words[i] = f"edit{rng.getrandbits(32)}"
    return edited_words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def min_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. ``edges`` link row indices."""
    components = brute_force.components(edges)
    members = {}
    for i, row_id in enumerate(ids):
        members.setdefault(components.get(i, i), []).extend(
            [] if row_id is None else [row_id]
        )
    return [min(members[components.get(i, i)], default=None) for i in range(len(ids))]


def near_copies(rows: Rows) -> list[tuple]:
    """Return (ID, shingle count, component ID, keep flag) using all-pairs Jaccard similarity."""
    ids = [row[0] for row in rows]
    shingle_sets = [shingles_of(row[1]) for row in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right)) and 100 * overlap >= 75 * len(left | right)
    ]
    return [
        (i, len(s), min_id, i == min_id)
        for i, s, min_id in zip(ids, shingle_sets, min_component_ids(ids, edges))
    ]


def remove_duplicate_windows(rows: Rows, window_size: int) -> list[list[str]]:
    """Return each row's words after removing windows that also occur in a row with a smaller ID."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for i in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(tuple(words[i : i + window_size]), doc_id)
    remaining_words = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window_size + 1 if doc_id is not None else 0)
        duplicate_starts = [
            i
            for i in starts
            if min_id_by_window[tuple(words[i : i + window_size])] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window_size)
        }
        remaining_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return remaining_words
