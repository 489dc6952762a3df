"""Encoding and decoding with a SentencePiece BPE model.

The sentencepiece library loads the model and normalizes text. BPE merging and decoding are
implemented here on Arrow batches, and each distinct word is encoded once per worker. Each batch is
validated against the library: every newly encoded word that follows a space, and one full text for
both encoding and decoding.
"""

import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from platewatch.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    list_bounds,
    concat_ranges,
    segment_sums,
)
from platewatch.llm.batches import WorkerSingleton, doc_id, map_chunks, select_texts
from platewatch.llm.merge_agenda import MergeAgenda
from platewatch.llm.words import WordCache, Words, code_points

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_INVALID_BYTE = re.compile("[\udc80-\udcff]")

# Maximum segment length and batch size for vectorized merging.
_GRID_COLUMNS = 48
_GRID_ROWS = 4096


def _require_library_match(actual: object, expected: object) -> None:
    if actual != expected:
        raise ValueError(
            "the result differs from sentencepiece's; is the model of the BPE type?"
        )


def _decode_utf8(data: pa.BinaryArray) -> pa.StringArray:
    """Decode as UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (raw.decode(errors="surrogateescape") for raw in data.to_pylist())
        return pa.array(
            [_INVALID_BYTE.sub(chr(0xFFFD), text) for text in escaped], pa.string()
        )


class PieceCodec:
    """Encodes and decodes Arrow arrays with a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._adds_space = processor.normalize("a").startswith(_SPACE)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.replace(_SPACE, " ").encode())

        leading_surfaces = list(surfaces)
        self._character_ids = np.full(0x110000, -1, np.int32)
        for piece, piece_id in self._ids.items():
            if self._adds_space:
                leading_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._visible = np.array([bool(surface) for surface in surfaces])
        self._agenda = MergeAgenda(
            {p: (i, processor.get_score(i)) for p, i in self._ids.items()}
        )
        self._memo = WordCache(self._encode_segments)

    def _encode_one(self, segment: str) -> list[int]:
        ids = []
        for symbol in self._agenda.merge(segment):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids

    def _encode_segments(self, segments: pa.StringArray) -> pa.ListArray:
        codepoints, bounds = code_points(segments)
        char_ids = self._character_ids[codepoints]
        lengths = np.diff(bounds)
        needs_fallback = (lengths > _GRID_COLUMNS) | segment_sums(char_ids < 0, bounds)
        order = np.lexsort((lengths, ~needs_fallback))
        fallback_segments = segments.take(order[: needs_fallback.sum()]).to_pylist()
        parts = [
            pa.array(
                [self._encode_one(segment) for segment in fallback_segments],
                pa.list_(pa.int32()),
            )
        ]
        for start in range(len(fallback_segments), len(order), _GRID_ROWS):
            rows = order[start : start + _GRID_ROWS]
            width = lengths[rows].max() + 2
            grid = np.full((len(rows), width), -1)
            positions = concat_ranges(np.arange(len(rows)) * width + 1, lengths[rows])
            grid.reshape(-1)[positions] = char_ids[
                concat_ranges(bounds[rows], lengths[rows])
            ]
            self._agenda.merge_rows(grid)
            is_token = grid >= 0
            parts.append(
                to_list_array(
                    grid[is_token].astype(np.int32),
                    lengths_to_bounds(is_token.sum(axis=1)),
                )
            )
        ids = pa.concat_arrays(parts).take(np.argsort(order))
        self._check_segments(segments, ids)
        return ids

    def _check_segments(self, segments: pa.StringArray, ids: pa.ListArray) -> None:
        """Validate the ids of word segments against the library, batched into short lines."""
        is_word = pc.and_not(
            pc.starts_with(segments, _SPACE), pc.ends_with(segments, _SPACE)
        )
        words = segments.filter(is_word).to_numpy(zero_copy_only=False)
        lines = [
            "".join(batch)[self._adds_space :] for batch in itertools.batched(words, 32)
        ]
        if lines:
            expected = itertools.chain.from_iterable(
                self._library.encode(lines, num_threads=1)
            )
            _require_library_match(
                ids.filter(is_word).flatten().to_numpy().tolist(), list(expected)
            )

    def _parted(self, text: str) -> str:
        """Normalize the text and insert a plain space at boundaries that no piece can span."""
        normalized = self._library.normalize(text)
        segmented = normalized.replace(_SPACE, f" {_SPACE}").replace(
            f"{_SPACE} ", _SPACE
        )
        return segmented if "\n" in self._ids else segmented.replace("\n", " \n ")

    def encode(
        self, texts: pa.StringArray, add_bos: bool, add_eos: bool
    ) -> pa.ListArray:
        """Encode each text as token ids. The batch must not be empty."""
        segmented = pa.array(map(self._parted, texts.to_pylist()), pa.string())
        segments = Words.of_lists(pc.split_pattern(segmented, " "))
        ids = segments.expand(self._memo(segments.vocabulary))
        _require_library_match(ids[0].as_py(), self._library.encode(texts[0].as_py()))

        values = ids.flatten().to_numpy()
        bounds = list_bounds(ids)
        for enabled, special_id, bounds_slice in (
            (add_bos, self._library.bos_id(), slice(None, -1)),
            (add_eos, self._library.eos_id(), slice(1, None)),
        ):
            if enabled:
                values = np.insert(values, bounds[bounds_slice], special_id)
                bounds += np.arange(len(bounds))
        return to_list_array(values, bounds)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. The batch must not be empty."""
        values = ids.flatten().fill_null(-1).to_numpy().copy()
        bounds = list_bounds(ids)
        if values.min(initial=0) < 0 or values.max(initial=0) >= len(self._visible):
            raise ValueError("an id is null or outside the vocabulary")
        control_positions = np.flatnonzero(~self._visible[values])
        visible_positions = np.delete(np.arange(len(values) + 1), control_positions)
        first_visible = visible_positions[
            np.searchsorted(visible_positions, bounds[:-1])
        ]
        values[first_visible[first_visible < bounds[1:]]] += len(self._visible)

        # A multi-byte character cannot span a control token, so decode each run separately.
        run_bounds = np.union1d(bounds, control_positions)
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(values), run_bounds), b""
        )
        texts = pc.binary_join(
            to_list_array(_decode_utf8(joined), np.searchsorted(run_bounds, bounds)), ""
        )
        _require_library_match(
            texts[0].as_py(), self._library.decode(ids[0].as_py() or []) or ""
        )
        return texts


def encode(
    docs: DataFrame,
    model: bytes,
    add_bos: bool = False,
    add_eos: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text with a serialized ``model``, returning ``doc_id`` and ``ids``.

    ``with_decoded`` adds the round-tripped text as ``decoded`` in the same pass. Null text is
    treated as empty and yields only the requested BOS/EOS tokens. Null and duplicate document ids
    are passed through. Empty input produces an empty result.
    """
    codec = WorkerSingleton(docs.sparkSession, lambda: PieceCodec(model))

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        ids = codec.get().encode(chunk["text"], add_bos, add_eos)
        decoded = {"decoded": codec.get().decode(ids)} if with_decoded else {}
        return {"doc_id": chunk["doc_id"], "ids": ids, **decoded}

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_chunks(select_texts(docs), encode_chunk, schema)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null and empty lists decode to an empty string. A byte piece that is not part of a valid UTF-8
    sequence becomes U+FFFD. A null or out-of-vocabulary token id fails the job.
    """
    codec = WorkerSingleton(encoded.sparkSession, lambda: PieceCodec(model))

    @arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return encoded.select(doc_id(), decode_pieces("ids").alias("text"))
