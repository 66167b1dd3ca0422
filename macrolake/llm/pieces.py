"""SentencePiece encoding and decoding of whole texts through a table of distinct chunks.

Where no piece of a vocabulary continues past a white-space marker, each
marked word of a text is segmented by itself. A task segments each distinct
word once and joins its ids back to every position where the word stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from macrolake.llm.batches import list_array, text_slices, with_columns

MARK = "▁"
CHUNK = re.compile(f"{MARK}+[^{MARK}]*")

# Distinct chunks in a task's table before it is started afresh, and text handled at once:
# a task then needs some 150 MB less than with twice the chunks and 2 MB of text.
TABLE_CHUNKS = 200_000
SLICE_BYTES = 1 << 18
# Documents that a task decodes at once.
SLICE_ROWS = 100


def check_chunkable(model: SentencePieceProcessor) -> None:
    """Raise unless markers always begin a chunk, so that chunks can be segmented alone."""
    crossing = [p for p in map(model.id_to_piece, range(model.get_piece_size())) if MARK in p.lstrip(MARK)]
    if crossing:
        raise ValueError(f"pieces such as {crossing[0]!r} cross a white-space marker")
    if model.normalize("a  b ") != f"{MARK}a{MARK}{MARK}b{MARK}":
        raise ValueError("the model's white-space rules are not supported")


class ChunkTable:
    """Distinct chunks, each with its ids; chunks get consecutive row numbers."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._model = model
        self.rows: dict[str, int] = {}
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def add(self, chunks: set[str]) -> None:
        if len(self.rows) > TABLE_CHUNKS:
            self.__init__(self._model)
        new = sorted(chunks - self.rows.keys())
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        # The first marker of a chunk is the one that the model puts before any text.
        found = self._model.encode([c[1:].replace(MARK, " ") for c in new], num_threads=1)
        if new[:1] == [MARK]:
            found[0] = [self._model.piece_to_id(MARK)]
        self._lengths = np.concatenate((self._lengths, np.fromiter(map(len, found), np.int64, len(found))))
        self._ids = np.concatenate((self._ids, np.fromiter((i for ids in found for i in ids), np.int32)))

    def ids_at(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks at ``rows``, one after another, and the number of ids of each."""
        lengths = self._lengths[rows]
        starts = (np.cumsum(self._lengths) - self._lengths)[rows]
        before = np.cumsum(lengths) - lengths
        return self._ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())], lengths


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each whole text; returns ``doc_id`` and ``ids``, which end with the end id.

    One row for each row of ``docs``; other columns are ignored. A null or
    empty text has the end id alone. ``model_file`` must be readable wherever
    tasks run.
    """
    check_chunkable(SentencePieceProcessor(model_file=model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_file)
        table = ChunkTable(model)
        for rows, texts in text_slices(batches, max_bytes=SLICE_BYTES):
            chunks = [CHUNK.findall(model.normalize(text)) for text in texts.to_pylist()]
            table.add({c for found in chunks for c in found})
            places = np.fromiter((table.rows[c] for found in chunks for c in found), np.int64)
            ids, lengths = table.ids_at(places)
            ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([len(found) for found in chunks])]
            counts = np.diff(ends, prepend=0) + 1
            yield with_columns(rows, ["doc_id"], ids=list_array(np.insert(ids, ends, model.eos_id()), counts))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


class PieceTexts:
    """The bytes that each id adds to a text; joined, they are the decoded text but for its first space.

    Texts with an unknown piece, a space written as a byte or bytes that are no
    UTF-8 follow rules of their own and are left to the model.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._model = model
        numbers = range(model.get_piece_size())
        self._bytes = pa.array([self._added(i) for i in numbers], pa.large_binary())
        self._special = np.array([model.is_unknown(i) or model.is_byte(i) and self._added(i) == b" " for i in numbers])

    def _added(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_control(number):
            return b""
        return bytes([int(piece[1:-1], 16)]) if self._model.is_byte(number) else piece.replace(MARK, " ").encode()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; a null list has a null text."""
        flat, counts = ids.flatten(), pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        bounds = np.concatenate(([0], np.cumsum(counts)))
        if self._special[flat.to_numpy()].any():
            return self._by_model(ids)
        parts = self._bytes.take(flat)
        offsets = np.frombuffer(parts.buffers()[1], np.int64)[:len(flat) + 1][bounds] if len(flat) else bounds
        data = np.frombuffer(parts.buffers()[2], np.uint8)[:offsets[-1]] if offsets[-1] else np.zeros(0, np.uint8)
        filled = np.flatnonzero(np.diff(offsets))
        spaced = filled[data[offsets[filled]] == ord(" ")]
        data = np.delete(data, offsets[spaced])
        offsets = offsets - np.concatenate(([0], np.cumsum(np.bincount(spaced, minlength=len(ids)))))
        joined = pa.Array.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        try:
            return pc.if_else(ids.is_valid(), joined.cast(pa.string()), None)
        except pa.ArrowInvalid:
            return self._by_model(ids)

    def _by_model(self, ids: pa.ListArray) -> pa.Array:
        return pa.array([None if row is None else self._model.decode(row) for row in ids.to_pylist()], pa.string())


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to encoded documents; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTexts(SentencePieceProcessor(model_file=model_file))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                yield with_columns(rows, ["doc_id", "ids"], text=pieces.decode(rows.column("ids")))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
