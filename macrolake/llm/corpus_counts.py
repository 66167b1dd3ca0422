"""Counts over a whole corpus, brought back to the texts that asked for them.

Texts are handled in slices of a few megabytes. A slice sends each of its
distinct keys once, to the partition that the key's leading bits name; there
the key's counts from all slices are added up and returned to each slice,
which meets its texts again. However frequent a key is, a partition gets it at
most once from a slice.

Most n-grams of a corpus are rare, so the keys outweigh the texts. They travel
as differences of sorted numbers, which need fewer bytes, and all that travels
is compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import gathered, group_starts, key_groups, text_slices

SLICE_TEXT = 4 << 20
# Text whose keys one counting partition takes on average.
PART_TEXT = 8 << 20

_ROW = "slice long, part int, size int, texts binary, counts binary, lowest binary"
_NAMES = ["slice", "part", "size", "texts", "counts", "lowest"]

# Sorted distinct keys of a slice, how often each counts, and the smallest id it has there.
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes together, then all second ones, and so on, compressed."""
    return pa.compress(values.view(np.uint8).reshape(len(values), 8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    """The ``size`` numbers that ``pack`` got."""
    planes = np.frombuffer(pa.decompress(packed, size * 8, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _unpacked(rows: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    """A packed column's numbers, row by row; a null has none."""
    return [unpack(packed, size, kind) if packed is not None else np.zeros(0, kind)
            for packed, size in zip(rows.column(name).to_pylist(), rows.column("size").to_pylist())]


def _pack_texts(ids: pa.Array, texts: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([ids, texts], ["id", "text"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def with_totals(docs: DataFrame, keys_of: Callable[[np.ndarray, pa.Array], Keys],
                finish: Callable[[np.ndarray, pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
                schema: str) -> DataFrame:
    """Run ``finish`` on slices of texts with the corpus-wide totals of their keys.

    ``keys_of(ids, texts)`` gives a slice's keys. ``finish(ids, texts, counts,
    lowest)`` gets the totals in the order of those keys and returns rows of
    ``schema``. ``docs`` has ``id`` (long) and ``text``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(np.ceil(np.log2(max(size, 1) / PART_TEXT + 1))))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        first = TaskContext.get().partitionId() << 32
        for number, (rows, texts) in enumerate(text_slices(batches, max_bytes=SLICE_TEXT)):
            yield first + number, rows.column("id"), texts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([-1], pa.int32()), pa.array([len(texts)], pa.int32()),
                 pa.array([_pack_texts(ids, texts)], pa.binary()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())],
                _NAMES)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, texts in slices(batches):
            keys, counts, lowest = keys_of(ids.to_numpy(), texts)
            part = (keys >> np.uint64(64 - bits)).astype(np.int32)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = [*starts[1:], len(keys)]
            packed = lambda values: pa.array([pack(values[a:b]) for a, b in zip(starts, ends)], pa.binary())
            steps = np.diff(keys, prepend=np.uint64(0))
            steps[starts] = keys[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), number)), pa.array(part[starts]), pa.array((ends - starts).astype(np.int32)),
                 packed(steps), packed(counts.astype(np.int64)),
                 packed(lowest.astype(np.int64)) if len(lowest) else pa.nulls(len(starts), pa.binary())],
                ["slice", "part", "size", "steps", "counts", "lowest"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["part"]):
            starts = group_starts(table, ["part"])
            for start, stop in zip(starts, [*starts[1:], table.num_rows]):
                rows = table.slice(start, stop - start)
                keys, where = np.unique(np.concatenate([np.cumsum(steps) for steps in _unpacked(rows, "steps", np.uint64)]),
                                        return_inverse=True)
                counts = np.bincount(where, np.concatenate(_unpacked(rows, "counts", np.int64)), len(keys)).astype(np.int64)[where]
                low = np.concatenate(_unpacked(rows, "lowest", np.int64))
                if len(low):
                    lowest = np.full(len(keys), np.iinfo(np.int64).max)
                    np.minimum.at(lowest, where, low)
                    low = lowest[where]
                ends = np.cumsum(rows.column("size").to_numpy())
                for slice_id, a, b in zip(rows.column("slice").to_pylist(), [0, *ends[:-1]], ends):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([slice_id]), rows.column("part").combine_chunks()[:1], pa.array([b - a], pa.int32()),
                         pa.nulls(1, pa.binary()), pa.array([pack(counts[a:b])], pa.binary()),
                         pa.array([pack(low[a:b]) if len(low) else None], pa.binary())], _NAMES)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["slice"]):
            starts = group_starts(table, ["slice"])
            for start, stop in zip(starts, [*starts[1:], table.num_rows]):
                # A slice's texts come first, then its totals in the order of its keys.
                rows = table.slice(start + 1, stop - start - 1)
                texts = pa.ipc.open_stream(table.column("texts")[int(start)].as_py()).read_all().combine_chunks()
                joined = lambda name: np.concatenate([np.zeros(0, np.int64), *_unpacked(rows, name, np.int64)])
                yield finish(texts.column("id").to_numpy(), texts.column("text").combine_chunks(), joined("counts"),
                             joined("lowest"))

    asked = docs.mapInArrow(ask, "slice long, part int, size int, steps binary, counts binary, lowest binary")
    answers = gathered(asked, ["part"], "slice").mapInArrow(total, _ROW)
    return gathered(docs.mapInArrow(cut, _ROW).union(answers), ["slice"], "part").mapInArrow(meet, schema)
