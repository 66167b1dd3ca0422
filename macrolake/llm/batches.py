"""Shared steps of the text operators that run inside Spark's Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text handled at once inside a task. A longer document is a slice of its own.
SLICE_BYTES = 1 << 21


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column with 64-bit offsets; a null text counts as empty."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of whole rows holding about ``max_bytes`` of text each."""
    for batch in batches:
        texts = texts_of(batch, column)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def with_columns(batch: pa.RecordBatch, names: list[str], **added) -> pa.RecordBatch:
    """The named columns of a batch followed by new ones."""
    arrays = [batch.column(name) for name in names] + list(added.values())
    return pa.RecordBatch.from_arrays(arrays, names=names + list(added))


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as a list column."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def gathered(frame: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """Bring the rows of each key together in one partition, sorted by key and then by ``order``.

    Rows are dealt by a hash of the keys and not by the keys themselves: Spark
    leaves out a repartition that a join below already provides, and may then
    turn that join into a broadcast, which leaves keys apart.
    """
    return frame.repartition(F.xxhash64(*keys)).sortWithinPartitions(*keys, *order)


def key_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows from batches sorted by ``keys``, several small groups together.

    Each table ends at the end of a group, so no group is divided. Memory holds
    one batch and the group that continues past it.
    """
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        last = group_starts(table, keys)[-1]
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None:
        yield rest


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group begins in a table sorted by ``keys``."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
