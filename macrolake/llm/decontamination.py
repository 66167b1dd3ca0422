"""Benchmark decontamination: find benchmark passages inside documents.

Each benchmark item is cut into windows of consecutive words. A window can
only occur where its rarest word does, so documents are joined on that one
word; the word's place in the window and the document's length then fix where
the window would have to lie, and the words there are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import text_slices
from macrolake.llm.words import Words, window_hashes, words_of

# Benchmark items sent to every task at once; a larger benchmark takes more passes.
BLOCK_ITEMS = 50_000

_OVERLAP = "struct<n_words: long, n_hit: long, spans: array<struct<start: long, stop: long>>, items: array<string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


@dataclass
class Windows:
    """Windows of one block of items, sorted by hash, and where their rarest words stand in them."""

    hashes: np.ndarray
    items: list[list[str]]
    phrases: list[bytes]
    # Sorted rarest words; word ``i`` has the places ``bounds[i]:bounds[i + 1]``.
    rarest: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


def cut_windows(items: list[tuple[str | None, str]], size: int, rarity: dict[int, int]) -> Windows:
    """All windows of the items; an item of fewer words than ``size``, but not none, is one window."""
    words = words_of(pa.array([text for _, text in items], pa.large_string()))
    found: dict[int, tuple[bytes, list[str]]] = {}
    places = set()
    for (item, _), first, stop in zip(items, words.bounds, words.bounds[1:]):
        length = min(size, int(stop - first))
        for start in range(first, stop - length + 1) if length else ():
            own = words.hashes[start:start + length]
            key = int(window_hashes(own, length)[0])
            _, names = found.setdefault(key, (words.phrase(start, start + length), []))
            if item is not None and item not in names:
                names.append(item)
            counts = [rarity.get(int(h), 0) for h in own]
            offset = int(np.argmin(counts))
            places.add((int(own[offset]), offset, length))
    keys, ordered = sorted(found), np.array(sorted(places), np.uint64).reshape(-1, 3)
    rarest, bounds = np.unique(ordered[:, 0], return_index=True)
    return Windows(np.array(keys, np.uint64), [found[k][1] for k in keys], [found[k][0] for k in keys], rarest,
                   np.append(bounds, len(ordered)), ordered[:, 1].astype(np.int64), ordered[:, 2].astype(np.int64))


def occurrences(words: Words, windows: Windows) -> list[tuple[int, int, int]]:
    """Every place of a window in the texts: first word, word after the last, and the window."""
    if not len(windows.rarest) or not len(words.hashes):
        return []
    at = np.minimum(np.searchsorted(windows.rarest, words.hashes), len(windows.rarest) - 1)
    places = np.flatnonzero(windows.rarest[at] == words.hashes)
    at = at[places]
    repeats = windows.bounds[at + 1] - windows.bounds[at]
    before = np.cumsum(repeats) - repeats
    which = np.repeat(windows.bounds[at] - before, repeats) + np.arange(repeats.sum())
    starts = np.repeat(places, repeats) - windows.offsets[which]
    lengths = windows.lengths[which]
    owner = np.repeat(words.texts[places], repeats)
    fits = (starts >= words.bounds[owner]) & (starts + lengths <= words.bounds[owner + 1])
    starts, lengths = starts[fits], lengths[fits]
    found = []
    for length in np.unique(lengths):
        own = np.unique(starts[lengths == length])
        hashes = window_hashes_at(words.hashes, own, int(length))
        match = np.minimum(np.searchsorted(windows.hashes, hashes), len(windows.hashes) - 1)
        for k in np.flatnonzero(windows.hashes[match] == hashes):
            start, stop, window = int(own[k]), int(own[k] + length), int(match[k])
            if words.phrase(start, stop) == windows.phrases[window]:
                found.append((start, stop, window))
    return found


def window_hashes_at(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Window hashes at chosen places only."""
    columns = np.stack([hashes[starts + k] for k in range(size)])
    return window_hashes(columns, size)[0] if len(starts) else np.zeros(0, np.uint64)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ``spans`` cover, in separate spans in order."""
    joined: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(stop, joined[-1][1])
        else:
            joined.append((start, stop))
    return joined


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of a sorted, bounded vocabulary stands in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for _, texts in text_slices(batches):
            hashes = words_of(texts).hashes
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            totals += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        known = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(totals[known])], ["word", "n"])

    if not len(vocabulary):
        return {}
    rows = (docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    return {int(vocabulary[row["word"]]): row["n"] for row in rows.collect()}


def overlap(docs: DataFrame, benchmark: DataFrame, size: int = 13, block_items: int = BLOCK_ITEMS) -> Column:
    """A column that finds the benchmark's windows in the ``text`` of the rows of ``docs``.

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a
    window; ``spans``, those words as separate runs (word numbers, end
    exclusive); ``items``, the ids of items with an occurring window, as
    sorted strings. Null texts have no words. Items without an id count as
    hits but are not listed. The benchmark is read in blocks of
    ``block_items``, each in one pass over the texts.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).toLocalIterator()
    column = F.lit(None).cast(_OVERLAP)
    first = True
    while (items := [tuple(row) for row in islice(rows, block_items)]) or first:
        vocabulary = np.unique(words_of(pa.array([t for _, t in items], pa.large_string())).hashes)
        windows = docs.sparkSession.sparkContext.broadcast(cut_windows(items, size, word_counts(docs, vocabulary)))
        column, first = _marker(windows)(F.col("text"), column), False
    return column


def _marker(windows):
    """A function that adds the hits of one block of windows to those found so far."""

    @F.arrow_udf(_OVERLAP)
    def mark(text: pa.Array, before: pa.Array) -> pa.Array:
        n_words, hits, spans, items = [], [], [], []
        batch = pa.RecordBatch.from_arrays([text, before], ["text", "before"])
        for rows, texts in text_slices([batch]):
            words = words_of(texts)
            found = [([(s["start"], s["stop"]) for s in old["spans"]], set(old["items"])) if old else ([], set())
                     for old in rows.column("before").to_pylist()]
            owner = words.texts
            for start, stop, window in occurrences(words, windows.value):
                base = words.bounds[owner[start]]
                found[owner[start]][0].append((int(start - base), int(stop - base)))
                found[owner[start]][1].update(windows.value.items[window])
            joined = [merged(places) for places, _ in found]
            n_words += words.counts.tolist()
            hits += [sum(stop - start for start, stop in places) for places in joined]
            spans += [[{"start": a, "stop": b} for a, b in places] for places in joined]
            items += [sorted(names) for _, names in found]
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(hits, pa.int64()), pa.array(spans, _SPANS),
             pa.array(items, pa.list_(pa.string()))], ["n_words", "n_hit", "spans", "items"])

    return mark


def contaminated(found: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` of a document is benchmark text."""
    return (found["n_hit"] > 0) & (found["n_hit"] * share >= found["n_words"])
