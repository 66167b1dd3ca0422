"""Substring deduplication by content-defined chunks.

A gear hash that rolls over the words of a text decides where a chunk ends: at
words whose hash is the least of some few words in a row. Chunks therefore fall
into step again soon after an insertion, and none is longer than those few
words, even in a text of one repeated word. A passage repeats where several
chunks in a row, taken together, have a digest that other documents have too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.corpus_counts import Keys, with_totals
from macrolake.llm.words import LOWER, Words, window_hashes, words_of

# The most words of a chunk; a digest covers CHUNKS chunks.
CHUNK_WORDS = 4
CHUNKS = 6
# A document's chunks are in step with another's from so many words inside their common
# passage on: the gear hash spans 2 words, and at both ends the border of a chunk depends
# on up to CHUNK_WORDS - 1 words beside it and may be as far away again.
EDGE_WORDS = 1 + 4 * (CHUNK_WORDS - 1)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)
_PASSAGES = pa.list_(pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("first_doc_id", pa.int64())]))


def chunk_starts(words: Words) -> np.ndarray:
    """The words at which chunks begin; the first word of a text always begins one."""
    owner = words.texts
    # Rolling the hash by 32 bits a word leaves two words in it.
    gear = words.hashes.copy()
    gear[1:] += np.where(owner[1:] == owner[:-1], words.hashes[:-1] << np.uint64(32), np.uint64(0))

    def least(step: int) -> list[np.ndarray]:
        """The least hash of a word and up to CHUNK_WORDS - 1 of its text before (-1) or after it (1)."""
        found = [gear]
        for away in range(1, CHUNK_WORDS):
            beside = np.full(len(gear), _LAST)
            here, there = (slice(away, None), slice(None, -away))[::-step]
            beside[here] = np.where(owner[here] == owner[there], gear[there], _LAST)
            found.append(np.minimum(found[-1], beside))
        return found

    before, after = least(-1), least(1)
    begins = np.zeros(len(gear), bool)
    for left, right in zip(before, after[::-1]):
        begins |= np.minimum(left, right) == gear
    begins[words.bounds[:-1][words.counts > 0]] = True
    return np.flatnonzero(begins)


def chunk_runs(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks that begin CHUNKS chunks in a row of one text, and digests of the words in them."""
    if len(starts) < CHUNKS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place = np.arange(len(words.hashes)) - np.repeat(starts, np.diff(starts, append=len(words.hashes)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _ODD, np.uint64))
    found = window_hashes(np.add.reduceat(words.hashes * powers[place], starts), CHUNKS)
    owner = words.texts[starts]
    runs = np.flatnonzero(owner[:len(found)] == owner[CHUNKS - 1:])
    return runs, found[runs]


def find(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents that share a long passage with another document, and the passages.

    Returns ``doc_id``, ``n_repeated`` and ``n_removable`` (bytes in such
    passages, and those of them that a document with a smaller id has too) and
    ``passages`` (text, words and the smallest id that has its beginning), one
    row for each document with a passage. Every passage of ``min_words`` words
    or more is found, whatever its words; of a passage, up to EDGE_WORDS words
    at its ends may be left out. No passage of fewer than ``min_words`` less
    EDGE_WORDS words is returned. Case, spaces and punctuation make no
    difference. Null, empty and short texts have none.
    """
    least = min_words - EDGE_WORDS
    if least < CHUNKS * CHUNK_WORDS:
        raise ValueError(f"min_words must be at least {CHUNKS * CHUNK_WORDS + EDGE_WORDS}")

    def keys_of(ids: np.ndarray, texts: pa.Array) -> Keys:
        words = words_of(texts)
        starts = chunk_starts(words)
        runs, digests = chunk_runs(words, starts)
        holders = ids[words.texts[starts[runs]]]
        order = np.lexsort((holders, digests))
        digests, holders = digests[order], holders[order]
        new = np.ones(len(digests), bool)
        new[1:] = digests[1:] != digests[:-1]
        other = new.copy()
        other[1:] |= holders[1:] != holders[:-1]
        first = np.flatnonzero(new)
        counts = np.add.reduceat(other.astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
        return digests[first], counts, holders[first]

    def finish(ids: np.ndarray, texts: pa.Array, counts: np.ndarray, lowest: np.ndarray) -> pa.RecordBatch:
        words = words_of(texts)
        starts = chunk_starts(words)
        runs, digests = chunk_runs(words, starts)
        owner = words.texts[starts]
        where = np.unique(digests, return_inverse=True)[1]
        shared = np.flatnonzero(counts[where] > 1) if len(where) else np.zeros(0, np.int64)
        # The word after each chunk, and the byte after the last word before that.
        stops = np.append(starts[1:], len(words.hashes))
        inside = np.flatnonzero(LOWER[words.data])
        heads = np.append(words.starts, len(words.data))
        byte_stops = inside[np.searchsorted(inside, heads[stops]) - 1] + 1 if len(starts) else starts
        byte_starts = words.starts[starts]
        found: dict[int, list] = {}
        # Runs that overlap or touch within a text are one passage.
        first = runs[shared]
        breaks = np.flatnonzero((np.diff(first) > CHUNKS) | (np.diff(owner[first]) > 0)) + 1
        for part in np.split(np.arange(len(shared)), breaks) if len(shared) else ():
            own = first[part]
            begin, stop, text = own[0], own[-1] + CHUNKS, int(owner[own[0]])
            n_words = int(stops[stop - 1] - starts[begin])
            if n_words >= least:
                raw = words.data[byte_starts[begin]:byte_stops[stop - 1]].tobytes()
                source = lowest[where[shared[part]]]
                later = np.zeros(stop - begin, bool)
                for chunk in own[source < ids[text]] - begin:
                    later[chunk:chunk + CHUNKS] = True
                sizes = np.diff(np.append(byte_starts[begin:stop], byte_stops[stop - 1]))
                found.setdefault(text, []).append((raw, n_words, int(source[0]), int(sizes[later].sum())))
        passages = [[{"text": raw.decode("utf-8", "ignore"), "n_words": n, "first_doc_id": source}
                     for raw, n, source, _ in own] for own in found.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[list(found)], pa.int64()),
             pa.array([sum(len(p[0]) for p in own) for own in found.values()], pa.int64()),
             pa.array([sum(p[3] for p in own) for own in found.values()], pa.int64()), pa.array(passages, _PASSAGES)],
            ["doc_id", "n_repeated", "n_removable", "passages"])

    return with_totals(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text"), keys_of, finish,
        "doc_id long, n_repeated long, n_removable long, "
        "passages array<struct<text: string, n_words: long, first_doc_id: long>>")

