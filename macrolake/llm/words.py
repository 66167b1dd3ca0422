"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow column.

A word is a run of ASCII letters and digits and non-ASCII characters, with A-Z
lower-cased. Every other ASCII character separates words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Each byte of a word, lower-cased; 0 for bytes that separate words.
LOWER = np.zeros(256, dtype=np.uint8)
for _byte in range(256):
    if chr(_byte).isalnum() and _byte < 128 or _byte >= 128:
        LOWER[_byte] = ord(chr(_byte).lower()) if _byte < 128 else _byte

_ODD = np.uint64(0x9E3779B97F4A7C15)
# A fixed random value for each byte; separators count as zero in a word's sum.
_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * (LOWER > 0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.uint64)
    step = base
    while len(powers) < count:
        powers = np.concatenate((powers, powers * step))
        step = step * step
    return powers


class _PowerTable:
    """Powers of an odd number and of its inverse modulo 2^64, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            with np.errstate(over="ignore"):
                self.up = _powers(_ODD, count)
                self.down = _powers(np.uint64(pow(int(_ODD), -1, 2**64)), count)
        return self.up, self.down


_POWERS = _PowerTable()


@dataclass
class Words:
    """Words of several texts in order; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def phrase(self, first: int, stop: int) -> bytes:
        """The lower-cased words from ``first`` up to ``stop``, divided by one zero byte each."""
        end = self.starts[stop] if stop < len(self.starts) else len(self.data)
        found = LOWER[self.data[self.starts[first]:end]].tobytes().split(b"\0")
        return b"\0".join([word for word in found if word][:stop - first])


def words_of(texts: pa.Array) -> Words:
    """Find and hash the words of a ``large_string`` column without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, data)
    inside = LOWER[data] > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds, starts, data)
    up, down = _POWERS.upto(len(data))
    lowered = _VALUE[LOWER[data]]
    lowered *= up[:len(data)]
    hashes = mix(np.add.reduceat(lowered, starts) * down[starts])
    return Words(hashes, bounds, starts, data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """An order-sensitive hash of every ``size`` consecutive words, text bounds ignored."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k:k + count]
    return mix(total)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word runs of ``size`` and the number of its text.

    A text of fewer words, but not none, is one shingle of all its words.
    """
    found = window_hashes(words.hashes, size)
    counts = words.counts
    owner = words.texts
    whole = owner[:len(found)] == owner[size - 1:] if len(found) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.array([window_hashes(words.hashes[words.bounds[i]:words.bounds[i + 1]], int(counts[i]))[0]
                      for i in short], dtype=np.uint64)
    values = np.concatenate((found[whole], extra))
    owners = np.concatenate((owner[:len(found)][whole], short))
    order = np.argsort(owners, kind="stable") if len(short) else slice(None)
    return values[order], owners[order]
