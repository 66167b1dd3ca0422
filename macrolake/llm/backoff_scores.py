"""Language-model scores of texts with stupid backoff over counts of the corpus itself.

The score of a word after its context is the share of the context's
occurrences that the word follows; if it never does elsewhere in the corpus,
the context is shortened and the score is multiplied by a constant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.corpus_counts import Keys, with_totals
from macrolake.llm.words import Words, mix, window_hashes, words_of

BACKOFF = 0.4
_ALL_WORDS = np.uint64(0)


def _grams(words: Words, order: int) -> np.ndarray:
    """For each length up to ``order``, a key for the words that end at each place; 0 where too few precede."""
    found = np.zeros((order, len(words.hashes)), np.uint64)
    place = np.arange(len(words.hashes)) - words.bounds[words.texts]
    for size in range(1, order + 1):
        keys = window_hashes(words.hashes, size)
        found[size - 1, size - 1:] = mix(keys + np.uint64(size)) | np.uint64(1)
        found[size - 1, place < size - 1] = 0
    return found


def score(docs: DataFrame, order: int = 2, backoff: float = BACKOFF) -> DataFrame:
    """Score each whole text by n-grams of up to ``order`` words.

    Counts come from all other documents: a document's own n-grams are taken
    off before it is scored. Returns ``doc_id``, ``n_words``, ``log_score``
    (natural logarithm, summed over words) and ``mean_log_score`` (null
    without words), one row for each row of ``docs``. A word that no other
    document has counts as if it were there once, and a text's first word as
    one after an unknown context.
    """

    def keys_of(ids: np.ndarray, texts: pa.Array) -> Keys:
        words = words_of(texts)
        keys, counts = np.unique(np.append(_grams(words, order), _ALL_WORDS), return_counts=True)
        counts[0] = len(words.hashes)
        return keys, counts, np.zeros(0, np.int64)

    def finish(ids: np.ndarray, texts: pa.Array, totals: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
        words = words_of(texts)
        owner, grams = words.texts, _grams(words, order)
        keys, where = np.unique(np.append(grams, _ALL_WORDS), return_inverse=True)
        where = where[:-1].reshape(grams.shape)
        others = np.zeros(grams.shape)
        for size in range(order):
            _, place, own = np.unique(owner * len(keys) + where[size], return_inverse=True, return_counts=True)
            others[size] = np.where(grams[size] > 0, totals[where[size]].astype(float) - own[place], 0)
        # A word's context is the n-gram, one shorter, that ends at the word before.
        rest = np.maximum(float(totals[0]) - words.counts, 1)[owner]
        logs, open_at, penalty = np.zeros(len(owner)), np.ones(len(owner), bool), 0.0
        for size in range(order - 1, -1, -1):
            context = np.append(1.0, others[size - 1][:-1]) if size else rest
            known = open_at & (others[size] > 0) & (context > 0)
            logs[known] = np.log(np.minimum(others[size][known] / context[known], 1.0)) + penalty
            open_at &= ~known
            penalty += np.log(backoff)
        logs[open_at] = penalty - np.log(rest[open_at])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(words.counts), pa.array(np.bincount(owner, logs, len(ids)))],
            ["doc_id", "n_words", "log_score"])

    scored = with_totals(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), keys_of, finish,
                         "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
