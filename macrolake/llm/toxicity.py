"""Toxicity by multiple-instance learning: labels of documents teach scores of sentences.

A sentence's score comes from its words; a document is toxic unless all of its
sentences are clean (noisy-or). Fitting on document labels alone finds the
words that make a sentence offend, so offending sentences can be located.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import list_array, text_slices, with_columns
from macrolake.llm.quality import sigmoid
from macrolake.llm.samples import labelled_texts
from macrolake.llm.words import Words, words_of

# Fitting uses at most this many labelled documents and word features.
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 1_000
LEAST_DOCUMENTS = 4
# A word is kept only where chance would hardly tie it to the label this strongly (chi-squared, 1 degree).
LEAST_SURPRISE = 20.0

_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_SPAN = "array<struct<text: string, score: double>>"


@dataclass
class SentenceModel:
    """Sorted hashes of the words that matter, their weights, and a sentence's log-odds without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def sentence_numbers(words: Words) -> np.ndarray:
    """For each word, the number of its sentence, counted over all texts of the slice."""
    ends = np.cumsum(_SENTENCE_ENDS[words.data], dtype=np.int64)[words.starts]
    new = np.ones(len(ends), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (words.texts[1:] != words.texts[:-1])
    return np.cumsum(new) - 1


def _places(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of known words, each once per sentence, and which known word stands there."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    found = np.flatnonzero(known[at] == words.hashes)
    _, first = np.unique(sentence_numbers(words)[found] * len(known) + at[found], return_index=True)
    return found[first], at[found[first]]


def _telling_words(sample: DataFrame) -> np.ndarray:
    """Hashes of the words whose presence depends most on the label, by the chi-squared statistic."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words, label = words_of(texts), rows.column("label").to_numpy()
            pairs = np.unique(np.rec.fromarrays((words.hashes, words.texts)))
            hashes, where = np.unique(pairs.f0, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(np.bincount(where, minlength=len(hashes))),
                 pa.array(np.bincount(where, label[pairs.f1], len(hashes)).astype(np.int64))],
                ["word", "n", "toxic"])

    total = sample.agg(F.count("*").alias("rows"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    rows, share = total["rows"], total["toxic"] / max(total["rows"], 1)
    if not 0 < share < 1:
        return np.zeros(0, np.uint64)
    n, toxic = F.col("n"), F.col("toxic")
    surprise = (toxic - n * share) ** 2 / (n * share * (1 - share) * (1 - n / (rows + 1)))
    chosen = (sample.mapInArrow(presence, "word long, n long, toxic long")
              .groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
              .where((n >= LEAST_DOCUMENTS) & (surprise >= LEAST_SURPRISE)).orderBy(surprise.desc(), "word").limit(MAX_FEATURES))
    return np.sort(np.array([row["word"] for row in chosen.collect()], np.int64).view(np.uint64))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic",
          max_rows: int = MAX_TRAINING_ROWS) -> SentenceModel:
    """Fit sentence scores on at most ``max_rows`` labelled texts.

    The driver gets, of each sampled text, its label, its number of sentences
    and the telling words of each sentence. Without texts of both labels every
    sentence has the same small score.
    """
    sample = labelled_texts(docs, labels, label, max_rows)
    known = _telling_words(sample)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = words_of(texts)
            sentence = sentence_numbers(words)
            n_sentences = np.array([len(np.unique(sentence[a:b])) for a, b in zip(words.bounds, words.bounds[1:])])
            at, which = _places(words, known)
            order = np.argsort(at, kind="stable")
            at, which = at[order], which[order]
            counts = np.bincount(words.texts[at], minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.array(n_sentences, pa.int64()), list_array(sentence[at], counts),
                 list_array(which, counts)], ["label", "n", "sentences", "words"])

    rows = sample.mapInArrow(bags, "label int, n long, sentences array<long>, words array<long>").collect()
    rows.sort(key=lambda r: (r["label"], r["n"], r["words"]))
    return fit(rows, known)


def fit(rows: list, known: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 2e-5) -> SentenceModel:
    """Maximise the likelihood of document labels under the noisy-or of sentence scores, by Adam."""
    labels = np.array([r["label"] for r in rows], float)
    if not 0 < labels.sum() < len(labels):
        return SentenceModel(known[:0], np.zeros(0), -8.0)
    document = np.repeat(np.arange(len(rows)), [len(r["words"]) for r in rows])
    number = np.array([s for r in rows for s in r["sentences"]], np.int64)
    word = np.array([w for r in rows for w in r["words"]], np.int64)
    # Telling sentences by number; all others of a document count together.
    keys, sentence = np.unique(document * (number.max(initial=0) + 1) + number, return_inverse=True)
    owner = keys // (number.max(initial=0) + 1)
    plain = np.array([r["n"] for r in rows]) - np.bincount(owner, minlength=len(rows))

    point = np.concatenate((np.zeros(len(known)), [-5.0]))
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        odds = point[-1] + np.bincount(sentence, point[word], len(keys))
        chance, base = sigmoid(odds), sigmoid(point[-1])
        clean = np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(rows)) + plain * np.log1p(-base)
        # d(log-likelihood) / d(sum of log(1 - score)) of each document
        pull = np.where(labels > 0, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0)
        slope = -pull[owner] * chance
        gradient = np.append(np.bincount(word, slope[sentence], len(known)), slope.sum() - (pull * plain).sum() * base)
        gradient = gradient / len(rows) - decay * np.append(np.sign(point[:-1]), 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        point = point + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(known, point[:-1], float(point[-1]))


def score(docs: DataFrame, model: SentenceModel, offending: float = 0.5) -> DataFrame:
    """Score each whole text and name its offending sentences.

    Returns ``doc_id``, ``score`` (0 to 1) and ``sentences``, the text and score
    of each sentence that scores ``offending`` or more, in order. One row for
    each row of ``docs``; a null or empty text scores 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = words_of(texts)
            if not len(words.hashes):
                empty = pa.array([[]] * len(texts), pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())])))
                yield with_columns(rows, ["doc_id"], score=pa.array(np.zeros(len(texts))), sentences=empty)
                continue
            sentence, owner = sentence_numbers(words), words.texts
            at, which = _places(words, model.words)
            odds = model.bias + np.bincount(sentence[at], model.weights[which], sentence[-1] + 1)
            chance = sigmoid(odds)
            first = np.flatnonzero(np.diff(sentence, prepend=-1))
            clean = np.bincount(owner[first], np.log1p(-np.minimum(chance, 1 - 1e-12)), len(texts))
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            stops = np.append(words.starts[first[1:]], len(words.data))
            for s in np.flatnonzero(chance >= offending):
                raw = words.data[words.starts[first[s]]:stops[s]].tobytes().decode("utf-8", "replace")
                found[owner[first[s]]].append({"text": raw.strip(), "score": float(chance[s])})
            kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
            yield with_columns(rows, ["doc_id"], score=pa.array(-np.expm1(clean)), sentences=pa.array(found, kind))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, sentences {_SPAN}")
