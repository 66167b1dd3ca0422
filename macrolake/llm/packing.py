"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from macrolake.llm import packing_plan
from macrolake.llm.batches import list_array, text_slices, with_columns

# Text whose distinct words are encoded together.
SLICE_BYTES = 1 << 23
# Put between words that are encoded in one call; words holding it are encoded alone.
DIVIDER = "^"
JOINED_WORDS = 2_000
# Text that a tokenizer must encode word by word like as a whole.
SAMPLE = 'Ab1,c. "X"  (y);\tIT\'S <|endoftext|>z dÉjàVu ÀÖØÞßÿ ab$$$ *c& d#%1'
# Letters whose words need no composing, and whose forms do not depend on their neighbours.
LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c) not in "×÷")
ONLY_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class WordEncoder:
    """Token ids of whole texts for vocabularies in which white space always ends a token.

    Each distinct word of some texts is encoded once, and its ids are joined
    back to every place where it stands.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._divider, = self._encode(DIVIDER)
        self._model = self._tokenizer.model
        self._forms = str.maketrans({letter: self._form(letter) for letter in LETTERS})
        if self.encode(pa.array([SAMPLE], pa.large_string()))[0].tolist() != self._encode(SAMPLE):
            raise ValueError("the tokenizer's rules for white space, case or punctuation are not supported")

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _form(self, letter: str) -> str:
        """How a letter is spelled in the vocabulary."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(part for part, _ in splitter.pre_tokenize_str(text)) if splitter else text

    def _encode_letters(self, word: str) -> list[int]:
        """Ids of a word of ``LETTERS``, which the vocabulary's rules leave whole."""
        return [token.id for token in self._model.tokenize(word.translate(self._forms))]

    @staticmethod
    def words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Words of all texts one after another, and where each text's words begin and end.

        ASCII letters and digits are parted from the punctuation beside them, which
        ends a token too, so that fewer words differ.
        """
        parted = pc.replace_substring_regex(texts, r'([a-zA-Z0-9])([,.;:!?()"$#%&*])', r"\1 \2")
        parted = pc.replace_substring_regex(parted, r'([,.;:!?()"$#%&*])([a-zA-Z0-9])', r"\1 \2")
        lists = pc.ascii_split_whitespace(parted)
        bounds = lists.offsets.to_numpy()
        return lists.flatten().dictionary_encode(), bounds - bounds[0]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one after another, and the number of ids of each."""
        # Special tokens keep their case; beyond ASCII, lower-casing and composing characters do not commute.
        plain = pc.and_(pc.string_is_ascii(words), pc.invert(pc.match_substring(words, "<|")))
        coded = pc.if_else(plain, pc.ascii_lower(words), words).dictionary_encode()
        folded, rows = coded.dictionary, coded.indices.to_numpy()
        letters = pc.match_substring_regex(folded, ONLY_LETTERS).to_numpy(zero_copy_only=False)
        alone = letters | pc.match_substring(folded, DIVIDER).to_numpy(zero_copy_only=False)
        texts = np.array(folded.to_pylist(), dtype=object)
        joined = np.flatnonzero(~alone)
        calls = [f" {DIVIDER} ".join(texts[joined[i:i + JOINED_WORDS]]) + f" {DIVIDER}"
                 for i in range(0, len(joined), JOINED_WORDS)]
        ids = [np.array(self._encode(call), np.int32) for call in calls]
        ids = np.concatenate(ids or [np.zeros(0, np.int32)])
        ends = np.flatnonzero(ids == self._divider)
        lengths = np.zeros(len(folded), np.int64)
        lengths[joined] = np.diff(ends, prepend=-1) - 1
        starts = np.zeros(len(folded), np.int64)
        starts[joined] = ends - lengths[joined]
        single = [self._encode_letters(text) if plain else self._encode(text)
                  for text, plain in zip(texts[alone], letters[alone])]
        lengths[alone] = [len(found) for found in single]
        starts[alone] = len(ids) + np.cumsum(lengths[alone]) - lengths[alone]
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(single), np.int32)])
        return spread(ids, starts[rows], lengths[rows]), lengths[rows]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        words, bounds = self.words(texts)
        ids, lengths = self._word_ids(words.dictionary)
        places = words.indices.to_numpy()
        starts, counts = (np.cumsum(lengths) - lengths)[places], lengths[places]
        return spread(ids, starts, counts), np.diff(np.concatenate(([0], np.cumsum(counts)))[bounds])


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int = 0) -> DataFrame:
    """Token ids of each whole text, ended by ``end_id`` and cut into pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece) and ``ids``, at least one row for each row of ``docs``;
    other columns are ignored. No special tokens are added but ``end_id``. A
    null or empty text is the end id alone. Only the last piece of a document
    is shorter than ``size``. ``tokenizer_file`` must be readable wherever
    tasks run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for rows, texts in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            pieces = -(-counts // size)
            owner = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lengths = np.minimum(size, counts[owner] - piece * size)
            yield with_columns(rows.take(pa.array(owner)), ["doc_id"], piece=pa.array(piece, pa.int32()),
                               start=pa.array(piece * size), ids=list_array(ids, lengths))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, ids array<int>")


def _slots(groups: list[packing_plan.Group]) -> dict[str, np.ndarray]:
    """Where the runs of each length go, by their number within the length.

    One row for each length in each group of equal sequences: runs ``rank``
    and on, ``each`` to a sequence, beginning at sequence ``sequence`` and at
    ``offset`` within it.
    """
    rows, sequence = [], 0
    for group in groups:
        offset = 0
        for length, each in sorted(group.runs.items(), reverse=True):
            rows.append((length, group.count * each, each, sequence, offset))
            offset += length * each
        sequence += group.count
    length, runs, each, first, offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    before = np.cumsum(runs) - runs
    new = np.searchsorted(length, length)
    return {"length": length, "rank": before - before[new], "each": each, "sequence": first, "offset": offset}


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Put pieces of 1 to ``size`` tokens into as few sequences of at most ``size`` tokens as possible.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``; each row is kept with
    all its columns and gets ``sequence_id`` and ``offset``, which replace
    columns of these names. A sequence has no gaps. It reads its input twice,
    which must give the same rows both times: pass a written table. Repeated
    rows are packed like others. An empty table gives no rows.

    Only the histogram of lengths, at most ``size`` numbers, reaches the
    driver, and a plan of a few thousand rows goes back. Pieces of equal length
    are numbered in shares, so a length that most pieces have is no hot key.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    counts = shared.groupBy("length", "_share").agg(F.count("*").alias("_runs"))
    histogram = counts.groupBy("length").agg(F.sum("_runs").alias("runs")).orderBy("length").toPandas()
    lengths, runs = histogram["length"].to_numpy(np.int64), histogram["runs"].to_numpy(np.int64)
    if len(lengths) and not 1 <= lengths[0] <= lengths[-1] <= size:
        raise ValueError(f"pieces must have 1 to {size} tokens")
    slots = spark.sparkContext.broadcast(_slots(packing_plan.plan(lengths, runs, size)))

    before = F.sum("_runs").over(Window.partitionBy("length").orderBy("_share")) - F.col("_runs")
    within = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    ranked = (shared.withColumn("_place", F.row_number().over(within) - 1)
              .join(counts.select("length", "_share", before.alias("_before")), ["length", "_share"])
              .withColumn("_rank", F.col("_before") + F.col("_place"))
              .select(*names, "_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = slots.value
        # A length and a rank as one number that sorts like the two.
        joint = lambda length, rank: (length.astype(np.int64) << 48) + rank
        firsts = joint(plan["length"], plan["rank"])
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
            row = np.searchsorted(firsts, joint(length, rank), side="right") - 1
            nth, each = rank - plan["rank"][row], plan["each"][row]
            yield with_columns(batch, names, sequence_id=pa.array(plan["sequence"][row] + nth // each),
                               offset=pa.array(plan["offset"][row] + nth % each * length))

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(place, StructType(pieces.schema.fields + added))
