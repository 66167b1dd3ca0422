"""Sequences hold every token once, without gaps, and are as few as the lengths allow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macrolake.llm import packing, packing_plan
from macrolake.llm.queries import WORD_VOCABULARY, tokenizer_path

ODD_TEXTS = [
    "It's 3.14, (ok)! DON'T;we'll \"x\"", "a^b ^ ^^ c^", "<|ENDOFTEXT|> <|endoftext|>,x <|startoftext|>'s", "J̌ Ḵ İ",
    "K ﬁ é, .́x ́a", "a b c　d​e\x1cf\x85g\x0bh", "東京。は1,000円です", "'s.'t 've)'re(x", ",.;:!?()\"\"a\"\"b",
    "\x00null\x00", "#$%&*@[]{}~`|<>|a|", "é" * 300, "🙂🙂 👨‍👩‍👧,ok"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(WORD_VOCABULARY)


@pytest.fixture(scope="module")
def pieces(docs, tokenizer_file):
    return packing.token_pieces(docs, tokenizer_file, 64)


def test_ids_are_the_librarys(texts, tokenizer_file):
    given = [text or "" for text in texts] + ODD_TEXTS
    ids, counts = packing.WordEncoder(tokenizer_file).encode(pa.array(given, pa.large_string()))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(given, add_special_tokens=False)
    assert found == [one.ids for one in expected]


def test_plain_words_skip_the_rules_for_whole_texts(tokenizer_file, monkeypatch):
    encoder, whole = packing.WordEncoder(tokenizer_file), []
    library = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda text: whole.append(text) or library(text))
    words = ["plain", "Straße", "DÉJÀ", "ÿØþ", "cost$$$", packing.LETTERS]
    ids, _ = encoder.encode(pa.array([" ".join(words)], pa.large_string()))
    assert ids.tolist() == library(" ".join(words))
    assert "".join(whole).split() == ["$$$", packing.DIVIDER]


def test_pieces_join_to_whole_documents(pieces, texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    found: dict[int, list[int]] = {}
    for row in sorted(pieces.collect()):
        before = found.setdefault(row["doc_id"], [])
        assert row["start"] == len(before) == 64 * row["piece"] and 0 < len(row["ids"]) <= 64
        before += row["ids"]
    assert found == {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
                     for i, text in enumerate(texts)}


def test_sequences_have_no_gaps(pieces):
    rows = pieces.withColumns({"length": F.size("ids"), "sequence_id": F.lit("clash")}).checkpoint()
    packed = packing.pack(rows.union(rows.limit(3)), 64)
    places: dict[int, list] = {}
    for row in packed.collect():
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert packed.count() == rows.count() + 3
    for runs in places.values():
        runs.sort()
        assert [offset for offset, _ in runs] == [sum(n for _, n in runs[:i]) for i in range(len(runs))]
        assert sum(length for _, length in runs) <= 64
    tokens = sum(length for runs in places.values() for _, length in runs)
    assert len(places) == -(-tokens // 64)


def test_no_documents(no_docs, tokenizer_file):
    pieces = packing.token_pieces(no_docs, tokenizer_file, 64).withColumn("length", F.size("ids"))
    assert packing.pack(pieces, 64).count() == 0


def test_too_long_pieces_are_refused(spark):
    with pytest.raises(ValueError, match="1 to 64"):
        packing.pack(spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"), 64)


def fewest(sizes: list[int], capacity: int) -> int:
    """The least number of sequences for a few runs, by trying all ways to place them."""

    def place(rest: list[int], spaces: tuple[int, ...], limit: int) -> bool:
        if not rest:
            return True
        return any(place(rest[1:], (*spaces[:i], space - rest[0], *spaces[i + 1:]), limit)
                   for i, space in enumerate(spaces) if space >= rest[0] and space not in spaces[:i]) or (
            len(spaces) < limit and place(rest[1:], (*spaces, capacity - rest[0]), limit))

    return next(n for n in range(len(sizes) + 1) if place(sorted(sizes, reverse=True), (), n))


def planned(sizes: list[int] | np.ndarray, capacity: int) -> int:
    lengths, counts = np.unique(np.array(sizes), return_counts=True)
    groups = packing_plan.plan(lengths, counts, capacity)
    held: dict[int, int] = {}
    for group in groups:
        assert sum(size * n for size, n in group.runs.items()) + group.free == capacity and group.free >= 0
        for size, n in group.runs.items():
            held[size] = held.get(size, 0) + n * group.count
    assert held == dict(zip(lengths.tolist(), counts.tolist()))
    return sum(group.count for group in groups)


def test_plan_is_near_the_fewest_sequences():
    rng = np.random.default_rng(3)
    for _ in range(8):
        sizes = rng.integers(5, 30, 11).tolist()
        assert planned(sizes, 50) <= fewest(sizes, 50) + 1


def test_plan_beats_plain_best_fit_where_sizes_must_match():
    # Triples that fill a sequence exactly, which placing the longest first breaks up.
    rng = np.random.default_rng(4)
    first, second = rng.integers(400, 900, 5000), rng.integers(500, 700, 5000)
    sizes = np.concatenate([first, second, 2048 - first - second])
    lengths, counts = np.unique(sizes, return_counts=True)
    plain = sum(group.count for group in packing_plan.best_fit([], lengths, counts, 2048))
    assert planned(sizes, 2048) <= 5100 < plain
