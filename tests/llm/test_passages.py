"""Repeated passages against a search of all texts for every run of words."""

from __future__ import annotations

import random

import pytest

from macrolake.llm import repeated_passages
from tests.llm.conftest import prose
from tests.llm.test_texts import plain_words

SHORTEST = 50 - repeated_passages.EDGE_WORDS


def sharing(texts: list[str | None], size: int) -> set[int]:
    """Texts with a run of ``size`` words that another text has."""
    holders: dict[tuple, set[int]] = {}
    for i, text in enumerate(texts):
        words = plain_words(text)
        for k in range(len(words) - size + 1):
            holders.setdefault(tuple(words[k:k + size]), set()).add(i)
    return {i for own in holders.values() if len(own) > 1 for i in own}


@pytest.mark.parametrize("shared_words", [30, 40, 50, 51, 60])
def test_every_passage_of_the_stated_length_is_found(spark, shared_words):
    rng = random.Random(shared_words)
    texts = []
    for i in range(300):
        passage = prose(10_000 + i, shared_words)
        texts += [f"{prose(2 * i + k, rng.randrange(40))} {passage} {prose(5000 + 2 * i + k, rng.randrange(40))}" for k in (0, 1)]
    # Texts of one or two words repeated, and passages of them inside other text.
    texts += ["no " * shared_words, f"{prose(1, 9)} {'no ' * shared_words}", "so it " * shared_words,
              f"{'so it ' * shared_words} {prose(2, 9)}", "", None]
    rows = repeated_passages.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {row["doc_id"] for row in rows}
    assert sharing(texts, 50) <= got <= sharing(texts, repeated_passages.CHUNKS)
    for row in rows:
        for passage in row["passages"]:
            words = plain_words(passage["text"])
            assert len(words) == passage["n_words"] >= SHORTEST
            assert " ".join(words) in " ".join(plain_words(texts[row["doc_id"]]))
            assert passage["first_doc_id"] <= row["doc_id"]


def test_too_short_a_passage_is_refused(no_docs):
    with pytest.raises(ValueError):
        repeated_passages.find(no_docs, min_words=30)
