"""Importance weights and draws equal a plain count over the same texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from macrolake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None, order: int) -> list[int]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500
            for n in range(1, order + 1) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame([(0, "the  naïve END"), (1, None), (2, "東京 the the")], "item_id long, text string")


@pytest.mark.parametrize("order", [1, 3])
def test_weights_equal_plain_counts(docs, texts, target, order):
    source, wanted = Counter(), Counter()
    for text in texts:
        source.update(runs(text, order))
    for row in target.collect():
        wanted.update(runs(row["text"], order))
    total = lambda counts: sum(counts.values()) + 500

    def gain(bucket: int) -> int:
        return math.floor(1000 * math.log((wanted[bucket] + 1) * total(source) / ((source[bucket] + 1) * total(wanted))))

    found = {row["doc_id"]: row for row in resampling.weigh(docs, target, order, 500).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        features = runs(text, order)
        assert (found[i]["n_features"], found[i]["weight"]) == (len(features), sum(map(gain, features)))
        assert found[i]["n_words"] == len(runs(text, 1))


def test_draw_takes_the_highest_scores(spark):
    rows = [(i // 2 if i < 20 else i, i % 40, i % 40, (i % 7) * 100) for i in range(3000)]
    weighted = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long").repartition(5)
    drawn = resampling.resample(weighted, percent=10, min_words=20, seed=7).collect()
    assert len(drawn) == len(rows)
    for row in drawn:
        number = int(hashlib.sha256(f"7:{row['doc_id']}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))
        assert row["score"] == row["weight"] + noise
    able = sorted((-row["score"], row["doc_id"]) for row in drawn if row["n_words"] >= 20)
    ranked = sorted((row["rank"], -row["score"], row["doc_id"]) for row in drawn if row["rank"] is not None)
    assert [rank for rank, *_ in ranked] == list(range(1, len(able) // 10 + 1))
    assert [tuple(rest) for _, *rest in ranked] == able[:len(ranked)]


def test_no_documents_and_no_target(docs, no_docs, target):
    assert resampling.resample(resampling.weigh(no_docs, target), 10, 20, 1).count() == 0
    assert resampling.weigh(docs, no_docs).count() == docs.count()
