"""Operators that compare texts or vectors with each other, against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from macrolake.llm import backoff_scores, corpus_counts, graph, near_texts, near_vectors, queries, repeated_passages
from tests.llm.conftest import prose
from tests.llm.test_texts import plain_words


def components(nodes, linked) -> dict:
    found = {}
    for node in sorted(nodes):
        queue = [node] if node not in found else []
        while queue:
            one = queue.pop()
            if one not in found:
                found[one] = node
                queue += [other for other in nodes if other not in found and linked(one, other)]
    return found


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_texts_equal_a_comparison_of_all_pairs(spark, docs, no_docs, texts, monkeypatch):
    # Many near copies of one text, and small buckets, so that buckets are split.
    monkeypatch.setattr(near_texts, "BUCKET_ROWS", 20)
    rows = list(enumerate(texts))
    for i in range(60):
        words = prose(50, 150).split()
        words[i * 2] = f"w{i}"
        rows.append((100 + i, " ".join(words)))
    sets = {i: frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := plain_words(t)) else frozenset()
            for i, t in rows}
    linked = lambda a, b: a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0
    classes = components(sets, linked)
    got = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {
        i: (classes[i], sum(linked(i, j) for j in sets)) for i in sets}
    assert near_texts.near_duplicates(docs).count() == len(texts)
    assert near_texts.near_duplicates(no_docs).count() == 0


def test_texts_in_often_split_buckets_get_more_runs(spark, monkeypatch):
    # All texts share a third of their words in a row, so that buckets are split again and again.
    monkeypatch.setattr(near_texts, "BUCKET_ROWS", 5)
    runs, depths, candidates = [], [], near_texts._candidates

    def noted(texts, threshold, some):
        found, levels = candidates(texts, threshold, some)
        runs.append(some)
        depths.append(len(levels) + 1)
        return found, levels

    monkeypatch.setattr(near_texts, "_candidates", noted)
    rows = [(i, f"{prose(1, 50)} {prose(100 + i, 70)}") for i in range(300)]
    near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count()
    assert depths[0] > 3 and runs[-1].stop >= near_texts.runs_for(max(depths), 0.8, 0.9995)


def test_runs_keep_pairs_together_through_many_steps():
    rng, pairs, steps = np.random.default_rng(9), 20_000, 7
    left = rng.integers(0, 2**16, (pairs, near_texts.SKETCH), dtype=np.uint16)
    right = np.where(rng.random(left.shape) < 0.8, left, left + np.uint16(1))
    met = np.zeros(pairs, bool)
    for run in range(near_texts.runs_for(steps, 0.8, 0.9995)):
        # Common buckets of each pair; each pair starts on a path of its own.
        owner, paths = np.arange(pairs), near_texts.mix(np.arange(pairs, dtype=np.uint64) + np.uint64(run * pairs))
        for turn in range(steps):
            both = [near_texts._steps(paths, side[owner], turn, 0.8) for side in (left, right)]
            same = [(taken[a == b], a[a == b]) for (taken, a), (_, b) in zip(*both)]
            owner, paths = np.concatenate([owner[t] for t, _ in same]), np.concatenate([p for _, p in same])
        met[owner] = True
    assert (~met).mean() <= 0.001


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    vectors = [*base, *(base[:40] + rng.normal(size=(40, 16)) * 0.03), *(base[0] + rng.normal(size=(60, 16)) * 0.02), base[5]]
    rows = [(i, [float(x) for x in v], i % 2 if i < 150 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    unit = {i: (label, np.array(v) / np.linalg.norm(v)) for i, v, label in rows[:len(vectors)]}
    linked = lambda a, b: (a != b and a in unit and b in unit and unit[a][0] == unit[b][0]
                           and unit[a][1] @ unit[b][1] >= 0.98)
    ids = [r[0] for r in rows]
    classes = components(ids, linked)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r["vec_id"]: (r["component_id"], r["n_links"]) for r in near_vectors.near_duplicates(table).collect()} == {
        i: (classes[i], sum(linked(i, j) for j in ids)) for i in ids}
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0


def test_separate_pairs_beside_a_large_group_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "MAX_STARTS", 1)
    rng = np.random.default_rng(5)
    alone, centre = rng.normal(size=(3000, 64)), rng.normal(size=64)
    vectors = np.concatenate([alone, alone[:300] + rng.normal(size=(300, 64)) * 0.1, centre + rng.normal(size=(700, 64)) * 0.05])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.98).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {row["vec_id"]: row["n_links"] for row in near_vectors.near_duplicates(table).collect()}
    assert [i for i, n in enumerate(expected) if got[i] != n] == []


def test_rare_pairs_are_found_without_comparing_all(spark, monkeypatch):
    within = near_vectors.links_within

    def some_only(members, compare, *rows):
        assert not rows, "all vectors of a label were compared"
        return within(members, compare)

    monkeypatch.setattr(near_vectors, "links_within", some_only)
    rng = np.random.default_rng(8)
    alone = rng.normal(size=(12_000, 64))
    vectors = np.concatenate([alone, alone[:100] + rng.normal(size=(100, 64)) * 0.15])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {row["vec_id"] for row in near_vectors.near_duplicates(table).collect() if row["n_links"] == 1}
    expected = {*range(100), *range(12_000, 12_100)}
    assert got <= expected and len(got) >= 0.98 * len(expected)


def test_totals_of_a_corpus_pass_32_bits(spark):
    docs = spark.createDataFrame([(i, "a") for i in range(4)], "id long, text string")
    keys_of = lambda ids, texts: (np.array([5], np.uint64), np.array([3_000_000_000]), np.zeros(0, np.int64))
    finish = lambda ids, texts, counts, _: pa.RecordBatch.from_arrays([pa.array([int(counts[0])])], ["total"])
    totals = corpus_counts.with_totals(docs.repartition(2), keys_of, finish, "total long").collect()
    assert {row["total"] for row in totals} == {6_000_000_000}


def test_sorted_keys_travel_in_fewer_bytes():
    keys = np.sort(np.random.default_rng(3).integers(0, 2**63, 1 << 18, dtype=np.uint64))
    steps = np.diff(keys, prepend=np.uint64(0))
    packed = corpus_counts.pack(steps)
    assert (np.cumsum(corpus_counts.unpack(packed, len(keys), np.uint64)) == keys).all()
    assert len(packed) < 6.5 * len(keys)


def test_scores_equal_counts_of_all_other_texts(docs, no_docs, texts):
    words = [plain_words(t) for t in texts]
    ones, twos = Counter(), Counter()
    for own in words:
        ones.update(own)
        twos.update(zip(own, own[1:]))
    for row in backoff_scores.score(docs).collect():
        own = words[row["doc_id"]]
        mine, pairs, expected = Counter(own), Counter(zip(own, own[1:])), 0.0
        rest = max(sum(ones.values()) - len(own), 1)
        for before, word in zip([None, *own], own):
            if both := twos[before, word] - pairs[before, word]:
                expected += math.log(both / (ones[before] - mine[before]))
            else:
                alone = ones[word] - mine[word]
                expected += math.log(0.4) + (math.log(alone / rest) if alone else math.log(0.4 / rest))
        assert row["n_words"] == len(own) and math.isclose(row["log_score"], expected, rel_tol=1e-9, abs_tol=1e-9)
    assert backoff_scores.score(no_docs).count() == 0


def test_document_scores_look_two_words_back(spark, tmp_path):
    texts = ["a b c d a b e", "a b c x b d", "x b c a b c", "b d a b e e"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    grams = lambda words: Counter(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for row in queries.document_scores(spark, str(tmp_path)).collect():
        others = sum((grams(t.split()) for i, t in enumerate(texts) if i != row["doc_id"]), Counter())
        others[()] = sum(len(t.split()) for i, t in enumerate(texts) if i != row["doc_id"])
        words, expected = texts[row["doc_id"]].split(), 0.0
        for i in range(len(words)):
            for back in (2, 1, 0):
                seen = tuple(words[i - back:i + 1]) if i >= back else None
                if others[seen]:
                    expected += math.log(others[seen] / others[seen[:-1]]) + (2 - back) * math.log(0.4)
                    break
        assert math.isclose(row["log_score"], expected, rel_tol=1e-9)


def test_repeated_passages_are_found_after_insertions(docs, no_docs):
    # Texts 5 to 7 are copies or nearly, 14 and 15 share their last 70 words in another case.
    got = {r["doc_id"]: r for r in repeated_passages.find(docs).collect()}
    assert got.keys() >= {5, 6, 7, 14, 15} and not got.keys() & {0, 1, 2, 3, 4, 8, 12}
    assert got[5]["n_removable"] == 0 and got[15]["n_removable"] > 0
    assert got[15]["passages"][0]["first_doc_id"] == 14
    assert repeated_passages.find(no_docs).count() == 0
