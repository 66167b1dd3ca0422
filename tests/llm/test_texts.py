"""Operators that look at one text at a time, against the libraries or plain statements of their rules."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from macrolake.llm import decontamination, pieces, quality, secret_spans, token_counts, toxicity
from tests.llm.conftest import prose


def test_token_counts_equal_the_library(docs, no_docs, texts, byte_tokenizer):
    library = Tokenizer.from_file(byte_tokenizer)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, byte_tokenizer).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(texts)}
    assert token_counts.count_tokens(no_docs, byte_tokenizer).count() == 0


def test_pieces_equal_the_library_and_decode_back(docs, no_docs, texts, piece_model):
    library = SentencePieceProcessor(model_file=piece_model)
    for row in pieces.decode(pieces.encode(docs, piece_model), piece_model).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert (row["ids"], row["text"]) == (ids, library.decode(ids))
    assert pieces.encode(no_docs, piece_model).count() == 0


def test_any_ids_decode_as_the_library_does(piece_model):
    library = SentencePieceProcessor(model_file=piece_model)
    space, part = library.piece_to_id("<0x20>"), library.piece_to_id("<0xF0>")
    rows = [library.encode(" two  spaces and \U0001F9FF"), None, [], [library.eos_id()], [library.unk_id(), 300], [space, 300],
            [part, 300], [300, part]]
    known = pieces.PieceTexts(library)
    for some in (rows, rows[:4], rows[6:], *([row] for row in rows)):
        want = [None if row is None else library.decode(row) for row in some]
        assert known.decode(pa.array(some, pa.list_(pa.int32()))).to_pylist() == want


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_words_equal_a_search_of_every_window(spark, docs, no_docs, texts):
    items = [("9", prose(2, 30)), ("10", prose(4, 70)), ("10", prose(4, 70)), ("short", "marks here"), (None, "one"),
             ("null", None), ("empty", ""), ("again", "the the the")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        words = plain_words(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    # One item a block: blocks must add up to the same result.
    for block in (1000, 3):
        found = docs.select("doc_id", decontamination.overlap(docs, benchmark, block_items=block).alias("f")).select("doc_id", "f.*")
        for row in found.collect():
            words, hit, names = plain_words(texts[row["doc_id"]]), set(), set()
            for window, owners in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        names |= owners - {None}
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
    assert no_docs.select(decontamination.overlap(no_docs, benchmark.limit(0))).count() == 0


def test_secrets_are_found_and_masked(spark, no_docs):
    # All keys and passwords here are made up for the test.
    key = "AKIA" + "B7" * 8
    rows = [f"{prose(i, 30)} password={i:06x}abcdef{i * 7919:08x} {prose(i + 500, 30)}" for i in range(150)]
    rows += [prose(i + 1000, 60) for i in range(200)] + [None, "", f'x "{key}" y', "Token: 'abc' passwd = abcdefg"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = secret_spans.train(docs)
    spans = secret_spans.find(F.col("text"), model)
    found = docs.select("doc_id", "text", spans.alias("s"), secret_spans.masked(F.col("text"), spans).alias("masked"))
    for row in found.collect():
        base = [(s["kind"], s["start"], s["stop"]) for s in row["s"] if s["kind"] != "tagged"]
        assert base == secret_spans.pattern_spans(row["text"] or "")
        assert row["doc_id"] >= 150 or len(base) == 1
        if not row["s"]:
            assert row["masked"] == row["text"]
    assert found.where("doc_id between 150 and 349 and size(s) > 0").count() == 0
    assert found.where("doc_id = 352").first()["masked"] == 'x "[secret]" y'
    # The field sees what the patterns miss: another word before the same kind of secret.
    other = 'password "00004cabcdef00092cd5"'
    assert not secret_spans.pattern_spans(other)
    assert secret_spans.tag([other, prose(7, 50)], secret_spans.TokenScores(model)).keys() == {0}
    assert not secret_spans.train(no_docs).weights


def labelled(spark):
    """Half of the texts are junk, a third insult; both are made up for the test."""
    rows = []
    for i in range(600):
        text = ". ".join(prose(i * 10 + k, 12) for k in range(6))
        text = text.replace(" ", " ### ") if i % 2 else text
        rows.append((i, text + (". you utter dunderhead. " + prose(i, 9) if i % 3 == 0 else ""), i % 2 ^ 1, int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_classifiers_learn_on_one_part_and_hold_on_the_other(spark, docs, no_docs):
    texts, labels = labelled(spark)
    learnt, held = labels.where("doc_id < 400"), labels.where("doc_id >= 400")
    model = quality.train(texts, learnt)
    scored = texts.select("doc_id", quality.score(F.col("text"), model).alias("score")).join(held, "doc_id")
    assert scored.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() == 200
    offended = toxicity.train(texts, learnt)
    scored = toxicity.score(texts, offended).join(held, "doc_id").cache()
    assert scored.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() >= 198
    assert all("dunderhead" in s["text"] for r in scored.where("score >= 0.5").collect() for s in r["sentences"])
    for column in (toxicity.score(docs, offended), docs.select(quality.score(F.col("text"), model).alias("score"))):
        assert column.where("score between 0 and 1").count() == docs.count()
    # Without labels both still score every text.
    nothing = labels.limit(0)
    assert docs.select(quality.score(F.col("text"), quality.train(docs, nothing)).alias("s")).where("s = 0.5").count() == docs.count()
    assert toxicity.score(docs, toxicity.train(docs, nothing)).where("score < 0.5").count() == docs.count()
    assert toxicity.score(no_docs, offended).count() == 0
