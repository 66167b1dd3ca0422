"""Small documents that the tests build: ordinary, odd, copied and nearly copied ones."""

from __future__ import annotations

import random

import pytest

from macrolake.llm.queries import tokenizer_path

# Columns that operators use inside must not clash with those of the documents.
SCHEMA = "doc_id long, text string, id long, component long, score double, n string, label string"


def prose(seed: int, words: int) -> str:
    """Invented words; equal seeds give equal texts."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bdfglmnprst") for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    long = prose(1, 30_000)
    near = prose(2, 200).split()
    near[100] = "changed"
    return [None, "", " \n\t ", "one", "a  b ", prose(2, 200), prose(2, 200), " ".join(near), long, "x" * 5000,
            "▁ marks ▁▁ here", "<|endoftext|> told <s> </s>", "naïve Ünïcode ﬁ 東京    end\r\n", "é" * 40,
            prose(3, 60) + ". " + prose(4, 70), prose(5, 40) + "! " + prose(4, 70).upper(), "the the the " * 40]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, 7, 0.5, "n", "l") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path("piece_bpe_32k.model")
