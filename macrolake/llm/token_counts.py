"""Token counts of whole texts under a byte-level BPE vocabulary.

Most words of a text are single tokens. Which vocabulary strings encode alone
as one token is proved once, by encoding each of them; words found among those
count as one, and only the other distinct words go through the BPE merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Set

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from macrolake.llm.batches import text_slices, with_columns

# The published split pattern of byte-level BPE vocabularies of this family.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# No word of the pattern goes on from other characters into white space, so a
# text may be cut into chunks there: white space, then all up to the next.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CUT = re.compile(r"(?<=[A-Za-z]) ")
BLOCK_CHARS = 1 << 16

# Distinct chunks whose counts a task remembers; others are counted each time.
REMEMBERED_CHUNKS = 1_000_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes, alone, as exactly their own token."""
    strings = {}
    for ident in range(tokenizer.get_vocab_size(with_added_tokens=False)):
        string = tokenizer.decode([ident], skip_special_tokens=False)
        if string and "�" not in string:
            strings[string] = ident
    encoded = tokenizer.encode_batch(list(strings), add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if e.ids == [strings[s]] and SPLIT.fullmatch(s))


class ChunkSizes(dict):
    """Tokens in each chunk: one for a word that is a whole token, the merged length for another."""

    def __init__(self, tokenizer: Tokenizer, whole: Set[str]) -> None:
        super().__init__()
        self._tokenizer, self._whole = tokenizer, whole

    def __missing__(self, chunk: str) -> int:
        words = SPLIT.findall(chunk)
        rest = [word for word in words if word not in self._whole]
        size = len(words) - len(rest)
        size += sum(len(self._tokenizer.encode(word, add_special_tokens=False).ids) for word in rest)
        if len(self) < REMEMBERED_CHUNKS:
            self[chunk] = size
        return size


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a long text into pieces whose words are those of the whole text."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def added_tokens(tokenizer_json: str) -> re.Pattern | None:
    """A pattern for the special strings that count as one token inside a text."""
    contents = []
    for token in json.loads(tokenizer_json)["added_tokens"]:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"special token {token['content']!r} needs context that is not supported")
        contents.append(re.escape(token["content"]))
    return re.compile("|".join(sorted(contents, key=len, reverse=True))) if contents else None


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count bytes and tokens of each whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row for each
    row of ``docs``; other columns are ignored. No tokens are added around a
    text. A null or empty text has 0 bytes and 0 tokens. ``tokenizer_file``
    must be readable wherever tasks run.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(Tokenizer.from_file(tokenizer_file)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        special = added_tokens(tokenizer.to_str())
        sizes = ChunkSizes(tokenizer, whole.value)

        def tokens(text: str) -> int:
            parts = special.split(text) if special else [text]
            chunks = (CHUNK.findall(block) for part in parts for block in blocks(part))
            return len(parts) - 1 + sum(sum(map(sizes.__getitem__, found)) for found in chunks)

        for rows, texts in text_slices(batches):
            yield with_columns(rows, ["doc_id"], n_bytes=pc.binary_length(texts).cast(pa.int64()),
                               n_tokens=pa.array([tokens(t) for t in texts.to_pylist()], pa.int64()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
