"""Secret scans: fixed patterns, widened by a linear-chain conditional random field.

The patterns find keyed values, access keys and long hexadecimal strings. The
field learns from their matches how secrets look and what stands around them,
tags every token as outside a secret, its begin or its inside, and so finds
secrets in places that the patterns do not cover.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import text_slices

# Fitting reads at most this many documents, and from each at most so many stretches of tokens;
# features seen less than LEAST_USES times are left out.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_STRETCHES = 4
STRETCH = 25

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Any text with a match of ASSIGN holds one of these, lower-cased.
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "tagged")

TOKEN = re.compile(r"[^\W_]+|[^\s]")
# Where a token stands next to another, as seen from the tagged one.
PLACES = (-3, -2, -1, 1)
REMEMBERED_TOKENS = 200_000
LEAST_USES = 3
_SPANS = "array<struct<kind: string, start: long, stop: long>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches as kind, start and end in code points, by start and then by kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_parts(text: str) -> list[tuple[int, int]]:
    """The secrets themselves within pattern matches, without the words that announce them."""
    parts = []
    for kind, start, stop in pattern_spans(text):
        parts.append(ASSIGN.match(text, start).span(2) if kind == "assign" else (start, stop))
    return parts


def shape(token: str) -> str:
    """How a token looks: its characters' kinds in order, and roughly how long it is."""
    if token.isalpha():
        kinds = "a" if token.islower() else "A" if token.isupper() else "Aa" if token[1:].islower() else "aA"
    else:
        kinds = re.sub(r"(.)\1+", r"\1", "".join(
            "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token[:64]))
    return f"{kinds if len(kinds) < 5 else 'mixed'}/{min(len(token), 40).bit_length()}"


def own_features(token: str) -> list[str]:
    digits = 0 if token.isalpha() else sum(map(token.count, "0123456789"))
    size = min(len(token), 40) // 4
    return [f"shape {shape(token)}", f"digits {digits * 4 // len(token)}/{size}",
            f"hexadecimal {not token.strip('0123456789abcdefABCDEF')}/{digits > 0}/{size}"]


def neighbour_feature(token: str) -> str:
    return token.lower() if len(token) <= 12 and (token.isalpha() or len(token) == 1) else f"shape {shape(token)}"


def file_feature(text: str) -> str:
    """What kind of file a text looks like: how much of it is markup and code punctuation."""
    marks = sum(map(text.count, "{}[]();=<>"))
    return f"file {min(int(marks * 200 / (len(text) + 1)), 8).bit_length()}"


@dataclass
class TokenField:
    """Weights of each feature for the tags outside, begin and inside, and of each pair of tags."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    moves: np.ndarray = field(default_factory=lambda: np.zeros((3, 3)))

    def total(self, features: list[str]) -> np.ndarray:
        return sum((self.weights[f] for f in features if f in self.weights), np.zeros(3))


class TokenScores(dict):
    """Scores of distinct tokens: tagged itself, then as seen from a token at each of PLACES.

    Row 0 stands for the gap between texts, which is never inside a secret.
    """

    def __init__(self, model: TokenField) -> None:
        super().__init__()
        self.model = model
        self.near: dict[str, np.ndarray] = {}
        for name, weight in model.weights.items():
            if name.startswith("at "):
                _, place, near = name.split(" ", 2)
                self.near.setdefault(near, np.zeros((len(PLACES), 3)))[PLACES.index(int(place))] = weight
        self.table = np.zeros((1024, 1 + len(PLACES), 3), np.float32)
        self.table[0, 0, 1:] = -1e6
        self.size = 1

    def __missing__(self, token: str) -> int:
        if self.size == len(self.table):
            self.table = np.concatenate((self.table, np.zeros_like(self.table)))
        self.table[self.size, 0] = self.model.total(own_features(token))
        near = self.near.get(neighbour_feature(token))
        if near is not None:
            self.table[self.size, 1:] = near
        self[token] = self.size
        self.size += 1
        return self.size - 1


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi decoding of one stretch that lies between tokens outside any secret."""
    best, steps = moves[0] + scores[0], []
    for row in scores[1:]:
        paths = best[:, None] + moves
        steps.append(paths.argmax(0))
        best = paths.max(0) + row
    tags = [int((best + moves[:, 0]).argmax())]
    for step in reversed(steps):
        tags.append(int(step[tags[-1]]))
    return np.array(tags[::-1])


def tag(texts: list[str], known: TokenScores) -> dict[int, np.ndarray]:
    """Tags of all tokens of the texts that hold a secret, by the text's number.

    Decoding is exact. Where even the best tags around a token cannot make up
    for tagging it as part of a secret, it is outside on the best path; only
    the stretches between such tokens are left to decode.
    """
    if not known.model.weights:
        return {}
    rows, first, files = [0] * 3, [], []
    for text in texts:
        first.append(len(rows))
        rows.extend(map(known.__getitem__, TOKEN.findall(text)))
        files.append(known.model.total([file_feature(text)]))
        rows.extend((0, 0, 0))
    at, moves = np.array(rows), known.model.moves
    scores = known.table[at, 0].copy()
    for k, place in enumerate(PLACES, 1):
        scores += np.roll(known.table[at, k], -place, axis=0)
    scores += np.repeat(np.array([np.zeros(3), *files], np.float32), np.diff([0, *first, len(rows)]), axis=0)
    # The most that any tags on both sides add to a secret's tag over the tag outside.
    bonus = max((moves[:, [tag]] + moves[[tag]] - moves[:, [0]] - moves[[0]]).max() for tag in (1, 2))
    open_at = np.flatnonzero((scores[:, 1:].max(1) - scores[:, 0] + bonus > 0) & (at > 0))
    found: dict[int, np.ndarray] = {}
    for stretch in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1) if len(open_at) else ():
        tags = best_tags(scores[stretch], moves)
        if tags.any():
            text = int(np.searchsorted(first, stretch[0], side="right")) - 1
            end = first[text + 1] - 3 if text + 1 < len(first) else len(rows) - 3
            found.setdefault(text, np.zeros(end - first[text], np.int8))[stretch - first[text]] = tags
    return found


def tagged_spans(text: str, tags: np.ndarray) -> list[tuple[int, int]]:
    """Tagged secrets as character spans; a secret's tokens touch each other."""
    spans: list[tuple[int, int]] = []
    for token, kind in zip(TOKEN.finditer(text), tags):
        if kind == 2 and spans and spans[-1][1] == token.start():
            spans[-1] = spans[-1][0], token.end()
        elif kind:
            spans.append(token.span())
    return spans


def training_stretches(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """Features and tags of tokens around pattern matches, or else from the start of a text."""
    tokens = list(TOKEN.finditer(text))
    tags = np.zeros(len(tokens), int)
    starts = np.array([t.start() for t in tokens], int)
    for start, stop in secret_parts(text):
        a, b = np.searchsorted(starts, (start, stop))
        tags[a:b] = 2
        tags[a:a + 1] = 1
    centres = np.flatnonzero(tags == 1)[:MAX_STRETCHES]
    file = file_feature(text)
    for centre in centres if len(centres) else [STRETCH] if tokens else []:
        low, high = max(0, centre - STRETCH), min(len(tokens), centre + STRETCH)
        features = []
        for i in range(low, high):
            near = [f"at {p} {neighbour_feature(tokens[i + p][0])}" for p in PLACES if 0 <= i + p < len(tokens)]
            features.append("\t".join([*own_features(tokens[i][0]), *near, file]))
        yield features, tags[low:high].tolist()


def train(docs: DataFrame, max_rows: int = MAX_TRAINING_DOCUMENTS) -> TokenField:
    """Fit the field to pattern matches in at most ``max_rows`` documents, chosen by a hash of their id.

    Without any match there, nothing is learnt and only the patterns apply.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            # One clean text in ten is enough to learn what ordinary text looks like.
            kept = [s for i, text in enumerate(texts.to_pylist()) if i % 10 == 0 or pattern_spans(text)
                    for s in training_stretches(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in kept], pa.list_(pa.string())), pa.array([t for _, t in kept], pa.list_(pa.int32()))],
                ["features", "tags"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).distinct()
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
            .mapInArrow(stretches, "features array<string>, tags array<int>").collect())
    return fit(sorted((r["features"], r["tags"]) for r in rows))


def fit(stretches: list[tuple[list[str], list[int]]], steps: int = 100, rate: float = 0.1,
        decay: float = 1e-3) -> TokenField:
    """Maximise the likelihood of the tags by Adam, with sums over all paths from forward and backward passes."""
    if not any(any(tags) for _, tags in stretches):
        return TokenField()
    uses = Counter(name for rows, _ in stretches for row in rows for name in row.split("\t"))
    names = {name: i for i, name in enumerate(sorted(n for n, count in uses.items() if count >= LEAST_USES))}
    size, longest = len(stretches), max(len(tags) for _, tags in stretches)
    tags = np.zeros((size, longest), int)
    inside = np.zeros((size, longest), bool)
    tokens, features = [], []
    for i, (rows, own) in enumerate(stretches):
        tags[i, :len(own)], inside[i, :len(own)] = own, True
        for j, row in enumerate(rows):
            ids = [names[name] for name in row.split("\t") if name in names]
            features += ids
            tokens += [i * longest + j] * len(ids)
    features, tokens = np.array(features), np.array(tokens)
    target = np.eye(3)[tags] * inside[..., None]
    both = inside[:, 1:] & inside[:, :-1]
    pairs = np.zeros((3, 3))
    np.add.at(pairs, (tags[:, :-1][both], tags[:, 1:][both]), 1)

    point = np.zeros((len(names) + 3, 3))
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        weights, moves = point[:-3], point[-3:]
        scores = np.stack([np.bincount(tokens, weights[features, k], size * longest) for k in range(3)], -1)
        potential = np.exp(np.clip(scores.reshape(size, longest, 3), -30, 30))
        potential[~inside] = 1.0
        links = np.exp(moves)
        forward, backward = np.ones((longest, size, 3)), np.ones((longest, size, 3))
        forward[0] = potential[:, 0] / potential[:, 0].sum(1, keepdims=True)
        for t in range(1, longest):
            now = (forward[t - 1] @ links) * potential[:, t]
            forward[t] = np.where(inside[:, t, None], now / now.sum(1, keepdims=True), forward[t - 1])
        for t in range(longest - 2, -1, -1):
            now = (backward[t + 1] * potential[:, t + 1]) @ links.T
            backward[t] = np.where(inside[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)
        chance = forward * backward
        chance = (chance / chance.sum(2, keepdims=True)).transpose(1, 0, 2) * inside[..., None]
        joint = forward[:-1, :, :, None] * links * (potential[:, 1:].transpose(1, 0, 2) * backward[1:])[:, :, None, :]
        joint = (joint / joint.sum((2, 3), keepdims=True))[both.T].sum(0)
        miss = (target - chance).reshape(-1, 3)
        gradient = np.concatenate((
            np.stack([np.bincount(features, miss[tokens, k], len(names)) for k in range(3)], -1), pairs - joint))
        gradient = gradient / size - decay * point
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        point += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return TokenField({name: point[i] for name, i in names.items()}, point[-3:])


def find(text: Column, model: TokenField) -> Column:
    """A column of the secrets in a text: kind, start and end (code points, end exclusive).

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns and
    ``tagged`` for what the field adds beside them. Spans are ordered by start
    and then by kind. A null or empty text has none.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    @F.arrow_udf(_SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = TokenScores(model)
        for column in batches:
            found: list[list[tuple]] = []
            for _, texts in text_slices([pa.RecordBatch.from_arrays([column], ["text"])]):
                if known.size > REMEMBERED_TOKENS:
                    known = TokenScores(model)
                strings = texts.to_pylist()
                spans = [pattern_spans(text) for text in strings]
                for i, tags in tag(strings, known).items():
                    base = list(spans[i])
                    spans[i] += [("tagged", a, b) for a, b in tagged_spans(strings[i], tags)
                                 if not any(a < stop and start < b for _, start, stop in base)]
                    spans[i].sort(key=lambda s: (s[1], KINDS.index(s[0])))
                found += spans
            yield pa.array([[{"kind": k, "start": a, "stop": b} for k, a, b in spans] for spans in found], kinds)

    return scan(text)


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every found secret replaced; overlapping spans are replaced together."""

    @F.arrow_udf("string")
    def hide(texts: pa.Array, found: pa.Array) -> pa.Array:
        hidden = []
        for text, places in zip(texts.to_pylist(), found.to_pylist()):
            if text and places:
                parts, end = [], 0
                for place in places:
                    if place["start"] >= end:
                        parts += [text[end:place["start"]], mask]
                    end = max(end, place["stop"])
                text = "".join([*parts, text[end:]])
            hidden.append(text)
        return pa.array(hidden, pa.string())

    return hide(text, spans)
