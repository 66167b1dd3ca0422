"""Near-duplicate texts: a chosen-path join on the Jaccard similarity of word shingles.

Each text is a set of shingles, kept as a sketch of minimum hashes. A run puts
texts that share one sampled minimum into one bucket. Small buckets are
compared pair by pair; large ones are split again on further sampled minima,
after texts close to the bucket's pivot are linked with it. Runs repeat until
pairs at the threshold are found with the wanted recall. All texts that are
connected this way are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import gathered, group_starts, key_groups, list_array, text_slices
from macrolake.llm.graph import connected_components, links_within, saved
from macrolake.llm.words import mix, shingles, words_of

SKETCH = 64
BUCKET_ROWS = 400
# Steps that the first runs allow for: one, and two splits of a bucket.
FIRST_STEPS = 3
# Four standard errors of a similarity estimated from a sketch, at the similarity 0.8.
MARGIN = 4 * math.sqrt(0.8 * 0.2 / SKETCH)

_FACTORS = np.random.default_rng(7).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)


def _sketches(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of shingles, 16 bits of the smallest hash under each of SKETCH hash functions."""
    found = np.empty((len(starts), SKETCH), np.uint16)
    for k, factor in enumerate(_FACTORS):
        found[:, k] = mix(np.minimum.reduceat(values * factor, starts)) >> np.uint64(48)
    return found


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Of each text with words: a digest of its shingles and their sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            values, owner = shingles(words_of(texts), size)
            if len(values):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                first = np.add.reduceat(mix(values), starts).view(np.int64)
                second = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(owner[starts])), pa.array(first), pa.array(second),
                     _binary(_sketches(values, starts))], ["id", "first", "second", "sketch"])

    return (docs.select(F.col("doc_id").cast("long").alias("id"), "text")
            .mapInArrow(run, "id long, first long, second long, sketch binary"))


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of an array as one binary value."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _sketch_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SKETCH)


def _steps(paths: np.ndarray, sketches: np.ndarray, turn: int, threshold: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """The next buckets of rows: of which rows, and their paths.

    Rows on one path sample the same places of their sketches: one, and at
    times a second, so that texts at the threshold stay together on average.
    """
    seed = mix(paths ^ np.uint64(turn))
    steps = []
    for extra in (0, 1):
        place = (mix(seed + np.uint64(extra)) % np.uint64(SKETCH)).astype(int)
        taken = np.flatnonzero((seed >> np.uint64(11)) / 2.0**53 < 1 / threshold - 1) if extra else np.arange(len(paths))
        value = sketches[taken, place[taken]].astype(np.uint64)
        steps.append((taken, mix(mix(paths[taken] + np.uint64(extra)) ^ (value + place[taken].astype(np.uint64) * np.uint64(65537)))))
    return steps


def runs_for(steps: int, threshold: float, recall: float) -> int:
    """How many runs connect a pair at the threshold with the chance ``recall`` if buckets take so many steps.

    A pair is lost in a run once none of its common buckets' next ones is common,
    so each step needs more runs. The sketches of such a pair agree in more or
    fewer places by chance, which counts too.
    """
    places = np.arange(SKETCH + 1)
    weights = np.array([math.comb(SKETCH, k) * threshold**k * (1 - threshold)**(SKETCH - k) for k in places.tolist()])
    together = np.ones(SKETCH + 1)
    for _ in range(steps):
        met = together * places / SKETCH
        together = 1 - (1 - met) * (1 - (1 / threshold - 1) * met)
    runs = 1
    while weights @ (1 - together)**runs > 1 - recall:
        runs += 1
    return runs


def _connected(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Edges of as many runs as each text needs for the steps that its buckets took."""
    done, wanted, edges = 0, runs_for(FIRST_STEPS, threshold, recall), None
    while True:
        found, levels = _candidates(texts, threshold, range(done, wanted))
        edges, done = edges.union(found) if edges else found, wanted
        # Only texts in buckets that were split too often need more runs, and they meet each other there.
        deep = [rows for steps, rows in enumerate(levels, 2) if runs_for(steps, threshold, recall) > done]
        if not deep:
            return edges
        texts = saved(texts.join(deep[0].select("id").distinct(), "id", "left_semi"))
        wanted = runs_for(len(levels) + 1, threshold, recall)


def _candidates(texts: DataFrame, threshold: float, runs: range) -> tuple[DataFrame, list[DataFrame]]:
    """Edges that connect texts likely to be similar, and the rows of buckets after each split.

    ``texts`` has ``id`` and ``sketch``.
    """
    kind = "path long, id long, sketch binary, pivot long"

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _sketch_rows(batch.column("sketch"))
            for run in runs:
                yield from _bucketed(batch, sketches, np.full(len(sketches), run, np.uint64), 0)

    def _bucketed(batch, sketches, paths, turn):
        for taken, found in _steps(paths, sketches, turn, threshold):
            rows = pa.array(taken)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch.column("id").take(rows), batch.column("sketch").take(rows),
                 pa.nulls(len(taken), pa.int64())], ["path", "id", "sketch", "pivot"])

    def split(turn):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sketches = _sketch_rows(batch.column("sketch"))
                alike = (sketches == _sketch_rows(batch.column("pivot_sketch"))).mean(1)
                # A text within 0.3 of the pivot leaves: all its partners are within 0.5 and linked with the pivot.
                near = pa.array(np.flatnonzero(alike >= threshold - 0.3 - MARGIN / 2))
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(near), pa.int64()), batch.column("id").take(near), pa.nulls(len(near), pa.binary()),
                     batch.column("pivot").take(near)], ["path", "id", "sketch", "pivot"])
                rest = np.flatnonzero(alike < threshold - 0.1)
                paths = batch.column("path").to_numpy()[rest].view(np.uint64)
                yield from _bucketed(batch.take(pa.array(rest)), sketches[rest], paths, turn)
        return run

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["path"]):
            starts = group_starts(table, ["path"])
            ids, sketches = table.column("id").to_numpy(), _sketch_rows(table.column("sketch"))
            left, right = [], []
            for start, stop in zip(starts, [*starts[1:], len(ids)]):
                # Each row in turn takes the later rows like it; pairs of one component need no second edge.
                own = sketches[start:stop]
                for i in range(len(own) - 1):
                    alike = np.flatnonzero((own[i + 1:] == own[i]).mean(1) >= threshold - MARGIN)
                    left += [ids[start + i]] * len(alike)
                    right += ids[start + i + 1 + alike].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    rows, turn = texts.mapInArrow(begin, kind), 0
    edges, levels, small = [], [], []
    while True:
        turn += 1
        large = saved(rows.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where(F.col("n") > BUCKET_ROWS))
        if large.isEmpty():
            small.append(rows)
            break
        small.append(rows.join(large, "path", "left_anti"))
        pivots = saved(large.drop("n").join(
            texts.select(F.col("id").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot"))
        found = saved(rows.drop("pivot").join(pivots, "path").mapInArrow(split(turn), kind))
        edges.append(found.where("pivot is not null").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        rows = found.where("pivot is null")
        levels.append(rows)
    # Buckets of all levels are compared in one pass.
    buckets = gathered(reduce(DataFrame.union, small).select("path", "id", "sketch"), ["path"], "id")
    edges.append(saved(buckets.mapInArrow(compare, "a long, b long").distinct()))
    return reduce(DataFrame.union, edges), levels


def _shingle_links(threshold: float):
    """A function that compares the shingle sets of a table's rows exactly."""

    def compare(rows: pa.Table) -> np.ndarray:
        sets = rows.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, column, uses = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = uses > 1
        number = np.cumsum(shared) - 1
        kept = shared[column]
        owner, column = owner[kept], number[column[kept]]
        common = np.zeros((len(sizes), len(sizes)), np.float32)
        for low in range(0, int(shared.sum()), 4096):
            part = (column >= low) & (column < low + 4096)
            present = np.zeros((len(sizes), 4096 if shared.sum() > 4096 else int(shared.sum())), np.float32)
            present[owner[part], column[part] - low] = 1
            common += present @ present.T
        return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6

    return compare


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Group documents whose sets of ``shingle`` words have a Jaccard similarity of ``threshold`` or more.

    Returns ``doc_id``, ``class_id`` (the smallest id that links lead to, its
    own included) and ``n_links`` (other documents at the threshold), one row
    for each id. Texts of fewer words than a shingle are one shingle; null
    texts and texts without words link with nothing. ``recall`` is the chance
    to connect a pair just at the threshold; copies of a text always are.
    """
    marks = saved(_fingerprints(docs, shingle))
    copies = marks.groupBy("first", "second").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    texts = saved(marks.join(copies.select("id", "copies"), "id"))
    groups = connected_components(_connected(texts.select("id", "sketch"), threshold, recall))
    groups = saved(groups.join(texts.select(F.col("id").alias("node"), "copies"), "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in text_slices(batches):
            values, owner = shingles(words_of(found), shingle)
            order = np.lexsort((values, owner))
            values, owner = values[order], owner[order]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
            counts = np.bincount(owner[new], minlength=len(found))
            yield pa.RecordBatch.from_arrays(
                [rows.column("component"), rows.column("id"), rows.column("copies"),
                 list_array(values[new].view(np.int64), counts)], ["component", "id", "copies", "shingles"])

    members = (docs.select(F.col("doc_id").cast("long").alias("id"), "text")
               .join(groups.withColumnRenamed("node", "id"), "id").select("component", "id", "copies", "text")
               .mapInArrow(sets, "component long, id long, copies long, shingles array<long>"))
    links = saved(links_within(members, _shingle_links(threshold)))
    counted = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    found = (texts.select("id", "first", "second", "copies").join(counted, "id", "left").join(classes, "id", "left")
             .select("first", "second", F.coalesce("component", "id").alias("class_id"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = marks.select("id", "first", "second").join(found, ["first", "second"]).drop("first", "second")
    kind = docs.schema["doc_id"].dataType
    return (docs.select("doc_id").join(placed, F.col("doc_id").cast("long") == F.col("id"), "left")
            .select("doc_id", F.coalesce(F.col("class_id").cast(kind), "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
