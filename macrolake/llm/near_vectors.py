"""Near-duplicate embeddings by NN-descent: a graph of nearest neighbours, refined by its own neighbours.

Every vector starts with neighbours from random projections. In each round
the neighbours of a vector are compared with each other, because neighbours of
a neighbour tend to be neighbours too. Lists that are full of near-duplicates
are then enlarged: the links that other starts found join them, and all that are
connected are compared. The recall is measured against exact searches, or where
near-duplicates are too rare for that, against links that new random projections
find; where it stays too low, all vectors of a label are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.llm.batches import gathered, group_starts, key_groups, with_columns
from macrolake.llm.graph import connected_components, links_within, saved

NEIGHBOURS = 12
MAX_ROUNDS = 5
# Orders of the vectors that give the first neighbours of one start, and the random
# directions whose signs make up one order.
ORDERS = 6
DIRECTIONS = 62
# Refining stops once fewer than this share of all neighbours changed in a round.
SETTLED = 0.05
# The audit searches exactly for the partners of so many vectors. It counts where at least
# SEPARATE of them have partners outside large groups.
AUDITED = 2_000
SEPARATE = 200
LEAST_RECALL = 0.99
MAX_STARTS = 6
# Rows of a label that a task compares with as many others when all are compared.
LABEL_ROWS = 1024

_UNIT = "label long, id long, vector binary"


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors of length one with their label; those that can link with nothing are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, found = [], []
            for i, vector in enumerate(batch.column("embedding").to_pylist()):
                if vector and None not in vector:
                    values = np.array(vector, np.float64)
                    # Dividing by the largest component first keeps the squares within range.
                    top = np.abs(values).max()
                    if np.isfinite(top) and top > 0:
                        values = values / top
                        kept.append(i)
                        found.append((values / np.sqrt(values @ values)).tobytes())
            yield with_columns(batch.take(pa.array(kept, pa.int64())), ["label", "id"], vector=pa.array(found, pa.binary()))

    return (embeddings.where("label is not null and vec_id is not null")
            .select(F.col("label").cast("long").alias("label"), F.col("vec_id").cast("long").alias("id"), "embedding")
            .mapInArrow(run, _UNIT)
            # Vectors of other lengths are as far apart as those of other labels.
            .withColumn("label", F.xxhash64("label", F.length("vector"))))


def _seeds(units: DataFrame, start: int) -> DataFrame:
    """First neighbours: vectors of one label that lie on the same side of many random planes.

    Sorted by the signs of their projections, vectors stand beside those that share
    the most leading signs, however many vectors there are.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = pc.binary_length(batch.column("vector")).to_numpy(), np.zeros(len(batch), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                planes = np.random.default_rng((start, size)).normal(size=(size // 8, DIRECTIONS))
                signs = _vectors(batch.column("vector").take(pa.array(own))) @ planes > 0
                places[own] = signs @ (1 << np.arange(DIRECTIONS))
            yield with_columns(batch, ["label", "id", "vector"], place=pa.array(places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids = batch.column("label").to_numpy(), batch.column("id").to_numpy()
            for low in range(0, len(ids), 4 * NEIGHBOURS):
                part = slice(low, low + 4 * NEIGHBOURS)
                for label in np.unique(labels[part]):
                    own = low + np.flatnonzero(labels[part] == label)
                    vectors = _vectors(batch.column("vector").take(pa.array(own)))
                    yield _nearest(ids[own], vectors, np.full(len(own), -2.0))

    return (units.mapInArrow(project, f"{_UNIT}, place long").repartitionByRange("label", "place", "id")
            .sortWithinPartitions("label", "place", "id").mapInArrow(run, "a long, b long, cosine double"))


def _nearest(ids: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
    """The nearest other rows of each row, where they are nearer than the row's ``least``."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -3)
    cosines[ids[:, None] == ids[None, :]] = -3
    if len(ids) > NEIGHBOURS:
        cosines[cosines < -np.partition(-cosines, NEIGHBOURS - 1, axis=1)[:, NEIGHBOURS - 1:NEIGHBOURS]] = -3
    row, column = np.nonzero(cosines > least[:, None])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row]), pa.array(ids[column]), pa.array(cosines[row, column])], ["a", "b", "cosine"])


def _shortest(edges: DataFrame) -> DataFrame:
    """The best NEIGHBOURS of each vector; top ranks are taken before the shuffle."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.min("old").alias("old"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS))


def _refined(graph: DataFrame, units: DataFrame) -> DataFrame:
    """Compare the neighbours of each vector, and the vector, with each other."""
    least = graph.groupBy("a").agg(F.min("cosine").alias("least"), F.count("*").alias("n"))
    least = least.select(F.col("a").alias("id"), F.when(F.col("n") < NEIGHBOURS, -2.0).otherwise(F.col("least")).alias("least"))
    known = units.select("id", "vector").join(least, "id")
    lists = graph.select(F.col("a").alias("centre"), F.col("b").alias("id")).union(
        graph.select("a", "a").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, ["centre"]):
            starts = group_starts(table, ["centre"])
            ids, least = table.column("id").to_numpy(), table.column("least").to_numpy()
            values = table.column("vector").to_pylist()
            for start, stop in zip(starts, [*starts[1:], len(ids)]):
                vectors = np.frombuffer(b"".join(values[start:stop]), np.float64).reshape(stop - start, -1)
                yield _nearest(ids[start:stop], vectors, least[start:stop])

    return (gathered(lists.join(known, "id").select("centre", "id", "vector", "least"), ["centre"])
            .mapInArrow(run, "a long, b long, cosine double"))


def neighbour_graph(units: DataFrame, seeds: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Refine neighbour lists from first neighbours, and from lists found before, until they settle."""
    edges = seeds.withColumn("old", F.lit(0))
    graph = saved(_shortest(edges.unionByName(before.select("a", "b", "cosine", "old")) if before else edges))
    size = graph.count()
    for _ in range(MAX_ROUNDS):
        old = graph.select("a", "b", "cosine", F.lit(0).alias("old"))
        graph = saved(_shortest(old.union(_refined(graph, units).withColumn("old", F.lit(1)))))
        if graph.where("old = 1").count() <= SETTLED * size:
            break
    return graph


def _partners(units: DataFrame, threshold: float, size: int) -> DataFrame:
    """Of ``size`` vectors, those with partners: their number of partners (``partners``) and of copies of them (``true``)."""
    asked = units.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(size).collect()
    queries = {}
    for row in asked:
        queries.setdefault(row["label"], []).append((row["id"], bytes(row["vector"])))
    sent = units.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids = batch.column("label").to_numpy(), batch.column("id").to_numpy()
            copies, values = batch.column("copies").to_numpy(), batch.column("vector")
            for label in np.unique(labels):
                own = np.flatnonzero(labels == label)
                vectors, queries = _vectors(values.take(pa.array(own))), sent.value.get(label, [])
                for low in range(0, len(queries), LABEL_ROWS):
                    part = queries[low:low + LABEL_ROWS]
                    asked = np.array([query[0] for query in part])
                    near = _vectors(pa.array([query[1] for query in part])) @ vectors.T >= threshold
                    near &= asked[:, None] != ids[own]
                    some = near.any(1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked[some]), pa.array(near[some].sum(1)), pa.array(near[some] @ copies[own])],
                        ["id", "partners", "true"])

    return saved(units.mapInArrow(search, "id long, partners long, true long")
                 .groupBy("id").agg(F.sum("partners").alias("partners"), F.sum("true").alias("true")))


def audit_sample(units: DataFrame, threshold: float) -> DataFrame | None:
    """Exact partners of some vectors to measure a recall by; None where partners are too rare for that."""
    true = _partners(units, threshold, AUDITED)
    enough = true.where(F.col("partners") <= NEIGHBOURS).count() >= SEPARATE or units.count() <= AUDITED
    return true if enough else None


def known_share(fresh: DataFrame, known: DataFrame) -> float:
    """The share of vectors with a link in ``fresh`` that have one in ``known``; 1 where there are none.

    Links found along new random directions are a sample of all links that does
    not depend on those known before.
    """
    ends = lambda links: links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    share = ends(fresh).join(ends(known).withColumn("met", F.lit(1)), "id", "left").agg(F.avg(F.coalesce("met", F.lit(0)))).first()[0]
    return 1.0 if share is None else share


def recall(true: DataFrame, links: DataFrame) -> float:
    """The share of its partners that ``links`` (``id``, ``n``) counts for a vector, on average.

    Vectors with few partners and members of large groups are averaged apart,
    and the lower figure is returned, so that neither hides the other's losses.
    """
    share = F.least("true", F.coalesce("n", F.lit(0))) / F.col("true")
    shares = true.join(links, "id", "left").groupBy(F.col("partners") <= NEIGHBOURS).agg(F.avg(share).alias("share"))
    return min((row["share"] for row in shares.collect()), default=1.0)


def near_duplicates(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the smallest id that links lead to, its own included),
    one row for each row of ``embeddings``. Vectors that are null, zero or
    hold null or non-finite components, and those without a label, link with
    nothing. New starts are added until the measured recall is LEAST_RECALL.
    If MAX_STARTS do not reach it, all vectors of a label are compared, which
    takes time by the square of their number.
    """
    marks = saved(unit_vectors(embeddings))
    copies = marks.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    units = saved(copies)
    compare = lambda rows: _linked(rows, threshold)
    count = lambda links: links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    true = audit_sample(units, threshold)
    graph = near = None

    def links_of(near: DataFrame) -> DataFrame:
        members = connected_components(near).withColumnRenamed("node", "id").join(units, "id")
        return saved(links_within(members.select("component", "id", "copies", "vector"), compare))

    for start in range(MAX_STARTS):
        seeds = saved(reduce(DataFrame.union, [_seeds(units, start * ORDERS + k) for k in range(ORDERS)]))
        linked = lambda edges: edges.where(F.col("cosine") >= threshold - 1e-9).select("a", "b")
        if true is None and near and known_share(linked(seeds), near) >= LEAST_RECALL:
            links = links_of(near.union(linked(seeds)))
            break
        graph = neighbour_graph(units, seeds, graph)
        # Among many near-duplicates short lists fall into parts; links along other directions join them.
        found = linked(seeds).union(linked(graph))
        near = saved(near.union(found) if near else found)
        if true is not None:
            links = links_of(near)
            if recall(true, count(links)) >= LEAST_RECALL:
                break
    else:
        links = saved(links_within(units.withColumnRenamed("label", "component"), compare, LABEL_ROWS))
    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    found = (units.join(count(links), "id", "left").join(classes, "id", "left")
             .select("label", "vector", F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = marks.join(found, ["label", "vector"]).select("id", "n_links", "component_id")
    kind = embeddings.schema["vec_id"].dataType
    return (embeddings.select("vec_id").join(placed, F.col("vec_id").cast("long") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce(F.col("component_id").cast(kind), "vec_id").alias("component_id")))


def _linked(rows: pa.Table, threshold: float) -> np.ndarray:
    vectors = _vectors(rows.column("vector"))
    return vectors @ vectors.T >= threshold
