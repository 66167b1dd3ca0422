"""Links between rows: connected components, and complete links within candidate groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import gathered, group_starts, key_groups
from macrolake.session import saved, work_root

# Rows of one candidate group that a task compares with as many others at once.
BLOCK_ROWS = 128


def saved_in_order(frame: DataFrame) -> DataFrame:
    """The frame's rows in the shared checkpoint folder, in the same partitions and order."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges`` (columns ``a`` and ``b``): ``node`` and its smallest node.

    Each round replaces every node by the neighbour, or itself, that comes
    first, and drops edges that have become loops. The first round goes by id,
    which settles groups whose members all link with the smallest; later ones
    go by a hash, so that edges shrink by a constant factor a round whatever
    the shape of the graph. An empty table of edges has no nodes.
    """
    links = saved(edges.select("a", "b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    nodes = nodes.withColumn("root", F.col("node"))
    links = links.where("a != b")
    rank = F.col
    while not links.isEmpty():
        order = lambda column: F.struct(rank(column).alias("rank"), F.col(column).alias("id"))
        first = saved(links.union(links.select("b", "a")).groupBy("a").agg(F.min(order("b")).alias("next"))
                      .select(F.col("a").alias("old"), F.least("next", order("a"))["id"].alias("new")))
        start, end = (first.select(F.col("old").alias(x), F.col("new").alias(f"new_{x}")) for x in ("a", "b"))
        links = saved(links.join(start, "a").join(end, "b").where("new_a != new_b")
                      .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
        nodes = (nodes.join(first.withColumnRenamed("old", "root"), "root", "left")
                 .select("node", F.coalesce("new", "root").alias("root")))
        rank = F.xxhash64
    nodes = saved(nodes)
    smallest = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "root").select("node", "component")


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    roots = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lowest = np.where(linked, roots, len(roots)).min(1)
        lowest = lowest[lowest]
        if (lowest == roots).all():
            return roots
        roots = lowest


def links_within(members: DataFrame, compare: Callable[[pa.Table], np.ndarray],
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare all members of each candidate group and count their links.

    ``members`` has ``component``, ``id``, ``copies`` and what ``compare``
    needs; ``compare`` returns the symmetric matrix of links between a table's
    rows. A group is cut into blocks and each pair of blocks is a task's unit,
    so no task holds a whole large group, and only counts and a spanning
    forest leave it. Returns rows ``a``, ``b``, ``n``: ``n`` copies linked to
    ``a`` in one unit, and ``b`` a node that ``a`` is connected with.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block, other = F.col("block"), F.col("other")
    units = (members.join(sizes.where("blocks > 1"), "component", "left").fillna(1, ["blocks"])
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least(block, other), "high": F.greatest(block, other)}).drop("blocks", "other"))
    keys = ["component", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, keys):
            starts = group_starts(table, keys)
            for start, stop in zip(starts, [*starts[1:], table.num_rows]):
                rows = table.slice(start, stop - start)
                linked = compare(rows)
                np.fill_diagonal(linked, False)
                block = rows.column("block").to_numpy()
                if rows.column("low")[0].as_py() != rows.column("high")[0].as_py():
                    linked &= block[:, None] != block[None, :]
                ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(ids[local_roots(linked)]), pa.array(linked @ copies)], ["a", "b", "n"])

    return gathered(units, keys, "id").mapInArrow(run, "a long, b long, n long")
