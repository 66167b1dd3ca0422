"""Resampling documents towards a target distribution by importance weights over hashed n-grams.

Both collections are summed up as counts of hashed word runs. A document's
weight is the sum of its features' log ratios, target over source; noise from a
Gumbel distribution turns the highest scores into a sample without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import text_slices, with_columns
from macrolake.llm.graph import saved, saved_in_order

# ASCII characters that are neither letters nor digits part words; A-Z are lower-cased first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array, order: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``order`` words, the number of the text of each, and each text's words.

    The bucket is the CRC-32 of the words, joined by one space, modulo
    ``buckets``. It is computed once for each distinct run.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    # Separators at either end of a text leave an empty string there.
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    index, owner = coded.indices.to_numpy().astype(np.int64), owner.filter(real).to_numpy()
    strings = [word.encode() for word in coded.dictionary.to_pylist()]
    sums = np.fromiter(map(zlib.crc32, strings), np.int64, len(strings))
    found, owners, runs = [sums[index] % buckets], [owner], index
    for size in range(2, order + 1):
        # A run is the run without its last word, and that word.
        count = max(0, len(index) - size + 1)
        whole = owner[:count] == owner[len(owner) - count:]
        pairs = runs[:count] * len(strings) + index[len(index) - count:]
        distinct, number = np.unique(pairs[whole], return_inverse=True)
        sums = np.fromiter((zlib.crc32(b" " + strings[pair % len(strings)], int(sums[pair // len(strings)]))
                            for pair in distinct.tolist()), np.int64, len(distinct))
        runs = np.zeros(count, np.int64)
        runs[whole] = number
        found.append(sums[number] % buckets)
        owners.append(owner[:count][whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def feature_counts(docs: DataFrame, order: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks add up their own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in text_slices(batches):
            total += np.bincount(hashed_features(texts, order, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, count in rows.collect():
        counts[bucket] = count
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, rounded down.

    Every bucket counts once more than it occurs, so unseen ones have a share too.
    """
    buckets = len(source)
    all_source, all_target = float(source.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, order: int = 1, buckets: int = 10_000) -> DataFrame:
    """Importance weight of each document for the distribution of the texts of ``target``.

    Returns ``doc_id``, ``n_words``, ``n_features`` and ``weight``, one row for
    each row of ``docs``; other columns are ignored. A null text, or one
    without words, has weight 0. With an empty ``target`` all of its buckets
    have equal shares. Only one number for each bucket reaches the driver.
    """
    gains = bucket_gains(feature_counts(docs, order, buckets), feature_counts(target, order, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found, owner, words = hashed_features(texts, order, buckets)
            if order > 1:
                by_text = np.argsort(owner, kind="stable")
                found, owner = found[by_text], owner[by_text]
            counts = np.bincount(owner, minlength=len(texts))
            summed = np.concatenate(([0], np.cumsum(shared.value[found])))
            weights = np.diff(summed[np.concatenate(([0], np.cumsum(counts)))])
            yield with_columns(rows, ["doc_id"], n_words=pa.array(words), n_features=pa.array(counts),
                               weight=pa.array(weights))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(weighted: DataFrame, percent: int, min_words: int, seed: int) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likelier those of high weight.

    Adds ``score``, the weight with noise that depends on ``seed`` and
    ``doc_id`` alone, and ``rank``, from 1 for the highest score (ties: the
    smaller ``doc_id``); documents not drawn have no rank. Every row is kept.
    Of rows with the same ``doc_id`` each counts by itself. The order comes
    from one distributed sort; the driver sees one count for each partition.
    """
    spark = weighted.sparkSession
    seeded = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(seeded, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    # Written first: a distributed sort reads its input twice, to find its ranges and to sort.
    scored = saved(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    drawable = F.col("n_words") >= min_words
    ordered = saved_in_order(scored.orderBy(drawable.desc(), F.col("score").desc(), "doc_id"))

    # The number of a row's partition, and its place there, as they lie in the written rows.
    place = F.monotonically_increasing_id()
    part, row = F.shiftright(place, 33).alias("_part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_row")
    sizes = (ordered.select(part, drawable.cast("long").alias("drawable")).groupBy("_part")
             .agg(F.count("*"), F.sum("drawable")).orderBy("_part").collect())
    drawn = sum(size[2] for size in sizes) * percent // 100
    starts, before = [], 0
    for number, rows, _ in sizes:
        starts.append((number, before))
        before += rows
    first = spark.createDataFrame(starts, "_part long, _before long")
    rank = F.col("_before") + F.col("_row") + 1
    return (ordered.select("*", part, row).join(F.broadcast(first), "_part")
            .select(*ordered.columns, F.when(rank <= drawn, rank).alias("rank")))
