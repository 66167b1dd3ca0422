"""Corpus queries over a folder of tables: each runs one operator and sums up its output.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from macrolake.llm import (
    backoff_scores, centroids, decontamination, near_texts, near_vectors, packing, pieces, quality, repeated_passages,
    resampling, secret_spans, token_counts, toxicity)
from macrolake.llm.graph import saved
from macrolake.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
QUALITY_SCORE = 0.7


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_path(PIECE_MODEL)
    decoded = pieces.decode(pieces.encode(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def _remainder(divisor: int) -> Column:
    """The part of the documents that a row belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with its offending sentences; a fifth is held out of the fit."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(_remainder(5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AdditiveModel:
    """The quality model fitted on three quarters of the labelled documents."""
    return quality.train(docs, labels.where(_remainder(4) != 2))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter is held out of the fit."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = docs.select("doc_id", quality.score(F.col("text"), quality_model(docs, labels)).alias("score"))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_SCORE).cast("int").alias("predicted"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a 13-word window of a benchmark item, and the items found."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = docs.select("doc_id", decontamination.overlap(docs, benchmark).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("found")).alias("contaminated"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: pattern matches by kind, and all spans with those that tagging adds."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_spans.find(F.col("text"), secret_spans.train(docs)).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and its number of links."""
    return near_texts.near_duplicates(read_table(spark, tables_dir, "documents"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every vector at a cosine of 0.98 with its own label, and the one vector kept of each component."""
    linked = near_vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document under trigram counts of all the others."""
    return backoff_scores.score(read_table(spark, tables_dir, "documents"), order=3)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a passage of another one, with the passages."""
    return repeated_passages.find(read_table(spark, tables_dir, "documents"))


@F.arrow_udf(LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian 32-bit numbers."""
    flat, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 2048 tokens."""
    pieces_found = packing.token_pieces(
        read_table(spark, tables_dir, "documents"), tokenizer_path(WORD_VOCABULARY), SEQUENCE_TOKENS)
    digests = pieces_found.select("doc_id", "piece", "start", F.size("ids").cast("long").alias("length"),
                                  _ids_crc32("ids").alias("ids_crc32"))
    return packing.pack(saved(digests), SEQUENCE_TOKENS)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components among 40, with distances summed up and a centroid digest."""
    points = centroids.grid_points(read_table(spark, tables_dir, "embeddings"), dimensions=64, scale=256)
    assigned, found = centroids.cluster(points, centroids.starting_centroids(points, 40, seed=2), rounds=5)
    assigned = saved(assigned)
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    distances = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(i, total, sum(distances.values()), digest(found[i])) for i, total in distances.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn towards the words of the benchmark."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    drawn = resampling.resample(resampling.weigh(docs, benchmark), percent=10, min_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
