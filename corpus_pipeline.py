"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before kept, whole texts and all
columns, and is written as Parquet before the next begins, so a lost executor
never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm import decontamination, near_texts, pieces, quality, queries, secret_spans
from macrolake.session import new_run_folder
from macrolake.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its limit."""
    model = queries.quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= queries.QUALITY_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    classes = near_texts.near_duplicates(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    found = decontamination.overlap(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.where(~decontamination.contaminated(found))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    text = F.col("text")
    hidden = docs.withColumn("text", secret_spans.masked(text, secret_spans.find(text, secret_spans.train(docs))))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, ended by the end id."""
    return pieces.encode(docs, queries.tokenizer_path(queries.PIECE_MODEL))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the last one's rows."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
