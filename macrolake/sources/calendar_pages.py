"""Landing calendar fetches as bronze documents, and reading them back.

A fetch can land when its body holds an object (contains '{'). Each
(source, year, month) lands one document: by default its earliest landable
fetch, since a rerun skips months already present. Choosing the landed page
is a window over fetch metadata only (a month's fetches are few); bodies are
fetched back with a semi-join on page_id, so bodies never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import by_folder

MONTH_KEYS = ["source", "year", "month"]


def landable(pages: DataFrame) -> DataFrame:
    """Fetches that can land: the body contains an object."""
    return pages.filter(F.col("body").contains("{"))


def newest_first(*keys: str) -> Window:
    """Order of fetches within ``keys``: the latest first, ties to the larger page_id."""
    return Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())


def choose_landed(pages: DataFrame, which: str = "earliest") -> DataFrame:
    """The landed fetch of each calendar month: one row per (source, year, month).

    ``earliest``: the earliest fetched_at, ties to the smaller page_id (a
    normal run). ``latest``: the latest fetched_at, ties to the larger page_id
    (a month invalidated for rebuild refetches its newest page).
    """
    if which == "earliest":
        order = [F.col("fetched_at").asc(), F.col("page_id").asc()]
    elif which == "latest":
        order = [F.col("fetched_at").desc(), F.col("page_id").desc()]
    else:
        raise ValueError("which must be 'earliest' or 'latest'")
    fetches = landable(pages.select(*MONTH_KEYS, "page_id", "fetched_at", "body")).drop("body")
    chosen = (fetches.withColumn("_rank", F.row_number().over(Window.partitionBy(*MONTH_KEYS).orderBy(*order)))
              .filter(F.col("_rank") == 1).select("page_id"))
    return (pages.join(chosen, "page_id", "left_semi")
            .select(*MONTH_KEYS, "page_id", "fetched_at", "body"))


def write_bronze_documents(landed: DataFrame, root: str) -> None:
    """Write each landed body as the one document of its source/year/month folder.

    Documents are stored newline-terminated; ``scan_bronze_documents`` removes
    that terminator, so a read gives back the body byte for byte. Months are
    written with dynamic partition overwrite, so other months stay untouched.
    Each document is a file of its own, so they are dealt over all task slots.
    """
    (by_folder(landed.select("body", *MONTH_KEYS), *MONTH_KEYS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*MONTH_KEYS).text(root))


def scan_bronze_documents(spark: SparkSession, root: str, years: list[str] | None = None) -> DataFrame:
    """Read bronze calendar documents back, one payload per source and month.

    Partition values stay text (month '01', never 1). The year filter prunes
    folders. A missing bronze folder reads as an empty table.
    """
    schema = "value STRING, source STRING, year STRING, month STRING"
    try:
        docs = spark.read.schema(schema).option("wholetext", "true").text(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        docs = spark.createDataFrame([], schema)
    if years is not None:
        docs = docs.filter(F.col("year").isin([str(y) for y in years]))
    payload = F.regexp_replace(F.col("value"), r"\n\z", "")
    return docs.select("source", "year", "month", payload.alias("payload"))
