"""Complete versions of the silver tables, one for each month in which input arrived.

Under ``versions/`` of a lake:

    data/<table>/<keys>/origin=/   the rows of one partition as one page or file gives them, written once
    contents/version=/             which partitions a version holds, and from which origin
    published/                     small table of the readable versions; the last row made current is the one read

A version shares the partitions that did not change with those before it. It
becomes readable in one step, by the new ``published`` table, after all its
data and contents are written; a stop at any point before leaves the version
published last. Published versions are never written again, so any of them can
be made current later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.times import year_month
from ..operators.calendar import SILVER_CALENDAR_COLUMNS, decode_pages, page_event_rows, silver_rows, usable_pages
from ..operators.candles import SILVER_CANDLE_COLUMNS, file_reasons, parsed_candles, parsed_lines
from ..session import by_folder, saved
from ..sources.calendar_pages import MONTH_KEYS, landable
from ..sources.price_files import bind_cells, header_layouts
from .backfill import broadcast_bounded
from .lake import TABLE_PARTITIONS, TABLE_SCHEMAS, Lake, freeze, partition_label, read_or_empty
from .small_tables import read_table, replace_table

PUBLISHED_SCHEMA = "version STRING, made_current BIGINT"
CONTENTS_SCHEMA = "table_name STRING, partition STRING, origin BIGINT, rows BIGINT, changed BOOLEAN, version STRING"
TABLES = ("forex_calendar", "price_action")


def _data(lake: Lake, table: str) -> str:
    return lake.path("versions", "data", table)


def _written(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    schema = StructType([*TABLE_SCHEMAS[table].fields, StructField("origin", LongType())])
    return read_or_empty(spark, _data(lake, table), schema)


def published_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Readable versions; the one with the greatest ``made_current`` is what readers get."""
    return read_table(spark, lake.path("versions", "published"), PUBLISHED_SCHEMA)


def version_contents(spark: SparkSession, lake: Lake) -> DataFrame:
    """Partitions of all published versions: rows, origin and whether the version before held another state."""
    stored = read_or_empty(spark, lake.path("versions", "contents"), CONTENTS_SCHEMA)
    return stored.join(published_versions(spark, lake).select("version"), "version", "left_semi")


def _reigns(sources: DataFrame, keys: list[str], arrived: Column, versions: list[str]) -> DataFrame:
    """For every version, the newest source of each partition that had arrived: (version, keys, origin).

    ``sources`` has the keys, ``origin`` and ``arrived_at``; ties go to the greater origin.
    """
    month = year_month(arrived)
    newest = sources.groupBy(*keys, month.alias("since")).agg(F.max(F.struct("arrived_at", "origin"))["origin"].alias("origin"))
    until = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    held = F.filter(F.lit(versions), lambda v: (v >= F.col("since")) & (v < F.coalesce(F.col("until"), F.lit("~"))))
    return newest.withColumn("until", until).select(*keys, "origin", F.explode(held).alias("version"))


def _write_missing(spark: SparkSession, lake: Lake, table: str, wanted: DataFrame, build) -> None:
    """Write the origins in ``wanted`` that no published version holds; ``build`` gives their rows."""
    have = version_contents(spark, lake).filter(F.col("table_name") == table).select("origin")
    missing = freeze(wanted.select("origin").distinct().join(have, "origin", "left_anti"))
    if not missing.isEmpty():
        keys = [*TABLE_PARTITIONS[table], "origin"]
        (by_folder(build(missing), *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).parquet(_data(lake, table)))


def publish_silver_versions(spark: SparkSession, pages: DataFrame, lines: DataFrame, lake: Lake) -> DataFrame:
    """Publish a version for each month with new input that has none yet; returns the contents of all versions.

    A version holds what had arrived before its month ended: of the calendar
    each month's newest usable fetch, of the candles each partition's current
    hourly file. Input that arrives later belongs to later versions.
    """
    lines = lines.filter(F.col("timeframe") == "h1")
    files = (lines.select(*TABLE_PARTITIONS["price_action"], F.col("file_id").alias("origin"),
                          F.col("landed_at").alias("arrived_at")).distinct())
    months = (pages.select(year_month(F.col("fetched_at")).alias("version"))
              .union(files.select(year_month(F.col("arrived_at")))).distinct())
    new = months.join(published_versions(spark, lake).select("version"), "version", "left_anti")
    versions = sorted(row["version"] for row in new.collect())
    if not versions:
        return version_contents(spark, lake)

    events = freeze(page_event_rows(decode_pages(landable(pages))))
    fetches = (pages.select(*MONTH_KEYS, F.col("page_id").alias("origin"), F.col("fetched_at").alias("arrived_at"))
               .join(usable_pages(events).withColumnRenamed("page_id", "origin"), "origin", "left_semi"))
    arrived = F.col("arrived_at")
    chosen = {"forex_calendar": freeze(_reigns(fetches, MONTH_KEYS, arrived, versions)),
              "price_action": freeze(_reigns(files, TABLE_PARTITIONS["price_action"], arrived, versions))}

    def calendar_rows(missing: DataFrame) -> DataFrame:
        wanted = events.join(missing.withColumnRenamed("origin", "page_id"), "page_id", "left_semi")
        return silver_rows(wanted, "page_id").select(F.col("page_id").alias("origin"), *SILVER_CALENDAR_COLUMNS)

    def candle_rows(missing: DataFrame) -> DataFrame:
        named = (lines.select("file_id", *TABLE_PARTITIONS["price_action"], "timeframe", "landed_at").distinct()
                 .join(missing.withColumnRenamed("origin", "file_id"), "file_id", "left_semi"))
        layouts = broadcast_bounded(freeze(header_layouts(lines, named)))
        parsed = saved(parsed_lines(bind_cells(lines, layouts)))
        accepted = broadcast_bounded(freeze(file_reasons(parsed, layouts).filter(F.col("reason").isNull())))
        return parsed_candles(parsed, accepted).select(F.col("file_id").alias("origin"), *SILVER_CANDLE_COLUMNS)

    contents = []
    for table, build in zip(TABLES, (calendar_rows, candle_rows)):
        keys = TABLE_PARTITIONS[table]
        _write_missing(spark, lake, table, chosen[table], build)
        rows = _written(spark, lake, table).groupBy(*keys, "origin").agg(F.count("*").cast("long").alias("rows"))
        contents.append(chosen[table].join(rows, [*keys, "origin"]).select(
            F.lit(table).alias("table_name"), partition_label(keys).alias("partition"), "origin", "rows", "version"))
    _publish(spark, lake, contents[0].unionByName(contents[1]), versions)
    return version_contents(spark, lake)


def _publish(spark: SparkSession, lake: Lake, contents: DataFrame, versions: list[str]) -> None:
    """Write the contents of new versions, then make all of them readable and the last one current."""
    known = published_versions(spark, lake).collect()
    names = sorted([row["version"] for row in known] + versions)
    before = spark.createDataFrame(list(zip(names, [None, *names])), "version STRING, previous STRING")
    every = version_contents(spark, lake).drop("changed").unionByName(contents)
    last = Window.partitionBy("table_name", "partition").orderBy("version")
    same = (F.lag("version").over(last) == F.col("previous")) & (F.lag("origin").over(last) == F.col("origin"))
    (every.join(F.broadcast(before), "version").withColumn("changed", ~F.coalesce(same, F.lit(False)))
     .filter(F.col("version").isin(versions)).drop("previous").repartition("version")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(lake.path("versions", "contents")))
    number = max((row["made_current"] for row in known), default=0)
    rows = [tuple(row) for row in known] + [(name, number + i) for i, name in enumerate(versions, 1)]
    replace_table(spark, spark.createDataFrame(rows, PUBLISHED_SCHEMA), lake.path("versions", "published"))


def make_current(spark: SparkSession, lake: Lake, version: str) -> None:
    """Let readers see a published version again, whatever was published after it."""
    rows = {row["version"]: row["made_current"] for row in published_versions(spark, lake).collect()}
    if version not in rows:
        raise ValueError(f"{version} is not published")
    rows[version] = max(rows.values()) + 1
    replace_table(spark, spark.createDataFrame(list(rows.items()), PUBLISHED_SCHEMA), lake.path("versions", "published"))


def read_version(spark: SparkSession, lake: Lake, table: str, version: str | None = None) -> DataFrame:
    """A silver table as a published version holds it; by default the current one."""
    rows = published_versions(spark, lake).collect()
    if version is None and rows:
        version = max(rows, key=lambda row: row["made_current"])["version"]
    held = version_contents(spark, lake).filter((F.col("version") == version) & (F.col("table_name") == table))
    data = _written(spark, lake, table)
    return data.join(held.select("origin"), "origin", "left_semi").drop("origin")
