"""Partition planning for scheduled runs, the daily refresh and targeted rebuilds.

Expected partitions are generated per owner with ``sequence`` + ``explode``
(a narrow generator over the few sources, feeds and pairs), never by joining
owners to a calendar of months.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.monthly import monthly_features
from ..sources import tables
from ..sources.calendar_pages import MONTH_KEYS, landable
from ..sources.price_files import file_inventory
from . import backfill
from .backfill import MIN_PRICE_FILE_BYTES
from .forecasting import train_and_forecast
from .lake import (TABLE_PARTITIONS, Lake, partition_counts, partition_label, publish_gold_view,
                   recover_partitions, register_silver_tables)

def expected_months(start: date, end: date) -> Column:
    """Array of (year, month) text pairs: from January of the start year while the 1st <= end."""
    months = F.sequence(F.make_date(F.lit(start.year), F.lit(1), F.lit(1)), F.lit(end),
                        F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda d: F.struct(F.date_format(d, "yyyy").alias("year"),
                                                  F.date_format(d, "MM").alias("month")))


def expected_years(start: date, end: date) -> Column:
    return F.transform(F.sequence(F.lit(start.year), F.lit(end.year)), lambda y: y.cast("string"))


def pending_partitions(pages: DataFrame, lines: DataFrame, start: date, end: date) -> DataFrame:
    """Calendar months and price pair-years of the range that still lack landed input."""
    expected_cal = (pages.select("source").distinct()
                    .select("source", F.inline(expected_months(start, end))))
    have_cal = landable(pages).select(*MONTH_KEYS).distinct()
    calendar = (expected_cal.join(have_cal, MONTH_KEYS, "left_anti")
                .select(F.lit("calendar").alias("kind"), F.col("source").alias("owner"), "year", "month",
                        F.lit(None).cast("string").alias("pair")))
    h1 = lines.filter(F.col("timeframe") == "h1")
    expected_px = (lines.select("feed", "pair").distinct()
                   .select("feed", "pair", F.explode(expected_years(start, end)).alias("year")))
    have_px = h1.select("feed", "pair", "year").distinct()
    prices = (expected_px.join(have_px, ["feed", "pair", "year"], "left_anti")
              .select(F.lit("prices").alias("kind"), F.col("feed").alias("owner"), "year",
                      F.lit(None).cast("string").alias("month"), "pair"))
    return calendar.unionByName(prices)


def undersized_partitions(lines: DataFrame, start: date, end: date,
                          min_bytes: int = MIN_PRICE_FILE_BYTES) -> DataFrame:
    """Every expected h1 partition with its current file's bytes; reload unless bytes > min_bytes."""
    h1 = lines.filter(F.col("timeframe") == "h1")
    inventory = file_inventory(h1).filter(F.col("is_current")).select("feed", "pair", "year", "bytes")
    expected = (h1.select("feed", "pair").distinct()
                .select("feed", "pair", F.explode(expected_years(start, end)).alias("year")))
    return (expected.join(inventory, ["feed", "pair", "year"], "left")
            .select("feed", "pair", "year", F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"))
            .withColumn("reload", ~(F.col("bytes") > min_bytes)))


def table_rows(spark: SparkSession, table: str) -> int:
    return spark.table(table).count() if spark.catalog.tableExists(table) else 0


def diagnose_empty_gold(spark: SparkSession, database: str) -> DataFrame:
    """True when both registered silver tables hold rows and the gold view returns none."""
    price = table_rows(spark, f"{database}.price_action")
    calendar = table_rows(spark, f"{database}.forex_calendar")
    gold = table_rows(spark, f"{database}.gold_ml_features")
    return spark.createDataFrame([(price > 0 and calendar > 0 and gold == 0,)], "empty_gold_trap BOOLEAN")


def _in_range_months(frame: DataFrame, start: date, end: date) -> DataFrame:
    months = frame.sparkSession.range(1).select(F.inline(expected_months(start, end)))
    return frame.join(F.broadcast(months), ["year", "month"], "left_semi")


def daily_refresh(spark: SparkSession, tables_dir: str, lake: Lake, start: date, end: date,
                  run_year: str, generated_at: datetime, database: str) -> DataFrame:
    """The daily entry point: land and build pending partitions of the range, publish, forecast.

    Returns the row count of each layer after the run.
    """
    pages = tables.calendar_pages(spark, tables_dir)
    lines = tables.price_lines(spark, tables_dir)
    years = [str(y) for y in range(start.year, end.year + 1)]
    downloads = tables.quote_downloads(spark, tables_dir)
    backfill.land_price_downloads(spark, downloads.filter(F.col("year").isin(years)), lake)
    months = _in_range_months(pages.select(*MONTH_KEYS).distinct(), start, end)
    backfill.land_calendar_pages(spark, pages, lake, months=months)
    backfill.load_calendar(spark, lake, months=months)
    backfill.load_candles(spark, lines.filter(F.col("year").isin(years)), lake)
    register_silver_tables(spark, lake, database)
    gold = publish_gold_view(spark, database)
    monthly = monthly_features(gold)
    published = train_and_forecast(spark, monthly, lake, run_year, generated_at)
    counts = [("calendar", spark.table(f"{database}.forex_calendar").count()),
              ("candles", spark.table(f"{database}.price_action").count()),
              ("gold", gold.count()), ("monthly", monthly.count()), ("forecasts", published.count())]
    return spark.createDataFrame(counts, "layer STRING, rows BIGINT")


def revised_partitions(pages: DataFrame, lines: DataFrame) -> tuple[list, list]:
    """Calendar months with more than one landable fetch and h1 price partitions landed more than once."""
    months = (landable(pages).groupBy(*MONTH_KEYS).agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1).select(*MONTH_KEYS).collect())
    parts = (lines.filter(F.col("timeframe") == "h1").select("feed", "pair", "year", "file_id").distinct()
             .groupBy("feed", "pair", "year").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > 1).select("feed", "pair", "year").collect())
    return [tuple(r) for r in months], [tuple(r) for r in parts]


def invalidate_and_rebuild(spark: SparkSession, pages: DataFrame, lines: DataFrame, lake: Lake,
                           calendar_months: list[tuple[str, str, str]],
                           candle_partitions: list[tuple[str, str, str]],
                           database: str | None = None) -> DataFrame:
    """Remove the named partitions from bronze, silver and the catalog, then rebuild exactly those.

    Calendar months are relanded from their latest landable fetch; candle
    partitions are rebuilt from their current file. Returns the rows each
    named partition now holds (0 when it has no input).
    """
    backfill.invalidate_partitions(spark, lake, calendar_months, candle_partitions, database)
    cal_named = spark.createDataFrame([list(m) for m in calendar_months], "source STRING, year STRING, month STRING")
    px_named = spark.createDataFrame([list(p) for p in candle_partitions], "feed STRING, pair STRING, year STRING")
    if calendar_months:
        backfill.land_calendar_pages(spark, pages, lake, which="latest", months=cal_named)
        backfill.load_calendar(spark, lake, months=cal_named)
    if candle_partitions:
        backfill.load_candles(spark, lines, lake, partitions=px_named)
    if database and spark.catalog.tableExists(f"{database}.forex_calendar"):
        recover_partitions(spark, lake, database)
    out = []
    for table, named in (("forex_calendar", cal_named), ("price_action", px_named)):
        keys = TABLE_PARTITIONS[table]
        now = partition_counts(spark, lake, table).select("partition", "rows")
        out.append(named.select(F.lit(table).alias("table_name"), partition_label(keys).alias("partition"))
                   .join(now, "partition", "left")
                   .select("table_name", "partition", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
    return out[0].unionByName(out[1])


# Reference SQL (DuckDB) for partition planning over the configured range
# 2023-01-01 to 2026-02-28; tests compare the jobs with it.
UNDERSIZED_PARTITIONS_SQL = """
WITH h1 AS (SELECT * FROM price_lines WHERE timeframe = 'h1'),
files AS (SELECT file_id, feed, pair, year, landed_at, sum(octet_length(encode(line)) + 1) AS bytes
          FROM h1 GROUP BY ALL),
cur AS (SELECT feed, pair, year, arg_max(bytes, (landed_at, file_id)) AS bytes FROM files GROUP BY ALL),
expected AS (SELECT DISTINCT feed, pair, CAST(y AS VARCHAR) AS year
             FROM h1, range(2023, 2027) t(y))
SELECT e.feed, e.pair, e.year, coalesce(c.bytes, 0) AS bytes, NOT (coalesce(c.bytes, 0) > 5000) AS reload
FROM expected e LEFT JOIN cur c USING (feed, pair, year)
"""

PENDING_PARTITIONS_SQL = """
WITH months AS (
    SELECT strftime(d, '%Y') AS year, strftime(d, '%m') AS month
    FROM range(DATE '2023-01-01', DATE '2026-02-28' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
cal AS (
    SELECT 'calendar' AS kind, s.source AS owner, m.year, m.month, NULL AS pair
    FROM (SELECT DISTINCT source FROM calendar_pages) s, months m
    WHERE NOT EXISTS (SELECT 1 FROM calendar_pages p WHERE p.source = s.source AND p.year = m.year
                      AND p.month = m.month AND contains(p.body, '{'))),
px AS (
    SELECT 'prices' AS kind, o.feed AS owner, CAST(y AS VARCHAR) AS year, NULL AS month, o.pair
    FROM (SELECT DISTINCT feed, pair FROM price_lines) o, range(2023, 2027) t(y)
    WHERE NOT EXISTS (SELECT 1 FROM price_lines l WHERE l.timeframe = 'h1' AND l.feed = o.feed
                      AND l.pair = o.pair AND l.year = CAST(y AS VARCHAR)))
SELECT * FROM cal UNION ALL SELECT * FROM px
"""
