"""Hourly bars from the price download service, shaped into the bronze layout.

Each request asks one feed for one symbol and year, from 1 January to
31 December with the end date exclusive, so bars on 31 December never land.
The first request of a (feed, pair, year) with at least one in-year bar lands;
later requests for a landed partition are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BRONZE_PRICE_COLUMNS, BRONZE_PRICE_PARTITIONS


def as_utc_wall_time(ts: F.Column) -> F.Column:
    """A zone-aware timestamp as UTC wall-clock time without zone.

    Relies on the session time zone being UTC, which ``session.configure`` sets.
    """
    return ts.cast("timestamp_ntz")


def standardize_feed_bars(downloads: DataFrame) -> DataFrame:
    """Rename downloaded bars to the lake's lower-case layout with naive UTC times.

    Every input row is kept (repeats and out-of-year bars too); Dividends and
    request metadata other than request_id are dropped.
    """
    return downloads.select(
        "request_id",
        F.regexp_replace(F.col("symbol"), r"=X$", "").alias("pair"),
        as_utc_wall_time(F.col("Datetime")).alias("timestamp"),
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").cast("double").alias("volume"))


def in_requested_year(ts: F.Column, year: F.Column, include_last_day: bool = False) -> F.Column:
    """On or after 1 January of ``year`` and before 31 December (exclusive end)."""
    y = year.cast("int")
    start = F.make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(y + 1 if include_last_day else y, F.lit(1) if include_last_day else F.lit(12),
                               F.lit(1) if include_last_day else F.lit(31), F.lit(0), F.lit(0), F.lit(0))
    return (ts >= start) & (ts < end)


def landed_download_bars(downloads: DataFrame, include_last_day: bool = False) -> DataFrame:
    """In-year bars of the landing request of each (feed, pair, year), repeats kept."""
    bars = (downloads.select("request_id", "feed", "year", "requested_at",
                             F.regexp_replace(F.col("symbol"), r"=X$", "").alias("pair"),
                             as_utc_wall_time(F.col("Datetime")).alias("timestamp"),
                             F.col("Open").alias("open"), F.col("High").alias("high"),
                             F.col("Low").alias("low"), F.col("Close").alias("close"),
                             F.col("Volume").cast("double").alias("volume"))
            .filter(in_requested_year(F.col("timestamp"), F.col("year"), include_last_day)))
    first_request = (bars.groupBy(*BRONZE_PRICE_PARTITIONS)
                     .agg(F.min(F.struct("requested_at", "request_id")).alias("k"))
                     .select(F.col("k.request_id").alias("request_id")))
    return (bars.join(first_request, "request_id", "left_semi")
            .select(*BRONZE_PRICE_PARTITIONS, *BRONZE_PRICE_COLUMNS))


# Reference SQL (DuckDB, over the input table quote_downloads) stating what
# standardize_feed_bars and the landed bars return; tests compare with it.
STANDARDIZED_BARS_SQL = """
SELECT request_id, regexp_replace(symbol, '=X$', '') AS pair,
       timezone('UTC', "Datetime") AS timestamp,
       "Open" AS open, "High" AS high, "Low" AS low, "Close" AS close, CAST("Volume" AS DOUBLE) AS volume
FROM quote_downloads
"""

LANDED_BARS_SQL = """
WITH bars AS (
    SELECT request_id, feed, year, requested_at, regexp_replace(symbol, '=X$', '') AS pair,
           timezone('UTC', "Datetime") AS ts, "Open" AS open, "High" AS high, "Low" AS low, "Close" AS close,
           CAST("Volume" AS DOUBLE) AS volume
    FROM quote_downloads),
in_year AS (
    SELECT * FROM bars
    WHERE ts >= make_timestamp(CAST(year AS INT), 1, 1, 0, 0, 0)
      AND ts < make_timestamp(CAST(year AS INT), 12, 31, 0, 0, 0)),
first_request AS (
    SELECT feed, pair, year, arg_min(request_id, (requested_at, request_id)) AS request_id
    FROM in_year GROUP BY feed, pair, year)
SELECT i.feed, i.pair, i.year, i.ts AS timestamp, i.open, i.high, i.low, i.close, i.volume
FROM in_year i JOIN first_request f USING (request_id)
"""
