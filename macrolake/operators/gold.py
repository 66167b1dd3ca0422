"""Gold features: each market-moving release with its hourly price reaction.

A release joins every candle that starts in its hour and whose pair has the
release's currency as base (letters 1-3) or quote (letters 4-6). The OR
condition is rewritten as an equi-join: candles are exploded into their
distinct legs, and the join keys are (currency, hour). Hashing on both keys
spreads a hot currency such as USD over all hours, so no key holds a large
share of rows; the candle side never needs to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import pair_legs
from ..functions.times import hour_start
from ..schemas import GOLD_COLUMNS
from .calendar import market_moving


def candle_legs(candles: DataFrame) -> DataFrame:
    """One row per (candle, distinct leg currency); a pair with equal legs matches once."""
    return candles.select("pair", "timestamp", "open", "high", "low", "close",
                          F.explode(pair_legs(F.col("pair"))).alias("leg"))


# What a gold row says about a release and the candle of its hour. The
# DataFrame and the published view are both built from these expressions.
GOLD_VALUES = {
    "event_time": "datetime_utc", "event_name": "title", "pair": "pair", "price_change_label": "close - open",
    "candle_volatility": "high - low", "candle_open": "open", "candle_close": "close",
    **{name: name for name in ("country", "currency", "impact", "actual", "forecast", "surprise_factor")},
}


def release_candles(releases: DataFrame, candles: DataFrame) -> DataFrame:
    """Releases, with all their columns, beside each candle of their hour and currency."""
    releases = releases.withColumn("hour", hour_start(F.col("datetime_utc")))
    legs = candle_legs(candles.filter(F.col("timestamp").isNotNull()))
    return releases.join(legs, (releases.currency == legs.leg) & (releases.hour == legs.timestamp))


def gold_features(calendar: DataFrame, candles: DataFrame) -> DataFrame:
    """Releases aligned with the candles of their hour, with the candle's move.

    Nothing is deduplicated: a release matching n candles gives n rows, and the
    label is not sign-flipped for quote currencies.
    """
    joined = release_candles(
        market_moving(calendar).select("datetime_utc", "title", "country", "currency", "impact", "actual", "forecast",
                                       "surprise_factor"), candles)
    return joined.select(*[F.expr(GOLD_VALUES[name]).alias(name) for name in GOLD_COLUMNS])


# The same alignment over the registered silver tables, published as
# gold_ml_features. {db} names the database. Candles outside release hours are
# left out before the join that shuffles them. The hours are broadcast: a year
# has 8,784 at most, so their number is bounded by the time covered.
GOLD_VIEW_SQL = """
CREATE OR REPLACE VIEW {db}.gold_ml_features AS
WITH releases AS (
  SELECT datetime_utc, title, country, currency, impact, actual, forecast, surprise_factor,
         make_timestamp_ntz(year(datetime_utc), month(datetime_utc), day(datetime_utc), hour(datetime_utc), 0, 0) AS hour
  FROM {db}.forex_calendar
  WHERE actual IS NOT NULL AND lower(impact) RLIKE 'high|medium'
), hours AS (
  SELECT DISTINCT hour AS release_hour FROM releases
), legs AS (
  SELECT /*+ BROADCAST(hours) */
         explode(array_distinct(array(left(pair, 3), substring(pair, 4, 3)))) AS leg,
         timestamp AS hour, pair, open, high, low, close
  FROM {db}.price_action LEFT SEMI JOIN hours ON timestamp = release_hour
)
SELECT """ + ", ".join(f"{GOLD_VALUES[name]} AS {name}" for name in GOLD_COLUMNS) + """
FROM releases JOIN legs ON leg = currency AND legs.hour = releases.hour
"""


EVENT_WINDOW_HOURS = (1, 4, 24)


def release_event_window(calendar: DataFrame, candles: DataFrame,
                         horizons: tuple[int, ...] = EVENT_WINDOW_HOURS) -> DataFrame:
    """Each market-moving release's price move over several hours, per pair and feed.

    The move over h hours runs from the open of a candle of the release's hour
    to the close of the same feed's candle starting h - 1 hours later. For
    h = 1 that is the same candle, so the move is the gold reaction; later
    hours with repeated candles count with their mean close. Both steps are
    equi-joins: (currency, hour) as in gold, then (feed, pair, end hour) after
    exploding the horizons. A missing end candle (market closed, gap) gives a
    NULL move.
    """
    releases = (market_moving(calendar)
                .select("datetime_utc", "title", "currency", "surprise_factor",
                        hour_start(F.col("datetime_utc")).alias("hour")))
    starts = (candles.filter(F.col("timestamp").isNotNull())
              .select("feed", "pair", "timestamp", "open", "close", F.explode(pair_legs(F.col("pair"))).alias("leg")))
    opened = (releases.join(starts, (releases.currency == starts.leg) & (releases.hour == starts.timestamp))
              .select("datetime_utc", "title", "currency", "surprise_factor", "feed", "pair", "hour", "open", "close",
                      F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_hours")))
    opened = opened.withColumn(
        "end_hour", F.col("hour") + F.make_dt_interval(F.lit(0), F.col("horizon_hours") - 1, F.lit(0), F.lit(0)))
    ends = (candles.groupBy("feed", "pair", F.col("timestamp").alias("end_hour"))
            .agg(F.avg("close").alias("later_close")))
    return (opened.join(ends, ["feed", "pair", "end_hour"], "left")
            .withColumn("end_close", F.when(F.col("horizon_hours") == 1, F.col("close")).otherwise(F.col("later_close")))
            .select(F.col("datetime_utc").alias("event_time"), F.col("title").alias("event_name"), "currency",
                    "surprise_factor", "pair", "feed", F.col("horizon_hours").cast("int"),
                    F.col("open").alias("start_open"), "end_close",
                    (F.col("end_close") - F.col("open")).alias("move")))
