"""Data-quality audits of silver candles and landed calendar pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import is_market_moving_impact, pair_legs
from ..functions.times import hour_start, year_month
from ..sources.calendar_pages import MONTH_KEYS, landable
from ..session import broadcast_if_small
from ..sources.price_files import bind_cells, current_files
from .calendar import decode_pages, explode_events, field_text, market_moving, page_counts, release_rows
from .candles import candles_from_cells, current_layouts, verdicts_from

CANDLE_PARTITION = ["feed", "pair", "year"]


def candle_coverage_gaps(candles: DataFrame) -> DataFrame:
    """Per silver partition: repeated bars, bars off the hour and the longest gap.

    One pass over the candles counts rows per (partition, timestamp), NULL
    timestamps included; everything else comes from that table. The longest
    gap needs consecutive distinct timestamps: a lag window over the distinct
    times of a partition, which is one landed file, so a partition's distinct
    times are bounded by one year of bars.
    """
    ts = F.col("timestamp")
    per_time = candles.groupBy(*CANDLE_PARTITION, "timestamp").agg(F.count(F.lit(1)).alias("n"))
    previous = F.lag(ts).over(Window.partitionBy(*CANDLE_PARTITION).orderBy(ts))
    gap_hours = (F.unix_micros(ts.cast("timestamp")) - F.unix_micros(previous.cast("timestamp"))) / F.lit(3_600_000_000.0)
    known = ts.isNotNull()
    out = (per_time.withColumn("gap_hours", F.when(known, gap_hours))
           .groupBy(*CANDLE_PARTITION)
           .agg(F.sum("n").cast("long").alias("bars"),
                F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("long").alias("null_times"),
                F.count_if(known).cast("long").alias("distinct_times"),
                F.count_if(known & ((F.minute(ts) != 0) | (F.second(ts) != 0))).cast("long").alias("off_hour"),
                F.min(ts).alias("first_bar"), F.max(ts).alias("last_bar"),
                F.max("gap_hours").alias("max_gap")))
    return out.select(
        *CANDLE_PARTITION, "bars", "null_times", "distinct_times",
        (F.col("bars") - F.col("null_times") - F.col("distinct_times")).alias("repeated_bars"),
        "off_hour", "first_bar", "last_bar",
        F.when(F.col("distinct_times") > 0, F.coalesce(F.col("max_gap"), F.lit(0.0))).alias("max_gap_hours"))


def _per_pair_hour(candles: DataFrame) -> DataFrame:
    """Rows, distinct feeds and close range per (pair, timestamp).

    Counted in two plain partial aggregates, per (pair, timestamp, feed) and
    then per (pair, timestamp), instead of a distinct-count aggregate.
    """
    per_feed = (candles.groupBy("pair", "timestamp", "feed")
                .agg(F.count(F.lit(1)).alias("n"), F.max("close").alias("hi"), F.min("close").alias("lo")))
    return (per_feed.groupBy("pair", "timestamp")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("feeds"),
                 (F.max("hi") - F.min("lo")).alias("close_spread")))


def duplicate_candle_report(candles: DataFrame) -> DataFrame:
    """Pair-hours carried by more than one silver candle, with feeds and close spread."""
    return (_per_pair_hour(candles.filter(F.col("timestamp").isNotNull()))
            .filter(F.col("rows") >= 2)
            .select("pair", "timestamp", "rows", "feeds", "close_spread"))


def feed_price_disagreement(candles: DataFrame) -> DataFrame:
    """Per pair and month: spread of closes across feeds for hours quoted by two or more feeds."""
    hours = (_per_pair_hour(candles.filter(F.col("timestamp").isNotNull() & F.col("close").isNotNull()))
             .filter(F.col("feeds") >= 2))
    return (hours.groupBy("pair", year_month(F.col("timestamp")).alias("year_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("hours_compared"),
                 F.avg("close_spread").alias("avg_spread"), F.max("close_spread").alias("max_spread")))


def monthly_volatility_summary(candles: DataFrame) -> DataFrame:
    """Per pair and UTC month: bars, mean and max volatility, bars with high below low."""
    v = F.col("candle_volatility")
    return (candles.filter(F.col("timestamp").isNotNull())
            .groupBy("pair", year_month(F.col("timestamp")).alias("year_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("bars"),
                 F.avg(v).alias("avg_volatility"), F.max(v).alias("max_volatility"),
                 F.count_if(v < 0).cast("long").alias("inverted_bars")))


def calendar_load_quality(landed: DataFrame) -> DataFrame:
    """Per landed page: events decoded, dated, with actual, market-moving and outside its month."""
    decoded = decode_pages(landed)
    rows = release_rows(explode_events(decoded))
    dated = F.col("datetime_utc").isNotNull()
    with_actual = dated & F.col("actual").isNotNull()
    moving = with_actual & is_market_moving_impact(F.col("impact"))
    outside = dated & (F.date_format("datetime_utc", "yyyy-MM") != F.concat_ws("-", "year", "month"))
    per_page = (rows.groupBy("page_id")
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(dated).alias("dated"),
                     F.count_if(with_actual).alias("with_actual"), F.count_if(moving).alias("market_moving"),
                     F.count_if(outside).alias("outside_month")))
    counts = ["events", "dated", "with_actual", "market_moving", "outside_month"]
    return (page_counts(decoded).join(per_page, "page_id", "left")
            .select("source", "year", "month", "page_id", "method",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))


def calendar_revision_changes(pages: DataFrame) -> DataFrame:
    """For months fetched more than once: how event actuals changed from the first to the last fetch.

    Fetches are decoded (strict, then repaired); the earliest and latest
    decodable fetch of each month are compared by event id.
    """
    decoded = decode_pages(landable(pages), number_text=True).filter(F.col("method") != "failed")
    ends = (decoded.groupBy(*MONTH_KEYS)
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.min(F.struct("fetched_at", "page_id")).alias("first"),
                 F.max(F.struct("fetched_at", "page_id")).alias("last"))
            .filter(F.col("fetches") >= 2)
            .select(*MONTH_KEYS, F.col("first.page_id").alias("first_id"), F.col("last.page_id").alias("last_id")))
    events = (explode_events(decoded.join(
        ends.select(F.explode(F.array("first_id", "last_id")).alias("page_id")), "page_id", "left_semi"))
        .select("page_id", "day_index", "event_index",
                field_text(F.col("ev"), "id").alias("id"), field_text(F.col("ev"), "actual").alias("actual"))
        .filter(F.col("id").isNotNull()))
    # One actual per (page, id): the first listed occurrence.
    per_id = (events.groupBy("page_id", "id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min_by("actual", F.struct("day_index", "event_index")).alias("actual")))
    first = per_id.join(ends.select(*MONTH_KEYS, F.col("first_id").alias("page_id")), "page_id") \
        .select(*MONTH_KEYS, "id", F.col("n").alias("n_first"), F.col("actual").alias("a_first"))
    last = per_id.join(ends.select(*MONTH_KEYS, F.col("last_id").alias("page_id")), "page_id") \
        .select(*MONTH_KEYS, "id", F.col("n").alias("n_last"), F.col("actual").alias("a_last"))
    both = first.join(last, [*MONTH_KEYS, "id"], "full")
    in_first, in_last = F.col("n_first").isNotNull(), F.col("n_last").isNotNull()
    empty_first = F.coalesce(F.col("a_first"), F.lit("")) == ""
    nonempty_last = F.coalesce(F.col("a_last"), F.lit("")) != ""
    changed = in_first & in_last & ~empty_first & nonempty_last & (F.col("a_first") != F.col("a_last"))
    stats = (both.groupBy(*MONTH_KEYS)
             .agg(F.coalesce(F.sum("n_first"), F.lit(0)).cast("long").alias("first_events"),
                  F.coalesce(F.sum("n_last"), F.lit(0)).cast("long").alias("last_events"),
                  F.count_if(in_first & in_last & empty_first & nonempty_last).cast("long").alias("filled"),
                  F.count_if(changed).cast("long").alias("changed"),
                  F.count_if(in_first & ~in_last).cast("long").alias("dropped"),
                  F.count_if(~in_first & in_last).cast("long").alias("added")))
    return (ends.select(*MONTH_KEYS).join(stats, MONTH_KEYS, "left")
            .select(*MONTH_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("first_events", "last_events", "filled", "changed",
                                             "dropped", "added")]))


def news_volatility_lift(calendar: DataFrame, candles: DataFrame) -> DataFrame:
    """Per pair and UTC hour of day: volatility of candles with market-moving news against quiet ones.

    A candle on the full hour is a news candle when a release of either of its
    currencies falls in its hour, and counts once however many do. Releases are
    gathered to one row per hour first. That table is bounded by the hours of
    the calendar's time span, so it is broadcast and no candle is shuffled
    before it is summed up.
    """
    news = (market_moving(calendar).groupBy(hour_start(F.col("datetime_utc")).alias("timestamp"))
            .agg(F.collect_set("currency").alias("currencies")))
    ts, volatility = F.col("timestamp"), F.col("candle_volatility")
    marked = (candles.filter((ts == hour_start(ts)) & volatility.isNotNull())
              .join(F.broadcast(news), "timestamp", "left")
              .withColumn("news", F.coalesce(F.arrays_overlap(pair_legs(F.col("pair")), F.col("currencies")), F.lit(False))))
    is_news = F.col("news")
    news_mean, quiet_mean = (F.avg(F.when(kind, volatility)) for kind in (is_news, ~is_news))
    return (marked.groupBy("pair", F.hour(ts).alias("utc_hour"))
            .agg(F.count_if(is_news).cast("long").alias("news_candles"),
                 F.count_if(~is_news).cast("long").alias("quiet_candles"),
                 news_mean.alias("news_volatility"), quiet_mean.alias("quiet_volatility"))
            .withColumn("lift", F.try_divide("news_volatility", "quiet_volatility")))


def with_other_feeds_mean(closes: DataFrame) -> DataFrame:
    """Add ``others_mean``, the mean close of the other feeds at the same pair and time, to one row per feed."""
    place = Window.partitionBy("pair", "timestamp")
    sides = [place.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("feed"), F.desc("feed"))]
    total = sum((F.coalesce(F.sum("close").over(side), F.lit(0.0)) for side in sides), F.lit(0.0))
    known = sum((F.count("close").over(side) for side in sides), F.lit(0))
    return closes.withColumn("others_mean", F.try_divide(total, known))


def feed_quality_scorecard(lines: DataFrame, timeframe: str = "h1") -> DataFrame:
    """Per feed and month: rejected files, repeated bars, bars off the hour and distance from other feeds' closes.

    Files count in the month they landed in, bars in their own. A feed's close
    at a time is compared with the mean of the other feeds' closes, each feed
    counting once. Bars are first summed up per feed, pair and time. The others'
    sum is that of the feeds before plus that of the feeds after, two running
    sums, so work grows with the number of feeds and not with its square, and
    no close is lost by subtracting it from a larger total.
    """
    counts = ["files", "rejected", "bars", "repeated_bars", "off_hour_bars", "compared_bars"]
    lines, layouts = current_layouts(lines, timeframe)
    cells = bind_cells(lines, layouts)
    verdicts = broadcast_if_small(verdicts_from(cells, layouts).select("file_id", "reason"))
    files = (current_files(lines, timeframe).join(verdicts, "file_id")
             .groupBy("feed", year_month(F.col("landed_at")).alias("year_month"))
             .agg(F.count("*").alias("files"), F.count("reason").alias("rejected")))

    ts, mean = F.col("timestamp"), F.col("others_mean")
    candles = candles_from_cells(cells.join(verdicts.filter("reason IS NULL"), "file_id", "left_semi"))
    times = (candles.filter(ts.isNotNull()).groupBy("pair", "timestamp", "feed")
             .agg(F.count("*").alias("n"), F.avg("close").alias("close")))
    bars = (with_other_feeds_mean(times).withColumn("away", F.when(mean != 0, F.abs(F.col("close") - mean) / F.abs(mean)))
            .groupBy("feed", year_month(ts).alias("year_month"))
            .agg(F.sum("n").alias("bars"), F.sum(F.col("n") - 1).alias("repeated_bars"),
                 F.count_if((F.minute(ts) != 0) | (F.second(ts) != 0)).alias("off_hour_bars"),
                 F.count("away").alias("compared_bars"), F.avg("away").alias("close_disagreement")))
    return (files.join(bars, ["feed", "year_month"], "full").fillna(0, counts)
            .select("feed", "year_month", "files", F.try_divide("rejected", "files").alias("rejected_share"),
                    *counts[2:], "close_disagreement"))
