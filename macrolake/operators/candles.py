"""Bronze price lines to silver candles, accepting or rejecting whole files.

A current file is rejected with the first reason that applies: 'empty' (no
non-blank data line), 'missing_column' (no timestamp, open, high, low or close
after header normalisation), 'bad_timestamp' (a non-blank timestamp that does
not parse) or 'bad_number' (a non-blank price cell that does not parse). All
other current files load, one silver row per data line, repeats kept.

Plan: header layouts and verdicts are per-file tables, materialized once and
broadcast when their row count is bounded. The verdict is a per-file
aggregate of two flags (partial aggregation, one row per file per task);
accepted lines are kept with a semi-join on file_id against it. Lines are
read twice (verdict pass, load pass) but never shuffled by file to see
their siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import bar_time_ok, parse_bar_time
from ..session import broadcast_if_small, computed_once
from ..sources.price_files import PRICE_COLUMNS, bind_cells, current_files, header_layouts

REQUIRED = ["timestamp", *PRICE_COLUMNS]
SILVER_CANDLE_COLUMNS = ["feed", "pair", "year", "timestamp", "open", "high", "low", "close",
                         "candle_volatility"]

# Characters a price cell may hold: digits, sign, point and exponent. Any
# other character (a suffix such as 'd', letters of 'NaN', '#VALUE!') makes
# the cell unreadable even where a plain cast would accept it.
NON_NUMERIC_CHARS = r"[^0-9eE+\-.]"


def parse_price(cell: Column) -> Column:
    """A price cell as a double; NULL when it does not read as a decimal number."""
    return F.when(~cell.rlike(NON_NUMERIC_CHARS), cell.try_cast("double"))


def price_ok(cell: Column) -> Column:
    return cell.isNull() | parse_price(cell).isNotNull()


def parse_candle_timestamps(cells: DataFrame) -> DataFrame:
    """Per data line: the raw timestamp cell, its UTC time and whether it was readable."""
    return cells.select("file_id", "line_no", F.col("timestamp").alias("raw"),
                        parse_bar_time(F.col("timestamp")).alias("timestamp"),
                        bar_time_ok(F.col("timestamp")).alias("ok"))


def current_layouts(lines: DataFrame, timeframe: str) -> tuple[DataFrame, DataFrame]:
    """(lines of the timeframe, header layouts of its current files).

    The layouts (one row per current file) are materialized once and
    broadcast when their row count is bounded, so data lines are bound to
    their headers without being shuffled.
    """
    lines = lines.filter(F.col("timeframe") == timeframe)
    return lines, broadcast_if_small(header_layouts(lines, current_files(lines, timeframe)))


def verdicts_from(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each layout's file with its rejection reason (NULL when accepted).

    Cells are bound, trimmed and NULL when empty, so a cell is bad exactly
    when it is present and does not parse.
    """
    bad_time = F.col("timestamp").isNotNull() & parse_bar_time(F.col("timestamp")).isNull()
    bad_price = F.lit(False)
    for c in PRICE_COLUMNS:
        bad_price = bad_price | (F.col(c).isNotNull() & parse_price(F.col(c)).isNull())
    return file_reasons(cells.select("file_id", bad_time.alias("bad_timestamp"), bad_price.alias("bad_number")), layouts)


def parsed_lines(cells: DataFrame) -> DataFrame:
    """Per data line its time and prices, and whether its timestamp or one of its prices is there but unreadable."""
    present = [F.col(c).isNotNull().alias(f"has_{c}") for c in REQUIRED]
    parsed = computed_once(cells, "file_id", "line_no", *present, parse_bar_time(F.col("timestamp")).alias("timestamp"),
                           *[parse_price(F.col(c)).alias(c) for c in PRICE_COLUMNS])
    unread = {c: F.col(f"has_{c}") & F.col(c).isNull() for c in REQUIRED}
    bad_price = F.lit(False)
    for c in PRICE_COLUMNS:
        bad_price = bad_price | unread[c]
    return parsed.select("file_id", "line_no", *REQUIRED, unread["timestamp"].alias("bad_timestamp"),
                         bad_price.alias("bad_number"))


def file_reasons(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each layout's file with its rejection reason, from the flags of its data lines."""
    flags = (lines.groupBy("file_id")
             .agg(F.count(F.lit(1)).alias("data_lines"), F.bool_or("bad_timestamp").alias("bad_timestamp"),
                  F.bool_or("bad_number").alias("bad_number")))
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | (F.col(f"pos_{c}") == 0)
    reason = (F.when(F.coalesce(F.col("data_lines"), F.lit(0)) == 0, F.lit("empty"))
              .when(missing, F.lit("missing_column"))
              .when(F.col("bad_timestamp"), F.lit("bad_timestamp"))
              .when(F.col("bad_number"), F.lit("bad_number")))
    return (layouts.join(flags, "file_id", "left")
            .select("file_id", "feed", "pair", "year", "timeframe", reason.alias("reason")))


def file_verdicts(lines: DataFrame, timeframe: str = "h1") -> DataFrame:
    """Every current file of the timeframe with its rejection reason (NULL when accepted)."""
    lines, layouts = current_layouts(lines, timeframe)
    return verdicts_from(bind_cells(lines, layouts), layouts)


def quarantine_files(lines: DataFrame, timeframe: str = "h1") -> DataFrame:
    """Rejected current files with their reason."""
    return file_verdicts(lines, timeframe).filter(F.col("reason").isNotNull())


def candles_from_cells(cells: DataFrame) -> DataFrame:
    prices = cells.select("file_id", "feed", "pair", "year", parse_bar_time(F.col("timestamp")).alias("timestamp"),
                          *[parse_price(F.col(c)).alias(c) for c in PRICE_COLUMNS])
    return computed_once(prices, "file_id", "feed", "pair", "year", "timestamp", *PRICE_COLUMNS,
                         (F.col("high") - F.col("low")).alias("candle_volatility"))


def parsed_candles(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Silver candles, with their ``file_id``, of the given files among ``parsed_lines``."""
    return (parsed.select("file_id", *REQUIRED).join(files.select("file_id", "feed", "pair", "year"), "file_id")
            .withColumn("candle_volatility", F.col("high") - F.col("low")).select("file_id", *SILVER_CANDLE_COLUMNS))


def build_candles(lines: DataFrame, timeframe: str = "h1") -> DataFrame:
    """Silver candles of the accepted current files of one timeframe.

    The layouts are derived once; the bound cells feed both the per-file
    verdict aggregate and, through a semi-join on accepted file ids, the rows.
    """
    lines, layouts = current_layouts(lines, timeframe)
    cells = bind_cells(lines, layouts)
    accepted = broadcast_if_small(verdicts_from(cells, layouts).filter(F.col("reason").isNull()).select("file_id"))
    return candles_from_cells(cells.join(accepted, "file_id", "left_semi")).select(*SILVER_CANDLE_COLUMNS)


def complete_hours(hourly: DataFrame, finer: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Hourly candles, and candles built from finer bars for the hours that a feed's pair lacks.

    ``finer`` maps a name to bars and their minutes, in order of preference. An
    hour is built only from bars at all of its marks (four for 15 minutes);
    ``origin`` names what a row comes from. Hourly rows stay as they are.
    """
    hour = ["feed", "pair", "hour"]
    start = F.date_trunc("hour", "timestamp").cast("timestamp_ntz")
    hourly = hourly.filter(F.col("timestamp").isNotNull())
    taken, filled = hourly.select("feed", "pair", start.alias("hour")).distinct(), []
    for origin, (bars, minutes) in finer.items():
        seconds = F.unix_seconds(F.col("timestamp").cast("timestamp")) % 3600
        on_mark = (seconds % (minutes * 60) == 0) & (F.date_trunc("second", "timestamp").cast("timestamp_ntz") == F.col("timestamp"))
        mark = F.expr("shiftleft(1, mark)")
        at = lambda price: F.when(F.col(price).isNotNull(), F.struct("timestamp", price))
        built = (bars.filter(on_mark).withColumns({"hour": start, "mark": (seconds / (minutes * 60)).cast("int")})
                 .groupBy(*hour).agg(F.bit_or(mark).alias("marks"), F.min(at("open"))["open"].alias("open"),
                                     F.max("high").alias("high"), F.min("low").alias("low"),
                                     F.max(at("close"))["close"].alias("close"))
                 .filter(F.col("marks") == 2 ** (60 // minutes) - 1).join(taken, hour, "left_anti"))
        filled.append(built.select(
            "feed", "pair", F.date_format("hour", "yyyy").alias("year"), F.col("hour").alias("timestamp"), *PRICE_COLUMNS,
            (F.col("high") - F.col("low")).alias("candle_volatility"), F.lit(origin).alias("origin")))
        taken = taken.union(built.select(*hour))
    rows = hourly.select(*SILVER_CANDLE_COLUMNS, F.lit("h1").alias("origin"))
    for more in filled:
        rows = rows.unionByName(more)
    return rows


def consensus_candles(candles: DataFrame) -> DataFrame:
    """One candle per pair and time from those of all feeds.

    Each price is the median over the feeds that have one of the feed's own
    median, so neither repeated bars nor a feed that delivers often weighs more.
    Medians are exact: Spark keeps counts of distinct values, which a bar
    repeated any number of times does not enlarge.
    """
    at = ["pair", "timestamp"]
    per_feed = (candles.filter(F.col("timestamp").isNotNull()).groupBy(*at, "feed")
                .agg(*[F.median(price).alias(price) for price in PRICE_COLUMNS]))
    merged = per_feed.groupBy(*at).agg(F.count("*").cast("long").alias("feeds"),
                                       *[F.median(price).alias(price) for price in PRICE_COLUMNS])
    return merged.withColumn("candle_volatility", F.col("high") - F.col("low"))
