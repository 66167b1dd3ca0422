"""Landed bronze price files, one row per CSV line, bound by their own headers.

A partition (feed, pair, year, timeframe) may have been landed more than
once; only its current file counts: the latest landed_at, ties to the larger
file_id. Headers differ per file in case, padding and column order, so each
data line's cells are bound to names through its own file's header line.

Scale: the per-file inventory is a partial aggregate over file metadata (one
row per file leaves each task). Data lines meet their file's header layout in
a join on file_id; the layout table has one row per file, so adaptive
execution broadcasts it when its runtime size is small and keeps a shuffle
join otherwise. A file's lines are bounded by one partition-year of bars, so
no join key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, trim_space
from ..session import spread_small_input

PARTITION_KEYS = ["feed", "pair", "year", "timeframe"]
# Columns a price file may carry, after header normalisation.
CELL_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _newest_first() -> Window:
    """Order of landings within a partition: latest landed_at first, ties to the larger file_id."""
    return Window.partitionBy(*PARTITION_KEYS).orderBy(F.col("landed_at").desc(), F.col("file_id").desc())


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: header, data-line and byte counts, and is_current.

    bytes counts each line's UTF-8 length plus its newline. The per-file
    aggregate is a hash aggregate that combines map-side; the window that marks
    the current file runs over that small per-file table only.
    """
    counts = (lines.groupBy("file_id", *PARTITION_KEYS, "landed_at")
              .agg(F.count_if((F.col("line_no") > 0) & ~is_blank(without_cr(F.col("line"))))
                   .cast("long").alias("data_lines"),
                   F.sum(F.octet_length("line") + 1).cast("long").alias("bytes")))
    headers = lines.filter(F.col("line_no") == 0).select("file_id", F.col("line").alias("header"))
    files = counts.join(headers, "file_id", "left")
    return (files.withColumn("is_current", F.row_number().over(_newest_first()) == 1)
            .select("file_id", "feed", "pair", "year", "timeframe", "landed_at", "header",
                    "data_lines", "bytes", "is_current"))


def current_files(lines: DataFrame, timeframe: str | None = "h1") -> DataFrame:
    """The current file of each partition: (file_id, feed, pair, year, timeframe, landed_at).

    Computed from file metadata only (the line text is not read): a distinct
    over per-line metadata, then a window over the per-file table.
    """
    meta = lines.select("file_id", *PARTITION_KEYS, "landed_at")
    if timeframe is not None:
        meta = meta.filter(F.col("timeframe") == timeframe)
    return (meta.distinct()
            .withColumn("_rank", F.row_number().over(_newest_first()))
            .filter(F.col("_rank") == 1).drop("_rank"))


def header_names(header: Column) -> Column:
    """Normalised header names: split on commas, lower-cased, trimmed, with
    'local time', else 'date', renamed to 'timestamp'."""
    raw = F.transform(F.split(without_cr(header), ","), lambda n: trim_space(F.lower(n)))
    has_local = F.array_contains(raw, "local time")
    return F.transform(raw, lambda n: F.when(n == "local time", F.lit("timestamp"))
                       .when((n == "date") & ~has_local, F.lit("timestamp"))
                       .otherwise(n))


def header_layouts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per selected file: the 1-based position of each known column (0 if absent)."""
    headers = (lines.filter(F.col("line_no") == 0).select("file_id", F.col("line").alias("header"))
               .join(files.select("file_id"), "file_id", "left_semi"))
    names = header_names(F.col("header"))
    return (files.join(headers, "file_id", "left")
            .select("*", *[F.coalesce(F.array_position(names, c), F.lit(0)).cast("int").alias(f"pos_{c}")
                           for c in CELL_COLUMNS]))


def bind_cells(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Non-blank data lines of the layouts' files, with cells bound by header name.

    Cells are trimmed; an empty cell or a column absent from the header is NULL.
    """
    data = spread_small_input(lines.filter(F.col("line_no") > 0)
                              .select("file_id", "line_no", without_cr(F.col("line")).alias("text"))
                              .filter(~is_blank(F.col("text"))))
    # Each line is split once; cells are then picked from the array by position.
    joined = data.join(layouts, "file_id").withColumn("_cells", F.split(F.col("text"), ",", -1))
    cells = F.col("_cells")

    def cell(name: str) -> Column:
        pos = F.col(f"pos_{name}")
        return F.when(pos > 0, F.nullif(trim_space(F.try_element_at(cells, pos)), F.lit(""))).alias(name)

    return joined.select("file_id", "line_no", "feed", "pair", "year", "timeframe",
                         *[cell(c) for c in CELL_COLUMNS],
                         *[F.col(f"pos_{c}") for c in CELL_COLUMNS])


def scan_candle_files(lines: DataFrame, pairs: list[str] | None = None, year: str | None = None,
                      timeframe: str = "h1") -> DataFrame:
    """Text cells of every non-blank data line of the current files selected.

    Filters on pair and year are applied to the scan, so they reach Parquet.
    """
    if pairs is not None:
        lines = lines.filter(F.col("pair").isin(list(pairs)))
    if year is not None:
        lines = lines.filter(F.col("year") == str(year))
    lines = lines.filter(F.col("timeframe") == timeframe)
    layouts = header_layouts(lines, current_files(lines, timeframe))
    return bind_cells(lines, layouts).select("file_id", "line_no", "feed", "pair", "year", *CELL_COLUMNS)


# Reference SQL (DuckDB, over the input table price_lines) stating what
# file_inventory returns; tests compare with it.
FILE_INVENTORY_SQL = """
WITH files AS (
    SELECT file_id, feed, pair, year, timeframe, landed_at,
           max(CASE WHEN line_no = 0 THEN line END) AS header,
           count(*) FILTER (WHERE line_no > 0
               AND trim(regexp_replace(line, '\\r$', ''), ' \t\n\r\f' || chr(11)) <> '') AS data_lines,
           sum(octet_length(encode(line)) + 1) AS bytes
    FROM price_lines GROUP BY ALL)
SELECT file_id, feed, pair, year, timeframe, landed_at, header, data_lines, bytes,
       row_number() OVER (PARTITION BY feed, pair, year, timeframe ORDER BY landed_at DESC, file_id DESC) = 1
           AS is_current
FROM files
"""
