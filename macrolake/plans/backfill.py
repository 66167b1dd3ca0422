"""Loading jobs: land bronze, build silver, and rebuild exactly what is unfinished.

Each job picks its partitions with anti-joins against what is already
finished, so a rerun writes nothing new and an interrupted run resumes with
only the partitions that lack complete output. Decisions about which
partitions to write are small tables (one row per partition) and are
checkpointed to the shared checkpoint folder, so the data written and the
ledger recorded always agree even though both are computed lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import decode_pages, page_event_rows, quarantined, silver_rows, usable_pages
from ..operators.candles import SILVER_CANDLE_COLUMNS, file_reasons, parsed_candles, parsed_lines
from ..schemas import BRONZE_PRICE_COLUMNS, BRONZE_PRICE_PARTITIONS, CALENDAR_COLUMNS, CANDLE_COLUMNS
from ..session import BROADCAST_MAX_ROWS, saved
from ..sources.calendar_pages import (MONTH_KEYS, choose_landed, landable, newest_first, scan_bronze_documents,
                                      write_bronze_documents)
from ..sources.downloads import landed_download_bars
from ..sources.price_files import bind_cells, current_files, file_inventory, header_layouts
from .lake import (TABLE_PARTITIONS, TABLE_SCHEMAS, Lake, candle_table, freeze, partition_folder, partition_label,
                   pending_targets, read_or_empty, set_aside, write_silver, written_partitions)
from .small_tables import append_rows, read_table, replace_table

MANIFEST_SCHEMA = "source STRING, year STRING, month STRING, page_id BIGINT, fetched_at TIMESTAMP_NTZ"
WRITE_REPORT_SCHEMA = "table_name STRING, partition STRING, rows BIGINT"
# A bronze price file of at most this many bytes is incomplete.
MIN_PRICE_FILE_BYTES = 5000


def broadcast_bounded(frozen: DataFrame) -> DataFrame:
    """A pinned lookup table, broadcast only when its row count is bounded."""
    return F.broadcast(frozen) if frozen.count() <= BROADCAST_MAX_ROWS else frozen


# ------------------------------------------------------------- calendar

def calendar_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    """Landed months with the page_id and fetched_at of their bronze document."""
    return read_table(spark, lake.calendar_manifest, MANIFEST_SCHEMA)


def land_calendar_pages(spark: SparkSession, pages: DataFrame, lake: Lake, which: str = "earliest",
                        months: DataFrame | None = None) -> DataFrame:
    """Land the chosen fetch of every calendar month not landed yet; returns the months landed now.

    The choice shuffles ids only; the chosen bodies are then dealt out for writing.
    """
    chosen_ids = choose_landed(pages, which).select(*MONTH_KEYS, "page_id", "fetched_at")
    if months is not None:
        chosen_ids = chosen_ids.join(months.select(*MONTH_KEYS), MONTH_KEYS, "left_semi")
    new = freeze(chosen_ids.join(calendar_manifest(spark, lake).select(*MONTH_KEYS), MONTH_KEYS, "left_anti"))
    bodies = pages.select("page_id", *MONTH_KEYS, "body").join(broadcast_bounded(new.select("page_id")),
                                                               "page_id", "left_semi")
    write_bronze_documents(bodies, lake.bronze_calendar)
    append_rows(spark, new.select(*MONTH_KEYS, "page_id", "fetched_at"), lake.calendar_manifest)
    return new


def landed_documents(spark: SparkSession, lake: Lake, years: list[str] | None = None) -> DataFrame:
    """Bronze documents with their manifest ids: source, year, month, page_id, fetched_at, body."""
    docs = scan_bronze_documents(spark, lake.bronze_calendar, years)
    manifest = (calendar_manifest(spark, lake).groupBy(*MONTH_KEYS)
                .agg(F.max(F.struct("fetched_at", "page_id")).alias("k"))
                .select(*MONTH_KEYS, F.col("k.page_id").alias("page_id"), F.col("k.fetched_at").alias("fetched_at")))
    return docs.join(broadcast_bounded(manifest), MONTH_KEYS).select(*MONTH_KEYS, "page_id", "fetched_at",
                                                  F.col("payload").alias("body"))


def _page_origin() -> F.Column:
    return F.concat(F.lit("page "), F.col("page_id").cast("string"))


def _write_calendar(spark: SparkSession, lake: Lake, events: DataFrame, targets: DataFrame) -> DataFrame:
    """Write the months of ``targets`` from their pages' decoded events, and record pages without any."""
    append_rows(spark, quarantined(events), lake.quarantine("calendar_pages"))
    written = write_silver(spark, lake, "forex_calendar", silver_rows(events), targets)
    return written.select(F.lit("forex_calendar").alias("table_name"), "partition", "rows")


def load_calendar(spark: SparkSession, lake: Lake, years: list[str] | None = None,
                  months: DataFrame | None = None) -> DataFrame:
    """Build silver releases for landed months, or those of ``months``, without finished silver output.

    Pages yielding no event are recorded in the calendar quarantine. Returns
    the (table_name, partition, rows) of partitions written now.
    """
    landed = calendar_manifest(spark, lake).select(*MONTH_KEYS, "page_id", _page_origin().alias("origin"))
    if years is not None:
        landed = landed.filter(F.col("year").isin([str(year) for year in years]))
    if months is not None:
        landed = landed.join(months.select(*MONTH_KEYS), MONTH_KEYS, "left_semi")
    targets = freeze(pending_targets(spark, lake, "forex_calendar", landed))
    if targets.isEmpty():
        return empty_write_report(spark)
    docs = landed_documents(spark, lake, years).join(broadcast_bounded(targets.select("page_id")), "page_id", "left_semi")
    # Each page is decoded once, for its releases and its rejection.
    return _write_calendar(spark, lake, freeze(page_event_rows(decode_pages(docs))), targets)


def refresh_calendar_months(spark: SparkSession, pages: DataFrame, lake: Lake) -> DataFrame:
    """Bring every calendar month to its newest usable fetch, replacing what an earlier one left.

    A fetch is usable when it decodes and lists an event, so a later broken or
    empty one displaces nothing. Months that hold their newest usable fetch
    already are left untouched. Bronze keeps up: the month's document and
    manifest entry become those of the fetch used. Returns the (table_name,
    partition, rows) of months written now.
    """
    events = freeze(page_event_rows(decode_pages(landable(pages))))
    usable = pages.select("page_id", *MONTH_KEYS, "fetched_at").join(usable_pages(events), "page_id", "left_semi")
    newest = (usable.withColumn("_rank", F.row_number().over(newest_first(*MONTH_KEYS)))
              .filter(F.col("_rank") == 1).select(*MONTH_KEYS, "page_id", "fetched_at"))
    targets = freeze(pending_targets(spark, lake, "forex_calendar", newest.withColumn("origin", _page_origin()),
                                     same_origin=True))
    if targets.isEmpty():
        return empty_write_report(spark)
    chosen = pages.select("page_id", *MONTH_KEYS, "body").join(broadcast_bounded(targets.select("page_id")),
                                                               "page_id", "left_semi")
    write_bronze_documents(chosen, lake.bronze_calendar)
    kept = calendar_manifest(spark, lake).join(targets, MONTH_KEYS, "left_anti")
    replace_table(spark, kept.unionByName(targets.select(*MONTH_KEYS, "page_id", "fetched_at")), lake.calendar_manifest)
    return _write_calendar(spark, lake, events.join(targets.select("page_id"), "page_id", "left_semi"), targets)


def silver_calendar(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_or_empty(spark, lake.silver("forex_calendar"), TABLE_SCHEMAS["forex_calendar"]) \
        .select(*CALENDAR_COLUMNS)


# -------------------------------------------------------------- candles

def load_candles(spark: SparkSession, lines: DataFrame, lake: Lake, timeframe: str = "h1",
                 partitions: DataFrame | None = None, same_file: bool = False) -> DataFrame:
    """Build silver candles of one timeframe from the current files of unfinished partitions.

    Which files are pending follows from their metadata, so a rerun parses no
    finished or rejected file. With ``same_file``, a partition built from
    anything but its current file is pending too. Rejected files are recorded
    with their reason. Returns (table_name, partition, rows) of partitions
    written now.
    """
    table = candle_table(timeframe)
    files = current_files(lines, timeframe)
    if partitions is not None:
        files = files.join(partitions.select(*TABLE_PARTITIONS[table]), TABLE_PARTITIONS[table], "left_semi")
    files = files.withColumn("origin", F.concat(F.lit("file "), F.col("file_id").cast("string")))
    targets = freeze(pending_targets(spark, lake, table, files, same_file))
    if targets.isEmpty():
        return empty_write_report(spark)
    lines = lines.filter(F.col("timeframe") == timeframe)
    layouts = broadcast_bounded(freeze(header_layouts(lines, targets.drop("origin"))))
    # Each line is parsed once, for its file's verdict and its candle.
    parsed = saved(parsed_lines(bind_cells(lines, layouts)))
    verdicts = freeze(file_reasons(parsed, layouts))
    append_rows(spark, verdicts.filter(F.col("reason").isNotNull()), lake.quarantine("candle_files"))
    accepted = broadcast_bounded(freeze(verdicts.filter(F.col("reason").isNull())))
    written = write_silver(spark, lake, table, parsed_candles(parsed, accepted).select(*SILVER_CANDLE_COLUMNS), targets)
    return written.select(F.lit(table).alias("table_name"), "partition", "rows")


def silver_candles(spark: SparkSession, lake: Lake, timeframe: str = "h1") -> DataFrame:
    table = candle_table(timeframe)
    return read_or_empty(spark, lake.silver(table), TABLE_SCHEMAS[table]).select(*CANDLE_COLUMNS)


# ------------------------------------------------------------ downloads

BRONZE_PRICE_SCHEMA = ("timestamp TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                       "volume DOUBLE, feed STRING, pair STRING, year STRING")


def land_price_downloads(spark: SparkSession, downloads: DataFrame, lake: Lake, include_last_day: bool = False,
                         unwanted: DataFrame | None = None) -> DataFrame:
    """Land in-year bars of the first request per (feed, pair, year) not landed yet, as headed CSV.

    Partitions listed in ``unwanted`` are left out. Returns the partitions landed now.
    """
    keys = BRONZE_PRICE_PARTITIONS
    bars = landed_download_bars(downloads, include_last_day)
    new_parts = bars.select(*keys).distinct().join(written_partitions(spark, lake.bronze_prices, keys), keys, "left_anti")
    if unwanted is not None:
        new_parts = new_parts.join(unwanted, keys, "left_anti")
    new_parts = freeze(new_parts)
    (bars.join(broadcast_bounded(new_parts), keys, "left_semi")
     .select(*BRONZE_PRICE_COLUMNS, *keys)
     .repartition(*keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", "true")
     .partitionBy(*keys).csv(lake.bronze_prices))
    return new_parts


def load_downloaded_candles(spark: SparkSession, lines: DataFrame, downloads: DataFrame, lake: Lake) -> DataFrame:
    """Build hourly candles from price files, and from downloads where a file is missing or incomplete.

    A partition whose current file has at most 5,000 bytes, or none, takes the
    landed download as a whole; every other one takes its file, even a rejected
    one. A partition that another source filled before is rebuilt, so none
    mixes two. Returns (table_name, partition, rows) of partitions written now.
    """
    keys = BRONZE_PRICE_PARTITIONS
    inventory = file_inventory(lines.filter(F.col("timeframe") == "h1")).filter("is_current").select(*keys, "bytes")
    complete = freeze(inventory.filter(F.col("bytes") > MIN_PRICE_FILE_BYTES).select(*keys))
    land_price_downloads(spark, downloads, lake, unwanted=complete)
    replaced = freeze(written_partitions(spark, lake.bronze_prices, keys).join(complete, keys, "left_anti"))
    kept = inventory.select(*keys).join(replaced, keys, "left_anti")
    from_files = load_candles(spark, lines, lake, partitions=kept, same_file=True)

    targets = freeze(pending_targets(spark, lake, candle_table(), replaced.withColumn("origin", F.lit("download")),
                                     same_origin=True))
    if targets.isEmpty():
        return from_files
    bars = (bronze_price_bars(spark, lake).join(broadcast_bounded(targets.select(*keys)), keys, "left_semi")
            .withColumn("candle_volatility", F.col("high") - F.col("low")).select(*SILVER_CANDLE_COLUMNS))
    written = write_silver(spark, lake, candle_table(), bars, targets)
    return from_files.unionByName(written.select(F.lit(candle_table()).alias("table_name"), "partition", "rows"))


def bronze_price_bars(spark: SparkSession, lake: Lake) -> DataFrame:
    """Landed download bars read back with their header."""
    return (read_or_empty(spark, lake.bronze_prices, BRONZE_PRICE_SCHEMA, fmt="csv", header="true")
            .select(*BRONZE_PRICE_PARTITIONS, *BRONZE_PRICE_COLUMNS))


# ---------------------------------------------------- invalidation

def invalidate_partitions(spark: SparkSession, lake: Lake, calendar_months: list[tuple[str, str, str]],
                          candle_partitions: list[tuple[str, str, str]], database: str | None = None) -> None:
    """Take named partitions out of bronze, silver and the catalog.

    Calendar months lose their bronze document, manifest entry and silver
    partition; candle partitions lose their landed bars, which the next landing
    of downloads brings back, and their silver partition. The folders are set
    aside in the lake, not deleted.
    """
    folders = []
    for month in calendar_months:
        name = partition_folder(MONTH_KEYS, month)
        folders += [f"bronze/calendar/{name}", f"silver/forex_calendar/{name}"]
    for part in candle_partitions:
        name = partition_folder(TABLE_PARTITIONS["price_action"], part)
        folders += [f"bronze/prices/{name}", f"silver/price_action/{name}"]
    set_aside(spark, lake, folders)
    if calendar_months:
        named = spark.createDataFrame([list(m) for m in calendar_months], "source STRING, year STRING, month STRING")
        kept = freeze(calendar_manifest(spark, lake).join(named, MONTH_KEYS, "left_anti"))
        replace_table(spark, kept, lake.calendar_manifest)
    if database:
        for source, year, month in calendar_months:
            _drop_catalog_partition(spark, f"{database}.forex_calendar",
                                    f"source='{source}', year='{year}', month='{month}'")
        for feed, pair, year in candle_partitions:
            _drop_catalog_partition(spark, f"{database}.price_action", f"feed='{feed}', pair='{pair}', year='{year}'")


def _drop_catalog_partition(spark: SparkSession, table: str, spec: str) -> None:
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def empty_write_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], WRITE_REPORT_SCHEMA)


def label_rows(frame: DataFrame, table: str) -> DataFrame:
    keys = TABLE_PARTITIONS[table]
    return frame.select(F.lit(table).alias("table_name"), partition_label(keys).alias("partition"))


# -------------------------------------------------------- quarantine

CALENDAR_REJECT_SCHEMA = "source STRING, year STRING, month STRING, page_id BIGINT, reason STRING"
CANDLE_REJECT_SCHEMA = "file_id BIGINT, feed STRING, pair STRING, year STRING, timeframe STRING, reason STRING"


def calendar_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Landed pages that yielded no event, each once, however many loads recorded them."""
    return read_table(spark, lake.quarantine("calendar_pages"), CALENDAR_REJECT_SCHEMA).distinct()


def candle_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rejected price files with their reason, each once, however many loads recorded them."""
    return read_table(spark, lake.quarantine("candle_files"), CANDLE_REJECT_SCHEMA).distinct()
