"""Lake loading: reruns write nothing, unfinished partitions are rebuilt, the catalog sees every partition."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from macrolake import jobs
from macrolake.operators import candles
from macrolake.plans import backfill, refresh
from macrolake.plans.lake import (
    Lake, partition_counts, partition_folder, publish_gold_view, register_silver_tables, set_aside, write_silver)
from macrolake.sources import tables

from .conftest import tables_dir


@pytest.fixture(scope="module")
def loaded(spark):
    folder = tables_dir("sf0.01")
    lake = Lake(tempfile.mkdtemp(prefix="macrolake-lake-test-"))
    pages, lines = tables.calendar_pages(spark, folder), tables.price_lines(spark, folder)
    backfill.land_calendar_pages(spark, pages, lake)
    first_cal = backfill.load_calendar(spark, lake).collect()
    first_px = backfill.load_candles(spark, lines, lake).collect()
    return lake, pages, lines, first_cal, first_px


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_silver_equals_plan(spark, loaded):
    lake, *_ = loaded
    folder = tables_dir("sf0.01")
    assert _rows(backfill.silver_calendar(spark, lake)) == _rows(jobs.silver_calendar(spark, folder))
    assert _rows(backfill.silver_candles(spark, lake)) == _rows(jobs.silver_candles(spark, folder))


def test_rerun_writes_nothing(spark, loaded):
    lake, pages, lines, first_cal, first_px = loaded
    assert first_cal and first_px
    assert backfill.land_calendar_pages(spark, pages, lake).count() == 0
    assert backfill.load_calendar(spark, lake).count() == 0
    assert backfill.load_candles(spark, lines, lake).count() == 0


def test_catalog_and_view(spark, loaded):
    lake, *_ = loaded
    report = register_silver_tables(spark, lake, "macrolake_test_db")
    counts = {r.table_name: 0 for r in report.collect()}
    for r in report.collect():
        counts[r.table_name] += r.rows
    assert counts["forex_calendar"] == backfill.silver_calendar(spark, lake).count()
    assert counts["price_action"] == backfill.silver_candles(spark, lake).count()
    months = {r.month for r in spark.table("macrolake_test_db.forex_calendar").select("month").distinct().collect()}
    assert all(len(m) == 2 for m in months)
    gold = publish_gold_view(spark, "macrolake_test_db")
    assert _rows(gold) == _rows(jobs.gold_rows(spark, tables_dir("sf0.01")))
    assert refresh.diagnose_empty_gold(spark, "macrolake_test_db").first().empty_gold_trap is False


def test_invalidate_nothing_changes_nothing(spark, loaded):
    lake, pages, lines, *_ = loaded
    before = _rows(partition_counts(spark, lake, "price_action"))
    out = refresh.invalidate_and_rebuild(spark, pages, lines, lake, [], [])
    assert out.count() == 0
    assert _rows(partition_counts(spark, lake, "price_action")) == before


def test_invalidate_relands_latest_fetch(spark):
    folder = tables_dir("sf0.01")
    lake = Lake(tempfile.mkdtemp(prefix="macrolake-lake-test-"))
    pages, lines = tables.calendar_pages(spark, folder), tables.price_lines(spark, folder)
    backfill.land_calendar_pages(spark, pages, lake)
    backfill.load_calendar(spark, lake)
    backfill.load_candles(spark, lines, lake)
    months, parts = refresh.revised_partitions(pages, lines)
    assert months, "the test tables refetch at least one month"
    out = {r.partition: r.rows for r in refresh.invalidate_and_rebuild(spark, pages, lines, lake, months[:1], []).collect()}
    manifest = backfill.calendar_manifest(spark, lake)
    source, year, month = months[0]
    landed = manifest.filter((F.col("source") == source) & (F.col("year") == year) & (F.col("month") == month))
    newest = (pages.filter((F.col("source") == source) & (F.col("year") == year) & (F.col("month") == month)
                           & F.col("body").contains("{"))
              .orderBy(F.col("fetched_at").desc(), F.col("page_id").desc()).first())
    assert [r.page_id for r in landed.collect()] == [newest.page_id]
    assert list(out) == [f"source={source}/year={year}/month={month}"]


@pytest.mark.parametrize("folder_name", ["sf0.1", "odd"])
def test_bronze_documents_read_back_byte_identical(spark, folder_name):
    folder = tables_dir(folder_name)
    lake = Lake(tempfile.mkdtemp(prefix="macrolake-lake-test-"))
    pages = tables.calendar_pages(spark, folder)
    backfill.land_calendar_pages(spark, pages, lake)
    landed = {(r.source, r.year, r.month): r.body for r in
              jobs.pages_src.choose_landed(pages).collect()}
    scanned = {(r.source, r.year, r.month): r.payload for r in
               jobs.pages_src.scan_bronze_documents(spark, lake.bronze_calendar).collect()}
    assert scanned == landed
    some_year = sorted(landed)[0][1]
    only = jobs.pages_src.scan_bronze_documents(spark, lake.bronze_calendar, [some_year, "1999"]).collect()
    assert {(r.source, r.year, r.month) for r in only} == {k for k in landed if k[1] == some_year}


def test_quarantine_reads_each_reject_once(spark, loaded):
    lake, pages, lines, *_ = loaded
    backfill.load_candles(spark, lines, lake)
    rejects = backfill.candle_quarantine(spark, lake).collect()
    expected = jobs.quarantine_candle_files(spark, tables_dir("sf0.01")).collect()
    assert sorted(r.file_id for r in rejects) == sorted(r.file_id for r in expected)


def test_set_aside_moves_only_the_named_partition(spark):
    lake = Lake(tempfile.mkdtemp(prefix="macrolake-lake-test-"))
    rows = [("../../a", "x"), ("b: 1%", "y"), (None, "z")]
    spark.createDataFrame(rows, "source STRING, v STRING").write.partitionBy("source").parquet(lake.path("t"))
    named = [f"t/{partition_folder(['source'], (source,))}" for source, _ in rows]
    assert set_aside(spark, lake, [named[0], named[2], "t/source=absent"]) == [named[0], named[2]]
    assert [r.v for r in spark.read.parquet(lake.path("t")).collect()] == ["y"]
    kept = spark.read.option("recursiveFileLookup", "true").parquet(lake.path("withdrawn"))
    assert sorted(r.v for r in kept.collect()) == ["x", "z"]


def test_a_load_parses_each_line_once(spark, monkeypatch):
    read = []
    for module in (backfill, candles):
        bind = module.bind_cells
        monkeypatch.setattr(module, "bind_cells", lambda *frames, bind=bind: read.append(1) or bind(*frames))
    lake = Lake(tempfile.mkdtemp(prefix="macrolake-lake-test-"))
    assert backfill.load_candles(spark, tables.price_lines(spark, tables_dir("sf0.001")), lake).count() > 0
    assert len(read) == 1


def test_small_partitions_are_written_by_all_tasks(spark):
    lake, keys = Lake(tempfile.mkdtemp(prefix="macrolake-lake-test-")), ["feed", "pair", "year"]
    bars = spark.range(40).select(
        F.lit("f").alias("feed"), F.concat(F.lit("PAIR"), "id").alias("pair"), F.lit("2024").alias("year"),
        F.lit("2024-01-02 03:00:00").cast("timestamp_ntz").alias("timestamp"),
        *[F.lit(1.0).alias(name) for name in ("open", "high", "low", "close", "candle_volatility")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    try:
        write_silver(spark, lake, "price_action", bars, bars.select(*keys, F.lit("made up").alias("origin")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
    files = [row["name"].rsplit("/", 1)[1] for row in spark.read.parquet(lake.silver("price_action"))
             .select(F.input_file_name().alias("name")).distinct().collect()]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) >= 4
