"""A daily refresh loads the partitions of its range and nothing else."""

from __future__ import annotations

from datetime import date, datetime

from macrolake.plans import backfill, refresh
from macrolake.plans.lake import Lake
from macrolake.session import new_run_folder

from .conftest import tables_dir


def test_every_step_keeps_to_the_range(spark):
    lake = Lake(new_run_folder(spark, "daily-test"))
    layers = refresh.daily_refresh(spark, tables_dir("sf0.01"), lake, date(2025, 1, 1), date(2025, 5, 31), "2026",
                                   datetime(2026, 3, 1), "macrolake_daily_test")
    counts = {row["layer"]: row["rows"] for row in layers.collect()}
    calendar, candles = backfill.silver_calendar(spark, lake), backfill.silver_candles(spark, lake)
    assert counts["calendar"] == calendar.count() > 0 and counts["candles"] == candles.count() > 0
    months = {(row["year"], row["month"]) for row in calendar.select("year", "month").distinct().collect()}
    assert months <= {("2025", f"{month:02d}") for month in range(1, 6)}
    for bars in (candles, backfill.bronze_price_bars(spark, lake)):
        assert {row["year"] for row in bars.select("year").distinct().collect()} == {"2025"}
