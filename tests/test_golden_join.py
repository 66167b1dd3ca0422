"""A hand-worked release-to-candle alignment and monthly rollup, on rows built in the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from macrolake.operators.gold import gold_features
from macrolake.operators.monthly import monthly_features, train_live_split

CAL = "title STRING, datetime_utc TIMESTAMP_NTZ, currency STRING, impact STRING, actual DOUBLE, forecast DOUBLE"
CANDLES = "pair STRING, timestamp TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE"


def _calendar(spark):
    rows = [("a", datetime(2024, 1, 5, 13, 30), "USD", "high", 4.0, 3.0),
            ("b", datetime(2024, 1, 5, 13, 45), "USD", "Medium Impact Expected", 2.0, 2.5),
            ("c", datetime(2024, 1, 25, 13, 0), "EUR", "High Impact Expected", 1.0, None),
            ("d", datetime(2024, 1, 25, 13, 10), "EUR", "low", 1.0, 0.0),
            ("e", datetime(2024, 1, 25, 13, 20), "USD", "high", None, 1.0),
            ("f", datetime(2024, 1, 25, 13, 30), "Unknown", "high", 1.0, 0.0),
            ("g", datetime(2024, 1, 25, 14, 0), "EUR", "high", 1.0, 0.0),
            ("h", datetime(2024, 3, 8, 13, 30), "EUR", "medium", 5.0, None)]
    df = spark.createDataFrame(rows, CAL)
    return df.select("*", F.lit("").alias("country"),
                     (F.col("actual") - F.col("forecast")).alias("surprise_factor"))


def _candles(spark):
    rows = [("EURUSD", datetime(2024, 1, 5, 13), 1.0, 1.5, 0.75, 1.25),
            ("GBPUSD", datetime(2024, 1, 5, 13), 2.0, 2.25, 1.25, 1.5),
            ("EURUSD", datetime(2024, 1, 25, 13), 1.25, 2.0, 1.0, 1.75),
            ("EURUSD", datetime(2024, 3, 8, 13), 1.5, 1.75, 1.0, 1.25)]
    return spark.createDataFrame(rows, CANDLES)


def test_gold_rows(spark):
    gold = gold_features(_calendar(spark), _candles(spark))
    got = sorted((r.event_name, r.pair) for r in gold.collect())
    assert got == [("a", "EURUSD"), ("a", "GBPUSD"), ("b", "EURUSD"), ("b", "GBPUSD"), ("c", "EURUSD"),
                   ("h", "EURUSD")]


def test_monthly_snapshot(spark):
    monthly = monthly_features(gold_features(_calendar(spark), _candles(spark)))
    got = {(r.pair, r.year_month): r for r in monthly.collect()}
    jan = got[("EURUSD", "2024-01")]
    assert (jan.total_surprise, jan.avg_surprise, jan.high_impact_count) == (0.5, 0.25, 1)
    assert (jan.first_open, jan.last_close, jan.total_move) == (1.0, 1.75, 1.0)
    assert jan.this_month_trend == pytest.approx(0.75) and jan.target_next_month_trend == pytest.approx(-0.25)
    mar = got[("EURUSD", "2024-03")]
    assert (mar.total_surprise, mar.avg_surprise, mar.high_impact_count) == (0.0, None, 0)
    assert mar.this_month_trend == pytest.approx(-0.25) and mar.target_next_month_trend is None
    gbp = got[("GBPUSD", "2024-01")]
    assert gbp.this_month_trend == pytest.approx(-0.5) and gbp.target_next_month_trend is None
    splits = {(r.pair, r.year_month): r.split for r in train_live_split(monthly).collect()}
    assert splits == {("EURUSD", "2024-01"): "train", ("EURUSD", "2024-03"): "live", ("GBPUSD", "2024-01"): "live"}


@pytest.mark.parametrize("mode,counts", [("title", [1, 0, 0]), ("contains", [2, 0, 1])])
def test_impact_modes(spark, mode, counts):
    monthly = monthly_features(gold_features(_calendar(spark), _candles(spark)), impact_mode=mode)
    got = [r.high_impact_count for r in monthly.orderBy("pair", "year_month").collect()]
    assert got == counts
