"""Consensus candles, news volatility, scored surprises and the walk-forward backtest."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean, median, stdev

import pytest

from macrolake import jobs
from macrolake.operators.candles import consensus_candles
from macrolake.operators.surprises import scored_surprises
from macrolake.plans import backfill
from macrolake.plans.lake import Lake, recover_partitions, register_silver_tables
from macrolake.schemas import CANDLE_SCHEMA
from macrolake.session import new_run_folder
from macrolake.sources import tables

from . import brute
from .conftest import tables_dir
from .test_against_brute import _lines, _pages, _rows, assert_same_multiset

FOLDERS = ["sf0.01", "odd"]


def moving(calendar: list[tuple]) -> list[tuple]:
    return [r for r in calendar if r[7] is not None and any(word in (r[6] or "").lower() for word in ("high", "medium"))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_consensus_is_the_median_of_medians(spark, folder):
    bars = defaultdict(lambda: defaultdict(list))
    for feed, pair, _, time, *prices, _ in brute.candle_rows(_lines(spark, folder))[0]:
        if time is not None:
            bars[pair, time][feed].append(prices)
    expected = []
    for (pair, time), feeds in bars.items():
        merged = []
        for i in range(4):
            known = [[bar[i] for bar in rows if bar[i] is not None] for rows in feeds.values()]
            merged.append(median([median(values) for values in known if values]) if any(known) else None)
        volatility = None if merged[1] is None or merged[2] is None else merged[1] - merged[2]
        expected.append((pair, time, len(feeds), *merged, volatility))
    assert_same_multiset(_rows(jobs.consensus_candles(spark, tables_dir(folder))), expected)


def test_a_feed_delivered_twice_changes_no_consensus(spark):
    time = datetime(2024, 1, 1)
    rows = [(time, 1.0, 2.0, 1.0, price, 1.0, feed, "EURUSD", "2024") for feed, price in
            [("a", 1.0), ("a", 4.0), ("b", 2.0), ("c", None)]]
    once, twice = (consensus_candles(spark.createDataFrame(given, CANDLE_SCHEMA)).collect()
                   for given in (rows, rows + rows[:2]))
    assert once == twice and once[0]["feeds"] == 3 and once[0]["close"] == 2.25


@pytest.mark.parametrize("folder", FOLDERS)
def test_news_and_quiet_candles(spark, folder):
    hours = {(r[5], r[11].replace(minute=0, second=0, microsecond=0)) for r in moving(brute.calendar_rows(_pages(spark, folder)))}
    groups = defaultdict(lambda: ([], []))
    for _, pair, _, time, *_, volatility in brute.candle_rows(_lines(spark, folder))[0]:
        if time is not None and volatility is not None and time.replace(minute=0, second=0, microsecond=0) == time:
            news = (pair[:3], time) in hours or (pair[3:6], time) in hours
            groups[pair, time.hour][0 if news else 1].append(volatility)
    expected = []
    for key, (news, quiet) in groups.items():
        means = [mean(values) if values else None for values in (news, quiet)]
        lift = None if None in means or means[1] == 0 else means[0] / means[1]
        expected.append((*key, len(news), len(quiet), *means, lift))
    assert_same_multiset(_rows(jobs.news_volatility_lift(spark, tables_dir(folder))), expected)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_scores_use_earlier_releases_only(spark, folder):
    calendar = brute.calendar_rows(_pages(spark, folder))
    by_indicator = defaultdict(list)
    for row in moving(calendar):
        if row[10] is not None and math.isfinite(row[10]):
            by_indicator[row[3], row[5]].append((row[11], row[10]))

    def score(title, currency, time, surprise):
        earlier = [s for t, s in by_indicator[title, currency] if t < time]
        spread = stdev(earlier) if len(earlier) > 1 else 0
        return surprise / spread if spread >= 1e-9 else None

    gold = brute.gold_rows(calendar, brute.candle_rows(_lines(spark, folder))[0])
    months = defaultdict(list)
    for row in gold:
        finite = row[7] is not None and math.isfinite(row[7])
        months[row[8], row[0].strftime("%Y-%m")].append(score(row[1], row[3], row[0], row[7]) if finite else None)
    expected = []
    for key, scores in months.items():
        known = [s for s in scores if s is not None]
        expected.append((*key, math.fsum(known), mean(known) if known else None))
    found = {tuple(row[:2]): row[2:] for row in jobs.surprise_zscore_features(spark, tables_dir(folder)).collect()}
    assert len(found) == len(expected)
    assert all(brute.close(a, b, 1e-7) for pair, month, *values in expected for a, b in zip(found[pair, month], values))


def test_scores_of_a_frequent_indicator(spark):
    start = datetime(2024, 1, 30)
    rows = [(start + timedelta(hours=i // 2), None, "USD", float((i * 7919) % 13) + 1e6) for i in range(400)]
    scored = scored_surprises(spark.createDataFrame(
        rows, "datetime_utc TIMESTAMP_NTZ, title STRING, currency STRING, surprise_factor DOUBLE")).collect()
    assert len(scored) == len(rows)
    for row in scored:
        earlier = [r[3] for r in rows if r[0] < row["datetime_utc"]]
        expected = row["surprise_factor"] / stdev(earlier) if len(earlier) > 1 and stdev(earlier) else None
        assert brute.close(row["score"], expected, 1e-6)


def test_timeframes_stay_apart_and_finished_files_are_not_read_again(spark, monkeypatch):
    lake, folder = Lake(new_run_folder(spark, "timeframes")), tables_dir("sf0.01")
    lines = tables.price_lines(spark, folder)
    for timeframe in ("h1", "d1"):
        assert backfill.load_candles(spark, lines, lake, timeframe).count() > 0
    for timeframe in ("h1", "d1"):
        assert_same_multiset(_rows(backfill.silver_candles(spark, lake, timeframe)),
                             _rows(jobs.silver_candles(spark, folder, timeframe)))
    monkeypatch.setattr(backfill, "bind_cells", lambda *_: pytest.fail("a finished file was parsed"))
    assert backfill.load_candles(spark, lines, lake, "h1").count() == 0


def test_recovery_adds_only_new_partitions(spark):
    lake, database = Lake(new_run_folder(spark, "recover")), "macrolake_recover_test"
    backfill.load_candles(spark, tables.price_lines(spark, tables_dir("sf0.001")), lake)
    parts = [row["partition"] for row in register_silver_tables(spark, lake, database).collect()]
    late = sorted(parts)[0]
    spark.sql(f"ALTER TABLE {database}.price_action DROP PARTITION ("
              + ", ".join("{}='{}'".format(*part.split("=")) for part in late.split("/")) + ")")
    first = recover_partitions(spark, lake, database).collect()
    assert {row["partition"] for row in first if row["added"]} == {late}
    assert {row["partition"] for row in first} == set(parts) and all(row["rows"] > 0 for row in first)
    assert not any(row["added"] for row in recover_partitions(spark, lake, database).collect())
