"""Trade signals, the scorecard of feeds and the explanation of forecasts."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime
from statistics import mean

import pytest

from macrolake import jobs
from macrolake.operators.audits import with_other_feeds_mean
from macrolake.operators.explain import explain_forecasts

from . import brute
from .conftest import tables_dir
from .test_against_brute import _lines, _pages, _rows, assert_same_multiset
from .test_feeds_and_surprises import moving

FOLDERS = ["sf0.01", "odd"]


def trade_signals(calendar: list[tuple], candles: list[tuple]) -> list[tuple]:
    surprises, moves = defaultdict(list), defaultdict(list)
    for row in moving(calendar):
        if row[10] is not None and math.isfinite(row[10]):
            surprises[row[11], row[3], row[5]].append(row[10])
    for _, pair, _, time, opened, _, _, closed, _ in candles:
        if opened is not None and closed is not None:
            moves[pair, time].append(closed - opened)
    hour = lambda time: time.replace(minute=0, second=0, microsecond=0)
    history = defaultdict(list)
    for (time, title, currency), values in surprises.items():
        for pair in {row[1] for row in candles}:
            if currency in (pair[:3], pair[3:6]):
                found = moves.get((pair, hour(time)))
                history[title, currency, pair].append((time, mean(values), mean(found) if found else None))
    rows = []
    for (title, currency, pair), releases in history.items():
        for time, surprise, move in releases:
            earlier = [(s, m) for t, s, m in releases if m is not None and hour(t) < hour(time)]
            squares = sum(s * s for s, _ in earlier)
            expected = surprise * sum(s * m for s, m in earlier) / squares if squares else None
            signal = "none" if not expected else "buy" if expected > 0 else "sell"
            hit = None if signal == "none" or not move else (signal == "buy") == (move > 0)
            rows.append((time, title, currency, pair, surprise, expected, signal, move, hit))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_signals_follow_earlier_reactions(spark, folder):
    expected = trade_signals(brute.calendar_rows(_pages(spark, folder)), brute.candle_rows(_lines(spark, folder))[0])
    assert {row[6] for row in expected} >= {"buy", "none"}
    assert_same_multiset(_rows(jobs.release_trade_signals(spark, tables_dir(folder))), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scorecard_of_feeds(spark, folder):
    lines = _lines(spark, folder)
    candles, rejects = brute.candle_rows(lines)
    files, bars, closes = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(list))
    current = {}
    for r in lines:
        if r["timeframe"] == "h1":
            key = r["feed"], r["pair"], r["year"]
            current[key] = max(current.get(key, (r["landed_at"], r["file_id"])), (r["landed_at"], r["file_id"]))
    for (feed, _, _), (landed, file_id) in current.items():
        files[feed, landed.strftime("%Y-%m")].append(file_id in rejects)
    for feed, pair, _, time, _, _, _, closed, _ in candles:
        if time is not None:
            bars[feed, time.strftime("%Y-%m")].append((pair, time))
            if closed is not None:
                closes[pair, time][feed].append(closed)
    expected = []
    for key in files.keys() | bars.keys():
        landed, times, away = files.get(key, []), set(bars.get(key, [])), []
        for place in times:
            others = [mean(values) for feed, values in closes[place].items() if feed != key[0]] if place in closes else []
            if others and key[0] in closes[place] and mean(others):
                away.append(abs(mean(closes[place][key[0]]) - mean(others)) / abs(mean(others)))
        expected.append((*key, len(landed), mean(map(float, landed)) if landed else None, len(bars.get(key, [])),
                         len(bars.get(key, [])) - len(times), sum(t.minute > 0 or t.second > 0 for _, t in times),
                         len(away), mean(away) if away else None))
    assert any(row[7] for row in expected)
    assert_same_multiset(_rows(jobs.feed_quality_scorecard(spark, tables_dir(folder))), expected)


def test_other_feeds_are_averaged_without_listing_them(spark):
    closes = {"a": 1e17, "b": 1.0, "c": None, "d": 3.0}
    rows = [("EURUSD", datetime(2024, 1, 2), feed, close) for feed, close in closes.items()]
    found = with_other_feeds_mean(spark.createDataFrame(rows, "pair STRING, timestamp TIMESTAMP_NTZ, feed STRING, close DOUBLE"))
    assert {r.feed: r.others_mean for r in found.collect()} == {
        "a": 2.0, "b": (1e17 + 3) / 2, "c": (1e17 + 4) / 3, "d": (1e17 + 1) / 2}
    plan = jobs.feed_quality_scorecard(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan


def test_a_load_returns_its_own_timeframe(spark):
    folder = tables_dir("sf0.01")
    built = _rows(jobs.build_candles(spark, folder, "d1"))
    assert built
    assert_same_multiset(built, _rows(jobs.silver_candles(spark, folder, "d1")))
