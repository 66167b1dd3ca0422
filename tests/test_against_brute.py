"""The Spark jobs against plain-Python statements of the same rules, on whole test tables."""

from __future__ import annotations

from collections import Counter

import pytest

from macrolake import jobs
from macrolake.sources import tables

from . import brute
from .conftest import tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def assert_same_multiset(actual, expected):
    a, e = Counter(map(_norm, actual)), Counter(map(_norm, expected))
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def _pages(spark, folder):
    return [r.asDict() for r in tables.calendar_pages(spark, tables_dir(folder)).collect()]


def _lines(spark, folder):
    return [r.asDict() for r in tables.price_lines(spark, tables_dir(folder)).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_calendar(spark, folder):
    expected = brute.calendar_rows(_pages(spark, folder))
    actual = _rows(jobs.silver_calendar(spark, tables_dir(folder)))
    assert_same_multiset(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_candles_and_rejects(spark, folder):
    rows, rejects = brute.candle_rows(_lines(spark, folder))
    actual = _rows(jobs.silver_candles(spark, tables_dir(folder)))
    assert_same_multiset(actual, rows)
    got = {r["file_id"]: r["reason"] for r in jobs.quarantine_candle_files(spark, tables_dir(folder)).collect()}
    assert got == rejects


@pytest.mark.parametrize("folder", FOLDERS)
def test_gold_and_monthly(spark, folder):
    cal = brute.calendar_rows(_pages(spark, folder))
    candles, _ = brute.candle_rows(_lines(spark, folder))
    gold = brute.gold_rows(cal, candles)
    assert_same_multiset(_rows(jobs.gold_rows(spark, tables_dir(folder))), gold)
    assert_same_multiset(_rows(jobs.monthly_rows(spark, tables_dir(folder))), brute.monthly_rows(gold))


def test_gold_and_monthly_largest_tables(spark):
    test_gold_and_monthly(spark, "sf0.1")
