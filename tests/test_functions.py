"""Golden cases for the cleaning expressions, on small rows built in the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from macrolake.functions.numbers import parse_macro_number
from macrolake.functions.text import repair_js, strip_html, strip_trailing_commas
from macrolake.functions.times import eastern_to_utc, eastern_wall_time, parse_bar_time
from macrolake.functions.codes import currency_of, impact_code


def _one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


NUMBERS = [("1,234.5", 1234.5), ("-50%", -0.5), ("25%", 0.25), ("1e3", 1000.0), ("216K", None),
           ("<0.1%", None), ("1.5d", None), ("undefined", None), ("", None), ("0,3%", 0.03),
           ("1_000", 1000.0), ("nan", None), ("inf", float("inf")), ("-Infinity", float("-inf")),
           (" 7 ", 7.0), (None, None)]


def test_parse_macro_number(spark):
    got = _one(spark, parse_macro_number(F.col("t")), "t STRING", [(t,) for t, _ in NUMBERS])
    for (text, want), value in zip(NUMBERS, got):
        assert value == pytest.approx(want) if want is not None else value is None, text


def test_strip_html(spark):
    rows = [("<b>S&amp;P</b> PMI", True), ("S&amp;P PMI", True), ("  padded \t", True),
            ('<span class="worse">25%</span>', True), ("<0.1%", True), ("x &#65;&#x42; <i>y</i>", True),
            ("0.4", False), (None, None)]
    got = _one(spark, strip_html(F.col("v"), F.col("s")), "v STRING, s BOOLEAN", rows)
    assert got == ["S&P PMI", "S&amp;P PMI", "padded", "25%", "<0.1%", "x AB y", "", ""]


def test_repair_js_and_trailing_commas(spark):
    rows = [("var x = {jan1: feb2, \"a\": undefined};",), ('{"a": [1,2,], "b": "x,]",}',)]
    got = _one(spark, repair_js(F.col("b")), "b STRING", rows[:1])
    assert got == ['{"jan1": "feb2", "a": null}']
    got = _one(spark, strip_trailing_commas(F.col("b")), "b STRING", rows[1:])
    assert got == ['{"a": [1,2], "b": "x,]"}']


TIMES = [("Jan 5, 2024", "8:30am", datetime(2024, 1, 5, 13, 30)),
         ("Jul 5, 2024", "8:30am", datetime(2024, 7, 5, 12, 30)),
         ("Jan 5, 2024", "All Day", datetime(2024, 1, 5, 5, 0)),
         ("Jan 5, 2024", "", datetime(2024, 1, 5, 5, 0)),
         ("Jan 5, 2024", None, datetime(2024, 1, 5, 5, 0)),
         ("Jan 5, 2024", "Day 3", None),
         ("Feb 30, 2024", "8:30am", None),
         ("Mar 10, 2024", "2:30am", datetime(2024, 3, 10, 7, 30)),
         ("Nov 3, 2024", "1:30am", datetime(2024, 11, 3, 6, 30)),
         ("Jan 31, 2024", "8:00pm", datetime(2024, 2, 1, 1, 0)),
         ("JAN  5,  2024", "8:5AM", datetime(2024, 1, 5, 13, 5)),
         ("Jan 5 2024", "8:30am", None),
         (None, "8:30am", None)]


def test_event_times(spark):
    expr = eastern_to_utc(eastern_wall_time(F.col("d"), F.col("t")))
    got = _one(spark, expr, "d STRING, t STRING", [(d, t) for d, t, _ in TIMES])
    assert got == [want for _, _, want in TIMES]


def test_bar_times(spark):
    rows = [("2024-03-05 15:00:00+01:00", datetime(2024, 3, 5, 14)), ("2024-03-05T14:00:00Z", datetime(2024, 3, 5, 14)),
            (" 2024-03-05 14:00:00 ", datetime(2024, 3, 5, 14)), ("#VALUE!", None), ("2024-13-01 00:00:00", None),
            ("2024-03-05 09:30:00-04:30", datetime(2024, 3, 5, 14)), (None, None)]
    got = _one(spark, parse_bar_time(F.col("c")), "c STRING", [(c,) for c, _ in rows])
    assert got == [w for _, w in rows]


def test_currency_and_impact(spark):
    rows = [("United States",), ("US",), (" United States",), (None,), ("",), ("China",)]
    assert _one(spark, currency_of(F.col("c")), "c STRING", rows) == ["USD", "Unknown", "Unknown", "Unknown",
                                                                         "Unknown", "CNY"]
    labels = [("High Impact Expected",), ("high",), ("HIGH",), (" high",), ("Medium Impact Expected",), (None,)]
    assert _one(spark, impact_code(F.col("i"), "exact"), "i STRING", labels) == [0, 2, 2, 0, 0, 0]
    assert _one(spark, impact_code(F.col("i"), "title"), "i STRING", labels) == [2, 0, 0, 0, 1, 0]
    assert _one(spark, impact_code(F.col("i"), "contains"), "i STRING", labels) == [2, 2, 2, 2, 1, 0]
