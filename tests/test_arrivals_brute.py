"""Jobs that follow how input arrives over time, against plain-Python statements of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from macrolake import jobs
from macrolake.operators.history import STATE
from macrolake.plans import backfill, versions
from macrolake.plans.lake import Lake
from macrolake.session import new_run_folder
from macrolake.sources import tables

from . import brute
from .conftest import tables_dir
from .test_against_brute import _lines, _pages, _rows, assert_same_multiset

FOLDERS = ["sf0.01", "odd"]
SOURCE_KEYS = {"name": "name", "title": "title", "country": "country", "date": "date", "time_label": "timeLabel",
               "impact_title": "impactTitle", "impact_name": "impactName", "actual": "actual", "forecast": "forecast",
               "previous": "previous"}


def month_key(page: dict) -> tuple:
    return page["source"], page["year"], page["month"]


def usable(pages: list[dict]) -> list[dict]:
    return [p for p in pages if brute.days_events(brute.decode(p["body"])[1])]


def newest_usable(pages: list[dict]) -> dict[tuple, dict]:
    chosen: dict[tuple, dict] = {}
    for page in sorted(usable(pages), key=lambda p: (p["fetched_at"], p["page_id"])):
        chosen[month_key(page)] = page
    return chosen


@pytest.mark.parametrize("folder", FOLDERS)
def test_refreshed_months_hold_their_newest_usable_fetch(spark, folder):
    expected = brute.calendar_rows(list(newest_usable(_pages(spark, folder)).values()))
    assert_same_multiset(_rows(jobs.refresh_calendar_months(spark, tables_dir(folder))), expected)


def test_refresh_again_and_after_a_broken_fetch_changes_nothing(spark):
    lake = Lake(new_run_folder(spark, "refresh-test"))
    pages = tables.calendar_pages(spark, tables_dir("sf0.01"))
    assert backfill.refresh_calendar_months(spark, pages, lake).count() > 0
    before = _rows(backfill.silver_calendar(spark, lake))
    one = newest_usable(_pages(spark, "sf0.01")).popitem()[1]
    # A later fetch of a month that was cut off, made up for this test.
    broken = spark.createDataFrame([(10**9, *month_key(one), datetime(2030, 1, 1), '{"days": [{"ev')],
                                   "page_id LONG, source STRING, year STRING, month STRING, "
                                   "fetched_at TIMESTAMP_NTZ, body STRING")
    assert backfill.refresh_calendar_months(spark, pages.unionByName(broken), lake).count() == 0
    assert_same_multiset(_rows(backfill.silver_calendar(spark, lake)), before)


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_rebuilds_every_past_fetch(spark, folder):
    fetches: dict[tuple, dict] = defaultdict(dict)
    for page in sorted(usable(_pages(spark, folder)), key=lambda p: p["page_id"]):
        events = {}
        for _, _, event in brute.days_events(brute.decode(page["body"])[1]):
            if brute.as_text(brute.get(event, "id")) is not None:
                state = tuple(brute.as_text(brute.get(event, SOURCE_KEYS[name])) for name in STATE)
                events[brute.as_text(event["id"])] = state
        fetches[month_key(page)][page["fetched_at"]] = events

    rows = defaultdict(list)
    for row in jobs.calendar_event_history(spark, tables_dir(folder)).collect():
        rows[tuple(row[:3])].append((row["event_id"], row["valid_from"], row["valid_to"], tuple(row[name] for name in STATE)))
    assert rows.keys() == {month for month, times in fetches.items() if any(times.values())}
    for month, times in fetches.items():
        for time, events in times.items():
            valid = [(event, state) for event, start, end, state in rows[month]
                     if start <= time and (end is None or time < end)]
            assert sorted(valid) == sorted(events.items()), (month, time)
        begins = {(event, start, state) for event, start, _, state in rows[month]}
        assert not [row for row in rows[month] if (row[0], row[2], row[3]) in begins], "a run was divided"


@pytest.mark.parametrize("folder", FOLDERS)
def test_downloads_replace_incomplete_files_only(spark, folder):
    lines = [line for line in _lines(spark, folder) if line["timeframe"] == "h1"]
    sizes: Counter = Counter()
    for line in lines:
        sizes[line["feed"], line["pair"], line["year"], line["landed_at"], line["file_id"]] += len(line["line"].encode()) + 1
    current = {file[:3]: size for file, size in sorted(sizes.items())}
    landed = defaultdict(list)
    for bar in jobs.land_price_downloads(spark, tables_dir(folder)).collect():
        volatility = None if bar["high"] is None or bar["low"] is None else bar["high"] - bar["low"]
        landed[bar["feed"], bar["pair"], bar["year"]].append(
            (*bar[:3], bar["timestamp"], bar["open"], bar["high"], bar["low"], bar["close"], volatility))
    replaced = {part for part in landed if current.get(part, 0) <= 5000}
    expected = [row for row in brute.candle_rows(lines)[0] if row[:3] not in replaced]
    expected += [bar for part in replaced for bar in landed[part]]
    assert_same_multiset(_rows(jobs.load_downloaded_candles(spark, tables_dir(folder))), expected)


def test_downloads_take_over_a_loaded_partition_and_a_second_run_changes_nothing(spark):
    lake = Lake(new_run_folder(spark, "downloads-test"))
    schema = ("file_id LONG, feed STRING, pair STRING, year STRING, timeframe STRING, landed_at TIMESTAMP_NTZ, "
              "line_no INT, line STRING")
    # Prices made up for this test: one short file, and a download for the same partition.
    lines = spark.createDataFrame(
        [(1, "a", "EURUSD", "2024", "h1", datetime(2024, 2, 1), i, text) for i, text in
         enumerate(["timestamp,open,high,low,close", "2024-01-02 00:00:00,1,2,0.5,1.5"])], schema)
    downloads = spark.createDataFrame(
        [(7, "a", "EURUSD=X", "2024", datetime(2024, 3, 1), datetime(2024, 1, 2, 5), 1.0, None, 1.0, 1.25, 0, 0.0)],
        "request_id LONG, feed STRING, symbol STRING, year STRING, requested_at TIMESTAMP_NTZ, Datetime TIMESTAMP, "
        "Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume LONG, Dividends DOUBLE")
    backfill.load_candles(spark, lines, lake)
    assert [row["close"] for row in backfill.silver_candles(spark, lake).collect()] == [1.5]
    assert backfill.load_downloaded_candles(spark, lines, downloads, lake).count() == 1
    taken = backfill.silver_candles(spark, lake).collect()
    assert [(row["timestamp"], row["high"], row["close"]) for row in taken] == [(datetime(2024, 1, 2, 5), None, 1.25)]
    assert backfill.load_downloaded_candles(spark, lines, downloads, lake).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_versions_hold_what_had_arrived(spark, folder):
    pages, lines = _pages(spark, folder), [line for line in _lines(spark, folder) if line["timeframe"] == "h1"]
    month = lambda time: time.strftime("%Y-%m")
    expected, before = {}, {}
    for version in sorted({month(p["fetched_at"]) for p in pages} | {month(x["landed_at"]) for x in lines}):
        chosen = newest_usable([p for p in pages if month(p["fetched_at"]) <= version])
        arrived = [line for line in lines if month(line["landed_at"]) <= version]
        current = {file[:3]: file[4] for file in
                   sorted({(x["feed"], x["pair"], x["year"], x["landed_at"], x["file_id"]) for x in arrived})}
        counts = Counter(("forex_calendar", *row[:3]) for row in brute.calendar_rows(list(chosen.values())))
        counts.update(("price_action", *row[:3]) for row in brute.candle_rows(arrived)[0])
        now = {part: chosen[part[1:]]["page_id"] if part[0] == "forex_calendar" else current[part[1:]] for part in counts}
        for part, rows in counts.items():
            names = ("source", "year", "month") if part[0] == "forex_calendar" else ("feed", "pair", "year")
            label = "/".join(f"{name}={value}" for name, value in zip(names, part[1:]))
            expected[version, part[0], label] = (rows, now[part] != before.get(part))
        before = now
    found = {tuple(row[:3]): tuple(row[3:]) for row in jobs.publish_silver_versions(spark, tables_dir(folder)).collect()}
    assert found == expected


def test_versions_stay_and_can_be_made_current_again(spark, monkeypatch):
    lake, folder = Lake(new_run_folder(spark, "versions-test")), tables_dir("sf0.01")
    pages, lines = tables.calendar_pages(spark, folder), tables.price_lines(spark, folder)
    times = sorted(row[0] for row in pages.select("fetched_at").collect())
    early = lambda frame, time: frame.filter(F.col(time) < times[len(times) // 2].replace(day=1, hour=0))
    publish = lambda *given: versions.publish_silver_versions(spark, *given, lake)
    first = _rows(publish(early(pages, "fetched_at"), early(lines, "landed_at")))
    current = _rows(versions.read_version(spark, lake, "price_action"))
    newest = max(row[0] for row in first)

    # A run that stops before its last step leaves readers what they had.
    with monkeypatch.context() as patch:
        patch.setattr(versions, "replace_table", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            publish(pages, lines)
    assert Counter(_rows(versions.version_contents(spark, lake))) == Counter(first)
    assert_same_multiset(_rows(versions.read_version(spark, lake, "price_action")), current)

    every = Counter(_rows(publish(pages, lines)))
    assert not Counter(first) - every and every == Counter(_rows(publish(pages, lines)))
    columns = jobs.silver_candles(spark, folder).columns
    latest = versions.read_version(spark, lake, "price_action").select(*columns)
    assert_same_multiset(_rows(latest), _rows(jobs.silver_candles(spark, folder)))
    versions.make_current(spark, lake, newest)
    assert_same_multiset(_rows(versions.read_version(spark, lake, "price_action")), current)
