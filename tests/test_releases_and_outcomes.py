"""Unit letters, merged releases, filled hours, surprise index, currency strength and forecast outcomes."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean, stdev

import numpy as np
import pytest

from macrolake import jobs
from macrolake.operators import calendar
from macrolake.operators.candles import complete_hours
from macrolake.operators.monthly import with_next_month_target
from macrolake.operators.strength import currency_strength
from macrolake.schemas import CANDLE_SCHEMA
from macrolake.sources import tables

from . import brute
from .conftest import tables_dir
from .test_against_brute import _lines, _pages, _rows, assert_same_multiset
from .test_feeds_and_surprises import moving

FOLDERS = ["sf0.01", "odd"]


def with_units(text):
    found = re.fullmatch(r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))([KMBT])", (text or "").replace(",", "").strip().upper())
    return float(found[1]) * {"K": 1e3, "M": 1e6, "B": 1e9, "T": 1e12}[found[2]] if found else plain_number(text)


plain_number = brute.number


@pytest.mark.parametrize("folder", FOLDERS)
def test_unit_letters_bring_back_only_lost_releases(spark, folder, monkeypatch):
    pages, candles = _pages(spark, folder), brute.candle_rows(_lines(spark, folder))[0]
    plain = brute.calendar_rows(pages)
    monkeypatch.setattr(brute, "number", with_units)
    scaled = brute.calendar_rows(pages)
    lost = [new for old, new in zip(plain, scaled) if old[7] is None and new[7] is not None]
    assert lost
    assert_same_multiset(_rows(jobs.recover_unit_releases(spark, tables_dir(folder))), brute.gold_rows(lost, candles))


def test_numbers_keep_their_spelling(spark):
    # Pages made up for this test: valid JSON and a JavaScript literal.
    event = '{"id": 7, "name": "a \\"1.50\\", [2.0]", "actual": 1.50, "forecast":100.0, "previous": -1e3, "title": true}'
    bodies = [f'{{"days": [{{"events": [{event}]}}]}}', f'window.x1 = {{days: [{{mar5: 3, events: [{event},]}}]}};',
              '{"days": [{"events": [{"actual": 01}]}]}']
    pages = spark.createDataFrame([(i, "s", "2024", "01", body) for i, body in enumerate(bodies)],
                                  "page_id long, source string, year string, month string, body string")
    decoded = calendar.decode_pages(pages, number_text=True)
    assert [r["method"] for r in decoded.orderBy("page_id").collect()] == ["json", "repaired", "failed"]
    rows = calendar.flatten_events(decoded).collect()
    assert [tuple(r)[-3:] for r in rows] == [("1.50", "100.0", "-1e3")] * 2
    assert {(r["name"], r["title"]) for r in rows} == {('a "1.50", [2.0]', "true")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_releases_account_for_every_listing(spark, folder):
    fetched = {p["page_id"]: p["fetched_at"] for p in _pages(spark, folder)}
    groups = defaultdict(list)
    pages = sorted(_pages(spark, folder), key=lambda p: (fetched[p["page_id"]], p["page_id"]))
    for row in brute.calendar_rows([p for p in pages if p in brute.landed(pages)]):
        groups[row[4], row[11], " ".join(row[3].lower().split())].append(row)
    # Rows of one month come from one page; months are put in the order of their fetches.
    order = {(p["source"], p["year"], p["month"]): i for i, p in enumerate(pages) if p in brute.landed(pages)}
    expected = []
    for (country, time, _), rows in groups.items():
        rows.sort(key=lambda row: order[row[:3]])
        known = lambda i: next((row[i] for row in reversed(rows) if row[i] not in (None, "")), None)
        actual, forecast = known(7), known(8)
        surprise = None if actual is None or forecast is None else actual - forecast
        expected.append((country, rows[-1][3], time, rows[-1][5], known(6), actual, forecast, known(9), surprise, len(rows)))
    assert_same_multiset(_rows(jobs.merge_calendar_releases(spark, tables_dir(folder))), expected)


def test_missing_hours_are_built_from_whole_sets_of_finer_bars(spark):
    at = lambda hour, minute=0, second=0: datetime(2023, 12, 31, hour, minute, second)
    bar = lambda time, o=1.0, c=1.0: (time, o, 3.0, 0.5, c, 2.5, "a", "EURUSD", "2023")
    frame = lambda rows: spark.createDataFrame(rows, CANDLE_SCHEMA)
    hourly = [bar(at(1)), bar(at(1)), bar(at(2, 30)), bar(None)]
    quarters = [bar(at(hour, m), float(m + 1), float(m + 2)) for hour in (1, 2, 3) for m in (0, 15, 30, 45)]
    quarters += [bar(at(3), None, 9.0), bar(at(3, 45), 1.0, None), bar(at(3, 7), 99.0)] + [bar(at(4, m)) for m in (0, 15, 30)]
    fives = [bar(at(hour, m), 7.0, 8.0) for hour in (3, 4, 5) for m in range(0, 60, 5) if (hour, m) != (5, 55)] + [bar(at(5, 55, 1))]
    rows = complete_hours(frame(hourly), {"m15": (frame(quarters), 15), "m5": (frame(fives), 5)}).collect()
    assert Counter((r["timestamp"], r["open"], r["close"], r["origin"]) for r in rows) == Counter(
        [(at(1), 1.0, 1.0, "h1")] * 2 + [(at(2, 30), 1.0, 1.0, "h1"), (at(3), 1.0, 47.0, "m15"), (at(4), 7.0, 8.0, "m5")])


@pytest.mark.parametrize("folder", FOLDERS)
def test_filled_hours_leave_hourly_candles_alone(spark, folder):
    rows = [tuple(r) for r in jobs.complete_hourly_candles(spark, tables_dir(folder)).collect()]
    hourly = [r for r in brute.candle_rows(_lines(spark, folder))[0] if r[3] is not None]
    assert_same_multiset([r[:-1] for r in rows if r[-1] == "h1"], hourly)
    taken = {(r[0], r[1], r[3].replace(minute=0, second=0)) for r in hourly}
    assert all(r[:2] + (r[3],) not in taken for r in rows if r[-1] != "h1")


@pytest.mark.parametrize("folder", FOLDERS)
def test_surprise_index_fades(spark, folder):
    earlier, scored = defaultdict(list), []
    releases = [r for r in moving(brute.calendar_rows(_pages(spark, folder))) if r[10] is not None and math.isfinite(r[10])]
    for r in releases:
        earlier[r[3], r[5]].append((r[11], r[10]))
    for r in releases:
        before = [value for time, value in earlier[r[3], r[5]] if time < r[11]]
        if len(before) > 1 and stdev(before) >= 1e-9 and r[5] != "Unknown":
            scored.append((r[5], r[11].date(), r[10] / stdev(before)))
    expected = {}
    for currency in {s[0] for s in scored}:
        own = [s for s in scored if s[0] == currency]
        day = min(s[1] for s in own)
        while day <= max(s[1] for s in scored):
            ages = [((day - s[1]).days, s[2]) for s in own if 0 <= (day - s[1]).days < 90]
            expected[currency, day] = (len(ages), sum(score * 0.5 ** (age / 30) for age, score in ages))
            day += timedelta(days=1)
    found = {tuple(row[:2]): row[2:] for row in jobs.economic_surprise_index(spark, tables_dir(folder)).collect()}
    assert found.keys() == expected.keys()
    assert all(n == expected[key][0] and brute.close(total, expected[key][1], 1e-6) for key, (n, total) in found.items())


def test_strengths_of_one_pair_and_of_consistent_pairs(spark):
    time, later = datetime(2024, 1, 1), datetime(2024, 1, 1, 1)
    true = {"EUR": 0.02, "USD": -0.03, "JPY": 0.01}
    bar = lambda at, pair, move: (at, 1.0, 9.0, 0.1, math.exp(move), 1.0, "a", pair, "2024")
    rows = [bar(time, a + b, true[a] - true[b]) for a, b in (("EUR", "USD"), ("USD", "JPY"), ("EUR", "JPY"))]
    rows += [bar(time, "XAUXAG", 0.5), bar(later, "EURUSD", 0.1), bar(later, "EURUSD", 0.3), bar(later, "USDUSD", 0.3)]
    found = {(r["timestamp"], r["currency"]): (r["pairs"], round(r["strength"], 9))
             for r in currency_strength(spark.createDataFrame(rows, CANDLE_SCHEMA)).collect()}
    assert found == {**{(time, c): (2, strength) for c, strength in true.items()}, (time, "XAU"): (1, 0.25), (time, "XAG"): (1, -0.25),
                     (later, "EUR"): (1, 0.1), (later, "USD"): (1, -0.1)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_strengths_come_closest_to_all_moves(spark, folder):
    moves = defaultdict(lambda: defaultdict(list))
    for _, pair, _, time, opened, _, _, closed, _ in brute.candle_rows(_lines(spark, folder))[0]:
        if time and opened and closed and opened > 0 and closed > 0 and pair[:3] != pair[3:6]:
            moves[time][pair].append(math.log(closed / opened))
    found = defaultdict(dict)
    for row in jobs.currency_strength(spark, tables_dir(folder)).collect():
        found[row["timestamp"]][row["currency"]] = row["strength"]
    assert found.keys() == moves.keys()
    for time, pairs in moves.items():
        # At the least sum of squares, the errors of each currency's pairs cancel out.
        errors = defaultdict(float)
        for pair, values in pairs.items():
            error = mean(values) - (found[time][pair[:3]] - found[time][pair[3:6]])
            errors[pair[:3]] += error
            errors[pair[3:6]] -= error
        assert errors.keys() == found[time].keys()
        assert np.allclose(list(errors.values()), 0, atol=1e-9) and abs(sum(found[time].values())) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_outcomes(spark, folder):
    gold = brute.gold_rows(brute.calendar_rows(_pages(spark, folder)), brute.candle_rows(_lines(spark, folder))[0])
    targets = {row[:2]: row[9] for row in brute.monthly_rows(gold)}
    read = lambda table: {(r["year"], r["pair"], r["current_month"], r["forecast_generated_at"], r["predicted_next_month_trend"])
                          for r in table(spark, tables_dir(folder)).collect()}
    rows = [(*f, targets.get((f[1], f[2]))) for f in read(tables.published_forecasts) | read(tables.forecast_archive)]
    rows = [(*r, None if r[5] is None else (r[4] > 0) == (r[5] > 0)) for r in rows]
    hits = defaultdict(list)
    for row in rows:
        hits[row[0]] += [row[6]] if row[6] is not None else []
    expected = [(*r, len(hits[r[0]]), mean(map(float, hits[r[0]])) if hits[r[0]] else None) for r in rows]
    assert_same_multiset(_rows(jobs.forecast_outcome_tracking(spark, tables_dir(folder))), expected)


def test_consecutive_targets_skip_gaps(spark):
    monthly = spark.createDataFrame([("EURUSD", m, t) for m, t in [("2023-11", 1.0), ("2023-12", 2.0), ("2024-01", 3.0), ("2024-03", 4.0)]],
                                    "pair string, year_month string, this_month_trend double")
    targets = lambda **given: [r[-1] for r in with_next_month_target(monthly, **given).orderBy("year_month").collect()]
    assert targets() == [2.0, 3.0, 4.0, None] and targets(require_consecutive=True) == [2.0, 3.0, None, None]
