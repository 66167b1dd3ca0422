"""Report and audit jobs against plain-Python statements of their rules, on whole test tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from macrolake import jobs
from macrolake.sources import tables

from . import brute
from .conftest import tables_dir

FOLDERS = ["sf0.01", "odd"]


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def _same(df, expected):
    got = Counter(_norm(tuple(r)) for r in df.collect())
    want = Counter(_norm(tuple(r)) for r in expected)
    assert got == want, f"missing {list((want - got).items())[:3]} extra {list((got - want).items())[:3]}"


@pytest.fixture(scope="module", params=FOLDERS)
def silver(request, spark):
    folder = tables_dir(request.param)
    pages = [r.asDict() for r in tables.calendar_pages(spark, folder).collect()]
    lines = [r.asDict() for r in tables.price_lines(spark, folder).collect()]
    cal = brute.calendar_rows(pages)
    candles, _ = brute.candle_rows(lines)
    return folder, pages, cal, candles, brute.gold_rows(cal, candles)


def _moving(cal):
    return [c for c in cal if c[6] is not None and ("high" in c[6].lower() or "medium" in c[6].lower())
            and c[7] is not None]


def test_duplicate_candles(spark, silver):
    folder, _, _, candles, _ = silver
    groups = defaultdict(list)
    for c in candles:
        if c[3] is not None:
            groups[(c[1], c[3])].append(c)
    want = []
    for (pair, ts), rows in groups.items():
        if len(rows) >= 2:
            closes = [r[7] for r in rows if r[7] is not None]
            want.append((pair, ts, len(rows), len({r[0] for r in rows}),
                         max(closes) - min(closes) if closes else None))
    _same(jobs.duplicate_candle_report(spark, folder), want)


def test_coverage_gaps(spark, silver):
    folder, _, _, candles, _ = silver
    groups = defaultdict(list)
    for c in candles:
        groups[(c[0], c[1], c[2])].append(c[3])
    want = []
    for key, times in groups.items():
        known = sorted({t for t in times if t is not None})
        gaps = [(b - a).total_seconds() / 3600 for a, b in zip(known, known[1:])]
        nulls = sum(1 for t in times if t is None)
        want.append((*key, len(times), nulls, len(known), len(times) - nulls - len(known),
                     sum(1 for t in known if t.minute or t.second), known[0] if known else None,
                     known[-1] if known else None, (max(gaps) if gaps else 0.0) if known else None))
    _same(jobs.candle_coverage_gaps(spark, folder), want)


def test_volatility_summary(spark, silver):
    folder, _, _, candles, _ = silver
    groups = defaultdict(list)
    for c in candles:
        if c[3] is not None:
            groups[(c[1], c[3].strftime("%Y-%m"))].append(c[8])
    want = []
    for key, vols in groups.items():
        known = [v for v in vols if v is not None]
        want.append((*key, len(vols), sum(known) / len(known) if known else None, max(known) if known else None,
                     sum(1 for v in known if v < 0)))
    _same(jobs.monthly_volatility_summary(spark, folder), want)


def test_feed_disagreement(spark, silver):
    folder, _, _, candles, _ = silver
    hours = defaultdict(list)
    for c in candles:
        if c[3] is not None and c[7] is not None:
            hours[(c[1], c[3])].append(c)
    months = defaultdict(list)
    for (pair, ts), rows in hours.items():
        if len({r[0] for r in rows}) >= 2:
            months[(pair, ts.strftime("%Y-%m"))].append(max(r[7] for r in rows) - min(r[7] for r in rows))
    want = [(*k, len(v), sum(v) / len(v), max(v)) for k, v in months.items()]
    _same(jobs.feed_price_disagreement(spark, folder), want)


def test_currency_monthly_and_hours(spark, silver):
    folder, _, cal, _, _ = silver
    moving = _moving(cal)
    groups = defaultdict(list)
    for c in moving:
        groups[(c[5], c[11].strftime("%Y-%m"))].append(c)
    want = []
    for key, rows in groups.items():
        s = [r[10] for r in rows if r[10] is not None]
        want.append((*key, len(rows), sum(1 for r in rows if r[8] is not None), sum(s) if s else 0.0,
                     sum(s) / len(s) if s else None, sum(1 for r in rows if "high" in r[6].lower())))
    _same(jobs.currency_monthly_surprise(spark, folder), want)
    hours = Counter((c[5], c[11].hour) for c in moving)
    on_hour = Counter((c[5], c[11].hour) for c in moving if c[11].minute == 0)
    _same(jobs.release_hour_profile(spark, folder), [(*k, v, on_hour[k]) for k, v in hours.items()])


def test_unmapped_countries(spark, silver):
    folder, _, cal, _, _ = silver
    moving = set(map(id, _moving(cal)))
    rel, mov = Counter(), Counter()
    for c in cal:
        if c[5] == "Unknown":
            rel[c[4]] += 1
            mov[c[4]] += id(c) in moving
    _same(jobs.unmapped_country_report(spark, folder), [(k, v, mov[k]) for k, v in rel.items()])


def test_hit_rate_and_indicator_reaction(spark, silver):
    folder, _, _, _, gold = silver
    groups = defaultdict(list)
    for g in gold:
        s, m = g[7], g[12]
        if s is not None and m is not None and s != 0 and m != 0:
            leg = "base" if g[3] == g[8][0:3] else "quote"
            groups[(g[8], leg)].append((s > 0) == (m > 0))
    _same(jobs.surprise_direction_hit_rate(spark, folder),
          [(*k, len(v), sum(v), sum(v) / len(v)) for k, v in groups.items()])
    by_ind = defaultdict(list)
    for g in gold:
        by_ind[(g[1], g[3], g[8])].append((g[7], g[12]))
    want = []
    for key, pts in by_ind.items():
        paired = [(s, m) for s, m in pts if s is not None and m is not None]
        n = len(paired)
        ms = sum(s for s, _ in paired) / n if n else None
        mm = sum(m for _, m in paired) / n if n else None
        corr = None
        if n >= 2:
            vs = sum((s - ms) ** 2 for s, _ in paired) / n
            vm = sum((m - mm) ** 2 for _, m in paired) / n
            if vs > 0 and vm > 0:
                corr = sum((s - ms) * (m - mm) for s, m in paired) / n / math.sqrt(vs * vm)
        nz = [(s, m) for s, m in paired if s != 0 and m != 0]
        share = sum(1 for s, m in nz if (s > 0) == (m > 0)) / len(nz) if nz else None
        want.append((*key, len(pts), n, ms, mm, corr, share))
    got = {tuple(r)[:3]: tuple(r) for r in jobs.surprise_reaction_by_indicator(spark, folder).collect()}
    assert set(got) == {w[:3] for w in want}
    for w in want:
        g = got[w[:3]]
        for a, b in zip(g[3:], w[3:]):
            assert brute.close(a, b, 1e-6), (w, g)


def test_pair_exposure(spark, silver):
    folder, _, cal, candles, gold = silver
    pairs = {c[1] for c in candles}
    per_cur = Counter((c[5], c[11].strftime("%Y-%m")) for c in _moving(cal))
    gold_n = Counter((g[8], g[0].strftime("%Y-%m")) for g in gold)
    months = {ym for _, ym in per_cur} | {ym for _, ym in gold_n}
    want = []
    for p in pairs:
        for ym in months:
            b, q, n = per_cur[(p[0:3], ym)], per_cur[(p[3:6], ym)], gold_n[(p, ym)]
            if b or q or n:
                want.append((p, ym, b, q, n))
    _same(jobs.pair_release_exposure(spark, folder), want)


def test_release_event_window(spark, silver):
    folder, _, cal, candles, gold = silver
    from datetime import timedelta
    by_start = defaultdict(list)
    closes = defaultdict(list)
    for c in candles:
        if c[3] is not None:
            for leg in {c[1][0:3], c[1][3:6]}:
                by_start[(leg, c[3])].append(c)
            closes[(c[0], c[1], c[3])].append(c[7])
    want = []
    for r in _moving(cal):
        hour = r[11].replace(minute=0, second=0, microsecond=0)
        for c in by_start.get((r[5], hour), []):
            for h in (1, 4, 24):
                later = [e for e in closes[(c[0], c[1], hour + timedelta(hours=h - 1))] if e is not None]
                e = c[7] if h == 1 else sum(later) / len(later) if later else None
                move = None if e is None or c[4] is None else e - c[4]
                want.append((r[11], r[3], r[5], r[10], c[1], c[0], h, c[4], e, move))
    found = jobs.release_event_window(spark, folder)
    _same(found, want)
    first_hour = found.where("horizon_hours = 1").select("event_time", "event_name", "pair", "move")
    _same(first_hour, [(g[0], g[1], g[8], g[12]) for g in gold])
