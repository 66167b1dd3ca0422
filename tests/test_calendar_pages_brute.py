"""Page-level calendar jobs against plain-Python statements of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from macrolake import jobs
from macrolake.sources import tables

from . import brute
from .conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def pages(request, spark):
    folder = tables_dir(request.param)
    return folder, [r.asDict() for r in tables.calendar_pages(spark, folder).collect()]


def test_parse_and_flatten(spark, pages):
    folder, rows = pages
    want, flat = [], 0
    for p in brute.landed(rows):
        method, doc = brute.decode(p["body"])
        if method == "failed":
            want.append((p["page_id"], p["source"], p["year"], p["month"], method, None, None))
            continue
        days = doc.get("days") if isinstance(doc, dict) else None
        n_days = len(days) if isinstance(days, list) else 0
        n_events = len(brute.days_events(doc))
        flat += n_events
        want.append((p["page_id"], p["source"], p["year"], p["month"], method, n_days, n_events))
    assert Counter(tuple(r) for r in jobs.parse_calendar_payloads(spark, folder).collect()) == Counter(want)
    assert jobs.flatten_calendar_events(spark, folder).count() == flat
    reasons = {r.page_id: r.reason for r in jobs.quarantine_calendar_pages(spark, folder).collect()}
    assert reasons == {w[0]: ("unparseable" if w[4] == "failed" else "no_events") for w in want
                       if w[4] == "failed" or w[6] == 0}


def test_load_quality(spark, pages):
    folder, rows = pages
    by_page = defaultdict(list)
    for c, p in _dated(rows):
        by_page[p].append(c)
    want = []
    for p in brute.landed(rows):
        method, doc = brute.decode(p["body"])
        events = len(brute.days_events(doc)) if doc is not None else 0
        dated = by_page[p["page_id"]]
        with_actual = [c for c in dated if c[7] is not None]
        moving = [c for c in with_actual if c[6] is not None and ("high" in c[6].lower() or "medium" in c[6].lower())]
        outside = [c for c in dated if c[11].strftime("%Y-%m") != f"{p['year']}-{p['month']}"]
        want.append((p["source"], p["year"], p["month"], p["page_id"], method, events, len(dated),
                     len(with_actual), len(moving), len(outside)))
    assert Counter(tuple(r) for r in jobs.calendar_load_quality(spark, folder).collect()) == Counter(want)


def _dated(rows):
    out = []
    for p in brute.landed(rows):
        for c in brute.calendar_rows([p]):
            out.append((c, p["page_id"]))
    return out


def test_revision_changes(spark, pages):
    folder, rows = pages
    months = defaultdict(list)
    for p in rows:
        if "{" in p["body"]:
            method, doc = brute.decode(p["body"])
            if doc is not None:
                months[(p["source"], p["year"], p["month"])].append((p["fetched_at"], p["page_id"], doc))
    want = []
    for key, fetches in months.items():
        if len(fetches) < 2:
            continue
        fetches.sort(key=lambda f: (f[0], f[1]))

        def ids(doc):
            out, counts = {}, Counter()
            for _, _, ev in brute.days_events(doc):
                i = brute.as_text(brute.get(ev, "id"))
                if i is None:
                    continue
                counts[i] += 1
                out.setdefault(i, brute.as_text(brute.get(ev, "actual")))
            return out, counts
        (first, n1), (last, n2) = ids(fetches[0][2]), ids(fetches[-1][2])
        both = first.keys() & last.keys()
        filled = sum(1 for i in both if not first[i] and last[i])
        changed = sum(1 for i in both if first[i] and last[i] and first[i] != last[i])
        want.append((*key, sum(n1.values()), sum(n2.values()), filled, changed,
                     len(first.keys() - last.keys()), len(last.keys() - first.keys())))
    assert Counter(tuple(r) for r in jobs.calendar_revision_changes(spark, folder).collect()) == Counter(want)
