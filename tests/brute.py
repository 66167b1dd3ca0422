"""Plain-Python statements of the lake's rules, used only to check the Spark jobs.

Everything here runs on one machine over small test tables collected with
pandas; it is written directly from the rules, one row at a time, so it
shares no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

NY = ZoneInfo("America/New_York")
COUNTRIES = {"United States": "USD", "Euro Zone": "EUR", "United Kingdom": "GBP", "Japan": "JPY",
             "Canada": "CAD", "Australia": "AUD", "New Zealand": "NZD", "Switzerland": "CHF", "China": "CNY"}
MISSING = object()


# ----------------------------------------------------------------- JSON

class _Lenient:
    """JSON with unquoted identifier keys and trailing commas."""

    def __init__(self, text: str):
        self.s, self.i = text, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def parse(self):
        self.ws()
        v = self.value()
        self.ws()
        return v

    def value(self):
        self.ws()
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c == '"':
            return self.string()
        m = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?").match(self.s, self.i)
        if m and m.group(0):
            self.i = m.end()
            t = m.group(0)
            return float(t) if any(ch in t for ch in ".eE") else int(t)
        for word, val in (("true", True), ("false", False), ("null", None), ("undefined", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        bare = re.compile(r"[A-Za-z_]+[0-9]+\b").match(self.s, self.i)
        if bare:
            self.i = bare.end()
            return bare[0]
        raise ValueError("bad value")

    def string(self):
        v, end = json.decoder.scanstring(self.s, self.i + 1)
        self.i = end
        return v

    def key(self):
        self.ws()
        if self.s[self.i] == '"':
            return self.string()
        m = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*").match(self.s, self.i)
        if not m:
            raise ValueError("bad key")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        while self.s[self.i] != "}":
            k = self.key()
            self.ws()
            if self.s[self.i] != ":":
                raise ValueError("colon")
            self.i += 1
            out[k] = self.value()
            self.ws()
            if self.s[self.i] == ",":
                self.i += 1
                self.ws()
            elif self.s[self.i] != "}":
                raise ValueError("obj")
        self.i += 1
        return out

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        while self.s[self.i] != "]":
            out.append(self.value())
            self.ws()
            if self.s[self.i] == ",":
                self.i += 1
                self.ws()
            elif self.s[self.i] != "]":
                raise ValueError("arr")
        self.i += 1
        return out


def lenient_loads(text: str):
    p = _Lenient(text)
    v = p.parse()
    if p.i != len(text):
        raise ValueError("trailing text")
    return v


def decode(body: str):
    """(method, document or None)."""
    try:
        return "json", json.loads(body)
    except ValueError:
        pass
    try:
        # A script assigns one object literal; what stands around it is not data.
        return "repaired", lenient_loads(body[max(body.find("{"), 0):body.rfind("}") + 1 or None])
    except (ValueError, IndexError):
        return "failed", None


def days_events(doc):
    days = doc.get("days") if isinstance(doc, dict) else None
    if not isinstance(days, list):
        return []
    out = []
    for i, day in enumerate(days):
        evs = day.get("events") if isinstance(day, dict) else None
        if isinstance(evs, list):
            for j, ev in enumerate(evs):
                out.append((i, j, ev))
    return out


def as_text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def get(ev, key):
    return ev.get(key, MISSING) if isinstance(ev, dict) else MISSING


# ----------------------------------------------------------------- fields

def strip_html(v) -> str:
    if not isinstance(v, str):
        return ""
    if "<" in v:
        return _unescape(re.sub(r"<[A-Za-z/!][^>]*>", "", v))
    return v.strip()


def _unescape(t: str) -> str:
    def num(m):
        code = int(m.group(1)[1:], 16) if m.group(1)[0] in "xX" else int(m.group(1))
        return chr(code)
    t = re.sub(r"&#([xX][0-9A-Fa-f]{1,6}|[0-9]{1,7});", num, t)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")):
        t = t.replace(ent, ch)
    return t


def number(text: str):
    if text is None or text in ("", "undefined"):
        return None
    t = text.replace(",", "").strip()
    pct = "%" in t
    t = t.replace("%", "").strip()
    if re.fullmatch(r"[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?", t):
        x = float(t.replace("_", ""))
    elif re.fullmatch(r"(?i)[+-]?inf(inity)?", t):
        x = float("-inf") if t.startswith("-") else float("inf")
    else:
        return None
    return x / 100 if pct else x


def local_time(date_text, label):
    if label is None or label in ("", "All Day", "Tentative", "Day 1", "Day 2"):
        label = "12:00am"
    if date_text is None:
        return None
    m = re.fullmatch(r"([A-Za-z]{3})\s+(\d{1,2}),\s+(\d{4})\s+(\d{1,2}):(\d{1,2})([AaPp][Mm])", f"{date_text} {label}")
    if not m:
        return None
    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    mon = m.group(1).lower()
    h, mi = int(m.group(4)), int(m.group(5))
    if mon not in months or not 1 <= h <= 12 or mi > 59:
        return None
    h = (h % 12) + (12 if m.group(6).lower() == "pm" else 0)
    try:
        return datetime(int(m.group(3)), months.index(mon) + 1, int(m.group(2)), h, mi)
    except ValueError:
        return None


def to_utc(local):
    if local is None:
        return None
    a = local.replace(tzinfo=NY, fold=0).utcoffset()
    b = local.replace(tzinfo=NY, fold=1).utcoffset()
    offset = a if a == b else timedelta(hours=-5)
    return local - offset


# ----------------------------------------------------------------- calendar

def landed(pages: list[dict], which="earliest") -> list[dict]:
    best = {}
    for p in pages:
        if "{" not in p["body"]:
            continue
        k = (p["source"], p["year"], p["month"])
        key = (p["fetched_at"], p["page_id"])
        if k not in best or (key < best[k][0] if which == "earliest" else key > best[k][0]):
            best[k] = (key, p)
    return [v[1] for v in best.values()]


def calendar_rows(pages: list[dict]) -> list[tuple]:
    out = []
    for p in landed(pages):
        method, doc = decode(p["body"])
        if doc is None:
            continue
        for _, _, ev in days_events(doc):
            name = get(ev, "name")
            raw = name if isinstance(name, str) and name != "" else get(ev, "title")
            title = strip_html(raw if raw is not MISSING else None)
            c = get(ev, "country")
            country = "" if c is MISSING else as_text(c)
            it = get(ev, "impactTitle")
            impact = it if isinstance(it, str) and it != "" else as_text(get(ev, "impactName"))
            vals = [number(strip_html(get(ev, k) if get(ev, k) is not MISSING else None))
                    for k in ("actual", "forecast", "previous")]
            utc = to_utc(local_time(as_text(get(ev, "date")), as_text(get(ev, "timeLabel"))))
            if utc is None:
                continue
            surprise = None if vals[0] is None or vals[1] is None else vals[0] - vals[1]
            out.append((p["source"], p["year"], p["month"], title, country, COUNTRIES.get(country, "Unknown"),
                        impact, vals[0], vals[1], vals[2], surprise, utc))
    return out


# ----------------------------------------------------------------- candles

def bar_time(cell):
    if cell is None:
        return None, True
    t = cell.strip()
    if t == "":
        return None, True
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?", t)
    if not m:
        return None, False
    try:
        wall = datetime(*[int(m.group(i)) for i in range(1, 7)])
    except ValueError:
        return None, False
    z = m.group(7)
    if z and z != "Z":
        sign = -1 if z[0] == "-" else 1
        wall -= sign * timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return wall, True


def price(cell):
    """A price reads when it is a decimal number made of digits, sign, point and exponent."""
    if cell is None:
        return None, True
    if re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", cell):
        return float(cell), True
    return None, False


def candle_rows(lines: list[dict], timeframe="h1"):
    """(silver rows, rejects {file_id: reason})."""
    files = defaultdict(list)
    meta = {}
    for r in lines:
        if r["timeframe"] != timeframe:
            continue
        files[r["file_id"]].append(r)
        meta[r["file_id"]] = (r["feed"], r["pair"], r["year"], r["landed_at"])
    current = {}
    for fid, (feed, pair, year, landed_at) in meta.items():
        k = (feed, pair, year)
        if k not in current or (landed_at, fid) > current[k]:
            current[k] = (landed_at, fid)
    rows, rejects = [], {}
    for (feed, pair, year), (_, fid) in current.items():
        ls = sorted(files[fid], key=lambda r: r["line_no"])
        header = next((r["line"] for r in ls if r["line_no"] == 0), None)
        names = [n.lower().strip() for n in re.sub(r"\r$", "", header).split(",")] if header is not None else []
        if "local time" in names:
            names = ["timestamp" if n == "local time" else n for n in names]
        else:
            names = ["timestamp" if n == "date" else n for n in names]
        data = []
        for r in ls:
            if r["line_no"] == 0:
                continue
            text = re.sub(r"\r$", "", r["line"])
            if text.strip() == "":
                continue
            cells = text.split(",")
            rec = {}
            for c in ("timestamp", "open", "high", "low", "close"):
                if c in names:
                    pos = names.index(c)
                    v = cells[pos].strip() if pos < len(cells) else None
                    rec[c] = v if v else None
                else:
                    rec[c] = None
            data.append(rec)
        reason = None
        if not data:
            reason = "empty"
        elif any(c not in names for c in ("timestamp", "open", "high", "low", "close")):
            reason = "missing_column"
        elif not all(bar_time(d["timestamp"])[1] for d in data):
            reason = "bad_timestamp"
        elif not all(price(d[c])[1] for d in data for c in ("open", "high", "low", "close")):
            reason = "bad_number"
        if reason:
            rejects[fid] = reason
            continue
        for d in data:
            o, h, lo, c = (price(d[k])[0] for k in ("open", "high", "low", "close"))
            vol = None if h is None or lo is None else h - lo
            rows.append((feed, pair, year, bar_time(d["timestamp"])[0], o, h, lo, c, vol))
    return rows, rejects


# ----------------------------------------------------------------- gold and monthly

def gold_rows(calendar, candles):
    by_key = defaultdict(list)
    for (feed, pair, year, ts, o, h, lo, c, vol) in candles:
        if ts is None:
            continue
        for leg in {pair[0:3], pair[3:6]}:
            by_key[(leg, ts)].append((pair, o, h, lo, c))
    out = []
    for (src, y, m, title, country, cur, impact, actual, fc, prev, surprise, utc) in calendar:
        low = (impact or "").lower()
        if impact is None or not ("high" in low or "medium" in low) or actual is None:
            continue
        hour = utc.replace(minute=0, second=0, microsecond=0)
        for (pair, o, h, lo, c) in by_key.get((cur, hour), []):
            out.append((utc, title, country, cur, impact, actual, fc, surprise, pair, o, c,
                        None if h is None or lo is None else h - lo,
                        None if c is None or o is None else c - o))
    return out


def monthly_rows(gold):
    groups = defaultdict(list)
    for g in gold:
        groups[(g[8], g[0].strftime("%Y-%m"))].append(g)
    rows = {}
    for (pair, ym), gs in groups.items():
        s = [g[7] for g in gs if g[7] is not None]
        opens = [(g[0], g[9]) for g in gs if g[9] is not None]
        closes = [(g[0], g[10]) for g in gs if g[10] is not None]
        first_open = min(opens)[1] if opens else None
        last_close = max(closes)[1] if closes else None
        moves = [g[12] for g in gs if g[12] is not None]
        trend = None if first_open is None or last_close is None else last_close - first_open
        rows[(pair, ym)] = [pair, ym, sum(s) if s else 0.0, (sum(s) / len(s)) if s else None,
                            sum(1 for g in gs if (g[4] or "").lower() == "high"),
                            first_open, last_close, sum(moves) if moves else 0.0, trend, None]
    by_pair = defaultdict(list)
    for (pair, ym) in rows:
        by_pair[pair].append(ym)
    for pair, yms in by_pair.items():
        yms.sort()
        for a, b in zip(yms, yms[1:]):
            rows[(pair, a)][9] = rows[(pair, b)][8]
    return [tuple(v) for v in rows.values()]


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
