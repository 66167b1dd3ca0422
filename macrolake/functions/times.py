"""Calendar and price-bar time parsing, independent of the session time zone.

Every result is a TIMESTAMP_NTZ holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time labels that stand for midnight: the event has no time of day.
MIDNIGHT_LABELS = ["All Day", "Tentative", "Day 1", "Day 2"]

# English month abbreviations in calendar order, matched in any case.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# 'Mon D, YYYY H:MMam': each space matches one or more white-space
# characters of any kind, and nothing may follow.
EVENT_TIME_PATTERN = (
    r"(?U)^([A-Za-z]{3})\s+([0-9]{1,2}),\s+([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})([AaPp][Mm])\z"
)

CALENDAR_ZONE = "America/New_York"

# Price-bar timestamps: date, space or 'T', time, then nothing, 'Z' or an offset.
BAR_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?$"
)



def _month_number(abbrev: Column) -> Column:
    """1-12 for an English month abbreviation in lower case, else NULL."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, abbrev)


def eastern_wall_time(date_text: Column, time_label: Column) -> Column:
    """Combine an event's date and time label into its local wall time.

    A NULL, empty or placeholder label means midnight. Invalid dates such as
    'Feb 30' and labels like 'Day 3' give NULL.
    """
    label = F.when(time_label.isNull() | (time_label == "") | time_label.isin(MIDNIGHT_LABELS),
                   F.lit("12:00am")).otherwise(time_label)
    text = F.concat_ws(" ", date_text, label)

    def part(i: int) -> Column:
        return F.regexp_extract(text, EVENT_TIME_PATTERN, i)

    matched = text.rlike(EVENT_TIME_PATTERN) & date_text.isNotNull()
    month = _month_number(F.lower(part(1)))
    hour12 = part(4).try_cast("int")
    minute = part(5).try_cast("int")
    pm = F.lower(part(6)) == "pm"
    hour24 = F.when(hour12 == 12, F.lit(0)).otherwise(hour12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    valid = matched & month.isNotNull() & hour12.between(1, 12) & minute.between(0, 59)
    return F.when(valid, F.try_make_timestamp_ntz(
        part(3).try_cast("int"), month, part(2).try_cast("int"), hour24, minute, F.lit(0)))


def eastern_to_utc(local: Column, zone: str = CALENDAR_ZONE) -> Column:
    """Convert wall time in ``zone`` to UTC, reading ambiguous times as standard time.

    Spark reads a wall time that occurs twice (the autumn change) as daylight
    time; when the instant one hour later shows the same wall time, that later
    instant is the standard-time reading and is used instead. A wall time that
    does not exist (the spring change) already converts as standard time.
    """
    first = F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    later = first + F.expr("INTERVAL 1 HOUR")
    same_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), later) == local
    return F.when(same_wall, later).otherwise(first)


def parse_bar_time(text: Column) -> Column:
    """Parse a bar timestamp cell to UTC wall time; NULL when blank or unreadable.

    With 'Z' or an offset the instant is converted to UTC; without one the
    wall time is already UTC. The strict pattern is checked first; the cast to
    an instant then reads the offset, and the instant is shown as UTC wall time
    (the session time zone is UTC, see ``session.REQUIRED_CONF``). The cell is
    referenced only twice, which keeps the cost low even where the optimizer
    copies the expression into pushed-down filters.
    """
    cell = F.trim(text, F.lit(" \t\n\r\f\u000b"))
    return F.when(cell.rlike(BAR_TIME_PATTERN), cell.try_cast("timestamp").cast("timestamp_ntz"))


def bar_time_ok(text: Column, parsed: Column | None = None) -> Column:
    """True when a bar timestamp cell is blank or parses (``parsed``: its parse, if already made)."""
    parsed = parse_bar_time(text) if parsed is None else parsed
    return text.isNull() | (F.length(F.trim(text, F.lit(" \t\n\r\f\u000b"))) == 0) | parsed.isNotNull()


def hour_start(ts: Column) -> Column:
    """Floor a TIMESTAMP_NTZ to its hour, staying TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def year_month(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp; the text sorts in time order."""
    return F.date_format(ts, "yyyy-MM")
