"""Every state that the calendar showed of an event, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.calendar_pages import MONTH_KEYS, landable, newest_first
from .calendar import EVENT_FIELDS, decode_pages, explode_events, field_text

STATE = [name for _, name in EVENT_FIELDS]


def calendar_event_history(pages: DataFrame) -> DataFrame:
    """One row per unbroken run of fetches that show an event of a month in the same state.

    Fetches that do not decode or list no event count for nothing; of fetches
    at the same time the largest page_id counts. Events are told apart by their
    id, those without one are left out, and of a repeated id in a page the last
    counts. ``valid_to`` is the time of the first fetch after the run, NULL
    while the state lasts: the rows valid at a time are the month's latest
    fetch up to then.

    Pages are decoded once. Windows run over the fetches of one month and over
    those of one event.
    """
    ev = F.col("ev")
    listed = explode_events(decode_pages(landable(pages), number_text=True)).select(
        "page_id", "day_index", "event_index", field_text(ev, "id").alias("event_id"),
        *[field_text(ev, key).alias(name) for key, name in EVENT_FIELDS])
    # One row for each event id of a page; the row without an id still proves that the page lists something.
    last = F.max_by(F.struct(*STATE), F.struct("day_index", "event_index"))
    states = (listed.groupBy("page_id", "event_id").agg(last.alias("state"))
              .join(pages.select("page_id", *MONTH_KEYS, "fetched_at"), "page_id"))

    fetches = states.select(*MONTH_KEYS, "fetched_at", "page_id").distinct()
    in_order = Window.partitionBy(*MONTH_KEYS).orderBy("fetched_at")
    counted = (fetches.withColumn("_rank", F.row_number().over(newest_first(*MONTH_KEYS, "fetched_at")))
               .filter(F.col("_rank") == 1)
               .select("page_id", F.row_number().over(in_order).alias("fetch"),
                       F.lead("fetched_at").over(in_order).alias("next_fetch")))

    event = Window.partitionBy(*MONTH_KEYS, "event_id").orderBy("fetch")
    unbroken = (F.lag("fetch").over(event) == F.col("fetch") - 1) & F.lag("state").over(event).eqNullSafe(F.col("state"))
    runs = (states.filter(F.col("event_id").isNotNull()).join(counted, "page_id")
            .withColumn("begins", (~F.coalesce(unbroken, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("begins").over(event)))
    return (runs.groupBy(*MONTH_KEYS, "event_id", "run")
            .agg(F.min("fetched_at").alias("valid_from"), F.max_by("next_fetch", "fetch").alias("valid_to"),
                 F.first("state").alias("state"))
            .select(*MONTH_KEYS, "event_id", "valid_from", "valid_to", *[f"state.{name}" for name in STATE]))
