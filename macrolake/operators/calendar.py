"""Calendar pages to silver releases.

Decoding: a body that is valid JSON is parsed as it is ('json'). Otherwise
the literal JavaScript repairs are applied and the result is parsed leniently
(unquoted identifier keys, trailing commas) ('repaired'); what still fails is
'failed' and quarantined. Both paths produce one VARIANT document, so every
later step reads fields the same way.

Every step here is a narrow projection or a generator over one page, so the
whole chain from page to silver row runs in one stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import currency_of, is_market_moving_impact
from ..functions.numbers import parse_macro_number
from ..functions.text import quote_numbers, repair_js, strip_html, strip_trailing_commas
from ..functions.times import eastern_to_utc, eastern_wall_time
from ..session import computed_once, spread_small_input

PAGE_KEYS = ["page_id", "source", "year", "month"]
EVENT_KEYS = ["page_id", "day_index", "event_index"]
# Event fields kept as text, with their output names.
EVENT_FIELDS = [("name", "name"), ("title", "title"), ("country", "country"), ("date", "date"),
                ("timeLabel", "time_label"), ("impactTitle", "impact_title"),
                ("impactName", "impact_name"), ("actual", "actual"), ("forecast", "forecast"),
                ("previous", "previous")]

# What a repaired page may have beyond JSON: bare keys. Trailing commas go before.
_LENIENT = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _whole_document(text: Column, parse: Callable[[Column], Column]) -> Column:
    """The parsed document when it is all of the text, else NULL.

    JSON readers stop after the first value. The text is therefore read as the
    first of two elements, and the second, a digest of the text, must be there.
    """
    digest = F.sha2(text, 256)
    pair = parse(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest, F.try_variant_get(pair, "$[0]", "variant"))


def decode_pages(pages: DataFrame, body: str = "body", number_text: bool = False) -> DataFrame:
    """Add ``method`` ('json', 'repaired', 'failed'), ``repaired`` text and ``doc`` (VARIANT).

    With ``number_text`` the document holds numbers as strings, spelled as in the page.
    """
    pages = spread_small_input(pages)
    if number_text:
        pages = pages.withColumn(body, quote_numbers(F.col(body)))
    out = pages.withColumn("_strict", _whole_document(F.col(body), F.try_parse_json))
    repaired = F.when(F.col("_strict").isNull(), repair_js(F.col(body)))
    out = out.withColumn("repaired", repaired)
    lenient = _whole_document(strip_trailing_commas(F.col("repaired")), lambda text: F.from_json(text, "variant", _LENIENT))
    out = out.withColumn("doc", F.coalesce(F.col("_strict"), F.when(F.col("_strict").isNull(), lenient)))
    method = (F.when(F.col("_strict").isNotNull(), F.lit("json"))
              .when(F.col("doc").isNotNull(), F.lit("repaired")).otherwise(F.lit("failed")))
    return out.withColumn("method", method).drop("_strict")


def _days(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.days", "array<variant>")


def _events(day: Column) -> Column:
    return F.try_variant_get(day, "$.events", "array<variant>")


def page_counts(decoded: DataFrame) -> DataFrame:
    """Per page: method, n_days (top-level days list) and n_events (events inside them)."""
    days = _days(F.col("doc"))
    n_days = F.coalesce(F.size(days), F.lit(0))
    n_events = F.aggregate(F.coalesce(days, F.array().cast("array<variant>")), F.lit(0),
                           lambda acc, d: acc + F.coalesce(F.size(_events(d)), F.lit(0)))
    failed = F.col("method") == "failed"
    return decoded.select(*PAGE_KEYS, "method",
                          F.when(~failed, n_days).cast("long").alias("n_days"),
                          F.when(~failed, n_events).cast("long").alias("n_events"))


def explode_events(decoded: DataFrame) -> DataFrame:
    """One row per element of days[i].events[j] of decoded pages, with the event as VARIANT."""
    days = decoded.select(*PAGE_KEYS, F.posexplode(_days(F.col("doc"))).alias("day_index", "day"))
    return days.select(*PAGE_KEYS, "day_index",
                       F.posexplode(_events(F.col("day"))).alias("event_index", "ev"))


def field(ev: Column, key: str) -> Column:
    """An event field as VARIANT; SQL NULL when the key is missing."""
    return F.variant_get(ev, f"$.{key}", "variant")


def field_text(ev: Column, key: str) -> Column:
    """An event field as text: strings as they are, numbers and booleans as their
    JSON text; NULL when missing or JSON null."""
    return F.variant_get(ev, f"$.{key}", "string")


def field_is_string(ev: Column, key: str) -> Column:
    return F.schema_of_variant(field(ev, key)) == "STRING"


def flatten_events(decoded: DataFrame) -> DataFrame:
    """Raw text of every listed event with its page's partition values."""
    ev = F.col("ev")
    return explode_events(decoded).select(
        "page_id", "source", "year", "month", "day_index", "event_index",
        *[field_text(ev, key).alias(name) for key, name in EVENT_FIELDS])


def _text_and_kind(ev: Column, key: str) -> list[Column]:
    """The field's text (NULL when missing or JSON null), whether it is a JSON string, and whether the key exists."""
    value = field(ev, key)
    return [field_text(ev, key).alias(f"{key}_t"),
            (F.schema_of_variant(value) == "STRING").alias(f"{key}_s"),
            value.isNotNull().alias(f"{key}_k")]


def event_fields(events: DataFrame) -> DataFrame:
    """Step 1: each source field read once from the event document."""
    ev = F.col("ev")
    keys = ["name", "title", "country", "date", "timeLabel", "impactTitle", "impactName",
            "actual", "forecast", "previous"]
    cols = [c for k in keys for c in _text_and_kind(ev, k)]
    return events.select(*[c for c in events.columns if c != "ev"], *cols)


def _non_empty_string(key: str) -> Column:
    return F.coalesce(F.col(f"{key}_s") & (F.col(f"{key}_t") != ""), F.lit(False))


def resolved_fields(fields: DataFrame) -> DataFrame:
    """Step 2: title (name when a non-empty string, else title), impact and country.

    impact: impactTitle when a non-empty string, else impactName as it is.
    country: the string as is, '' when the key is missing, NULL when JSON null.
    """
    use_name = _non_empty_string("name")
    return fields.select(
        "*",
        F.when(use_name, F.col("name_t")).otherwise(F.col("title_t")).alias("raw_title"),
        F.when(use_name, F.lit(True)).otherwise(F.col("title_s")).alias("raw_title_s"),
        F.when(_non_empty_string("impactTitle"), F.col("impactTitle_t"))
        .otherwise(F.col("impactName_t")).alias("impact"),
        F.when(~F.col("country_k"), F.lit("")).otherwise(F.col("country_t")).alias("country"))


def cleaned_fields(resolved: DataFrame) -> DataFrame:
    """Step 3: title and value texts cleaned of markup."""
    return resolved.select(
        "*", strip_html(F.col("raw_title"), F.col("raw_title_s")).alias("title"),
        *[strip_html(F.col(f"{k}_t"), F.col(f"{k}_s")).alias(f"{k}_text") for k in ("actual", "forecast", "previous")])


def typed_fields(cleaned: DataFrame, mapping: dict[str, str] | None = None, units: bool = False) -> DataFrame:
    """Step 4: numbers, with unit letters only when asked, local wall time and currency."""
    return cleaned.select(
        "*", *[parse_macro_number(F.col(f"{k}_text"), units).alias(k) for k in ("actual", "forecast", "previous")],
        eastern_wall_time(F.col("date_t"), F.col("timeLabel_t")).alias("local_time"),
        currency_of(F.col("country"), mapping).alias("currency"))


def resolve_event_fields(events: DataFrame) -> DataFrame:
    return resolved_fields(event_fields(events)).select(*EVENT_KEYS, "raw_title", "impact", "country")


def strip_html_fields(events: DataFrame) -> DataFrame:
    return cleaned_fields(resolved_fields(event_fields(events))).select(
        *EVENT_KEYS, "title", "actual_text", "forecast_text", "previous_text")


def parse_numbers(events: DataFrame) -> DataFrame:
    return typed_fields(cleaned_fields(resolved_fields(event_fields(events)))).select(
        *EVENT_KEYS, "actual", "forecast", "previous")


def parse_event_times(events: DataFrame) -> DataFrame:
    local = eastern_wall_time(field_text(F.col("ev"), "date"), field_text(F.col("ev"), "timeLabel"))
    return (events.select(*EVENT_KEYS, local.alias("local_time"))
            .withColumn("datetime_utc", eastern_to_utc(F.col("local_time"))))


def release_rows(events: DataFrame, mapping: dict[str, str] | None = None, units: bool = False) -> DataFrame:
    """Silver calendar columns for every event, dated or not (datetime_utc may be NULL), and ``actual_text``.

    Built in steps whose expressions refer to the previous step's columns,
    which keeps each expression small to optimize and compile.
    """
    typed = typed_fields(cleaned_fields(resolved_fields(event_fields(events))), mapping, units)
    return computed_once(
        typed, "page_id", "source", "year", "month", "day_index", "event_index", "title", "country", "currency",
        "impact", "actual", "forecast", "previous",
        (F.col("actual") - F.col("forecast")).alias("surprise_factor"),
        eastern_to_utc(F.col("local_time")).alias("datetime_utc"), "actual_text")


SILVER_CALENDAR_COLUMNS = ["source", "year", "month", "title", "country", "currency", "impact",
                           "actual", "forecast", "previous", "surprise_factor", "datetime_utc"]


def build_calendar(landed: DataFrame, mapping: dict[str, str] | None = None,
                   body: str = "body") -> DataFrame:
    """Silver release rows of landed pages: one per dated event, no deduplication."""
    rows = release_rows(explode_events(decode_pages(landed, body)), mapping)
    return rows.filter(F.col("datetime_utc").isNotNull()).select(*SILVER_CALENDAR_COLUMNS)


def unit_releases(landed: DataFrame) -> DataFrame:
    """Silver releases whose actual is a number only when its unit letter is read, such as '216K'."""
    rows = release_rows(explode_events(decode_pages(landed)), units=True)
    return rows.filter(F.col("datetime_utc").isNotNull() & F.col("actual").isNotNull()
                       & parse_macro_number(F.col("actual_text")).isNull()).select(*SILVER_CALENDAR_COLUMNS)


def merge_releases(landed: DataFrame) -> DataFrame:
    """One row per release from all its listings by several sources or overlapping months.

    Listings with the same time and country, and the same title but for case
    and spacing, are one release. Each value is the last known one, by the time
    the page was fetched; ``listings`` counts the rows merged. Partial
    aggregates keep only the last values, however often a release is listed.
    """
    rows = (release_rows(explode_events(decode_pages(landed))).filter(F.col("datetime_utc").isNotNull())
            .join(landed.select("page_id", "fetched_at"), "page_id"))
    order = F.struct("fetched_at", "page_id", "day_index", "event_index")
    last = lambda name: F.max_by(name, order).alias(name)
    known = lambda name, given: F.max_by(name, F.when(given, order)).alias(name)
    same_title = F.trim(F.regexp_replace(F.lower("title"), r"(?U)\s+", " "))
    merged = (rows.groupBy("country", "datetime_utc", same_title.alias("same_title"))
              .agg(last("title"), last("currency"), known("impact", F.col("impact") != ""),
                   *[known(name, F.col(name).isNotNull()) for name in ("actual", "forecast", "previous")],
                   F.count("*").alias("listings")))
    return merged.select("country", "title", "datetime_utc", "currency", "impact", "actual", "forecast", "previous",
                         (F.col("actual") - F.col("forecast")).alias("surprise_factor"), "listings")


def page_event_rows(decoded: DataFrame) -> DataFrame:
    """``release_rows`` of all pages with their decoding ``method``; a page without events is one row without any."""
    days = decoded.select(*PAGE_KEYS, "method", F.posexplode_outer(_days(F.col("doc"))).alias("day_index", "day"))
    events = days.select(*PAGE_KEYS, "method", "day_index",
                         F.posexplode_outer(_events(F.col("day"))).alias("event_index", "ev"))
    typed = typed_fields(cleaned_fields(resolved_fields(event_fields(events))))
    return computed_once(typed, "page_id", "method", "event_index", *SILVER_CALENDAR_COLUMNS[:-2],
                         (F.col("actual") - F.col("forecast")).alias("surprise_factor"),
                         eastern_to_utc(F.col("local_time")).alias("datetime_utc"))


def silver_rows(page_events: DataFrame, *more: str) -> DataFrame:
    """The dated releases among ``page_event_rows``, with ``more`` of their columns."""
    dated = F.col("event_index").isNotNull() & F.col("datetime_utc").isNotNull()
    return page_events.filter(dated).select(*more, *SILVER_CALENDAR_COLUMNS)


def quarantined(page_events: DataFrame) -> DataFrame:
    """The pages among ``page_event_rows`` that yield no event: 'unparseable' or 'no_events'."""
    return (page_events.groupBy("source", "year", "month", "page_id")
            .agg(F.count("event_index").alias("n"), F.first("method").alias("method")).filter(F.col("n") == 0)
            .select("source", "year", "month", "page_id",
                    F.when(F.col("method") == "failed", "unparseable").otherwise("no_events").alias("reason")))


def usable_pages(page_events: DataFrame) -> DataFrame:
    """Ids of the pages among ``page_event_rows`` that list at least one event."""
    return page_events.filter(F.col("event_index").isNotNull()).select("page_id").distinct()


def quarantine_pages(landed: DataFrame, body: str = "body") -> DataFrame:
    """Landed pages that yield no event: 'unparseable' or 'no_events'."""
    counts = page_counts(decode_pages(landed, body))
    reason = (F.when(F.col("method") == "failed", F.lit("unparseable"))
              .when(F.col("n_events") == 0, F.lit("no_events")))
    return (counts.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("source", "year", "month", "page_id", "reason"))


def market_moving(calendar: DataFrame) -> DataFrame:
    """Releases that can move prices: impact mentions high or medium, actual present."""
    return calendar.filter(is_market_moving_impact(F.col("impact")) & F.col("actual").isNotNull())
