"""Named jobs of the lake, each a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding the raw input tables (calendar_pages,
price_lines, quote_downloads, published_forecasts) as Parquet. Analytical
jobs compose one lazy plan from the raw tables to their answer. Jobs that
load the lake write into a fresh folder under the session's shared work
root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session
from .operators import approx, audits, calendar as cal, candles as cnd, explain, gold as gld, history, model as mdl
from .operators import monthly as mon, reports, strength, surprises
from .plans import backfill, forecasting, refresh, versions
from .plans.lake import Lake, register_silver_tables as register_tables, publish_gold_view
from .schemas import CALENDAR_COLUMNS
from .sources import calendar_pages as pages_src, downloads, price_files, registry, tables

# The configured backfill range and the fixed stamps of scheduled runs.
START_DATE = date(2023, 1, 1)
END_DATE = date(2026, 2, 28)
RUN_YEAR = "2026"
GENERATED_AT = datetime(2026, 3, 1, 0, 0, 0)
DATABASE = "forex_lakehouse_db"


def _ready(spark: SparkSession) -> SparkSession:
    return session.configure(spark)


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(session.new_run_folder(spark, name))


# ------------------------------------------------------------------ shared plans

def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_src.choose_landed(tables.calendar_pages(_ready(spark), tables_dir))


def silver_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver releases of the landed pages, as one lazy plan."""
    return cal.build_calendar(landed_pages(spark, tables_dir))


def silver_candles(spark: SparkSession, tables_dir: str, timeframe: str = "h1") -> DataFrame:
    """Silver candles of accepted current files, as one lazy plan."""
    return cnd.build_candles(tables.price_lines(_ready(spark), tables_dir), timeframe)


def gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gld.gold_features(silver_calendar(spark, tables_dir), silver_candles(spark, tables_dir))


def monthly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.monthly_features(gold_rows(spark, tables_dir))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.explode_events(cal.decode_pages(landed_pages(spark, tables_dir)))


# ------------------------------------------------------------------ calendar

def land_calendar_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each month's first landable fetch as its bronze document; returns the landed rows."""
    spark = _ready(spark)
    lake = _lake(spark, "land-calendar")
    backfill.land_calendar_pages(spark, tables.calendar_pages(spark, tables_dir), lake)
    return backfill.landed_documents(spark, lake)


def scan_calendar_payloads(spark: SparkSession, tables_dir: str, years: list[str] | None = None) -> DataFrame:
    """Land the calendar, then read the bronze documents back for the chosen years."""
    spark = _ready(spark)
    lake = _lake(spark, "scan-calendar")
    backfill.land_calendar_pages(spark, tables.calendar_pages(spark, tables_dir), lake)
    return pages_src.scan_bronze_documents(spark, lake.bronze_calendar, years)


def repair_js_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that are not valid JSON, with their repaired text and whether it decodes."""
    decoded = cal.decode_pages(landed_pages(spark, tables_dir))
    return (decoded.filter(F.col("method") != "json")
            .select("page_id", "repaired", (F.col("method") == "repaired").alias("decodes")))


def parse_calendar_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.page_counts(cal.decode_pages(landed_pages(spark, tables_dir)))


def flatten_calendar_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.flatten_events(cal.decode_pages(landed_pages(spark, tables_dir), number_text=True))


def resolve_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.resolve_event_fields(_events(spark, tables_dir))


def strip_html_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.strip_html_fields(_events(spark, tables_dir))


def parse_macro_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.parse_numbers(_events(spark, tables_dir))


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.parse_event_times(_events(spark, tables_dir))


def country_to_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    countries = cal.resolve_event_fields(_events(spark, tables_dir)).select("country")
    return reports.country_to_currency_report(countries)


def quarantine_calendar_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.quarantine_pages(landed_pages(spark, tables_dir))


def build_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the calendar and build the silver release table; returns the silver rows written."""
    spark = _ready(spark)
    lake = _lake(spark, "build-calendar")
    backfill.land_calendar_pages(spark, tables.calendar_pages(spark, tables_dir), lake)
    backfill.load_calendar(spark, lake)
    return backfill.silver_calendar(spark, lake)


def refresh_calendar_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each month's first fetch, then bring all months to their newest usable one; returns the silver rows."""
    spark = _ready(spark)
    lake = _lake(spark, "refresh-months")
    pages = tables.calendar_pages(spark, tables_dir)
    backfill.land_calendar_pages(spark, pages, lake)
    backfill.load_calendar(spark, lake)
    backfill.refresh_calendar_months(spark, pages, lake)
    return backfill.silver_calendar(spark, lake)


def calendar_event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that the calendar showed of an event, with its validity period."""
    return history.calendar_event_history(tables.calendar_pages(_ready(spark), tables_dir))


def market_moving_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.market_moving(silver_calendar(spark, tables_dir)).select(*CALENDAR_COLUMNS)


def calendar_load_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.calendar_load_quality(landed_pages(spark, tables_dir))


def calendar_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.calendar_revision_changes(tables.calendar_pages(_ready(spark), tables_dir))


def unmapped_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unmapped_country_report(silver_calendar(spark, tables_dir))


def currency_monthly_surprise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.currency_monthly_surprise(cal.market_moving(silver_calendar(spark, tables_dir)))


def release_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.release_hour_profile(cal.market_moving(silver_calendar(spark, tables_dir)))


# ------------------------------------------------------------------ prices

def bronze_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_files.file_inventory(tables.price_lines(_ready(spark), tables_dir))


def scan_candle_files(spark: SparkSession, tables_dir: str, pairs: list[str] | None = None,
                      year: str | None = None, timeframe: str = "h1") -> DataFrame:
    return price_files.scan_candle_files(tables.price_lines(_ready(spark), tables_dir), pairs, year, timeframe)


def parse_candle_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cnd.parse_candle_timestamps(scan_candle_files(spark, tables_dir, timeframe="h1"))


def quarantine_candle_files(spark: SparkSession, tables_dir: str, timeframe: str = "h1") -> DataFrame:
    return cnd.quarantine_files(tables.price_lines(_ready(spark), tables_dir), timeframe)


def build_candles(spark: SparkSession, tables_dir: str, timeframe: str = "h1") -> DataFrame:
    """Build silver candles into a fresh lake; returns the silver rows written."""
    spark = _ready(spark)
    lake = _lake(spark, "build-candles")
    backfill.load_candles(spark, tables.price_lines(spark, tables_dir), lake, timeframe)
    return backfill.silver_candles(spark, lake, timeframe)


def load_downloaded_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver candles, taking downloads where a price file is missing or incomplete; returns the silver rows."""
    spark = _ready(spark)
    lake = _lake(spark, "load-downloads")
    backfill.load_downloaded_candles(spark, tables.price_lines(spark, tables_dir),
                                     tables.quote_downloads(spark, tables_dir), lake)
    return backfill.silver_candles(spark, lake)


def consensus_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly candle per pair and time, the median of all feeds."""
    return cnd.consensus_candles(silver_candles(spark, tables_dir))


def split_pair_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.split_pair_legs(silver_candles(spark, tables_dir).select("pair").distinct())


def candle_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.candle_coverage_gaps(silver_candles(spark, tables_dir))


def duplicate_candle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_candle_report(silver_candles(spark, tables_dir))


def feed_price_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.feed_price_disagreement(silver_candles(spark, tables_dir))


def feed_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's rejected files, repeated and off-hour bars and distance from the other feeds, by month."""
    return audits.feed_quality_scorecard(tables.price_lines(_ready(spark), tables_dir))


def monthly_volatility_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.monthly_volatility_summary(silver_candles(spark, tables_dir))


def standardize_feed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return downloads.standardize_feed_bars(tables.quote_downloads(_ready(spark), tables_dir))


def land_price_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land downloaded bars as headed CSV per feed, pair and year; returns the landed bars."""
    spark = _ready(spark)
    lake = _lake(spark, "land-downloads")
    backfill.land_price_downloads(spark, tables.quote_downloads(spark, tables_dir), lake)
    return backfill.bronze_price_bars(spark, lake)


def pending_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = _ready(spark)
    return refresh.pending_partitions(tables.calendar_pages(spark, tables_dir),
                                      tables.price_lines(spark, tables_dir), START_DATE, END_DATE)


def undersized_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.undersized_partitions(tables.price_lines(_ready(spark), tables_dir), START_DATE, END_DATE)


# ------------------------------------------------------------------ lake and gold

def _loaded_lake(spark: SparkSession, tables_dir: str, name: str) -> Lake:
    lake = _lake(spark, name)
    backfill.land_calendar_pages(spark, tables.calendar_pages(spark, tables_dir), lake)
    backfill.load_calendar(spark, lake)
    backfill.load_candles(spark, tables.price_lines(spark, tables_dir), lake)
    return lake


def register_silver_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load silver, then publish both folders as partitioned tables; rows per visible partition."""
    spark = _ready(spark)
    lake = _loaded_lake(spark, tables_dir, "register")
    return register_tables(spark, lake, DATABASE)


def publish_silver_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both silver tables as they stood at the end of every month with new input; their partitions."""
    spark = _ready(spark)
    contents = versions.publish_silver_versions(spark, tables.calendar_pages(spark, tables_dir),
                                                tables.price_lines(spark, tables_dir), _lake(spark, "versions"))
    return contents.select("version", "table_name", "partition", "rows", "changed")


def gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load silver, register it and publish gold_ml_features; returns the view's rows."""
    spark = _ready(spark)
    lake = _loaded_lake(spark, tables_dir, "gold")
    register_tables(spark, lake, DATABASE)
    return publish_gold_view(spark, DATABASE)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of silver candles, silver calendar and gold, in one plan."""
    spark = _ready(spark)
    counts = [frame.agg(F.count(F.lit(1))).scalar() for frame in
              (silver_candles(spark, tables_dir), silver_calendar(spark, tables_dir), gold_rows(spark, tables_dir))]
    return spark.range(1).select(*[c.cast("long").alias(n) for c, n in
                                   zip(counts, ("price_rows", "calendar_rows", "gold_rows"))])


def diagnose_empty_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether both registered silver tables hold rows while the gold view returns none."""
    spark = _ready(spark)
    lake = _loaded_lake(spark, tables_dir, "diagnose")
    register_tables(spark, lake, DATABASE)
    publish_gold_view(spark, DATABASE)
    return refresh.diagnose_empty_gold(spark, DATABASE)


def monthly_macro_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_rows(spark, tables_dir)


def encode_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.encode_impact_report(gold_rows(spark, tables_dir))


def training_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.training_feed(gold_rows(spark, tables_dir))


def train_live_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.train_live_split(monthly_rows(spark, tables_dir))


def ordered_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.ordered_holdout_split(monthly_rows(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.assemble_features(monthly_rows(spark, tables_dir))


def latest_gold_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_gold_events(gold_rows(spark, tables_dir))


def surprise_reaction_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.surprise_reaction_points(gold_rows(spark, tables_dir))


def sampled_gold_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sampled_gold_points(gold_rows(spark, tables_dir))


def surprise_reaction_by_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.surprise_reaction_by_indicator(gold_rows(spark, tables_dir))


def surprise_direction_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.surprise_direction_hit_rate(gold_rows(spark, tables_dir))


def release_event_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event study over 1, 4 and 24 hours after each market-moving release."""
    return gld.release_event_window(silver_calendar(spark, tables_dir), silver_candles(spark, tables_dir))


def pair_release_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = silver_candles(spark, tables_dir).select("pair").distinct()
    moving = cal.market_moving(silver_calendar(spark, tables_dir))
    return reports.pair_release_exposure(pairs, moving, gold_rows(spark, tables_dir))


def news_volatility_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle volatility in hours with market-moving news against quiet hours at the same time of day."""
    return audits.news_volatility_lift(silver_calendar(spark, tables_dir), silver_candles(spark, tables_dir))


def surprise_zscore_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release surprises scaled by their indicator's earlier spread, per pair and month."""
    calendar, candles = silver_calendar(spark, tables_dir), silver_candles(spark, tables_dir)
    return surprises.surprise_zscore_features(calendar, candles, mon.monthly_features(gld.gold_features(calendar, candles)))


def release_trade_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A buy or sell signal per release and pair from the pair's earlier reactions, and whether it was right."""
    return surprises.trade_signals(silver_calendar(spark, tables_dir), silver_candles(spark, tables_dir))


def recover_unit_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows of the releases that gold lacks because their values carry a unit letter."""
    return gld.gold_features(cal.unit_releases(landed_pages(spark, tables_dir)), silver_candles(spark, tables_dir))


def merge_calendar_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per release, merged from all its listings."""
    return cal.merge_releases(landed_pages(spark, tables_dir))


def complete_hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles, with missing hours built from bars of 15 or else 5 minutes."""
    return cnd.complete_hours(silver_candles(spark, tables_dir),
                              {"m15": (silver_candles(spark, tables_dir, "m15"), 15),
                               "m5": (silver_candles(spark, tables_dir, "m5"), 5)})


def economic_surprise_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily index per currency of how far its recent releases beat or missed forecasts."""
    return surprises.surprise_index(cal.market_moving(silver_calendar(spark, tables_dir)))


def currency_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's move of every currency, from the moves of all pairs."""
    return strength.currency_strength(silver_candles(spark, tables_dir))


def forecast_outcome_tracking(spark: SparkSession, tables_dir: str, require_consecutive: bool = False) -> DataFrame:
    """Published and archived forecasts with the trends that came true and each run year's hit rate."""
    monthly = mon.monthly_features(gold_rows(spark, tables_dir), require_consecutive=require_consecutive)
    forecasts = tables.published_forecasts(spark, tables_dir).unionByName(tables.forecast_archive(spark, tables_dir))
    return mon.forecast_outcomes(forecasts, monthly)


# ------------------------------------------------------------------ approximate summaries

def approx_volatility_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.volatility_quantiles(silver_candles(spark, tables_dir))


def approx_surprise_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.surprise_quantiles(cal.market_moving(silver_calendar(spark, tables_dir)))


def approx_distinct_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_titles_per_year(silver_calendar(spark, tables_dir))


def approx_frequent_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.frequent_titles(cal.market_moving(silver_calendar(spark, tables_dir)))


# ------------------------------------------------------------------ forecast registry

def forecast_registry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_report(tables.published_forecasts(_ready(spark), tables_dir))


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.latest_forecasts(tables.published_forecasts(_ready(spark), tables_dir))


def trend_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.trend_direction(latest_forecasts(spark, tables_dir))


# ------------------------------------------------------------------ models

def _feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.materialize(mdl.feature_rows(monthly_rows(_ready(spark), tables_dir)))


def train_trend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the pooled model on all labelled months; in-sample fit per training row."""
    rows = _feature_rows(spark, tables_dir)
    model = mdl.fit_trend_model(rows)
    train = rows.filter(F.col("label").isNotNull())
    if model is None:
        return train.select("pair", "year_month", "label", F.lit(None).cast("double").alias("fitted")).limit(0)
    return mdl.predict(model, train).select("pair", "year_month", "label", F.col("prediction").alias("fitted"))


def forecast_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every live month with a freshly trained model, stamped with the run's time."""
    rows = _feature_rows(spark, tables_dir)
    model = mdl.fit_trend_model(rows)
    return mdl.forecasts(model, rows.filter(F.col("label").isNull()), GENERATED_AT, RUN_YEAR)


def persist_trend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the trained model under the run year, reload it and compare live predictions."""
    spark = _ready(spark)
    lake = _lake(spark, "models")
    rows = _feature_rows(spark, tables_dir)
    model = mdl.fit_trend_model(rows)
    live = rows.filter(F.col("label").isNull())
    if model is None:
        return spark.createDataFrame([], "pair STRING, current_month STRING, before DOUBLE, after DOUBLE")
    forecasting.save_model(model, lake, RUN_YEAR)
    reloaded = forecasting.load_model(lake, RUN_YEAR)
    before = mdl.predict(model, live).select("pair", "year_month", F.col("prediction").alias("before"))
    after = mdl.predict(reloaded, live).select("pair", "year_month", F.col("prediction").alias("after"))
    return before.join(after, ["pair", "year_month"]).select(
        "pair", F.col("year_month").alias("current_month"), "before", "after")


def train_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = _ready(spark)
    lake = _lake(spark, "forecast")
    return forecasting.train_and_forecast(spark, monthly_rows(spark, tables_dir), lake, RUN_YEAR, GENERATED_AT)


def evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.evaluate_holdout(monthly_rows(_ready(spark), tables_dir))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of each year by a model that knows only the years before."""
    return forecasting.walk_forward_backtest(monthly_rows(_ready(spark), tables_dir))


def backtest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error and directional accuracy of each year of the walk-forward backtest."""
    return forecasting.backtest_report(walk_forward_backtest(spark, tables_dir))


def explain_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feature contributed to the forecast of every live month."""
    return explain.explain_forecasts(monthly_rows(_ready(spark), tables_dir))


def forecast_each_run_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly launcher: train and forecast per year of the range not yet published."""
    spark = _ready(spark)
    lake = _lake(spark, "yearly")
    existing = tables.published_forecasts(spark, tables_dir)
    out = forecasting.forecast_each_run_year(spark, monthly_rows(spark, tables_dir), lake, existing,
                                             START_DATE.year, END_DATE.year, GENERATED_AT)
    return out.select("year", "pair", "current_month", "forecast_generated_at", "predicted_next_month_trend")


# ------------------------------------------------------------------ scheduled runs

def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = _ready(spark)
    lake = _lake(spark, "daily")
    return refresh.daily_refresh(spark, tables_dir, lake, START_DATE, END_DATE, RUN_YEAR, GENERATED_AT, DATABASE)


def invalidate_and_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lake, then invalidate and rebuild every partition with a newer input.

    The partitions named are the calendar months fetched more than once and
    the price partitions landed more than once, so each is rebuilt from its
    newest fetch or current file.
    """
    spark = _ready(spark)
    lake = _loaded_lake(spark, tables_dir, "invalidate")
    register_tables(spark, lake, DATABASE)
    pages = tables.calendar_pages(spark, tables_dir)
    lines = tables.price_lines(spark, tables_dir)
    months, candle_parts = refresh.revised_partitions(pages, lines)
    return refresh.invalidate_and_rebuild(spark, pages, lines, lake, months, candle_parts, DATABASE)
