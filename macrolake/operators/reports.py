"""Reports over gold rows and the silver calendar.

Every report is a grouped aggregate whose functions combine partially
(counts, sums, means, correlation moments), so hot keys such as a heavily
traded pair or a busy currency never gather their rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import base_leg, impact_code, is_market_moving_impact, quote_leg
from ..functions.times import year_month
from ..schemas import GOLD_COLUMNS

# Sort of the history view: newest first, then every other gold column
# ascending with NULLs first, so a cut at k rows is repeatable.
HISTORY_TIE_BREAKERS = ["pair", "event_name", "country", "currency", "impact", "actual", "forecast",
                        "surprise_factor", "candle_open", "candle_close", "candle_volatility",
                        "price_change_label"]
POINT_COLUMNS = ["surprise_factor", "price_change_label", "pair", "event_name", "impact", "event_time"]
TRAINING_FEED_COLUMNS = ["pair", "impact", "surprise_factor", "event_time", "candle_open",
                         "candle_close", "price_change_label"]


def training_feed(gold: DataFrame) -> DataFrame:
    """The seven columns the trainer reads, by release time ascending."""
    return gold.select(*TRAINING_FEED_COLUMNS).orderBy("event_time")


def latest_gold_events(gold: DataFrame, k: int = 1000) -> DataFrame:
    """The k newest gold rows under a total order (a top-k, planned as TakeOrderedAndProject)."""
    order = [F.col("event_time").desc()] + [F.col(c).asc_nulls_first() for c in HISTORY_TIE_BREAKERS]
    return gold.select(*GOLD_COLUMNS).orderBy(*order).limit(k)


def surprise_reaction_points(gold: DataFrame, k: int = 1000) -> DataFrame:
    """Of the k newest gold rows, those with both surprise and move; the limit applies first."""
    return (latest_gold_events(gold, k)
            .filter(F.col("surprise_factor").isNotNull() & F.col("price_change_label").isNotNull())
            .select(*POINT_COLUMNS))


def sampled_gold_points(gold: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A random sample of gold rows for plotting at any data size.

    A row stays by a hash of the seed, its values and its number among equal
    rows, so the sample is the same however the rows are partitioned.
    """
    points = gold.select(*POINT_COLUMNS)
    copies = points.groupBy(*POINT_COLUMNS).agg(F.count("*").cast("int").alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    chance = F.pmod(F.xxhash64(F.lit(seed), "_copy", *POINT_COLUMNS), F.lit(1_000_000)) / 1_000_000
    return numbered.where(chance < fraction).select(*POINT_COLUMNS)


def encode_impact_report(gold: DataFrame) -> DataFrame:
    """Each distinct impact label with its gold row count and its score in every encoding."""
    return (gold.groupBy("impact").agg(F.count(F.lit(1)).alias("rows"))
            .select("impact", "rows",
                    impact_code(F.col("impact"), "exact").alias("exact_code"),
                    impact_code(F.col("impact"), "title").alias("title_code"),
                    impact_code(F.col("impact"), "contains").alias("contains_code")))


def surprise_reaction_by_indicator(gold: DataFrame) -> DataFrame:
    """Per (event_name, currency, pair): how strongly surprises line up with the hourly move."""
    s, m = F.col("surprise_factor"), F.col("price_change_label")
    paired = s.isNotNull() & m.isNotNull()
    ps, pm = F.when(paired, s), F.when(paired, m)
    both_nonzero = paired & (s != 0) & (m != 0)
    same = F.signum(s) == F.signum(m)
    agg = (gold.groupBy("event_name", "currency", "pair")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(paired).alias("paired"),
                F.avg(ps).alias("mean_surprise"), F.avg(pm).alias("mean_move"),
                F.var_pop(ps).alias("_vs"), F.var_pop(pm).alias("_vm"),
                F.covar_pop(ps, pm).alias("_cov"),
                F.count_if(both_nonzero).alias("_nz"),
                F.count_if(both_nonzero & same).alias("_same")))
    # Pearson correlation from population moments; NULL without two paired
    # rows or with a constant side.
    defined = (F.col("paired") >= 2) & (F.col("_vs") > 0) & (F.col("_vm") > 0)
    corr = F.when(defined, F.try_divide(F.col("_cov"), F.sqrt(F.col("_vs") * F.col("_vm"))))
    share = F.when(F.col("_nz") > 0, F.col("_same") / F.col("_nz"))
    return agg.select("event_name", "currency", "pair", F.col("rows").cast("long"),
                      F.col("paired").cast("long"), "mean_surprise", "mean_move",
                      corr.alias("correlation"), share.alias("same_sign_share"))


def currency_monthly_surprise(moving: DataFrame) -> DataFrame:
    """Per currency and UTC month: market-moving releases and their surprises."""
    return (moving.withColumn("year_month", year_month(F.col("datetime_utc")))
            .groupBy("currency", "year_month")
            .agg(F.count(F.lit(1)).cast("long").alias("releases"),
                 F.count("forecast").cast("long").alias("with_forecast"),
                 F.coalesce(F.sum("surprise_factor"), F.lit(0.0)).alias("sum_surprise"),
                 F.avg("surprise_factor").alias("mean_surprise"),
                 F.count_if(F.lower(F.col("impact")).contains("high")).cast("long").alias("high_rows")))


def release_hour_profile(moving: DataFrame) -> DataFrame:
    """Market-moving releases per currency and UTC hour of day."""
    return (moving.groupBy("currency", F.hour("datetime_utc").cast("int").alias("utc_hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("releases"),
                 F.count_if(F.minute("datetime_utc") == 0).cast("long").alias("on_the_hour")))


def surprise_direction_hit_rate(gold: DataFrame) -> DataFrame:
    """Per pair and leg: how often surprise and hourly move point the same way."""
    s, m = F.col("surprise_factor"), F.col("price_change_label")
    leg = F.when(F.col("currency") == base_leg(F.col("pair")), "base").otherwise("quote")
    usable = s.isNotNull() & m.isNotNull() & (s != 0) & (m != 0)
    return (gold.filter(usable).groupBy("pair", leg.alias("leg"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.count_if(((s > 0) & (m > 0)) | ((s < 0) & (m < 0))).cast("long").alias("same_sign"))
            .withColumn("hit_rate", F.col("same_sign") / F.col("n")))


def unmapped_country_report(calendar: DataFrame) -> DataFrame:
    """Country values that fall to the Unknown currency, with the releases lost."""
    moving = is_market_moving_impact(F.col("impact")) & F.col("actual").isNotNull()
    return (calendar.filter(F.col("currency") == "Unknown").groupBy("country")
            .agg(F.count(F.lit(1)).cast("long").alias("releases"),
                 F.count_if(moving).cast("long").alias("market_moving")))


def pair_release_exposure(pairs: DataFrame, moving: DataFrame, gold: DataFrame) -> DataFrame:
    """Per traded pair and UTC month: releases on each leg and the gold rows produced.

    Releases are first counted per (currency, month), a small table, and then
    matched to pairs through each pair's two legs, so no release row is
    multiplied by the number of pairs.
    """
    per_currency = (moving.groupBy("currency", year_month(F.col("datetime_utc")).alias("year_month"))
                    .agg(F.count(F.lit(1)).alias("releases")))
    legs = pairs.select("pair", base_leg(F.col("pair")).alias("base"), quote_leg(F.col("pair")).alias("quote"))
    base = (legs.join(per_currency, legs.base == per_currency.currency)
            .select("pair", "year_month", F.col("releases").alias("base_releases")))
    quote = (legs.join(per_currency, legs.quote == per_currency.currency)
             .select("pair", "year_month", F.col("releases").alias("quote_releases")))
    gold_rows = (gold.groupBy("pair", year_month(F.col("event_time")).alias("year_month"))
                 .agg(F.count(F.lit(1)).alias("gold_rows")))
    keys = ["pair", "year_month"]
    return (base.join(quote, keys, "full").join(gold_rows, keys, "full")
            .select("pair", "year_month",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("base_releases", "quote_releases", "gold_rows")])
            .filter((F.col("base_releases") > 0) | (F.col("quote_releases") > 0) | (F.col("gold_rows") > 0)))


def split_pair_legs(pairs: DataFrame) -> DataFrame:
    """Each instrument's base and quote currency; equal legs give one 'both' row."""
    p = F.col("pair")
    both = base_leg(p) == quote_leg(p)
    legs = F.when(both, F.array(F.struct(base_leg(p).alias("currency"), F.lit("both").alias("role")))) \
        .otherwise(F.array(F.struct(base_leg(p).alias("currency"), F.lit("base").alias("role")),
                           F.struct(quote_leg(p).alias("currency"), F.lit("quote").alias("role"))))
    return pairs.select("pair", F.inline(legs))


def country_to_currency_report(events_with_country: DataFrame) -> DataFrame:
    """Every country value found (NULL as one value) with its currency and event count."""
    from ..functions.codes import currency_of
    return (events_with_country.groupBy("country").agg(F.count(F.lit(1)).cast("long").alias("events"))
            .select("country", currency_of(F.col("country")).alias("currency"), "events"))
