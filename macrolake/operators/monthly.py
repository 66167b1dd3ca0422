"""Monthly macro features per pair, training targets and model-ready splits.

The rollup is one partial aggregate keyed by (pair, UTC month): sums, counts
and min_by / max_by all combine map-side, so a hot pair never gathers its
rows in one task. The monthly table is tiny (pairs x months); the target
window partitions it by pair only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import impact_code
from ..functions.times import year_month
from ..schemas import FORECAST_COLUMNS, MONTHLY_COLUMNS


def monthly_rollup(gold: DataFrame, impact_mode: str = "exact") -> DataFrame:
    """One row per (pair, year_month) with gold rows, before the target is added.

    first_open: candle_open at the earliest event_time among rows with an open
    (smallest value on ties); last_close: candle_close at the latest event_time
    among rows with a close (largest on ties). Sums of no values are 0; the mean
    of no values is NULL.

    Two hash-aggregate phases: per (pair, month, event_time) the smallest open,
    largest close and partial sums; then per (pair, month) the open of the
    earliest and the close of the latest event time. Ties are settled in the
    first phase, so the second orders by a plain timestamp.
    """
    code = impact_code(F.col("impact"), impact_mode)
    per_time = (gold.withColumn("year_month", year_month(F.col("event_time")))
                .groupBy("pair", "year_month", "event_time")
                .agg(F.sum("surprise_factor").alias("s_sum"), F.count("surprise_factor").alias("s_n"),
                     F.count_if(code == 2).alias("high"),
                     F.min("candle_open").alias("t_open"), F.max("candle_close").alias("t_close"),
                     F.sum("price_change_label").alias("m_sum")))
    t = F.col("event_time")
    return (per_time.groupBy("pair", "year_month")
            .agg(F.coalesce(F.sum("s_sum"), F.lit(0.0)).alias("total_surprise"),
                 F.try_divide(F.sum("s_sum"), F.sum("s_n")).alias("avg_surprise"),
                 F.sum("high").cast("long").alias("high_impact_count"),
                 F.min_by("t_open", F.when(F.col("t_open").isNotNull(), t)).alias("first_open"),
                 F.max_by("t_close", F.when(F.col("t_close").isNotNull(), t)).alias("last_close"),
                 F.coalesce(F.sum("m_sum"), F.lit(0.0)).alias("total_move"))
            .withColumn("this_month_trend", F.col("last_close") - F.col("first_open")))


def with_next_month_target(monthly: DataFrame, require_consecutive: bool = False) -> DataFrame:
    """target_next_month_trend: the pair's next observed month's trend, NULL for its last month.

    With ``require_consecutive`` it is also NULL where the next observed month
    is not the calendar month right after.
    """
    w = Window.partitionBy("pair").orderBy("year_month")
    target = F.lead("this_month_trend").over(w)
    if require_consecutive:
        following = F.date_format(F.add_months(F.to_date("year_month", "yyyy-MM"), 1), "yyyy-MM")
        target = F.when(F.lead("year_month").over(w) == following, target)
    return monthly.withColumn("target_next_month_trend", target)


def monthly_features(gold: DataFrame, impact_mode: str = "exact", require_consecutive: bool = False) -> DataFrame:
    return with_next_month_target(monthly_rollup(gold, impact_mode), require_consecutive).select(*MONTHLY_COLUMNS)


def forecast_outcomes(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each distinct forecast with the trend that came true, and the hit rate of its run year.

    A forecast is open, with NULL outcome, until ``monthly`` has its target. A
    hit says rightly whether the trend is above zero.
    """
    known = monthly.select("pair", F.col("year_month").alias("current_month"),
                           F.col("target_next_month_trend").alias("realised_trend"))
    hit = (F.col("predicted_next_month_trend") > 0) == (F.col("realised_trend") > 0)
    tracked = (forecasts.select(*FORECAST_COLUMNS).distinct().join(known, ["pair", "current_month"], "left")
               .withColumn("hit", hit))
    years = tracked.groupBy("year").agg(F.count("hit").alias("year_settled"), F.avg(F.col("hit").cast("int")).alias("year_hit_rate"))
    return tracked.join(years, "year").select(
        "year", "pair", "current_month", "forecast_generated_at", "predicted_next_month_trend", "realised_trend", "hit",
        "year_settled", "year_hit_rate")


def train_live_split(monthly: DataFrame) -> DataFrame:
    """'train' when the next month's trend is known, else 'live'."""
    split = F.when(F.col("target_next_month_trend").isNotNull(), "train").otherwise("live")
    return monthly.select("pair", "year_month", split.alias("split"))


HOLDOUT_ORDERS = {"pair": ["pair", "year_month"], "month": ["year_month", "pair"]}


def ordered_holdout_split(monthly: DataFrame, fraction: float = 0.8, order: str = "pair") -> DataFrame:
    """Rank labelled rows in a fixed order; the first floor(fraction * n) train, the rest test.

    The rank is a row_number within the leading sort key plus the sizes of all
    earlier keys (a tiny table of per-key counts), so no global single-task
    window is needed.
    """
    keys = HOLDOUT_ORDERS[order]
    lead, follow = keys
    labelled = monthly.filter(F.col("target_next_month_trend").isNotNull())
    sizes = labelled.groupBy(lead).agg(F.count(F.lit(1)).alias("group_rows"))
    running = Window.orderBy(lead).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("offset", F.coalesce(F.sum("group_rows").over(running), F.lit(0)))
               .withColumn("n", F.sum("group_rows").over(Window.partitionBy())))
    within = Window.partitionBy(lead).orderBy(follow)
    ranked = (labelled.withColumn("rank_in_group", F.row_number().over(within))
              .join(F.broadcast(offsets.select(lead, "offset", "n")), lead))
    position = (F.col("offset") + F.col("rank_in_group")).cast("long")
    train_rows = F.floor(F.lit(fraction) * F.col("n"))
    return ranked.select("pair", "year_month", position.alias("position"),
                         F.when(position <= train_rows, "train").otherwise("test").alias("split"))


def assemble_features(monthly: DataFrame) -> DataFrame:
    """Model inputs per (pair, month): NULL mean surprise filled with 0 plus a missing flag."""
    return monthly.select(
        "pair", "year_month", "total_surprise",
        F.coalesce(F.col("avg_surprise"), F.lit(0.0)).alias("avg_surprise_filled"),
        F.col("avg_surprise").isNull().alias("avg_surprise_missing"),
        F.col("high_impact_count").cast("double").alias("high_impact_count"),
        "this_month_trend",
        F.col("target_next_month_trend").alias("label"))
