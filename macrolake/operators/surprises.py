"""Release surprises measured by how far those of their indicator used to spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import pair_legs
from ..functions.times import hour_start, year_month
from .calendar import market_moving
from .gold import release_candles

# One column for both, since titles and currencies may be missing.
INDICATOR = "indicator"
# Below this spread an indicator has in effect never surprised.
LEAST_SPREAD = 1e-9


def scored_surprises(releases: DataFrame) -> DataFrame:
    """Releases with a finite surprise and its ``score``: the surprise over the spread of earlier ones.

    The spread is the sample standard deviation over the indicator's releases
    at strictly earlier times. With fewer than two, or hardly any spread, a
    release has no score.

    An indicator may publish very often. Its releases are therefore first
    summed up per time and per month; one window runs over an indicator's months
    and another over the times of one month, so no task holds all releases of an
    indicator. Squares are summed as distances from the indicator's first
    surprise, which later releases cannot change.
    """
    surprise = F.col("surprise_factor")
    finite = (releases.filter(F.abs(surprise) < float("inf"))
              .withColumn(INDICATOR, F.struct("title", "currency")))
    first = finite.groupBy(INDICATOR).agg(F.min(F.struct("datetime_utc", "surprise_factor"))["surprise_factor"].alias("first"))
    away = surprise - F.col("first")
    times = (finite.join(first, INDICATOR).groupBy(INDICATOR, "datetime_utc")
             .agg(F.count("*").alias("n"), F.sum(away).alias("total"), F.sum(away * away).alias("squares"))
             .withColumn("month", year_month(F.col("datetime_utc"))))
    sums = ["n", "total", "squares"]

    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    months = times.groupBy(INDICATOR, "month").agg(*[F.sum(name).alias(name) for name in sums])
    earlier_months = months.select(
        INDICATOR, "month", *[F.sum(name).over(before([INDICATOR], "month")).alias(f"months_{name}") for name in sums])
    earlier = times.join(earlier_months, [INDICATOR, "month"]).select(
        INDICATOR, "datetime_utc",
        *[(F.coalesce(F.sum(name).over(before([INDICATOR, "month"], "datetime_utc")), F.lit(0))
           + F.coalesce(f"months_{name}", F.lit(0))).alias(name) for name in sums])

    variance = F.greatest(F.col("squares") - F.col("total") * F.col("total") / F.col("n"), F.lit(0.0)) / (F.col("n") - 1)
    spread = F.when(F.col("n") >= 2, F.sqrt(variance))
    return (finite.join(earlier.withColumn("spread", spread).drop(*sums), [INDICATOR, "datetime_utc"])
            .withColumn("score", F.when(F.col("spread") >= LEAST_SPREAD, surprise / F.col("spread"))).drop("spread", INDICATOR))


def surprise_zscore_features(calendar: DataFrame, candles: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per row of ``monthly``: total and mean score of the releases that its gold rows carry."""
    scored = scored_surprises(market_moving(calendar).select("datetime_utc", "title", "currency", "surprise_factor"))
    per_month = (release_candles(scored, candles).groupBy("pair", year_month(F.col("datetime_utc")).alias("year_month"))
                 .agg(F.sum("score").alias("total"), F.avg("score").alias("avg_surprise_z")))
    return (monthly.select("pair", "year_month").join(per_month, ["pair", "year_month"], "left")
            .select("pair", "year_month", F.coalesce("total", F.lit(0.0)).alias("total_surprise_z"), "avg_surprise_z"))


def surprise_index(releases: DataFrame, window_days: int = 90, half_life_days: int = 30) -> DataFrame:
    """Daily sum of each currency's release scores of the last ``window_days``, halved every ``half_life_days``.

    Every currency has a row for each day from its first scored release to the
    last day with one of any currency. Releases are summed up per day before
    they are spread over the days that they count for.
    """
    scored = scored_surprises(releases).filter(F.col("score").isNotNull() & (F.col("currency") != "Unknown"))
    days = (scored.groupBy("currency", F.to_date("datetime_utc").alias("released"))
            .agg(F.count("*").alias("n"), F.sum("score").alias("total")))
    last = days.agg(F.max("released")).scalar()
    calendar = (days.groupBy("currency").agg(F.min("released").alias("first"))
                .select("currency", F.explode(F.sequence("first", last)).alias("day")))
    faded = (days.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
             .groupBy("currency", F.date_add("released", F.col("age")).alias("day"))
             .agg(F.sum("n").alias("n"), F.sum(F.col("total") * F.pow(F.lit(0.5), F.col("age") / half_life_days)).alias("total")))
    return calendar.join(faded, ["currency", "day"], "left").select(
        "currency", "day", F.coalesce("n", F.lit(0)).alias("releases"), F.coalesce("total", F.lit(0.0)).alias("surprise_index"))


def trade_signals(calendar: DataFrame, candles: DataFrame) -> DataFrame:
    """A buy or sell signal for each release and pair of its currency, from how the pair used to react.

    The expected move is the surprise times the slope of earlier moves on
    earlier surprises of the same indicator (a line through the origin, fitted
    to releases of strictly earlier hours). A release still without candles
    gets a signal too; ``hit`` then waits for them. Without a usable history
    the signal is 'none'.

    Releases are summed up per hour before they meet pairs and candles, so a
    window over an indicator's history holds no more rows than the calendar has
    hours, however often the indicator is listed.
    """
    indicator, surprise = ["title", "currency"], F.col("surprise")
    hours = (market_moving(calendar).filter(F.abs("surprise_factor") < float("inf"))
             .groupBy(*indicator, "datetime_utc").agg(F.avg("surprise_factor").alias("surprise"))
             .groupBy(*indicator, hour_start(F.col("datetime_utc")).alias("hour"))
             .agg(F.collect_list(F.struct("datetime_utc", "surprise")).alias("releases"),
                  F.sum("surprise").alias("total"), F.sum(surprise * surprise).alias("squares")))
    pairs = candles.select("pair").distinct().select("pair", F.explode(pair_legs(F.col("pair"))).alias("currency"))
    moves = (candles.filter(F.col("timestamp").isNotNull()).groupBy("pair", F.col("timestamp").alias("hour"))
             .agg(F.avg(F.col("close") - F.col("open")).alias("realised_move")))

    move = F.col("realised_move")
    before = Window.partitionBy(*indicator, "pair").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = hours.join(pairs, "currency").join(moves, ["pair", "hour"], "left").withColumns({
        "product": F.sum(F.col("total") * move).over(before),
        "spread": F.sum(F.when(move.isNotNull(), F.col("squares"))).over(before)})
    expected, signal = F.col("expected_move"), F.col("signal")
    return (known.select("*", F.inline("releases"))
            .withColumn("expected_move", F.when(F.col("spread") > 0, surprise * F.col("product") / F.col("spread")))
            .withColumn("signal", F.when(expected > 0, "buy").when(expected < 0, "sell").otherwise("none"))
            .select(F.col("datetime_utc").alias("event_time"), F.col("title").alias("event_name"), "currency", "pair",
                    "surprise", "expected_move", "signal", "realised_move",
                    F.when((signal != "none") & (move != 0), (signal == "buy") == (move > 0)).alias("hit")))
