"""What each feature contributed to a forecast, as Shapley values."""

from __future__ import annotations

from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .model import FEATURES, TRAINER_PARAMS, TreeParams, feature_rows, fit_trend_model, materialize, predict

# Columns of the monthly features, and the model inputs that each of them sets.
INPUTS = {
    "total_surprise": ["total_surprise"],
    "avg_surprise": ["avg_surprise_filled", "avg_surprise_missing_flag"],
    "high_impact_count": ["high_impact_count"],
    "this_month_trend": ["this_month_trend", "trend_missing_flag"],
}
EVERY = 2 ** len(INPUTS) - 1
# Parts that the training rows are dealt into; each meets all live rows.
BLOCKS = 64

EXPLANATION_SCHEMA = ("pair STRING, current_month STRING, feature STRING, feature_value DOUBLE, contribution DOUBLE, "
                      "base_value DOUBLE, predicted_next_month_trend DOUBLE")


def _weight(place: int, subset: int) -> float:
    """How much the value of a subset of features counts towards the feature at ``place``.

    Over all orders, it is the share in which the subset stands just after the
    feature joined, or, taken off, just before it joins.
    """
    n, size = len(INPUTS), subset.bit_count()
    if subset >> place & 1:
        return factorial(size - 1) * factorial(n - size) / factorial(n)
    return -factorial(size) * factorial(n - 1 - size) / factorial(n)


def explain_forecasts(monthly: DataFrame, params: TreeParams = TRAINER_PARAMS) -> DataFrame:
    """Split the forecast of every live month into one contribution per feature.

    The value of a subset of features is the mean prediction over all training
    rows once these features have the live row's values. A feature's
    contribution is the change when it joins the features before it, averaged
    over all orders. Contributions and ``base_value``, the mean prediction over
    the training rows, add up to the forecast. Without training rows there is
    no model, and no row.

    Live rows are few, about one a pair. They go to every block of training
    rows, so the work spreads over the blocks.
    """
    monthly = materialize(monthly)
    rows = materialize(feature_rows(monthly))
    model = fit_trend_model(rows, params)
    if model is None:
        return monthly.sparkSession.createDataFrame([], EXPLANATION_SCHEMA)
    train, live = rows.filter(F.col("label").isNotNull()), rows.filter(F.col("label").isNull())
    base = F.lit(predict(model, train).agg(F.avg("prediction")).first()[0])

    blocks = train.select(*FEATURES, F.pmod(F.xxhash64("pair", "year_month"), F.lit(BLOCKS)).cast("int").alias("block"))
    asked = live.select("pair", "year_month", F.struct(*FEATURES).alias("own"),
                        F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    mixed = blocks.join(asked, "block").withColumn("subset", F.explode(F.sequence(F.lit(1), F.lit(EVERY - 1))))
    mixed = mixed.withColumns({
        name: F.when(F.col("subset").bitwiseAND(1 << place) != 0, F.col("own")[name]).otherwise(F.col(name))
        for place, names in enumerate(INPUTS.values()) for name in names})
    values = predict(model, mixed).groupBy("pair", "year_month", "subset").agg(F.avg("prediction").alias("value"))
    forecasts = predict(model, live).select("pair", "year_month", F.col("prediction").alias("forecast"))
    values = (values.union(forecasts.select("pair", "year_month", F.lit(EVERY), "forecast"))
              .union(forecasts.select("pair", "year_month", F.lit(0), base)))

    weights = [F.array(*[F.lit(_weight(place, subset)) for subset in range(EVERY + 1)]) for place in range(len(INPUTS))]
    shares = values.groupBy("pair", "year_month").agg(
        *[F.sum(weight[F.col("subset")] * F.col("value")).alias(f"{name}_share") for name, weight in zip(INPUTS, weights)])
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("feature_value"),
                                       F.col(f"{name}_share").alias("contribution")) for name in INPUTS]))
    return (monthly.select("pair", "year_month", *INPUTS).join(shares, ["pair", "year_month"])
            .join(forecasts, ["pair", "year_month"])
            .select("pair", F.col("year_month").alias("current_month"), each, base.alias("base_value"),
                    F.col("forecast").alias("predicted_next_month_trend")))
