"""Distribution summaries that stay cheap at any data size.

Quantiles use Spark's mergeable quantile sketch (percentile_approx), which
aggregates partially, so a hot group never holds its values in one task.
Distinct and frequent titles are counted exactly with two-level aggregates:
title cardinality is small next to row counts, exact answers sit inside every
stated error bound, and the first level combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: the rank error is at most n / accuracy, ten times finer
# than the one percent the reports promise.
QUANTILE_ACCURACY = 1000


def volatility_quantiles(candles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile of candle volatility per pair and year."""
    v = F.col("candle_volatility")
    q = F.percentile_approx(v, [0.5, 0.95], accuracy)
    return (candles.filter(v.isNotNull()).groupBy("pair", "year")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
            .select("pair", "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def surprise_quantiles(moving: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th percentiles of surprise per indicator title and currency."""
    s = F.col("surprise_factor")
    q = F.percentile_approx(s, [0.1, 0.5, 0.9], accuracy)
    return (moving.filter(s.isNotNull()).groupBy("title", "currency")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
            .select("title", "currency", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def distinct_titles_per_year(calendar: DataFrame) -> DataFrame:
    """Per currency and UTC year: releases and distinct titles (exact)."""
    per_title = (calendar.groupBy("currency", F.year("datetime_utc").alias("year"), "title")
                 .agg(F.count(F.lit(1)).alias("rows")))
    return (per_title.groupBy("currency", "year")
            .agg(F.sum("rows").cast("long").alias("releases"),
                 F.count(F.lit(1)).cast("long").alias("distinct_titles")))


def frequent_titles(moving: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles making up at least ``share`` of market-moving releases, with their counts."""
    per_title = moving.groupBy("title").agg(F.count(F.lit(1)).alias("est_count"))
    total = moving.agg(F.count(F.lit(1))).scalar()
    return (per_title.filter(F.col("est_count") >= F.lit(share) * total)
            .select("title", F.col("est_count").cast("long")))
