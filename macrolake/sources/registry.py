"""The forecast registry: forecasts stored under year=<run year> folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schemas import FORECAST_COLUMNS, FORECAST_SCHEMA


def scan_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every run year of the registry as one typed table.

    A registry that does not exist yet is an empty table with the five
    columns; any other read failure is raised.
    """
    try:
        data = spark.read.schema(FORECAST_SCHEMA).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        data = spark.createDataFrame([], FORECAST_SCHEMA)
    return data.select(*FORECAST_COLUMNS)


def write_registry(forecasts: DataFrame, root: str) -> None:
    """Add forecasts under their year= folders, replacing only those years."""
    (forecasts.select(*FORECAST_COLUMNS).repartition("year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(root))


def published_years(registry: DataFrame) -> DataFrame:
    return registry.select("year").distinct()


def latest_forecasts(registry: DataFrame) -> DataFrame:
    """Rows of the greatest run year and, within it, of its greatest forecast month.

    The choice is global, not per pair. The (year, month) key is a one-row
    aggregate, broadcast to a semi-join.
    """
    newest = registry.agg(F.max(F.struct("year", "current_month")).alias("k")) \
        .select(F.col("k.year").alias("year"), F.col("k.current_month").alias("current_month"))
    return registry.join(F.broadcast(newest), ["year", "current_month"], "left_semi").select(*FORECAST_COLUMNS)


def trend_direction(forecasts: DataFrame) -> DataFrame:
    """'Bullish' (up 1) when the predicted move is above zero, else 'Bearish' (up 0)."""
    up = F.coalesce(F.col("predicted_next_month_trend") > 0, F.lit(False))
    return forecasts.select("pair", "current_month", "predicted_next_month_trend",
                            F.when(up, "Bullish").otherwise("Bearish").alias("direction"),
                            up.cast("int").alias("up"))


def registry_report(registry: DataFrame) -> DataFrame:
    """The full registry newest first, times to the minute, trends to four decimals."""
    return (registry.select(
        "pair", "current_month", "predicted_next_month_trend",
        F.format_string("%.4f", F.col("predicted_next_month_trend")).alias("trend_text"),
        F.concat(F.date_format("forecast_generated_at", "yyyy-MM-dd HH:mm"), F.lit(" UTC")).alias("generated_text"),
        "year")
        .orderBy(F.col("year").desc(), F.col("current_month").desc(), F.col("pair").asc()))


# Reference SQL (DuckDB, over the input table published_forecasts) stating
# what the registry reports return; tests compare the jobs with it.
REGISTRY_ROWS_SQL = """
SELECT pair, forecast_generated_at, current_month, predicted_next_month_trend, year
FROM published_forecasts
"""

LATEST_FORECASTS_SQL = """
WITH y AS (SELECT max(year) AS y FROM published_forecasts),
     m AS (SELECT max(current_month) AS m FROM published_forecasts, y WHERE year = y.y)
SELECT pair, forecast_generated_at, current_month, predicted_next_month_trend, year
FROM published_forecasts, y, m
WHERE year = y.y AND current_month = m.m
"""

TREND_DIRECTION_SQL = f"""
SELECT pair, current_month, predicted_next_month_trend,
       CASE WHEN predicted_next_month_trend > 0 THEN 'Bullish' ELSE 'Bearish' END AS direction,
       CASE WHEN predicted_next_month_trend > 0 THEN 1 ELSE 0 END AS up
FROM ({LATEST_FORECASTS_SQL}) latest
"""

REGISTRY_REPORT_SQL = """
SELECT pair, current_month, predicted_next_month_trend,
       printf('%.4f', predicted_next_month_trend) AS trend_text,
       strftime(forecast_generated_at, '%Y-%m-%d %H:%M') || ' UTC' AS generated_text,
       year
FROM published_forecasts
"""
