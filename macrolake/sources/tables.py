"""Raw input tables of the lake, read from a folder of Parquet files.

``calendar_pages``  one row per fetched economic-calendar document.
``price_lines``     one row per line of a landed bronze price CSV file.
``quote_downloads`` hourly bars as returned by the price download service.
``published_forecasts`` the forecast registry written by earlier runs.
``forecast_archive`` forecasts of past runs kept beside the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("calendar_pages", "price_lines", "quote_downloads", "published_forecasts", "forecast_archive")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def calendar_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "calendar_pages")


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_lines")


def quote_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_downloads")


def published_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_forecasts")


def forecast_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_archive")
