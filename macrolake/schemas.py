"""Declared schemas of the lake's silver, gold and registry tables.

Partition columns are listed last, as Spark reads them from folder names.
Declaring them keeps values such as month '01' as text.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, T = StringType(), DoubleType(), LongType(), TimestampNTZType()

CALENDAR_PARTITIONS = ["source", "year", "month"]
CALENDAR_COLUMNS = ["source", "year", "month", "title", "country", "currency", "impact",
                    "actual", "forecast", "previous", "surprise_factor", "datetime_utc"]
CALENDAR_DATA = _struct(("title", S), ("country", S), ("currency", S), ("impact", S),
                        ("actual", D), ("forecast", D), ("previous", D),
                        ("surprise_factor", D), ("datetime_utc", T))
CALENDAR_SCHEMA = StructType(CALENDAR_DATA.fields + [StructField(c, S, True) for c in CALENDAR_PARTITIONS])

CANDLE_PARTITIONS = ["feed", "pair", "year"]
CANDLE_COLUMNS = ["feed", "pair", "year", "timestamp", "open", "high", "low", "close",
                  "candle_volatility"]
CANDLE_DATA = _struct(("timestamp", T), ("open", D), ("high", D), ("low", D), ("close", D),
                      ("candle_volatility", D))
CANDLE_SCHEMA = StructType(CANDLE_DATA.fields + [StructField(c, S, True) for c in CANDLE_PARTITIONS])

GOLD_COLUMNS = ["event_time", "event_name", "country", "currency", "impact", "actual", "forecast",
                "surprise_factor", "pair", "candle_open", "candle_close", "candle_volatility",
                "price_change_label"]

MONTHLY_COLUMNS = ["pair", "year_month", "total_surprise", "avg_surprise", "high_impact_count",
                   "first_open", "last_close", "total_move", "this_month_trend",
                   "target_next_month_trend"]

FORECAST_COLUMNS = ["pair", "forecast_generated_at", "current_month", "predicted_next_month_trend", "year"]
FORECAST_SCHEMA = _struct(("pair", S), ("forecast_generated_at", T), ("current_month", S),
                          ("predicted_next_month_trend", D), ("year", S))

BRONZE_PRICE_PARTITIONS = ["feed", "pair", "year"]
BRONZE_PRICE_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume"]
