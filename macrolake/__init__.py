"""macrolake: an economic-calendar and FX-price lakehouse on Spark.

The package turns raw calendar fetches and landed price files into bronze,
silver and gold tables, rolls releases and their hourly price reaction up to
monthly features, and trains, evaluates and publishes next-month trend
forecasts. Every step is a DataFrame or Spark SQL plan; see README.md.
"""

__all__ = ["session"]
