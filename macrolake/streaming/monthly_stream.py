"""Monthly features kept current as gold rows stream in.

A stateful streaming aggregation keyed by (pair, UTC month) keeps the
monthly sums, counts and first/last candle values in the state store; in
update mode each micro-batch emits only the months that changed. The
``foreachBatch`` sink merges those rows into the monthly table (pairs x
months, a small table), then recomputes this_month_trend and every pair's
next-month target, so a late row revises its month and the target of the
month before it. A replayed batch re-emits the same aggregates and the merge
replaces rather than adds, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import impact_code
from ..functions.times import year_month
from ..operators.monthly import with_next_month_target
from ..plans.lake import Lake
from ..plans.small_tables import read_table, replace_table
from ..schemas import MONTHLY_COLUMNS

GOLD_SCHEMA = ("event_time TIMESTAMP_NTZ, event_name STRING, country STRING, currency STRING, impact STRING, "
               "actual DOUBLE, forecast DOUBLE, surprise_factor DOUBLE, pair STRING, candle_open DOUBLE, "
               "candle_close DOUBLE, candle_volatility DOUBLE, price_change_label DOUBLE")
STATE_SCHEMA = ("pair STRING, year_month STRING, s_sum DOUBLE, s_n BIGINT, high BIGINT, first_open DOUBLE, "
                "last_close DOUBLE, m_sum DOUBLE")


def monthly_aggregates(gold: DataFrame, impact_mode: str = "exact") -> DataFrame:
    """Running per-(pair, month) aggregates; works on a stream or a table."""
    open_c, close_c = F.col("candle_open"), F.col("candle_close")
    return (gold.withColumn("year_month", year_month(F.col("event_time")))
            .groupBy("pair", "year_month")
            .agg(F.sum("surprise_factor").alias("s_sum"), F.count("surprise_factor").alias("s_n"),
                 F.count_if(impact_code(F.col("impact"), impact_mode) == 2).alias("high"),
                 F.min_by(open_c, F.when(open_c.isNotNull(), F.struct(F.col("event_time"), open_c)))
                 .alias("first_open"),
                 F.max_by(close_c, F.when(close_c.isNotNull(), F.struct(F.col("event_time"), close_c)))
                 .alias("last_close"),
                 F.sum("price_change_label").alias("m_sum")))


def features_from_state(state: DataFrame) -> DataFrame:
    monthly = state.select(
        "pair", "year_month",
        F.coalesce(F.col("s_sum"), F.lit(0.0)).alias("total_surprise"),
        F.try_divide(F.col("s_sum"), F.col("s_n")).alias("avg_surprise"),
        F.col("high").cast("long").alias("high_impact_count"),
        "first_open", "last_close",
        F.coalesce(F.col("m_sum"), F.lit(0.0)).alias("total_move"),
        (F.col("last_close") - F.col("first_open")).alias("this_month_trend"))
    return with_next_month_target(monthly).select(*MONTHLY_COLUMNS)


def apply_monthly_batch(spark: SparkSession, lake: Lake, updates: DataFrame) -> None:
    """Merge updated month aggregates into the kept state and republish the features."""
    path = lake.path("stream", "monthly_state")
    state = read_table(spark, path, STATE_SCHEMA)
    keys = ["pair", "year_month"]
    merged = state.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*state.columns))
    replace_table(spark, merged, path)
    replace_table(spark, features_from_state(read_table(spark, path, STATE_SCHEMA)),
                  lake.path("gold", "monthly_features"))


def _monthly_schema() -> str:
    return ("pair STRING, year_month STRING, total_surprise DOUBLE, avg_surprise DOUBLE, high_impact_count BIGINT, "
            "first_open DOUBLE, last_close DOUBLE, total_move DOUBLE, this_month_trend DOUBLE, "
            "target_next_month_trend DOUBLE")


def start_monthly_stream(spark: SparkSession, gold_folder: str, lake: Lake, checkpoint: str,
                         available_now: bool = True, files_per_batch: int = 1):
    """Start the stream over a folder where gold rows land as Parquet files."""
    gold = spark.readStream.schema(GOLD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(gold_folder)
    writer = (monthly_aggregates(gold).writeStream.outputMode("update")
              .foreachBatch(lambda df, _: apply_monthly_batch(spark, lake, df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_monthly(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.path("gold", "monthly_features"), _monthly_schema()).select(*MONTHLY_COLUMNS)
