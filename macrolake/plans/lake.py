"""The lake's folders, partitioned writes that can be rerun, and its catalog.

Layout under one root folder:

    bronze/calendar/source=/year=/month=/      one document per calendar month
    bronze/calendar_manifest/                  page_id and fetched_at of each landed month
    bronze/prices/feed=/pair=/year=/           headed CSV of landed bars
    silver/forex_calendar/source=/year=/month=/
    silver/price_action/feed=/pair=/year=/            hourly candles; price_action_m15 etc. hold other timeframes
    quarantine/calendar_pages/, quarantine/candle_files/
    withdrawn/<id>/                            partitions taken out of the folders above
    _ledger/<table>/                           partitions whose write completed

A partition counts as finished only when the ledger records it and the rows
readable in it now equal the rows recorded; anything else (never written,
partly written, files lost) is pending and is rebuilt. The ledger also names
the page, file or download that a partition was built from, so a load can
replace partitions whose source changed. Reruns are therefore idempotent:
finished partitions are never rewritten.

The manifest, the ledgers and the quarantine are small tables
(``small_tables``), each changed in one step.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schemas import CALENDAR_SCHEMA, CANDLE_SCHEMA
from ..session import by_folder, work_root
from .small_tables import append_rows, file_system, read_table

TIMEFRAMES = ("h1", "m15", "m5", "d1")


def candle_table(timeframe: str = "h1") -> str:
    """The silver table of one timeframe; each has its own, as their partitions share keys."""
    return "price_action" if timeframe == "h1" else f"price_action_{timeframe}"


TABLE_PARTITIONS = {
    "forex_calendar": ["source", "year", "month"],
    **{candle_table(timeframe): ["feed", "pair", "year"] for timeframe in TIMEFRAMES},
    "bronze_calendar": ["source", "year", "month"],
    "bronze_prices": ["feed", "pair", "year"],
}
TABLE_SCHEMAS = {"forex_calendar": CALENDAR_SCHEMA,
                 **{candle_table(timeframe): CANDLE_SCHEMA for timeframe in TIMEFRAMES}}
LEDGER_SCHEMA = "table_name STRING, partition STRING, rows BIGINT, origin STRING, written_at TIMESTAMP"
# The folder name of a partition whose value is missing.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark writes as %XX in the names of partition folders.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_calendar(self) -> str:
        return self.path("bronze", "calendar")

    @property
    def calendar_manifest(self) -> str:
        return self.path("bronze", "calendar_manifest")

    @property
    def bronze_prices(self) -> str:
        return self.path("bronze", "prices")

    def silver(self, table: str) -> str:
        return self.path("silver", table)

    def quarantine(self, name: str) -> str:
        return self.path("quarantine", name)

    def ledger(self, table: str) -> str:
        return self.path("_ledger", table)

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def registry(self) -> str:
        return self.path("gold", "predictions")


def freeze(frame: DataFrame) -> DataFrame:
    """Pin a table in the shared checkpoint folder."""
    work_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def partition_label(keys: list[str]) -> Column:
    """'k=v/k=v[/k=v]' in the order of ``keys``."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k)) for k in keys])


def _is_missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read a folder with a declared schema; a folder that does not exist is an empty table."""
    try:
        return spark.read.schema(schema).format(fmt).options(**options).load(path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def partition_counts(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Rows readable now in each written partition of a silver table."""
    keys = TABLE_PARTITIONS[table]
    data = read_or_empty(spark, lake.silver(table), TABLE_SCHEMAS[table])
    return (data.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .select(*keys, partition_label(keys).alias("partition"), "rows"))


def written_partitions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Key values of the partition folders below ``path``, from their names alone."""
    folder, fs = file_system(spark, path)
    pattern = file_system(spark, "/".join([path, *[f"{key}=*" for key in keys]]))[0]
    found = (fs.globStatus(pattern) or []) if fs.exists(folder) else []
    names = [str(status.getPath().toUri().getPath()).split("/")[-len(keys):] for status in found]
    values = [[None if value == NO_VALUE else unquote(value) for _, value in (name.split("=", 1) for name in row)]
              for row in names]
    return spark.createDataFrame(values, ", ".join(f"{key} STRING" for key in keys))


def ledger_entries(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """The latest recorded write of each partition of a table: its rows and what it was built from."""
    log = read_table(spark, lake.ledger(table), LEDGER_SCHEMA)
    return (log.groupBy("partition").agg(F.max_by(F.struct("rows", "origin"), "written_at").alias("last"))
            .select("partition", "last.rows", "last.origin"))


def finished_partitions(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Ledger entries whose readable rows still equal the recorded rows; a source without rows has 0."""
    now = partition_counts(spark, lake, table).select("partition", F.col("rows").alias("_now"))
    return (ledger_entries(spark, lake, table).join(now, "partition", "left")
            .filter(F.col("rows") == F.coalesce("_now", F.lit(0))).drop("_now"))


def pending_targets(spark: SparkSession, lake: Lake, table: str, wanted: DataFrame,
                    same_origin: bool = False) -> DataFrame:
    """Rows of ``wanted`` whose partition is not finished yet.

    ``wanted`` has the partition's keys and ``origin``, what it is to be built
    from. A finished partition that holds rows counts whatever it was built
    from, unless ``same_origin`` asks for exactly this source.
    """
    done = finished_partitions(spark, lake, table).select(
        "partition", F.col("rows").alias("_rows"), F.col("origin").alias("_origin"))
    fits = F.col("_origin").eqNullSafe(F.col("origin")) | (F.lit(not same_origin) & (F.col("_rows") > 0))
    return (wanted.withColumn("partition", partition_label(TABLE_PARTITIONS[table])).join(done, "partition", "left")
            .filter(~F.coalesce(F.col("_rows").isNotNull() & fits, F.lit(False)))
            .drop("partition", "_rows", "_origin"))


def write_silver(spark: SparkSession, lake: Lake, table: str, rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Write ``rows`` as the whole contents of the partitions in ``targets`` and record them.

    ``targets`` lists the keys and the ``origin`` of every partition this write
    is responsible for. What these partitions held is set aside first, so one
    that gets no rows is empty afterwards. Rows are clustered by partition, so
    each gets one file, and all task slots write files. Returns (partition, rows) per partition that now holds rows.
    """
    keys = TABLE_PARTITIONS[table]
    old = written_partitions(spark, lake.silver(table), keys)
    replaced = old.join(targets.select(*keys), keys, "left_semi").collect()
    set_aside(spark, lake, [f"silver/{table}/{partition_folder(keys, part)}" for part in replaced])
    (by_folder(rows, *keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(lake.silver(table)))
    written = freeze(targets.select(partition_label(keys).alias("partition"), "origin")
                     .join(partition_counts(spark, lake, table).select("partition", "rows"), "partition", "left")
                     .select(F.lit(table).alias("table_name"), "partition",
                             F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "origin",
                             F.current_timestamp().alias("written_at")))
    append_rows(spark, written, lake.ledger(table))
    return written.filter(F.col("rows") > 0).select("partition", "rows")


def partition_folder(keys: list[str], values: tuple) -> str:
    """The folder of one partition below its table, with the escapes that Spark writes."""
    names = [_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) if v else NO_VALUE for v in values]
    return "/".join(f"{key}={name}" for key, name in zip(keys, names))


def set_aside(spark: SparkSession, lake: Lake, folders: list[str]) -> list[str]:
    """Take partition folders (relative to the lake) out of their tables; returns those that existed.

    They move to ``withdrawn/<id>/`` under the same names, so nothing is
    deleted and a partition withdrawn by mistake can be moved back.
    """
    kept, moved = uuid.uuid4().hex[:12], []
    for folder in folders:
        old, fs = file_system(spark, lake.path(folder))
        new, _ = file_system(spark, lake.path("withdrawn", kept, folder))
        if fs.exists(old):
            fs.mkdirs(new.getParent())
            if not fs.rename(old, new):
                raise OSError(f"cannot move {old} to {new}")
            moved.append(folder)
    return moved


# ---------------------------------------------------------------- catalog

SILVER_DDL = {
    "forex_calendar": (
        "title STRING, country STRING, currency STRING, impact STRING, actual DOUBLE, forecast DOUBLE, "
        "previous DOUBLE, surprise_factor DOUBLE, datetime_utc TIMESTAMP_NTZ, "
        "source STRING, year STRING, month STRING",
        "source, year, month"),
    "price_action": (
        "timestamp TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "candle_volatility DOUBLE, feed STRING, pair STRING, year STRING",
        "feed, pair, year"),
}


def visible_partitions(spark: SparkSession, database: str) -> DataFrame:
    """Rows of every partition of both silver tables, read through the catalog."""
    reports = [(spark.table(f"{database}.{table}").groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows"))
                .select(F.lit(table).alias("table_name"), partition_label(keys).alias("partition"), "rows"))
               for table, keys in ((table, TABLE_PARTITIONS[table]) for table in SILVER_DDL)]
    return reports[0].unionByName(reports[1])


def register_silver_tables(spark: SparkSession, lake: Lake, database: str = "forex_lakehouse_db") -> DataFrame:
    """Create the database, drop and recreate both silver tables over their folders
    (data untouched), make every written partition visible, and report rows per
    partition read through the tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, (columns, parts) in SILVER_DDL.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.sql(f"CREATE TABLE {database}.{table} ({columns}) USING parquet "
                  f"PARTITIONED BY ({parts}) LOCATION '{lake.silver(table)}'")
    return recover_partitions(spark, lake, database).drop("added")


def _catalog_partitions(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Key values of the partitions that the catalog knows of a table."""
    shown = [row[0].split("/") for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    values = [[None if v == NO_VALUE else unquote(v) for v in (part.split("=", 1)[1] for part in row)] for row in shown]
    return spark.createDataFrame(values, ", ".join(f"{key} STRING" for key in keys))


def recover_partitions(spark: SparkSession, lake: Lake, database: str = "forex_lakehouse_db") -> DataFrame:
    """Make silver partitions written since the last registration visible in the catalog.

    Only what the folders hold beyond the catalog is added; tables are neither
    dropped nor recreated and no data file is touched. Returns every visible
    partition with its rows and whether this call ``added`` it; a second call
    adds none.
    """
    added = []
    for table in SILVER_DDL:
        keys, name = TABLE_PARTITIONS[table], f"{database}.{table}"
        labels = lambda frame: frame.select(partition_label(keys).alias("partition"))
        new = freeze(labels(written_partitions(spark, lake.silver(table), keys))
                     .join(labels(_catalog_partitions(spark, name, keys)), "partition", "left_anti"))
        if not new.isEmpty():
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        added.append(new.select(F.lit(table).alias("table_name"), "partition", F.lit(True).alias("added")))
    return (visible_partitions(spark, database).join(added[0].unionByName(added[1]), ["table_name", "partition"], "left")
            .select("table_name", "partition", "rows", F.coalesce("added", F.lit(False)).alias("added")))


def _folder_exists(spark: SparkSession, location: str) -> bool:
    path, fs = file_system(spark, location)
    return fs.exists(path)


def publish_gold_view(spark: SparkSession, database: str = "forex_lakehouse_db") -> DataFrame:
    """Publish gold_ml_features as a view over the registered silver tables."""
    from ..operators.gold import GOLD_VIEW_SQL
    spark.sql(GOLD_VIEW_SQL.format(db=database))
    return spark.table(f"{database}.gold_ml_features")
