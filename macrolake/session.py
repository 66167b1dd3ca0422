"""Session settings the lake's jobs rely on, and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results. Wall-clock times are UTC, and
# a JSON document with a repeated key keeps the last value, as JSON readers do.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for throughput at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No broadcast from static size estimates: a filtered scan of a huge
    # table can look small before it runs. AQE turns a shuffle join into a
    # broadcast join only when the side it measured at runtime is below the
    # adaptive threshold; otherwise the join stays a sort-merge join. This is
    # the size check behind every small-side join.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the lake's results and plans depend on to a running session."""
    for key, value in {**REQUIRED_CONF, **TUNING_CONF}.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "macrolake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the lake's required and tuning settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **TUNING_CONF}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write lake data and checkpoints under.

    A cluster names it in ``spark.checkpoint.dir``; that setting is read from
    the session. Only when it is unset (a local run or a test) is a private
    folder made and set as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        named = tempfile.mkdtemp(prefix="macrolake-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(frame):
    """The frame's rows written to the shared folder and read back, so that lost executors cost no rerun.

    Unlike a checkpoint, a written table is computed once, tells the optimizer
    its size, and is read in as few tasks as its size needs. Partitions and
    their order are not kept.
    """
    folder = new_run_folder(frame.sparkSession, "saved")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def spread_small_input(frame):
    """Spread a frame over all task slots when it has fewer partitions than slots.

    Small inputs often arrive as one Parquet row group, which Spark reads in a
    single task; CPU-heavy parsing would then use one core. Spreading the
    narrow projection about to be parsed costs one small shuffle. Large inputs
    arrive as many splits, so this returns them unchanged and adds no shuffle.
    """
    slots = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() < slots:
        return frame.repartition(slots)
    return frame


def by_folder(frame, *keys):
    """Cluster rows by the folder they are written to, over all task slots.

    Writing thousands of small files takes time by their number, while adaptive
    execution merges shuffle partitions by their bytes and would leave all files
    to a few tasks. A stated number of partitions is kept as it is.
    """
    spark = frame.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return frame.repartition(tasks, *keys)


# Largest per-file or per-partition table broadcast to every task: at about
# 200 bytes a row, 500,000 rows stay near 100 MB.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(frame, max_rows: int = BROADCAST_MAX_ROWS):
    """Materialize a small lookup table and broadcast it only when its row count is bounded.

    The table is persisted (memory, spilling to disk) and counted, so every
    later join reuses it; a lost executor's blocks are recomputed from the
    table's lineage. Under ``max_rows`` it is marked for broadcast; above it,
    joins with it stay shuffle joins.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F
    kept = frame.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def computed_once(frame, *columns):
    """Select ``columns`` so that later filters cannot copy their expressions below this point.

    Catalyst pushes filters (including inferred ``isnotnull`` join-key
    filters) down through projections by inlining the projected expressions,
    which evaluates costly parsing twice per row. Emitting the values through
    a one-element generator pins them: a filter on generator output stays
    above it, so each value is computed once.
    """
    from pyspark.sql import functions as F
    return frame.select(F.inline(F.array(F.struct(*columns))))
