"""Small tables of the lake (manifests, ledgers, rejects) that change in single steps.

A table's contents are the newest complete version below its folder. A version
is complete once Spark has put its ``_SUCCESS`` file there, which is the last
thing a write does; whatever a stopped write leaves behind is passed over.
Earlier versions stay, so a table can be read as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version-"


def file_system(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """All versions of a table, oldest first, each with whether it is complete."""
    folder, fs = file_system(spark, path)
    if not fs.exists(folder):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().startswith(PREFIX))
    return [(name, fs.exists(file_system(spark, f"{path}/{name}/_SUCCESS")[0])) for name in names]


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the table's contents now; None before its first write."""
    complete = [name for name, done in versions(spark, path) if done]
    return f"{path}/{complete[-1]}" if complete else None


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table's contents now; empty before its first write."""
    folder = current_version(spark, path)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def replace_table(spark: SparkSession, frame: DataFrame, path: str) -> None:
    """Make ``frame``, which may itself read the table, its new contents."""
    known = versions(spark, path)
    number = int(known[-1][0].removeprefix(PREFIX)) + 1 if known else 1
    frame.repartition(1).write.parquet(f"{path}/{PREFIX}{number:08d}")


def append_rows(spark: SparkSession, frame: DataFrame, path: str) -> None:
    """Add rows to the table in one file, so all of them appear or none."""
    folder = current_version(spark, path)
    if folder:
        frame.repartition(1).write.mode("append").parquet(folder)
    else:
        replace_table(spark, frame, path)
