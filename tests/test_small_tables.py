"""A write that stops at any point leaves a small table as it was; later writes go on from there."""

from __future__ import annotations

import pytest

from macrolake.plans import small_tables
from macrolake.session import new_run_folder

SCHEMA = "k STRING, n LONG"


@pytest.fixture
def path(spark) -> str:
    folder = new_run_folder(spark, "small-table")
    small_tables.replace_table(spark, spark.createDataFrame([("a", 1)], SCHEMA), folder)
    return folder


def contents(spark, path) -> list[tuple]:
    return sorted(tuple(row) for row in small_tables.read_table(spark, path, SCHEMA).collect())


def test_missing_table_is_empty(spark):
    assert contents(spark, new_run_folder(spark, "small-table")) == []


def test_table_is_replaced_from_itself_and_extended(spark, path):
    old = small_tables.read_table(spark, path, SCHEMA)
    small_tables.replace_table(spark, old.selectExpr("k", "n + 1 AS n"), path)
    small_tables.append_rows(spark, spark.createDataFrame([("b", 5)], SCHEMA), path)
    assert contents(spark, path) == [("a", 2), ("b", 5)]


def test_stop_while_rows_are_computed(spark, path):
    failing = spark.range(3).selectExpr("'x' AS k", "raise_error('stopped') AS n")
    with pytest.raises(Exception, match="stopped"):
        small_tables.replace_table(spark, failing, path)
    assert contents(spark, path) == [("a", 1)]
    small_tables.replace_table(spark, spark.createDataFrame([("c", 3)], SCHEMA), path)
    assert contents(spark, path) == [("c", 3)]


def test_stop_after_data_is_written_but_not_complete(spark, path):
    # A folder with data and without the mark of a finished write, as a lost driver leaves it.
    name = f"{path}/{small_tables.PREFIX}00000002"
    spark.createDataFrame([("half", 0)], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(name)
    assert contents(spark, path) == [("a", 1)]
    small_tables.replace_table(spark, spark.createDataFrame([("d", 4)], SCHEMA), path)
    assert contents(spark, path) == [("d", 4)]
