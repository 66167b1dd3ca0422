"""Plan shape: no Python in the data path, equi-joins for gold, filters reaching the scan."""

from __future__ import annotations

from macrolake import jobs
from macrolake.sources import tables

from .conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_core_plans(spark):
    folder = tables_dir("sf0.001")
    for name in ("gold_rows", "monthly_rows", "silver_calendar", "silver_candles", "duplicate_candle_report",
                 "surprise_reaction_by_indicator", "calendar_load_quality", "pending_partitions"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_gold_join_is_an_equi_join(spark):
    plan = _plan(jobs.gold_rows(spark, tables_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    lines = tables.price_lines(spark, tables_dir("sf0.001"))
    df = lines.filter(lines.timeframe == "h1").select("file_id", "landed_at")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(timeframe), EqualTo(timeframe,h1)]" in plan
    assert "ReadSchema: struct<file_id:bigint,timeframe:string,landed_at:timestamp_ntz>" in plan
