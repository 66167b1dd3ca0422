"""Jobs against their reference SQL, run by DuckDB over the same input tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from macrolake import jobs
from macrolake.plans import refresh
from macrolake.sources import downloads, price_files, registry, tables

from .conftest import tables_dir

CASES = {
    "latest_forecasts": (jobs.latest_forecasts, registry.LATEST_FORECASTS_SQL),
    "trend_direction": (jobs.trend_direction, registry.TREND_DIRECTION_SQL),
    "forecast_registry_report": (jobs.forecast_registry_report, registry.REGISTRY_REPORT_SQL),
    "standardize_feed_bars": (jobs.standardize_feed_bars, downloads.STANDARDIZED_BARS_SQL),
    "land_price_downloads": (jobs.land_price_downloads, downloads.LANDED_BARS_SQL),
    "bronze_file_inventory": (jobs.bronze_file_inventory, price_files.FILE_INVENTORY_SQL),
    "undersized_partitions": (jobs.undersized_partitions, refresh.UNDERSIZED_PARTITIONS_SQL),
    "pending_partitions": (jobs.pending_partitions, refresh.PENDING_PARTITIONS_SQL),
}


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables.INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder_name):
    job, sql = CASES[name]
    folder = tables_dir(folder_name)
    got = Counter(_norm(tuple(r)) for r in job(spark, folder).collect())
    want = Counter(_norm(r) for r in _duck(folder, sql))
    assert got == want, f"missing {list((want - got).items())[:3]} extra {list((got - want).items())[:3]}"
