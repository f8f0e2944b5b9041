"""Every job that has expected-result SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from farelens.plans import trip_jobs, wait_jobs, zone_jobs

MODULES = (trip_jobs, zone_jobs, wait_jobs)
CASES = sorted((m.__name__.rsplit(".", 1)[1], n[:-4].lower())
               for m in MODULES for n in dir(m)
               if n.endswith("_SQL") and not n.startswith("_") and hasattr(m, n[:-4].lower()))
TABLES = ["trip_records", "boundary_docs", "map_features", "trip_csv_lines"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple(map(str, r)))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_expected_sql(spark, duck, small_dir, module, job):
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module]
    got = _rows(getattr(mod, job)(spark, small_dir).collect())
    want = _rows(duck.sql(getattr(mod, f"{job.upper()}_SQL")).fetchall())
    assert got == want
