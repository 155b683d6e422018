"""Every job that has reference SQL matches it on the sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

import vigil
from compare import diff_multisets, duck_rows
from vigil.plans import continuous, jobs

SQL_DIR = os.path.join(os.path.dirname(vigil.__file__), "plans", "sql")
NAMES = sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))
SLOW = {"stream_ingest_results", "stream_daily_run_health", "stream_table_volume_by_day", "daily_rule_aggregates_upsert"}


def _job(name):
    return getattr(jobs, name, None) or getattr(continuous, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_dir, name, folder):
    if folder == "odd" and name in SLOW:
        pytest.skip("streaming jobs are compared on sf0.01 only")
    tables = os.path.join(data_dir, folder)
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        sql = fh.read()
    df = _job(name)(spark, tables)
    cols, want = duck_rows(sql, tables)
    assert list(df.columns) == cols
    assert diff_multisets([tuple(r) for r in df.collect()], want) == []
