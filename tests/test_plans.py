"""Physical plans: pushed-down day filters, pruned columns, bounded history, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from vigil import session
from vigil.plans import jobs, monitor
from vigil.session import small_tasks
from vigil.sources.tables import Tables
from vigil.streaming.alerts import DAILY_SCHEMA, arrival_baselines


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(text: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_day_filter_reaches_the_scan_and_columns_are_pruned(spark, sf001):
    text = plan_text(jobs.partial_failures(spark, sf001))
    (scan,) = scans(text, "rule_results")
    assert "GreaterThanOrEqual(rule_run_dt,2026-06-11T00:00)" in scan
    assert "LessThan(rule_run_dt,2026-06-12T00:00)" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "loaded_at" not in read


def test_rate_history_read_is_bounded(spark, sf001):
    text = plan_text(jobs.rate_report(spark, sf001))
    bounds = [s for s in scans(text, "rule_results") if "GreaterThanOrEqual(rule_run_dt,2025-12-01T00:00)" in s]
    unbounded = [s for s in scans(text, "rule_results") if "GreaterThanOrEqual(rule_run_dt" not in s]
    assert unbounded == []
    assert len(bounds) <= 1


@pytest.mark.parametrize(
    "name",
    ["invalid_digest", "rate_report", "volume_report", "daily_alert_outbox", "ingest_result_feed", "rule_daily_series"],
)
def test_no_python_in_batch_plans(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_small_catalogue_joins_become_broadcasts_at_run_time(spark, sf001):
    df = jobs.invalid_digest(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    assert "strategy=broadcast" not in buf.getvalue()


def test_arriving_runs_are_dealt_out_once(spark):
    """The rows that a run is spread over, one for each calendar cell, never leave their task."""
    runs = spark.range(3).selectExpr(
        "id as rule_id", "id as run_id", "date'2026-06-12' as as_of", "date'2026-06-11' as run_date", "timestamp_ntz'2026-06-11 08:00:00' as loaded_at", "1.5D as col_invld_pct"
    )
    text = plan_text(arrival_baselines(runs, spark.createDataFrame([], DAILY_SCHEMA)))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_baselines_are_made_in_small_tasks(spark, sf001, monkeypatch):
    """Sums per rule and day take much memory for each byte read, so their tasks read less than others."""
    size = lambda: int(spark.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b"))
    usual, seen = size(), []
    make = monitor.baselines_at
    monkeypatch.setattr(monitor, "baselines_at", lambda *args: seen.append(size()) or make(*args))
    monitor.rate_comparison(Tables(spark, sf001), "2026-06-12")
    assert seen == [16 << 20] and size() == usual > seen[0]
    with pytest.raises(ZeroDivisionError), small_tasks(spark):
        1 / 0
    assert size() == usual


def test_volume_baselines_are_made_at_once(spark, sf001):
    """They are few rows; whoever uses them must not add up yesterday's runs again in tasks of any size."""
    assert scans(plan_text(jobs.volume_report(spark, sf001)), "rule_results") == []


def test_longer_histories_are_summed_up_in_more_tasks(spark, sf001, monkeypatch):
    """With a fixed number of partitions each task's memory would grow with the history."""
    partitions = lambda: int(spark.conf.get("spark.sql.shuffle.partitions"))
    usual, seen = partitions(), []
    make = monitor.baselines_at
    monkeypatch.setattr(monitor, "baselines_at", lambda *args: seen.append(partitions()) or make(*args))
    monkeypatch.setattr(session, "TASK_ROWS", 1000, raising=False)
    tables = Tables(spark, sf001)
    monitor.rate_comparison(tables, "2026-06-01", "2026-06-12")
    days = tables.results.where("rule_run_dt >= '2025-12-01' and rule_run_dt < '2026-06-12'").count()
    assert seen == [-(-days // 1000)] and seen[0] > usual == partitions()


@pytest.mark.parametrize("name", ["rate_report_history", "rate_spike_history", "rate_threshold_trial", "volume_report_history", "spike_streaks"])
def test_reports_of_a_range_are_made_at_once(spark, sf001, name):
    """Whoever uses them must not go through all runs of the range again in tasks of any size."""
    report = getattr(jobs, name)(spark, sf001, first="2026-06-01", last="2026-06-12")
    assert scans(plan_text(report), "rule_results") == []
