"""Reports as they were sent, against reports on tables cut back to what was loaded then.

The results are made up for the tests: most are loaded the next morning, some
days or months late, and one before it ran.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import golden
from vigil.plans import corrections, monitor
from vigil.sources.results import write_results
from vigil.sources.tables import Tables

FIRST, LAST, HOUR = dt.date(2024, 5, 15), dt.date(2024, 5, 16), 7


@pytest.fixture(scope="module")
def late(spark):
    rnd = random.Random(8)
    rows = []
    for day in range(230):
        ran = dt.datetime(2023, 10, 1, 5) + dt.timedelta(days=day)
        for rule in range(1, 6):
            late = rnd.choice([0.05] * 8 + [1, 1.2, 3, 12, 100, -2])
            rows.append((rule, ran, rnd.choice([0, 10, 500, 9000]), 1, rnd.choice([None, float("nan"), 0.0, 3.5, 60.1, 99.0, 100.0]), ran + dt.timedelta(days=late)))
    results = spark.createDataFrame(rows, "rule_id long, rule_run_dt timestamp_ntz, col_tot_cnt long, col_invld_cnt long, col_invld_pct double, loaded_at timestamp_ntz")
    known = golden.tables(spark)
    owners = spark.createDataFrame([(d, t, "a@example.com", "1") for d, t in [("SALES", "orders"), ("Sales", "orders"), ("SUPPLY", "parts")]], "domain string, table_name string, tech_owner_email string, table_threshold string")
    return results.repartition(3).cache(), known.metadata, owners


def tables(spark, late, until=None):
    results, metadata, owners = late
    if until is not None:
        results = results.where(F.col("loaded_at") < F.lit(dt.datetime.combine(until, dt.time(HOUR))).cast("timestamp_ntz"))
    return Tables(spark, results=results, metadata=metadata, owners=owners)


def counts(messages):
    return {(r["kind"], r["as_of"], r["group_key"]): r["row_count"] for r in messages.select("kind", "as_of", "group_key", "row_count").collect()}


def test_corrections_against_two_runs_a_day(spark, late):
    want = {}
    for i in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=i)
        due, sent = counts(monitor.daily_alert_outbox(tables(spark, late), day)), counts(monitor.daily_alert_outbox(tables(spark, late, day), day))
        want |= {k: (sent.get(k), due.get(k)) for k in {*due, *sent} if sent.get(k) != due.get(k)}
    rows = corrections.alert_corrections(tables(spark, late), FIRST, LAST, HOUR).collect()
    assert {(r["kind"], r["as_of"], r["group_key"]): (r["sent_rows"], r["due_rows"]) for r in rows} == want
    names = {(True, False): "missed", (False, True): "unfounded", (False, False): "recount"}
    assert want and all(r["change"] == names[r["sent_rows"] is None, r["due_rows"] is None] for r in rows)
    in_time = tables(spark, (late[0].withColumn("loaded_at", F.col("rule_run_dt")), *late[1:]))
    assert corrections.alert_corrections(in_time, FIRST, LAST, HOUR).isEmpty()


def test_stored_reports_do_not_change_with_later_loads(spark, late, tmp_path):
    """Days are stored one after the other from a table that grows, as in daily use, and once more in one go."""
    daily, at_once = str(tmp_path / "daily"), str(tmp_path / "at_once")
    want = {}
    for i in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=i)
        then = tables(spark, late, day)
        assert corrections.keep_reports(then, daily, day, hour=HOUR) == [day]
        want |= {(day, "rate", r["table_name"], r["domain"]): (r["invalid_percent"], r["week_avg"], r["biannual_avg"]) for r in monitor.rate_report(then, day).collect()}
        want |= {(day, "volume", r["table_name"], None): (r["today_total_count"], r["last_week_avg"], None) for r in monitor.volume_baselines(then, day).collect()}
    corrections.keep_reports(tables(spark, late), at_once, FIRST, LAST, HOUR)
    assert corrections.keep_reports(tables(spark, late), daily, FIRST, LAST, HOUR) == []
    assert corrections.keep_reports(tables(spark, late), daily, LAST, hour=HOUR, rerun=True) == [LAST]
    for store in (daily, at_once):
        rows = corrections.read_reports(spark, store, FIRST, LAST).collect()
        got = {(r["as_of"], r["kind"], r["table_name"], r["domain"]): (r["current_value"], r["week_avg"], r["biannual_avg"]) for r in rows}
        assert got.keys() == want.keys() and len(rows) == len(got)
        assert all(got[k] == pytest.approx(want[k], nan_ok=True) for k in got)


def test_reports_read_only_the_run_days_they_need(spark, late, tmp_path):
    write_results(late[0].withColumn("rule_run_dt", F.when(F.col("rule_id") < 5, F.col("rule_run_dt"))), f"{tmp_path}/rule_results.parquet", "all")
    stored = Tables(spark, str(tmp_path), metadata=late[1], owners=late[2])
    plan = monitor.digest(stored, LAST)._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.split("PartitionFilters")[1:] if "run_day" in line)
    assert "2024-05-15" in filters.split("]")[0]
    assert stored.results.where("rule_run_dt is null").count() == 230
    plain = tables(spark, (stored.results, *late[1:]))
    assert sorted(monitor.rate_report(stored, LAST).collect()) == sorted(monitor.rate_report(plain, LAST).collect())
