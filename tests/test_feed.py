"""Parsing runner messages, and the continuous load surviving restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff_multisets
from vigil.operators import feed
from vigil.plans import continuous, jobs
from vigil.sources.schemas import RESULT_FEED

# Runner messages made up for the test, one per check.
MESSAGES = [
    ('{"rule_id":1,"rule_run_dt":"2026-06-15 06:00:00","col_tot_cnt":10,"col_invld_cnt":1,"col_invld_pct":10}', None),
    ('{"rule_id":"2","rule_run_dt":"2026-06-15T06:00:00Z","col_tot_cnt":"1,234","col_invld_cnt":0,"col_invld_pct":"0.0"}', None),
    ('{"rule_id":3,"rule_run_dt":"06/15/2026 06:00","col_tot_cnt":null,"col_invld_cnt":5,"col_invld_pct":"NA","runner_version":"1"}', None),
    ('{"rule_id":4,"rule_run_dt":null,"col_tot_cnt":7,"col_invld_cnt":7,"col_invld_pct":"NaN"}', None),
    ('{"rule_id":5,"rule_run_dt":"2026-06-15 06:00', "not_json"),
    ('[1, 2]', "not_json"),
    ('{"rule_run_dt":"2026-06-15 06:00:00","col_tot_cnt":1}', "bad_rule_id"),
    ('{"rule_id":1.5,"rule_run_dt":"2026-06-15 06:00:00"}', "bad_rule_id"),
    ('{"rule_id":6,"rule_run_dt":"2026-02-30 06:00:00"}', "bad_run_time"),
    ('{"rule_id":7,"rule_run_dt":"15.06.2026"}', "bad_run_time"),
    ('{"rule_id":8,"col_tot_cnt":"12,34"}', "bad_count"),
    ('{"rule_id":9,"col_invld_cnt":2.5}', "bad_count"),
    ('{"rule_id":10,"col_invld_pct":"high"}', "bad_percent"),
]


def _feed(spark, messages):
    base = dt.datetime(2026, 6, 15, 7)
    rows = [(i, "runner-a", base + dt.timedelta(minutes=i), m) for i, (m, _) in enumerate(messages)]
    return spark.createDataFrame(rows, RESULT_FEED)


def test_reasons_and_values(spark):
    parsed = feed.parse_feed(_feed(spark, MESSAGES)).orderBy("msg_id").collect()
    assert [r.reason for r in parsed] == [want for _, want in MESSAGES]
    first, second, third, fourth = parsed[:4]
    assert (first.rule_id, first.rule_run_dt, first.col_invld_pct) == (1, dt.datetime(2026, 6, 15, 6), 10.0)
    assert (second.rule_id, second.col_tot_cnt, second.rule_run_dt) == (2, 1234, dt.datetime(2026, 6, 15, 6))
    assert (third.col_tot_cnt, third.col_invld_pct, third.rule_run_dt) == (None, None, dt.datetime(2026, 6, 15, 6))
    assert (fourth.rule_run_dt, fourth.col_invld_pct) == (None, None)


def test_redelivery_loads_once_with_first_arrival(spark):
    messages = MESSAGES[:2] + [MESSAGES[0]]
    loaded = feed.loaded_rows(feed.parse_feed(_feed(spark, messages))).collect()
    assert len(loaded) == 2
    assert {r.rule_id: r.loaded_at for r in loaded}[1] == dt.datetime(2026, 6, 15, 7)


def test_stream_load_equals_batch_load_across_restarts(spark, sf001, tmp_path):
    """Split the feed into files by arrival, load in small batches with a restart."""
    src = str(tmp_path / "src")
    folder = os.path.join(src, "result_feed.parquet")
    feed_df = spark.read.parquet(os.path.join(sf001, "result_feed.parquet"))
    bounds = feed_df.agg(F.min("received_at"), F.max("received_at")).first()
    span = (bounds[1] - bounds[0]) / 4
    for i in range(4):
        lo, hi = bounds[0] + span * i, bounds[0] + span * (i + 1)
        part = feed_df.where((F.col("received_at") >= lo) & ((F.col("received_at") < hi) if i < 3 else F.lit(True)))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    flat = str(tmp_path / "flat")
    work = str(tmp_path / "work")
    stream_src = str(tmp_path / "stream_src")
    os.makedirs(stream_src)
    os.symlink(flat, os.path.join(stream_src, "result_feed.parquet"))
    # The first run sees half of the files; after the stop the rest arrive and the job restarts.
    for i in range(2):
        spark.read.parquet(os.path.join(folder, f"part{i}")).coalesce(1).write.mode("append").parquet(flat)
    first, _ = continuous.stream_ingest(spark, stream_src, work, max_files_per_trigger=1)
    assert 0 < first.count()
    for i in range(2, 4):
        spark.read.parquet(os.path.join(folder, f"part{i}")).coalesce(1).write.mode("append").parquet(flat)
    loaded, bad = continuous.stream_ingest(spark, stream_src, work, max_files_per_trigger=1)
    want_loaded = [tuple(r) for r in jobs.ingest_result_feed(spark, sf001).collect()]
    want_bad = [tuple(r) for r in jobs.feed_quarantine(spark, sf001).collect()]
    assert diff_multisets([tuple(r) for r in loaded.collect()], want_loaded) == []
    assert diff_multisets([tuple(r) for r in bad.collect()], want_bad) == []


def test_batch_load_appends_once(spark, sf001, tmp_path):
    from vigil.plans.outputs import load_feed
    from vigil.sources.tables import read_result_feed

    feed_df = read_result_feed(spark, sf001)
    results, bad = str(tmp_path / "rule_results"), str(tmp_path / "quarantine")
    first = load_feed(spark, feed_df, results, bad)
    again = load_feed(spark, feed_df, results, bad)
    assert first[0] > 0 and first[1] > 0 and again == (0, 0)
    want = [tuple(r) for r in jobs.ingest_result_feed(spark, sf001).collect()]
    got = [tuple(r) for r in spark.read.parquet(results).select(*[c for c in jobs.ingest_result_feed(spark, sf001).columns]).collect()]
    assert diff_multisets(got, want) == []


def test_batch_load_drops_redeliveries_from_later_feeds(spark, sf001, tmp_path):
    from vigil.plans.outputs import load_feed
    from vigil.sources.tables import read_result_feed

    feed_df = read_result_feed(spark, sf001)
    bounds = feed_df.agg(F.min("received_at"), F.max("received_at")).first()
    mid = bounds[0] + (bounds[1] - bounds[0]) / 2
    results, bad = str(tmp_path / "rule_results"), str(tmp_path / "quarantine")
    load_feed(spark, feed_df.where(F.col("received_at") < mid), results, bad)
    load_feed(spark, feed_df.where(F.col("received_at") >= mid), results, bad)
    cols = jobs.ingest_result_feed(spark, sf001).columns
    want = [tuple(r) for r in jobs.ingest_result_feed(spark, sf001).collect()]
    got = [tuple(r) for r in spark.read.parquet(results).select(*cols).collect()]
    assert diff_multisets(got, want) == []


def test_writers_share_a_day_and_retries_replace_themselves(spark, tmp_path):
    from vigil.plans.outputs import load_feed, write_measurements
    from vigil.plans.profile import Rule, profile_rules
    from vigil.sources.tables import read_rule_results
    from vigil.streaming.ingest import start_feed_ingest

    # A made-up monitored table: two days of rows with a nullable amount.
    rows = [(dt.date(2024, 1, 1), 5.0), (dt.date(2024, 1, 1), None), (dt.date(2024, 1, 2), -1.0)]
    table = spark.createDataFrame(rows, "d date, amount double")
    out = str(tmp_path / "rule_results.parquet")
    for rule in (Rule(1, "t", F.col("amount") < 0), Rule(2, "t", F.col("amount").isNull()), Rule(1, "t", F.col("amount") < 0)):
        write_measurements(profile_rules(table, F.col("d"), [rule], dt.date(2024, 1, 3)), out, f"rule-{rule.rule_id}")

    def feed(rule_id):  # a runner message, made up for this test
        payload = f'{{"rule_id":{rule_id},"rule_run_dt":"2024-01-01 06:00:00","col_tot_cnt":2,"col_invld_cnt":1,"col_invld_pct":50.0}}'
        return spark.createDataFrame([(rule_id, "r", dt.datetime(2024, 1, 1, 7), payload)], "msg_id long, runner string, received_at timestamp_ntz, payload string")

    assert load_feed(spark, feed(3), out, str(tmp_path / "bad"))[0] == 1
    assert load_feed(spark, feed(3), out, str(tmp_path / "bad"))[0] == 0
    feed(4).write.parquet(str(tmp_path / "feed"))
    for query in start_feed_ingest(spark, str(tmp_path / "feed"), out, str(tmp_path / "bad_stream"), str(tmp_path / "cp")):
        query.awaitTermination()
    got = sorted((r.rule_id, r.rule_run_dt.day, r.col_tot_cnt, r.col_invld_cnt) for r in read_rule_results(spark, str(tmp_path)).collect())
    assert got == [(1, 1, 2, 0), (1, 2, 1, 1), (2, 1, 2, 1), (2, 2, 1, 0), (3, 1, 2, 1), (4, 1, 2, 1)]


def test_files_outside_loads_are_refused(spark, tmp_path):
    from vigil.sources.results import write_results

    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "rule_id long, rule_run_dt timestamp_ntz")
    rows.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="outside"):
        write_results(rows, str(tmp_path / "plain"), "a")
