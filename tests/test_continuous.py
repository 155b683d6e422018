"""Keyed aggregate tables maintained from a stream equal their batch versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff_multisets
from vigil.operators import series
from vigil.plans import continuous, jobs
from vigil.sources.tables import read_rule_results


def test_upserts_survive_restart_and_late_rows(spark, sf001, tmp_path):
    results = read_rule_results(spark, sf001)
    bounds = results.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    mid = bounds[0] + (bounds[1] - bounds[0]) / 2
    src = str(tmp_path / "src")
    table = os.path.join(src, "rule_results.parquet")
    # Loaded in two halves by arrival: late rows of the second half update days of the first.
    results.where(F.col("loaded_at") < mid).coalesce(1).write.parquet(table)
    spark.read.parquet(os.path.join(sf001, "rule_metadata.parquet")).write.parquet(os.path.join(src, "rule_metadata.parquet"))
    work = {n: str(tmp_path / n) for n in ("agg", "health", "volume")}
    continuous.daily_rule_aggregates_upsert(spark, src, work["agg"])
    continuous.stream_daily_run_health(spark, src, work["health"])
    continuous.stream_table_volume_by_day(spark, src, work["volume"])
    results.where(F.col("loaded_at") >= mid).coalesce(1).write.mode("append").parquet(table)
    agg = continuous.daily_rule_aggregates_upsert(spark, src, work["agg"])
    health = continuous.stream_daily_run_health(spark, src, work["health"])
    volume = continuous.stream_table_volume_by_day(spark, src, work["volume"])
    batch_agg = jobs.rule_daily_series(spark, sf001)
    assert agg.count() == batch_agg.count()
    want_health = series.combine_run_health(series.run_health_parts(results))
    assert diff_multisets([tuple(r) for r in health.collect()], [tuple(r) for r in want_health.collect()]) == []
    want_volume = jobs.table_daily_volume(spark, sf001)
    assert diff_multisets([tuple(r) for r in volume.collect()], [tuple(r) for r in want_volume.collect()]) == []
    merged = spark.read.parquet(os.path.join(work["agg"], "table", "_merged"))
    ranges = [(r["loaded_from"], r["loaded_to"]) for r in merged.orderBy("batch_id").collect() if r["loaded_from"]]
    halves = [results.where(F.col("rule_id").isNotNull() & F.col("rule_run_dt").isNotNull() & half) for half in (F.col("loaded_at") < mid, F.col("loaded_at") >= mid)]
    assert ranges == [tuple(h.agg(F.min("loaded_at"), F.max("loaded_at")).first()) for h in halves]


def test_spike_alerts_do_not_depend_on_batch_boundaries(spark, sf001, tmp_path):
    results = read_rule_results(spark, sf001)
    bounds = results.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    cuts = [bounds[0] + (bounds[1] - bounds[0]) * f for f in (0.3, 0.7)]
    meta = spark.read.parquet(os.path.join(sf001, "rule_metadata.parquet"))

    def run(name, pieces, every=50):
        src = str(tmp_path / name)
        table = os.path.join(src, "rule_results.parquet")
        for piece in pieces:
            piece.coalesce(1).write.mode("append").parquet(table)
        meta.write.parquet(os.path.join(src, "rule_metadata.parquet"))
        alerts = continuous.stream_rate_spike_alerts(
            spark, src, str(tmp_path / (name + "_work")), max_files_per_trigger=1, snapshot_every=every
        )
        return [tuple(r) for r in alerts.drop("batch_id").collect()]

    lo = F.col("loaded_at")
    whole = run("one", [results])
    split = run("three", [results.where(lo < cuts[0]), results.where((lo >= cuts[0]) & (lo < cuts[1])), results.where(lo >= cuts[1])])
    assert whole and diff_multisets(split, whole) == []
    # Snapshots after every batch change nothing either.
    pieces = [results.where(lo < cuts[0]), results.where((lo >= cuts[0]) & (lo < cuts[1])), results.where(lo >= cuts[1])]
    assert diff_multisets(run("snap", pieces, every=1), whole) == []


def test_compaction_keeps_the_table_and_skips_old_batches(spark, sf001, tmp_path):
    from vigil.streaming import upsert

    results = read_rule_results(spark, sf001)
    bounds = results.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    mid = bounds[0] + (bounds[1] - bounds[0]) / 2
    src = str(tmp_path / "src")
    table = os.path.join(src, "rule_results.parquet")
    results.where(F.col("loaded_at") < mid).coalesce(1).write.parquet(table)
    work = str(tmp_path / "agg")
    keys, values = ["rule_id", "day"], ["runs", "pct_sum", "pct_n", "tot_sum", "tot_n"]
    continuous.daily_rule_aggregates_upsert(spark, src, work)
    upto = upsert.compact(spark, os.path.join(work, "table"), keys, values)
    assert upto >= 0
    results.where(F.col("loaded_at") >= mid).coalesce(1).write.mode("append").parquet(table)
    after = continuous.daily_rule_aggregates_upsert(spark, src, work)
    want = jobs.rule_daily_series(spark, sf001).select("rule_id", "day", "runs")
    assert diff_multisets([tuple(r) for r in after.select("rule_id", "day", "runs").collect()], [tuple(r) for r in want.collect()]) == []
