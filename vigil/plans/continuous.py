"""Continuous jobs, run to completion over what is available now.

Each function runs its streaming queries with an ``availableNow`` trigger
into a new folder under the session's checkpoint root and returns the
resulting table.  Production deployments call the ``vigil.streaming``
starters directly with fixed output and checkpoint paths, so that restarts
resume where they stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import parse_percent, is_clean_run, is_full_failure, is_partial_failure, run_day
from vigil.operators import series
from vigil.sources.outbox import path_exists
from vigil.sources.tables import read_rule_metadata, stream_location
from vigil.streaming import ingest, upsert
from vigil.streaming.scratch import fresh_dir


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_ingest(spark: SparkSession, source: str, work: str | None = None, max_files_per_trigger: int | None = None):
    """Load the feed continuously; returns (loaded rows, quarantine) tables."""
    work = work or fresh_dir(spark, "feed-ingest")
    out, bad, cp = (os.path.join(work, n) for n in ("rule_results", "quarantine", "checkpoints"))
    folder, name = stream_location(source, "result_feed")
    _await(*ingest.start_feed_ingest(spark, folder, out, bad, cp, max_files_per_trigger, file_filter=name))
    return ingest.read_loaded(spark, out), ingest.read_quarantine(spark, bad)


def stream_ingest_results(spark: SparkSession, source: str) -> DataFrame:
    return stream_ingest(spark, source)[0]


def _results_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder, name = stream_location(source, "rule_results")
    return upsert.read_results_stream(spark, folder, max_files_per_trigger, file_filter=name)


def daily_rule_aggregates_upsert(
    spark: SparkSession, source: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-rule, per-day sums kept current from the loaded results."""
    work = work or fresh_dir(spark, "daily-aggregates")
    stream = _results_stream(spark, source, max_files_per_trigger).where(
        F.col("rule_id").isNotNull() & F.col("rule_run_dt").isNotNull()
    )
    pct = parse_percent()
    aggs = [
        F.count(F.lit(1)).alias("runs"),
        F.sum(pct).alias("pct_sum"),
        F.count(pct).alias("pct_n"),
        F.sum("col_tot_cnt").alias("tot_sum"),
        F.count("col_tot_cnt").alias("tot_n"),
    ]
    table = os.path.join(work, "table")
    _await(upsert.start_keyed_upsert(stream, ["rule_id", run_day().alias("day")], aggs, table, os.path.join(work, "cp")))
    return upsert.read_latest(spark, table, ["rule_id", "day"], ["runs", "pct_sum", "pct_n", "tot_sum", "tot_n"])


def stream_daily_run_health(
    spark: SparkSession, source: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean, partly failed and fully failed runs per run day, kept current."""
    work = work or fresh_dir(spark, "run-health")
    stream = _results_stream(spark, source, max_files_per_trigger).where(F.col("rule_run_dt").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("runs"),
        F.count_if(is_clean_run()).alias("clean_runs"),
        F.count_if(is_partial_failure()).alias("partial_runs"),
        F.count_if(is_full_failure()).alias("failed_runs"),
    ]
    table = os.path.join(work, "table")
    _await(upsert.start_keyed_upsert(stream, [run_day().alias("day"), "rule_id"], aggs, table, os.path.join(work, "cp")))
    parts = upsert.read_latest(spark, table, ["day", "rule_id"], ["runs", "clean_runs", "partial_runs", "failed_runs"])
    return series.combine_run_health(parts)


def stream_table_volume_by_day(
    spark: SparkSession, source: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily row counts per checked table, kept current; the catalogue is a fixed lookup."""
    work = work or fresh_dir(spark, "table-volume")
    pairs = read_rule_metadata(spark, source).select("rule_id", F.col("src_tbl").alias("table_name")).distinct()
    stream = (
        _results_stream(spark, source, max_files_per_trigger)
        .where(F.col("rule_run_dt").isNotNull())
        .join(pairs, "rule_id")
    )
    aggs = [
        F.count(F.lit(1)).alias("runs"),
        F.max("col_tot_cnt").alias("max_total"),
        F.min("col_tot_cnt").alias("min_total"),
        F.count_if(F.col("col_tot_cnt") == 0).alias("empty_runs"),
    ]
    table = os.path.join(work, "table")
    keys = ["table_name", run_day().alias("day"), "rule_id"]
    _await(upsert.start_keyed_upsert(stream, keys, aggs, table, os.path.join(work, "cp")))
    parts = upsert.read_latest(spark, table, ["table_name", "day", "rule_id"], ["runs", "max_total", "min_total", "empty_runs"])
    return series.combine_table_volume(parts)


def stream_rate_spike_alerts(
    spark: SparkSession,
    source: str,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
    threshold: float = 50,
    snapshot_every: int = 50,
) -> DataFrame:
    """Rate-spike alerts raised per arriving batch against results loaded before it."""
    from vigil.streaming.alerts import start_rate_spike_alerts

    work = work or fresh_dir(spark, "rate-alerts")
    alerts = os.path.join(work, "alerts")
    q = start_rate_spike_alerts(
        _results_stream(spark, source, max_files_per_trigger),
        read_rule_metadata(spark, source),
        alerts,
        os.path.join(work, "state"),
        os.path.join(work, "cp"),
        threshold,
        snapshot_every=snapshot_every,
    )
    _await(q)
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], "rule_id bigint")
    return spark.read.parquet(alerts)
