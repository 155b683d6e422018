"""Properties that must hold whatever the data: order, thresholds, old history."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from compare import diff_multisets
from vigil.plans import jobs, monitor
from vigil.sources.tables import SchemaMismatch, Tables, conform, read_data_owners, read_rule_metadata, read_rule_results
from vigil.sources.schemas import RULE_RESULTS

AS_OF = jobs.DEFAULT_AS_OF


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_order_and_partitioning_change_nothing(spark, sf001):
    base = Tables(spark, sf001)
    shuffled = Tables(
        spark,
        results=read_rule_results(spark, sf001).repartition(13, F.rand(7)),
        metadata=read_rule_metadata(spark, sf001).repartition(3),
        owners=read_data_owners(spark, sf001).orderBy(F.rand(3)),
    )
    for build in (monitor.rate_report, monitor.volume_report, monitor.digest_ranking):
        assert diff_multisets(_rows(build(shuffled, AS_OF)), _rows(build(base, AS_OF))) == []


def test_raising_the_threshold_never_adds_alerts(spark, sf001):
    t = Tables(spark, sf001)
    previous = None
    for threshold in (10, 30, 50, 80):
        spikes = {(r.db_name, r.table_name, r.domain): r.total_count for r in monitor.rate_spikes(t, AS_OF, threshold=threshold).collect()}
        if previous is not None:
            assert set(spikes) <= set(previous)
            assert all(spikes[k] <= previous[k] for k in spikes)
        previous = spikes


def test_history_older_than_the_half_year_changes_no_report(spark, sf001):
    results = read_rule_results(spark, sf001)
    recent = results.where(F.col("rule_run_dt") >= F.lit("2025-12-01 00:00:00").cast("timestamp_ntz"))
    old = results.where(F.col("rule_run_dt") < F.lit("2025-12-01 00:00:00").cast("timestamp_ntz"))
    # Made-up old runs: every old run again with an extreme rate, long before any period.
    noisy = results.unionByName(old.withColumn("col_invld_pct", F.lit(99.0)))
    meta, owners = read_rule_metadata(spark, sf001), read_data_owners(spark, sf001)
    reports = []
    for res in (recent, noisy):
        t = Tables(spark, results=res, metadata=meta, owners=owners)
        reports.append((_rows(monitor.rate_report(t, AS_OF)), _rows(monitor.volume_report(t, AS_OF))))
    assert diff_multisets(reports[0][0], reports[1][0]) == []
    assert diff_multisets(reports[0][1], reports[1][1]) == []


def test_every_message_body_is_well_formed(spark, sf001):
    out = jobs.daily_alert_outbox(spark, sf001).collect()
    assert out
    for m in out:
        root = ET.fromstring(m.body_html)
        assert root.tag == "html"
        assert len(root.find("body").find("table").findall("tr")) == m.row_count + 1


def test_reads_are_checked_against_the_schema(spark):
    ok = spark.createDataFrame([(1, None, 2, 1, 50.0, None)], "rule_id int, rule_run_dt timestamp_ntz, col_tot_cnt int, col_invld_cnt long, col_invld_pct float, loaded_at timestamp_ntz")
    assert conform(ok, RULE_RESULTS).schema == RULE_RESULTS
    missing = ok.drop("loaded_at")
    with pytest.raises(SchemaMismatch):
        conform(missing, RULE_RESULTS)
    wrong = ok.withColumn("col_tot_cnt", F.lit("12"))
    with pytest.raises(SchemaMismatch):
        conform(wrong, RULE_RESULTS)


def test_catalog_sources_read_like_folders(spark, sf001):
    # Global temporary views stand in for catalog tables; nothing is written.
    for name in ("rule_results", "rule_metadata", "data_owners"):
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceGlobalTempView(name)
    from_catalog = jobs.rate_report(spark, "catalog:global_temp")
    from_folder = jobs.rate_report(spark, sf001)
    assert diff_multisets(_rows(from_catalog), _rows(from_folder)) == []
