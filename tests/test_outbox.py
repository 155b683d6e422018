"""The outbox sink replaces exactly its own (kind, as_of) partition."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import golden
from vigil.plans import monitor
from vigil.sources.outbox import done_days, mark_done, partition_path, write_days, write_outbox


def test_rerun_replaces_and_empty_rerun_clears(spark, tmp_path):
    out = str(tmp_path / "outbox")
    msgs = monitor.daily_alert_outbox(golden.tables(spark), golden.AS_OF)
    other = dt.date(2024, 5, 16)
    for kind in ("digest", "rate_spike", "volume_spike"):
        write_outbox(msgs, out, kind, golden.AS_OF)
    write_outbox(msgs.withColumn("as_of", F.lit(other)), out, "digest", other)
    read = spark.read.parquet(out)
    assert read.count() == 6
    write_outbox(msgs, out, "digest", golden.AS_OF)
    assert spark.read.parquet(out).count() == 6
    write_outbox(msgs.limit(0), out, "digest", golden.AS_OF)
    left = spark.read.parquet(out)
    assert left.where((F.col("kind") == "digest") & (F.col("as_of") == golden.AS_OF)).count() == 0
    assert left.where(F.col("as_of") == other).count() == 2
    assert os.path.isdir(partition_path(out, "digest", golden.AS_OF))


def test_range_write_clears_days_without_rows(spark, tmp_path):
    out = str(tmp_path / "outbox")
    t = golden.tables(spark)
    days = [golden.AS_OF, golden.AS_OF + dt.timedelta(days=1)]
    msgs = monitor.digest_messages(t, days[0], days[1]).drop("kind")
    write_days(msgs, out, "digest", days)
    assert spark.read.parquet(out).count() == 2
    mark_done(spark, out, "digest", days)
    assert done_days(spark, out, "digest") == set(days)


def test_daily_run_and_resumable_backfill(spark, tmp_path):
    from vigil.plans import outputs

    src = str(tmp_path / "src")
    t = golden.tables(spark)
    t.results.write.parquet(os.path.join(src, "rule_results.parquet"))
    t.metadata.write.parquet(os.path.join(src, "rule_metadata.parquet"))
    t.owners.write.parquet(os.path.join(src, "data_owners.parquet"))
    out = str(tmp_path / "outbox")
    outputs.run_daily(spark, src, out, golden.AS_OF)
    assert spark.read.parquet(out).count() == 4
    first, last = golden.AS_OF - dt.timedelta(days=3), golden.AS_OF + dt.timedelta(days=1)
    done = outputs.backfill(spark, src, str(tmp_path / "hist"), "rate_report", first, golden.AS_OF - dt.timedelta(days=1), chunk_days=2)
    assert len(done) == 3
    again = outputs.backfill(spark, src, str(tmp_path / "hist"), "rate_report", first, last, chunk_days=2)
    assert again == [golden.AS_OF, last]
    hist = spark.read.parquet(os.path.join(str(tmp_path / "hist"), "kind=rate_report"))
    assert hist.where(F.col("as_of") == golden.AS_OF).count() == 4

    # Late results reach a day that was already written when it is rerun.
    messages = str(tmp_path / "messages")
    read = lambda: spark.read.parquet(os.path.join(messages, "kind=digest")).where(F.col("as_of") == golden.AS_OF)
    assert outputs.backfill(spark, src, messages, "digest", golden.AS_OF, golden.AS_OF, env="TEST") == [golden.AS_OF]
    before = read().agg(F.sum("row_count")).first()[0]
    assert {r.subject[:7] for r in read().collect()} == {"<TEST> "}
    t.results.write.mode("append").parquet(os.path.join(src, "rule_results.parquet"))
    assert outputs.backfill(spark, src, messages, "digest", golden.AS_OF, golden.AS_OF) == []
    outputs.backfill(spark, src, messages, "digest", golden.AS_OF, golden.AS_OF, rerun=True)
    assert read().agg(F.sum("row_count")).first()[0] == 2 * before


def test_range_rerun_replaces_stale_days(spark, tmp_path):
    out = str(tmp_path / "reports")
    days = [dt.date(2024, 5, 1), dt.date(2024, 5, 2)]
    first = spark.createDataFrame([(days[0], "a"), (days[1], "b")], "as_of date, v string")
    write_days(first, out, "report", days)
    second = spark.createDataFrame([(days[1], "c")], "as_of date, v string")
    write_days(second, out, "report", days)
    got = sorted((r.as_of, r.v) for r in spark.read.parquet(os.path.join(out, "kind=report")).collect())
    assert got == [(days[1], "c")]
