"""Tables of loads: merging them, filling one from several sources, and catching up after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from vigil.plans import monitor, outputs
from vigil.sources.results import loads_by_day, merge_loads, read_loads, write_loads, write_results
from vigil.sources.tables import Tables

VALUES = ["rule_id", "rule_run_dt", "col_tot_cnt", "col_invld_cnt", "col_invld_pct", "loaded_at"]


def rows_of(df):
    return sorted(map(str, df.select(VALUES).collect()))


def results(spark, *rules):
    """Made-up runs of three days, one without a run time, some of them twice."""
    start = dt.datetime(2024, 5, 10, 6)
    rows = [(r, None if d == 2 else start + dt.timedelta(days=d), 10, d, float("nan") if r == 2 else 1.5, start + dt.timedelta(days=d)) for r in rules for d in (0, 0, 1, 2)]
    return spark.createDataFrame(rows, "rule_id long, rule_run_dt timestamp_ntz, col_tot_cnt long, col_invld_cnt long, col_invld_pct double, loaded_at timestamp_ntz")


def test_merged_loads_hold_every_row_once(spark, tmp_path):
    path, parts = f"{tmp_path}/rule_results.parquet", [results(spark, r) for r in (1, 2, 3)]
    whole = rows_of(results(spark, 1, 2, 3))
    read = lambda: rows_of(Tables(spark, str(tmp_path)).results)
    write_results(parts[0], path, "one")
    assert merge_loads(spark, path) is None
    write_results(parts[1], path, "two")
    merge_loads(spark, path)
    write_results(parts[2], path, "three")
    assert read() == whole
    before = rows_of(loads_by_day(read_loads(spark, path)).select(F.col("loads").alias("rule_id"), *[F.lit(None).alias(c) for c in VALUES[1:]]))
    merge_loads(spark, path)
    assert read() == whole and merge_loads(spark, path) is None
    write_results(parts[0], path, "one")  # a load that is tried again after it was merged
    write_results(parts[0], path, "merged-unfinished")  # what a merge leaves that stopped before its last step
    assert read() == whole
    days = {r["run_day"]: tuple(r)[1:4] for r in loads_by_day(read_loads(spark, path)).collect()}
    assert days == {dt.date(2024, 5, 10): (3, 6, 3), dt.date(2024, 5, 11): (3, 3, 3), None: (3, 3, 3)}
    assert before == rows_of(loads_by_day(read_loads(spark, path)).select(F.col("loads").alias("rule_id"), *[F.lit(None).alias(c) for c in VALUES[1:]]))


def test_several_loads_in_one_job(spark, tmp_path):
    path = f"{tmp_path}/rule_results.parquet"
    for _ in range(2):
        write_loads(results(spark, 1, 2), path, F.concat(F.lit("rule-"), F.col("rule_id")))
    assert rows_of(read_loads(spark, path).where("load_id = 'rule-2'")) == rows_of(results(spark, 2))
    assert rows_of(read_loads(spark, path)) == rows_of(results(spark, 1, 2))


def message(i, rule, day, pct):
    payload = f'{{"rule_id": {rule}, "rule_run_dt": "{day} 06:00:00", "col_tot_cnt": 100, "col_invld_cnt": 5, "col_invld_pct": {pct}}}'
    return (i, "runner", dt.datetime(2024, 5, 17, 1, i), payload if rule else "no JSON")


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up messages: two late results, a redelivery and a broken one."""
    rows = [message(1, 1, "2024-05-14", 44.0), message(2, 3, "2024-05-15", 33.0), message(3, 3, "2024-05-15", 33.0), message(4, None, None, None)]
    return spark.createDataFrame(rows, "msg_id long, runner string, received_at timestamp_ntz, payload string")


def test_sources_load_in_any_order_and_more_than_once(spark, feed, tmp_path):
    stored, measured = results(spark, 1), results(spark, 7).drop("loaded_at")
    found = []
    for name, order in (("a", ["stored", "feed", "measurements"]), ("b", ["feed", "measurements", "feed", "stored", "measurements", "stored"])):
        for source in order:
            outputs.load_history(f"{tmp_path}/{name}", f"{tmp_path}/{name}-bad", **{source: {"stored": stored, "feed": feed, "measurements": measured}[source]})
        history = outputs.read_history(spark, f"{tmp_path}/{name}")
        found.append(sorted(map(str, history.drop("loaded_at").collect())))
        assert {r["source"]: r["count"] for r in history.groupBy("source").count().collect()} == {"stored": 4, "feed": 2, "profiler": 4}
        assert spark.read.parquet(f"{tmp_path}/{name}-bad").count() == 1
    assert found[0] == found[1]


def test_catch_up_ends_alike_wherever_it_stopped(spark, feed, tmp_path, monkeypatch):
    """The run is broken off after each of its steps in turn and then called again."""
    known = golden.tables(spark)
    t = Tables(spark, results=known.results, metadata=known.metadata, owners=known.owners, feed=feed)
    days = (golden.AS_OF, golden.AS_OF + dt.timedelta(days=1))
    history, bad, outbox = (f"{tmp_path}/{n}" for n in ("history", "bad", "outbox"))
    outputs.load_history(history, bad, stored=known.results)
    outputs.catch_up(t, history, bad, outbox, *days, run="before")  # the feed is loaded by an earlier run as well
    read = lambda: sorted(map(str, outputs.read_outbox(spark, outbox, *days).collect()))
    want = read()
    both = known.results.unionByName(outputs.fd.loaded_rows(outputs.fd.parse_feed(feed)))
    due = monitor.daily_alert_outbox(Tables(spark, results=both, metadata=known.metadata, owners=known.owners), *days)
    assert want == sorted(map(str, due.collect()))

    class Stopped(Exception):
        pass

    for step in ("load_feed", "write_days", "mark_done"):
        real = getattr(outputs, step)

        def broken(*args, **kwargs):
            real(*args, **kwargs) if step != "mark_done" else None
            raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(outputs, step, broken)
            with pytest.raises(Stopped):
                outputs.catch_up(t, history, bad, outbox, *days, run=step)
        assert outputs.catch_up(t, history, bad, outbox, *days, run=step) == list(days)
        assert outputs.catch_up(t, history, bad, outbox, *days, run=step) == []
        assert read() == want and spark.read.parquet(bad).count() == 1
