"""Numbered report lists, threshold trials and stored digests against the reports they are made from."""

from __future__ import annotations

import datetime as dt

import pytest

from vigil.plans import jobs

FIRST, LAST = dt.date(2026, 5, 25), dt.date(2026, 6, 3)


def _sort_key(values):
    """Ascending, nulls first, text by code point."""
    return tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in values)


@pytest.mark.parametrize(
    "ordered, history, keys",
    [
        (jobs.ordered_rate_report, jobs.rate_report_history, ("run_date", "db_name", "table_name", "domain")),
        (jobs.ordered_volume_report, jobs.volume_report_history, ("table_name", "as_of")),
    ],
)
def test_lists_are_the_sorted_history(spark, sf001, ordered, history, keys):
    rows = sorted(ordered(spark, sf001, FIRST, LAST).collect(), key=lambda r: r["position"])
    expected = history(spark, sf001, FIRST, LAST).collect()
    key = lambda r: tuple(r[k] for k in keys)
    assert [r["position"] for r in rows] == list(range(1, len(expected) + 1))
    assert [key(r) for r in rows] == sorted(map(key, expected), key=_sort_key)


def test_threshold_trial_counts_the_spikes_of_each_threshold(spark, sf001):
    got = {(r["domain"], r["threshold"]): (r["alert_days"], r["findings"]) for r in jobs.rate_threshold_trial(spark, sf001, FIRST, LAST, (5, 50)).collect()}
    expected = {}
    for threshold in (5.0, 50.0):
        for r in jobs.rate_spike_history(spark, sf001, FIRST, LAST, threshold).collect():
            expected.setdefault((r["domain"], threshold), []).append(r["as_of"])
    assert got == {k: (len(set(days)), len(days)) for k, days in expected.items()}


def test_stored_digests_equal_the_messages_even_after_a_second_run(spark, sf001, tmp_path):
    for _ in range(2):
        rows = jobs.digest_history_outbox(spark, sf001, FIRST, LAST, outbox=str(tmp_path / "outbox")).collect()
    messages = jobs.digest_history(spark, sf001, FIRST, LAST, env="PROD").collect()
    assert sorted(r["as_of"] for r in rows) == [FIRST + dt.timedelta(days=i) for i in range(10)]
    for r in rows:
        own = [m for m in messages if m["as_of"] == r["as_of"]]
        unrouted = sum(not m["recipients"] for m in own)
        assert (r["messages"], r["findings"], r["unrouted"]) == (len(own), sum(m["row_count"] for m in own), unrouted)
        assert r["subjects"] == sorted(m["subject"] for m in own)
