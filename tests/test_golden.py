"""Hand-worked cases: each kept behaviour and deliberate difference has a test."""

from __future__ import annotations

import math

import golden
from vigil.plans import monitor


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx_row(row):
    return tuple(None if v is None else (round(v, 6) if isinstance(v, float) else v) for v in row)


def test_digest_reports_inactive_rules_of_active_domains(spark):
    d = monitor.digest(golden.tables(spark), golden.AS_OF)
    assert rows(d, "domain", "rule_id", "invalid_percent") == [("SALES", 1, 70.0), ("SALES", 2, 20.0), ("SUPPLY", 3, 10.0)]


def test_digest_ranking_is_worst_first(spark):
    r = monitor.digest_ranking(golden.tables(spark), golden.AS_OF)
    assert rows(r, "domain", "position", "rule_id") == [("SALES", 1, 1), ("SALES", 2, 2), ("SUPPLY", 1, 3)]


RATE_COLS = [
    "db_name", "table_name", "domain", "invalid_percent", "total_count",
    "week_avg", "month_avg", "quarter_avg", "biannual_avg",
    "weekly_diff", "monthly_diff", "quarterly_diff", "biannual_diff",
]


def _rate(df):
    return sorted((approx_row(tuple(r[c] for c in RATE_COLS)) for r in df.collect()), key=repr)


def test_rate_report(spark):
    got = _rate(monitor.rate_report(golden.tables(spark), golden.AS_OF))
    want = sorted(
        [
            ("core", "orders", "Sales", 90.0, 2000, 5.0, 10.0, 20.0, 25.0, 85.0, 80.0, 70.0, 65.0),
            ("core", "parts", "SUPPLY", 110.0, 400, 90.0, None, None, None, 20.0, 110.0, 110.0, 110.0),
            ("old", "notes", "Legacy", 10.0, 50, None, None, None, None, 10.0, 10.0, 10.0, 10.0),
            (None, None, None, 60.0, 10, None, None, None, None, 60.0, 60.0, 60.0, 60.0),
        ],
        key=repr,
    )
    assert got == want


def test_rate_spikes_gate_runs_before_rollup(spark):
    got = _rate(monitor.rate_spikes(golden.tables(spark), golden.AS_OF, threshold=50))
    want = sorted(
        [
            ("core", "orders", "Sales", 70.0, 1000, 5.0, 10.0, 20.0, 25.0, 65.0, 60.0, 50.0, 45.0),
            ("core", "parts", "SUPPLY", 110.0, 400, 90.0, None, None, None, 20.0, 110.0, 110.0, 110.0),
            (None, None, None, 60.0, 10, None, None, None, None, 60.0, 60.0, 60.0, 60.0),
        ],
        key=repr,
    )
    assert got == want


VOL = ["table_name", "today_total_count", "last_week_avg", "week_diff", "last_3_months_avg", "quarter_diff"]


def test_volume_report_and_screen(spark):
    t = golden.tables(spark)
    want = [("orders", 1000, 200.0, 800.0, 150.0, 850.0), ("parts", 200, 400.0, -200.0, None, 200.0)]
    assert rows(monitor.volume_report(t, golden.AS_OF), *VOL) == want
    assert rows(monitor.volume_spikes(t, golden.AS_OF, threshold=1), *VOL) == want


def test_messages(spark):
    t = golden.tables(spark)
    out = monitor.daily_alert_outbox(t, golden.AS_OF, env="DEV").collect()
    got = sorted((m.kind, m.subject, tuple(m.recipients), m.row_count) for m in out)
    assert got == [
        ("digest", "<DEV> DQ Invalid Records - 15 May 2024 - SALES", ("a@example.com", "b@example.com", "c@example.com"), 2),
        ("digest", "<DEV> DQ Invalid Records - 15 May 2024 - SUPPLY", ("d@example.com",), 1),
        ("rate_spike", "<DEV> Spike Alert - SUPPLY - 15 May 2024", ("d@example.com",), 1),
        ("volume_spike", "<DEV> Spike Alert - orders - 15 May 2024", ("a@example.com", "b@example.com"), 1),
    ]
    sales = next(m for m in out if m.kind == "digest" and m.group_key == "SALES")
    assert "amount &gt; 0" in sales.body_html and "amount > 0" not in sales.body_html
    assert sales.body_html.index(">70.00<") < sales.body_html.index(">20.00<")


def _with(base, extra):
    return list(base) + list(extra)


def test_reruns_and_repeated_catalogue_rows_weigh_volume(spark):
    extra_run = [(4, "2024-05-07", 100, 1, 1.0)]
    t = golden.tables(spark, results=_with(golden.RESULTS, extra_run))
    parts = {r.table_name: r for r in monitor.volume_report(t, golden.AS_OF).collect()}["parts"]
    assert parts.last_week_avg == 250.0

    rerun = [(3, "2024-05-14", 200, 20, 10.0)]
    t = golden.tables(spark, results=_with(golden.RESULTS, extra_run + rerun))
    parts = {r.table_name: r for r in monitor.volume_report(t, golden.AS_OF).collect()}["parts"]
    assert parts.last_week_avg == 300.0
    digest = monitor.digest(t, golden.AS_OF).where("rule_id = 3").count()
    assert digest == 2

    t = golden.tables(spark, results=_with(golden.RESULTS, extra_run), metadata=golden.METADATA + [golden.METADATA[2]])
    parts = {r.table_name: r for r in monitor.volume_report(t, golden.AS_OF).collect()}["parts"]
    assert parts.last_week_avg == 340.0
    supply = [r for r in monitor.rate_report(t, golden.AS_OF).collect() if r.domain == "SUPPLY"]
    assert len(supply) == 1 and supply[0].total_count == 400


def test_same_table_name_in_two_databases_is_one_volume_row(spark):
    meta = golden.METADATA + [(6, "other", "orders", "id", "Validity", "id present", "Sales", "Y")]
    res = golden.RESULTS + [(6, "2024-05-14", 10, 0, 0.0)]
    t = golden.tables(spark, results=res, metadata=meta)
    assert [r.table_name for r in monitor.volume_report(t, golden.AS_OF).collect()].count("orders") == 1


def test_missing_or_unusable_rates_leave_the_digest(spark):
    for change in [(None, 1000), (0.0, 1000), (math.nan, 1000), (70.0, 0)]:
        pct, total = change
        res = [r for r in golden.RESULTS if not (r[0] == 1 and r[1] == "2024-05-14")]
        res.append((1, "2024-05-14", total, 700, pct))
        d = monitor.digest(golden.tables(spark, results=res), golden.AS_OF)
        assert d.where("rule_id = 1").count() == 0, change


def test_gate_is_strict(spark):
    res = [r for r in golden.RESULTS if not (r[0] == 2)] + [(2, "2024-05-14", 1000, 500, 50.0)]
    spikes = monitor.rate_spike_rules(golden.tables(spark, results=res), golden.AS_OF)
    assert spikes.where("rule_id = 2").count() == 0


def test_bad_owner_rows_are_ignored_alone(spark):
    for bad in [("SALES", "orders", "x@example.com", "abc"), ("SALES", "orders", "x@example.com", "1.5"),
                ("SALES", "orders", "x@example.com", None), ("SALES", "orders", None, "1")]:
        t = golden.tables(spark, owners=golden.OWNERS + [bad])
        rec = monitor.volume_recipients(t, golden.AS_OF).collect()
        assert [(r.table_name, list(r.recipients)) for r in rec] == [("orders", ["a@example.com", "b@example.com"])], bad


def test_unowned_domains(spark):
    t = golden.tables(spark, owners=golden.OWNERS[:2])
    out = monitor.daily_alert_outbox(t, golden.AS_OF).collect()
    supply = [m for m in out if m.group_key == "SUPPLY"]
    assert [(m.kind, list(m.recipients)) for m in supply] == [("digest", [])]


def test_empty_results_give_empty_outputs_with_schema(spark):
    t = golden.tables(spark, results=[])
    for df in [
        monitor.digest(t, golden.AS_OF),
        monitor.rate_report(t, golden.AS_OF),
        monitor.volume_report(t, golden.AS_OF),
        monitor.daily_alert_outbox(t, golden.AS_OF),
    ]:
        assert df.count() == 0
        assert len(df.columns) > 0


def test_history_equals_single_days(spark):
    t = golden.tables(spark)
    import datetime as dt

    days = [golden.AS_OF - dt.timedelta(days=i) for i in range(0, 4)]
    hist = monitor.rate_report(t, min(days), max(days))
    for d in days:
        one = monitor.rate_report(t, d).drop("as_of")
        part = hist.where(hist.as_of == d).drop("as_of")
        assert _rate(one) == _rate(part)
    vhist = monitor.volume_report(t, min(days), max(days))
    for d in days:
        assert rows(monitor.volume_report(t, d), *VOL) == rows(vhist.where(vhist.as_of == d), *VOL)


def test_digest_table_prints_run_dates_without_time(spark):
    text = monitor.digest_messages(golden.tables(spark), golden.AS_OF).first()["body_html"]
    assert "<td>2024-05-14</td>" in text and "06:00" not in text
