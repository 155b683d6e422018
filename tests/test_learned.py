"""Learned baselines: robust spike scores and same-weekday volume forecasts."""

from __future__ import annotations

import datetime as dt
import statistics


import golden
from vigil.operators import learned
from vigil.operators.runs import current_runs, history_between


def test_spike_score_is_robust_z(spark):
    # Made-up history: a rule steady around 10% with one outlier, then a jump to 40%.
    days = [dt.date(2024, 4, 1) + dt.timedelta(days=i) for i in range(30)]
    rows = [(7, d.isoformat(), 100, 10, 10.0 + (i % 3)) for i, d in enumerate(days)]
    rows.append((7, "2024-04-20", 100, 90, 90.0))
    rows.append((7, "2024-05-14", 100, 40, 40.0))
    res = golden.results_frame(spark, rows)
    hist = history_between(res, dt.date(2023, 11, 1), dt.date(2024, 5, 13))
    out = learned.spike_scores(current_runs(res, golden.AS_OF), hist).collect()
    assert len(out) == 1
    values = [10.0 + (i % 3) for i in range(30)] + [90.0]
    med = statistics.median(values)
    mad = statistics.median(abs(v - med) for v in values)
    r = out[0]
    assert (r.median_pct, r.mad_pct, r.history_runs) == (med, mad, 31)
    assert abs(r.score - abs(40.0 - med) / max(1.4826 * mad, 0.5)) < 1e-9
    assert r.unusual


def test_forecast_uses_same_weekday_history(spark):
    start = dt.date(2024, 1, 1)
    rows = [("t", start + dt.timedelta(days=i), 1000 + (500 if (start + dt.timedelta(days=i)).weekday() == 0 else 0)) for i in range(70)]
    rows.append(("t", start + dt.timedelta(days=70), 5000))
    df = spark.createDataFrame(rows, "table_name string, day date, max_total bigint")
    out = {r.day: r for r in learned.volume_forecast(df).collect()}
    last = out[start + dt.timedelta(days=70)]
    assert last.weeks == 8
    monday = [r for d, r in out.items() if d.weekday() == 0 and r.weeks == 8][0]
    assert monday.forecast == 1500.0 and not monday.outside
    assert last.outside == (abs(5000 - last.forecast) > 3 * max(last.spread or 0, 1.0))
