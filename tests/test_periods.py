"""Calendar periods, in Python and as Spark column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.functions import periods as P

CASES = [
    # as_of, week start, week end, month start, quarter start, half-year start, volume quarter start
    ("2024-05-15", "2024-05-05", "2024-05-11", "2024-04-01", "2024-02-01", "2023-11-01", "2024-02-16"),
    ("2024-05-12", "2024-05-05", "2024-05-11", "2024-04-01", "2024-02-01", "2023-11-01", "2024-02-13"),
    ("2024-05-01", "2024-04-21", "2024-04-27", "2024-04-01", "2024-02-01", "2023-11-01", "2024-02-02"),
    ("2024-05-31", "2024-05-19", "2024-05-25", "2024-04-01", "2024-02-01", "2023-11-01", "2024-03-01"),
    ("2024-01-03", "2023-12-24", "2023-12-30", "2023-12-01", "2023-10-01", "2023-07-01", "2023-10-04"),
]


@pytest.mark.parametrize("case", CASES)
def test_known_days(case):
    a, ws, we, ms, qs, bs, vq = (dt.date.fromisoformat(x) for x in case)
    p = P.baseline_periods(a)
    assert (p.week_start, p.week_end, p.month_start, p.quarter_start, p.biannual_start, p.volume_quarter_start) == (
        ws, we, ms, qs, bs, vq
    )
    assert p.months_end == a.replace(day=1) - dt.timedelta(days=1)


def test_every_day_of_a_leap_year_matches_columns(spark):
    days = P.date_range("2024-01-01", "2024-12-31")
    df = spark.createDataFrame([(d,) for d in days], "as_of date").select(
        "as_of",
        P.col_prev_week_start(F.col("as_of")).alias("ws"),
        P.col_months_end(F.col("as_of")).alias("me"),
        F.add_months(P.col_month_start(F.col("as_of")), -6).alias("bs"),
        P.col_volume_quarter_start(F.col("as_of")).alias("vq"),
        *P.previous_week(F.col("as_of")),
        *P.previous_months(F.col("as_of"), 3),
        P.value_in_period(F.lit(1), P.days_before(F.col("as_of"), 1), P.previous_months(F.col("as_of"), 1)).alias("in1"),
    ).toDF("as_of", "ws", "me", "bs", "vq", "w_lo", "w_hi", "q_lo", "q_hi", "in1")
    for r in df.collect():
        p = P.baseline_periods(r.as_of)
        assert (r.ws, r.me, r.bs, r.vq) == (p.week_start, p.months_end, p.biannual_start, p.volume_quarter_start)
        assert p.week_start.isoweekday() == 7 and (p.week_end - p.week_start).days == 6
        assert (r.w_lo, r.w_hi, r.q_lo, r.q_hi) == (p.week_start, p.week_end, p.quarter_start, p.months_end)
        assert (r.in1 == 1) == (r.as_of.day == 1)
        assert p.week_end < r.as_of <= p.week_end + dt.timedelta(days=7)
