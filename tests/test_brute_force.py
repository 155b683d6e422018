"""Rate and volume reports equal a brute-force reading of their definitions.

Random small estates (all rows made up for the test) with reruns, repeated
and conflicting catalogue rows, rules in two tables, null and NaN rates and
gaps; periods are computed here independently of the library.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from compare import diff_multisets
from vigil.plans import monitor
from vigil.sources.tables import Tables

D = dt.timedelta(days=1)


def months_back(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - n, 12)
    return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


def periods(a: dt.date):
    sunday = a - dt.timedelta(days=(a.weekday() + 1) % 7)
    first = a.replace(day=1)
    end = first - D
    return {
        "week": (sunday - 7 * D, sunday - D),
        "month": (months_back(first, 1), end),
        "quarter": (months_back(first, 3), end),
        "half": (months_back(first, 6), end),
        "vq": (months_back(a, 3) + D, end),
    }


def estate(seed: int):
    rnd = random.Random(seed)
    rules = list(range(1, 9))
    results = []
    day = dt.date(2023, 8, 1)
    while day <= dt.date(2024, 7, 15):
        for r in rules:
            if rnd.random() < 0.55:
                for _ in range(1 + (rnd.random() < 0.2) + (r == 1) * 3):
                    tot = rnd.choice([0, 10, 100, 250, 1000])
                    pct = rnd.choice([None, math.nan, 0.0, 100.0, round(rnd.uniform(0, 100), 2), rnd.uniform(0, 100)])
                    results.append((r, f"{day} {rnd.randint(0, 23):02d}:00:00", tot, rnd.randint(0, 9), pct))
        day += D
    results.append((None, "2024-05-01 01:00:00", 5, 1, 20.0))
    metadata = [
        (1, "db", "t1", "c", "V", "d", "Sales", "Y"),
        (2, "db", "t1", "c", "V", "d", "Sales", "N"),
        (3, "db", "t2", "c", "V", "d", "SUPPLY", "Y"),
        (3, "db", "t2", "c", "V", "d", "SUPPLY", "Y"),
        (4, "db2", "t1", "c", "V", "d", "Sales", "Y"),
        (5, "db", "t3", "c", "V", "d", None, "Y"),
        (5, "db", "t4", "c", "V", "d", "Other", "Y"),
        (6, "db", None, "c", "V", "d", "Other", "y"),
        (7, "db", "t3", "c", "V", "d", "Other", "Y"),
    ]
    return results, metadata


def brute_rate(results, metadata, a):
    p = periods(a)

    def pct(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    rows = [(r, dt.datetime.fromisoformat(t).date(), tot, pct(v)) for r, t, tot, _, v in results]

    def mean(rule, lo, hi):
        vals = [v for rr, d, _, v in rows if rr == rule and lo <= d <= hi and v is not None]
        return sum(vals) / len(vals) if vals else None

    details = {}
    for m in metadata:
        details.setdefault(m[0], set()).add((m[1], m[2], m[6]))
    groups = {}
    for rr, d, tot, v in rows:
        if d != a - D:
            continue
        avgs = [mean(rr, *p[k]) if rr is not None else None for k in ("week", "month", "quarter", "half")]
        diffs = [None if v is None else v - (x or 0.0) for x in avgs]
        for key in sorted(details.get(rr, {(None, None, None)}), key=repr):
            g = groups.setdefault(key, [])
            g.append([v, tot, *avgs, *diffs])

    def total(vals):
        vals = [x for x in vals if x is not None]
        return sum(vals) if vals else None

    return [(*k, a - D, *[total(col) for col in zip(*g)]) for k, g in groups.items()]


def brute_volume(results, metadata, a):
    p = periods(a)
    active = [(m[0], m[2]) for m in metadata if m[7] == "Y"]
    joined = [
        (r, tbl, dt.datetime.fromisoformat(t).date(), tot)
        for r, t, tot, _, _ in results
        for rid, tbl in active
        if rid == r
    ]
    hist = [j for j in joined if j[2] >= p["vq"][0]]
    cur = [j for j in joined if j[2] == a - D]
    out = {}
    for h in hist:
        for c in cur:
            if h[0] == c[0]:
                out.setdefault(h[1], []).append((h, c))
    rows = []
    for tbl, pairs in out.items():
        today = max(c[3] for _, c in pairs)

        def avg(lo, hi):
            vals = [h[3] for h, _ in pairs if lo <= h[2] <= hi]
            return sum(vals) / len(vals) if vals else None

        wk, q = avg(*p["week"]), avg(*p["vq"])

        def r2(x):
            # Halves away from zero on the shortest decimal text of the double.
            return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)) + 0.0

        rows.append((tbl, today, r2(wk), r2(today - (wk or 0.0)), r2(q), r2(today - (q or 0.0))))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reports_equal_brute_force(spark, seed):
    results, metadata = estate(seed)
    rnd = random.Random(seed * 7)
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 31), dt.date(2024, 5, 1)] + [
        dt.date(2024, 3, 1) + dt.timedelta(days=rnd.randint(0, 120)) for _ in range(2)
    ]
    import golden

    t = Tables(
        spark,
        results=spark.createDataFrame(
            [(r, dt.datetime.fromisoformat(ts), tot, inv, v, dt.datetime.fromisoformat(ts)) for r, ts, tot, inv, v in results],
            "rule_id bigint, rule_run_dt timestamp_ntz, col_tot_cnt bigint, col_invld_cnt bigint, col_invld_pct double, loaded_at timestamp_ntz",
        ),
        metadata=spark.createDataFrame(metadata, golden.METADATA_DDL),
        owners=spark.createDataFrame([], golden.OWNERS_DDL),
    )
    for a in days:
        got = [tuple(r) for r in monitor.rate_report(t, a).drop("as_of").collect()]
        assert diff_multisets(got, brute_rate(results, metadata, a)) == [], a
        vol = [tuple(r) for r in monitor.volume_report(t, a).drop("as_of").collect()]
        assert diff_multisets(vol, brute_volume(results, metadata, a)) == [], a
