"""The feed parser agrees with a plain-Python model on random runner messages."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.operators import feed
from vigil.sources.schemas import RESULT_FEED

MISSING = object()

# Random runner messages made up for the test.
VALID_IDS = st.one_of(st.integers(-5, 10**12), st.integers(0, 10**9).map(str))
BAD_IDS = st.sampled_from([1.5, "x1", None, MISSING])
RULE_IDS = st.one_of(VALID_IDS, VALID_IDS, VALID_IDS, VALID_IDS, BAD_IDS)
DATES = st.dates(dt.date(2024, 1, 1), dt.date(2027, 12, 31))
TIMES = st.one_of(
    DATES.map(lambda d: d.strftime("%Y-%m-%d") + " 06:30:15"),
    DATES.map(lambda d: d.strftime("%Y-%m-%d") + "T06:30:15Z"),
    DATES.map(lambda d: d.strftime("%m/%d/%Y") + " 06:30"),
    st.sampled_from(["2026-02-30 01:00:00", "2026-13-01 01:00:00", "15.06.2026", "2026-06-15", ""]),
    st.integers(0, 99),
    st.none(),
    st.just(MISSING),
)
COUNTS = st.one_of(
    st.integers(-3, 5_000_000),
    st.integers(0, 5_000_000).map(str),
    st.integers(1000, 5_000_000).map(lambda n: f"{n:,}"),
    st.sampled_from(["12,34", "1,2345", "-5", "7.0", " 5"]),
    st.just(2.5),
    st.none(),
    st.just(MISSING),
)
PCTS = st.one_of(
    st.floats(-10, 200, allow_nan=False),
    st.integers(0, 100),
    st.floats(0, 100, allow_nan=False).map(repr),
    st.sampled_from(["NA", "NaN", "high", "", "1e2", ".5"]),
    st.none(),
    st.just(MISSING),
)
MESSAGES = st.fixed_dictionaries(
    {"rule_id": RULE_IDS, "rule_run_dt": TIMES, "col_tot_cnt": COUNTS, "col_invld_cnt": COUNTS, "col_invld_pct": PCTS}
)


def model(msg: dict, truncate: bool):
    if truncate:
        return "not_json", None
    rid = msg["rule_id"]
    if isinstance(rid, bool) or not (isinstance(rid, int) or (isinstance(rid, str) and re.fullmatch(r"-?[0-9]+", rid))):
        return "bad_rule_id", None
    rid = int(rid)
    t = msg["rule_run_dt"]
    run = None
    if t is not MISSING and t is not None:
        run = None
        if isinstance(t, str):
            for pattern, fmt in (
                (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
                (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"),
            ):
                if re.fullmatch(pattern, t):
                    try:
                        run = dt.datetime.strptime(t, fmt)
                    except ValueError:
                        run = None
        if run is None:
            return "bad_run_time", None
    counts = []
    for name in ("col_tot_cnt", "col_invld_cnt"):
        c = msg[name]
        if c is MISSING or c is None:
            counts.append(None)
        elif isinstance(c, int):
            counts.append(c)
        elif isinstance(c, str) and re.fullmatch(r"[0-9]+|[0-9]{1,3}(,[0-9]{3})+", c):
            counts.append(int(c.replace(",", "")))
        else:
            return "bad_count", None
    p = msg["col_invld_pct"]
    if p is MISSING or p is None or p in ("NA", "NaN"):
        pct = None
    elif isinstance(p, (int, float)):
        pct = float(p)
    elif isinstance(p, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", p):
        pct = float(p)
    else:
        return "bad_percent", None
    return None, (rid, run, counts[0], counts[1], pct)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(MESSAGES, st.integers(0, 20)), min_size=1, max_size=40))
def test_parser_matches_model(spark, cases):
    rows, wants = [], []
    base = dt.datetime(2026, 6, 15)
    for i, (msg, cut) in enumerate(cases):
        text = json.dumps({k: v for k, v in msg.items() if v is not MISSING})
        truncate = cut > 17
        if truncate:
            text = text[: max(1, len(text) // 2)]
        rows.append((i, "runner", base, text))
        wants.append(model(msg, truncate))
    got = feed.parse_feed(spark.createDataFrame(rows, RESULT_FEED)).orderBy("msg_id").collect()
    for r, (reason, values), (msg, _) in zip(got, wants, cases):
        assert r.reason == reason, (msg, r.reason)
        if reason is None:
            assert (r.rule_id, r.rule_run_dt, r.col_tot_cnt, r.col_invld_cnt) == values[:4], msg
            assert (r.col_invld_pct is None and values[4] is None) or abs(r.col_invld_pct - values[4]) <= 1e-9 * max(1.0, abs(values[4])), msg
