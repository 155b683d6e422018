"""Small cases for the reusable building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import golden
from vigil.functions.columns import clean_addresses, join_addresses, parse_threshold, split_addresses
from vigil.operators import routing
from vigil.operators.runs import current_runs, trailing_history


def test_address_and_threshold_parsing(spark):
    # Made-up owner values with the usual untidiness.
    rows = [(" b@x.org,,a@x.org , b@x.org,", "'500'"), (None, " 13 "), ("C@x.org", "7.5"), ("", "-4"), ("a@x.org", "abc")]
    df = spark.createDataFrame(rows, "e string, t string").select(
        split_addresses("e").alias("parts"), clean_addresses("e").alias("clean"), parse_threshold("t").alias("th")
    )
    out = df.select("parts", "clean", join_addresses("clean").alias("line"), "th").collect()
    assert [list(r.parts) for r in out] == [["b@x.org", "a@x.org", "b@x.org"], [], ["C@x.org"], [], ["a@x.org"]]
    assert [r.line for r in out] == ["a@x.org, b@x.org", "", "C@x.org", "", "a@x.org"]
    assert [r.th for r in out] == [500, 13, None, -4, None]


def test_route_by_domain_keeps_or_drops_unowned(spark):
    groups = spark.createDataFrame([("SALES",), ("Sales",), ("NONE",)], "domain string")
    owners = spark.createDataFrame(
        [("SALES", None, "a@x.org", "1"), ("Sales", None, None, "1")], "domain string, table_name string, tech_owner_email string, table_threshold string"
    )
    kept = {r.domain: list(r.recipients) for r in routing.route_by_domain(groups, owners, keep_unowned=True).collect()}
    assert kept == {"SALES": ["a@x.org"], "Sales": [], "NONE": []}
    dropped = {r.domain for r in routing.route_by_domain(groups, owners, keep_unowned=False).collect()}
    assert dropped == {"SALES"}


def test_threshold_breaches_are_strict_on_both_diffs(spark):
    pairs = spark.createDataFrame([(5.0, 5.0, 4), (5.0, 4.0, 4), (4.0, 9.0, 4), (None, 9.0, 1)], "week_diff double, quarter_diff double, threshold bigint")
    assert routing.threshold_breaches(pairs).count() == 1


def test_trailing_history_and_lag(spark):
    res = golden.results_frame(spark)
    days = sorted({r.day for r in trailing_history(res, golden.AS_OF, 3).collect()})
    assert days[0] == dt.date(2024, 2, 16)
    same_day = current_runs(res, dt.date(2024, 5, 14), lag_days=0)
    assert same_day.select(F.min("as_of")).first()[0] == dt.date(2024, 5, 14)
    assert same_day.count() == 6
