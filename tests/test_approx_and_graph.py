"""Error bounds of the sketches, and owner groups against a plain union-find."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vigil.functions.columns import parse_percent, is_partial_failure
from vigil.plans import jobs
from vigil.sources.tables import read_data_owners, read_rule_results


def test_distinct_rules_within_bounds(spark, sf001):
    exact = (
        read_rule_results(spark, sf001)
        .where(F.col("rule_run_dt").isNotNull())
        .groupBy(F.to_date("rule_run_dt").alias("day"))
        .agg(F.count_distinct("rule_id").alias("n"), F.count_distinct(F.when(is_partial_failure(), F.col("rule_id"))).alias("p"))
    )
    got = {r.day: r for r in jobs.approx_distinct_rules_per_day(spark, sf001).collect()}
    for r in exact.collect():
        g = got[r.day]
        for want, est in ((r.n, g.rules_approx), (r.p, g.partial_rules_approx)):
            if want < 100:
                assert est == want
            else:
                assert abs(est - want) <= 0.05 * want


def test_pct_quantiles_are_values_within_rank_bound(spark, sf001):
    from vigil.functions.periods import baseline_periods
    from vigil.operators.runs import history_between

    p = baseline_periods(jobs.DEFAULT_AS_OF)
    hist = history_between(read_rule_results(spark, sf001), p.biannual_start, p.yesterday)
    values = {}
    for r in hist.select("rule_id", parse_percent().alias("v")).where("v IS NOT NULL AND rule_id IS NOT NULL").collect():
        values.setdefault(r.rule_id, []).append(r.v)
    for r in jobs.approx_pct_quantiles(spark, sf001).collect():
        vs = sorted(values[r.rule_id])
        assert r.n == len(vs)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - q * len(vs)) for k in ranks) <= 0.01 * len(vs) + 1


def test_owner_groups_match_union_find(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_dir, folder)
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for r in read_data_owners(spark, tables).collect():
            parts = [p.strip() for p in (r.tech_owner_email or "").split(",")]
            nodes = [("a", p) for p in parts if p] + ([("t", r.table_name)] if r.table_name is not None else [])
            for n in nodes:
                find(n)
            for n in nodes[1:]:
                parent[find(n)] = find(nodes[0])
        comps = {}
        for n in list(parent):
            comps.setdefault(find(n), []).append(n)
        want = {}
        for members in comps.values():
            addrs = sorted(m[1] for m in members if m[0] == "a")
            tables_n = sum(1 for m in members if m[0] == "t")
            for a in addrs:
                want[a] = (addrs[0], len(addrs), tables_n)
        got = {r.address: (r.group_id, r.group_size, r.tables) for r in jobs.owner_groups(spark, tables).collect()}
        assert got == want
