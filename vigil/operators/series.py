"""Daily series behind trend dashboards, and streaks of repeated spikes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import parse_percent, is_clean_run, is_full_failure, is_partial_failure, normalize_domain, run_day
from vigil.functions.periods import DAY, baseline_periods, col_volume_quarter_start, previous_months, previous_week
from vigil.operators.runs import history_between


def _with_day(results: DataFrame) -> DataFrame:
    return results.where(F.col("rule_run_dt").isNotNull()).withColumn("day", run_day())


def rule_daily_series(results: DataFrame) -> DataFrame:
    """Per rule and run day: runs and the invalid-rate summary."""
    pct = parse_percent()
    return (
        _with_day(results)
        .where(F.col("rule_id").isNotNull())
        .groupBy("rule_id", "day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg(pct).alias("mean_pct"),
            F.min(pct).alias("min_pct"),
            F.max(pct).alias("max_pct"),
            F.sum("col_tot_cnt").alias("total_rows"),
            F.sum("col_invld_cnt").alias("invalid_rows"),
        )
    )


def table_daily_volume_parts(results: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per (table, day, rule): the partial aggregates that ``table_daily_volume`` combines.

    Kept separate so a continuous job can maintain them per key and combine
    them at read time (distinct rule counts cannot be updated incrementally).
    """
    pairs = metadata.select("rule_id", F.col("src_tbl").alias("table_name")).distinct()
    # Reduced before the join, so a rule with very many runs brings one row per day to it.
    per_rule = (
        _with_day(results)
        .groupBy("rule_id", "day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max("col_tot_cnt").alias("max_total"),
            F.min("col_tot_cnt").alias("min_total"),
            F.count_if(F.col("col_tot_cnt") == 0).alias("empty_runs"),
        )
    )
    return per_rule.join(pairs, "rule_id").select("table_name", "day", "rule_id", "runs", "max_total", "min_total", "empty_runs")


def combine_table_volume(parts: DataFrame) -> DataFrame:
    return parts.groupBy("table_name", "day").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("rules"),
        F.max("max_total").alias("max_total"),
        F.min("min_total").alias("min_total"),
        F.sum("empty_runs").cast("bigint").alias("empty_runs"),
    )


def table_daily_volume(results: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per checked table and day: runs, rules and the range of checked row counts."""
    return combine_table_volume(table_daily_volume_parts(results, metadata))


def domain_daily_summary(results: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per upper-cased domain and day: clean, partly failed and fully failed runs."""
    pairs = metadata.select("rule_id", normalize_domain().alias("domain")).where(F.col("domain").isNotNull()).distinct()
    per_rule = (
        _with_day(results)
        .groupBy("rule_id", "day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(is_clean_run()).alias("clean_runs"),
            F.count_if(is_partial_failure()).alias("partial_runs"),
            F.count_if(is_full_failure()).alias("failed_runs"),
            F.sum("col_tot_cnt").alias("checked_rows"),
            F.sum("col_invld_cnt").alias("invalid_rows"),
        )
    )
    total = lambda *names: [F.sum(c).alias(c) for c in names]
    return (
        per_rule.join(pairs, "rule_id")
        .groupBy("domain", "day")
        .agg(
            *total("runs"),
            F.count(F.lit(1)).alias("rules"),
            *total("clean_runs", "partial_runs", "failed_runs", "checked_rows", "invalid_rows"),
        )
    )


def quality_scorecard(results: DataFrame, metadata: DataFrame) -> DataFrame:
    """Monthly share of valid rows per domain and pillar, per domain, and overall.

    Domains and pillars are compared in upper case.  A run counts once in
    every group that some catalogue row of its rule names, so a rule listed
    under two domains counts in both, and totals can be below the sum of their
    parts.  Runs without a day or a count are left out.
    """
    monthly = (
        results.dropna(subset=["rule_run_dt", "col_tot_cnt", "col_invld_cnt"])
        .groupBy("rule_id", F.trunc(run_day(), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("runs"), F.sum("col_tot_cnt").alias("checked_rows"), F.sum("col_invld_cnt").alias("invalid_rows")
        )
    )
    none = F.lit(None).cast("string")
    domain, pillar = normalize_domain(), F.upper("dq_pillar")
    levels = [("pillar", domain, pillar), ("domain", domain, none), ("all", none, none)]
    level = [F.struct(F.lit(n).alias("level"), d.alias("domain"), p.alias("pillar")) for n, d, p in levels]
    groups = metadata.select("rule_id", F.inline(F.array(*level))).distinct()
    checked, invalid = F.sum("checked_rows"), F.sum("invalid_rows")
    return (
        monthly.join(groups, "rule_id")
        .groupBy("level", "month", "domain", "pillar")
        .agg(
            F.sum("runs").alias("runs"),
            F.count(F.lit(1)).alias("rules"),
            checked.alias("checked_rows"),
            invalid.alias("invalid_rows"),
            F.try_divide(F.lit(100.0) * (checked - invalid), checked).alias("valid_percent"),
        )
    )


def baseline_coverage(results: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each report day's baseline periods, and on how many of their days any rule ran."""
    a = F.col("as_of")
    (week_start, week_end), (month_start, months_end) = previous_week(a), previous_months(a, 1)
    bounds = {
        "week_start": week_start,
        "week_end": week_end,
        "month_start": month_start,
        "quarter_start": previous_months(a, 3)[0],
        "biannual_start": previous_months(a, 6)[0],
        "volume_quarter_start": col_volume_quarter_start(a),
        "months_end": months_end,
    }
    reports = results.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of")).withColumns(bounds)
    # The half-year is the longest period, and every period ends before the report day.
    days = reports.withColumn("day", F.explode(F.sequence("biannual_start", F.date_sub(a, 1))))
    ran = history_between(results, baseline_periods(first).biannual_start, last - DAY).select(run_day().alias("day"), F.lit(True).alias("ran")).distinct()

    def count(start: str, end: str = "months_end"):
        return F.count_if(F.col("ran") & F.col("day").between(F.col(start), F.col(end)))

    return days.join(ran, "day", "left").groupBy("as_of", *bounds).agg(
        count("week_start", "week_end").alias("week_days"),
        *[count(f"{p}_start").alias(f"{p}_days") for p in ("month", "quarter", "biannual", "volume_quarter")],
    )


def run_health_parts(results: DataFrame) -> DataFrame:
    """Per (day, rule): run counts by outcome, combined by ``combine_run_health``."""
    return (
        _with_day(results)
        .groupBy("day", "rule_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(is_clean_run()).alias("clean_runs"),
            F.count_if(is_partial_failure()).alias("partial_runs"),
            F.count_if(is_full_failure()).alias("failed_runs"),
        )
    )


def combine_run_health(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.count("rule_id").alias("rules"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("clean_runs", "partial_runs", "failed_runs")],
    )


def spike_streaks(spike_days: DataFrame, min_days: int = 2) -> DataFrame:
    """Maximal runs of consecutive report days on which a rule spiked.

    ``spike_days`` holds distinct (rule_id, as_of).  Consecutive days share
    ``as_of - row_number``, the classic gaps-and-islands key; each rule's window
    holds at most one row per report day.
    """
    w = Window.partitionBy("rule_id").orderBy("as_of")
    islands = spike_days.withColumn("_island", F.date_sub("as_of", F.row_number().over(w)))
    return (
        islands.groupBy("rule_id", "_island")
        .agg(F.min("as_of").alias("start_as_of"), F.max("as_of").alias("end_as_of"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_days)
        .select("rule_id", "start_as_of", "end_as_of", F.col("_n").cast("int").alias("days"))
    )
