"""Rate spikes: invalid percentages against week, month, quarter and half-year baselines.

A baseline is the plain mean of a rule's stored percentages over a fixed
calendar period (see ``functions.periods``); every run counts, reruns
included.  Yesterday's runs are compared with their rule's four baselines; a
missing baseline stays null in the average column but counts as 0 in the
difference, so a new rule above the threshold is a spike.

The per-run gate keeps runs whose difference from *some* baseline exceeds the
threshold in absolute value (rises and drops).  The rollup then sums
yesterday's percentages, counts, averages and differences per (database,
table, domain) as stored, so a group's sum can exceed 100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import parse_percent
from vigil.functions.periods import col_month_start, col_prev_week_start, col_week_start

AVERAGES = ["week_avg", "month_avg", "quarter_avg", "biannual_avg"]
DIFFS = ["weekly_diff", "monthly_diff", "quarterly_diff", "biannual_diff"]
REPORT_KEYS = ["db_name", "table_name", "domain"]
REPORT_COLUMNS = REPORT_KEYS + ["run_date", "invalid_percent", "total_count"] + AVERAGES + DIFFS


def table_details(metadata: DataFrame) -> DataFrame:
    """Distinct (rule, database, table, domain) as stored, active or not."""
    return metadata.select(
        "rule_id", "db_name", F.col("src_tbl").alias("table_name"), F.col("data_dmn").alias("domain")
    ).distinct()


def day_cells(day: Column) -> list[Column]:
    """The calendar cells that a day belongs to: its Sunday week (kind 'w') and its month (kind 'm').

    Cells are keyed by their first day.  Any baseline period is a union of such cells.
    """
    return [
        F.struct(F.lit("w").alias("kind"), col_week_start(day).alias("start")),
        F.struct(F.lit("m").alias("kind"), col_month_start(day).alias("start")),
    ]


def baseline_cells(as_of: Column) -> list[Column]:
    """The seven calendar cells of a report day's baselines: last week (k=0) and months k=1..6 back."""
    week = F.struct(F.lit("w").alias("kind"), col_prev_week_start(as_of).alias("start"), F.lit(0).alias("k"))
    return [week] + [
        F.struct(F.lit("m").alias("kind"), F.add_months(col_month_start(as_of), -k).alias("start"), F.lit(k).alias("k"))
        for k in range(1, 7)
    ]


def cell_means(joined: DataFrame, key_cols: list[str]) -> DataFrame:
    """The four baselines from per-cell sums ``s`` and counts ``n``."""

    def mean(cond):
        return F.try_divide(F.sum(F.when(cond, F.col("s"))), F.sum(F.when(cond, F.col("n"))))

    k = F.col("k")
    return joined.groupBy(*key_cols).agg(
        mean(k == 0).alias("week_avg"),
        mean(k == 1).alias("month_avg"),
        mean((k >= 1) & (k <= 3)).alias("quarter_avg"),
        mean(k >= 1).alias("biannual_avg"),
    )


def baseline_deltas(df: DataFrame, value: str, baselines: dict[str, str]) -> DataFrame:
    """Adds ``value - baseline`` per (baseline column -> delta column); a missing baseline counts as 0."""
    return df.withColumns({d: F.col(value) - F.coalesce(F.col(b).cast("double"), F.lit(0.0)) for b, d in baselines.items()})


def any_beyond(columns: list[str], threshold: float) -> Column:
    """True when some column's absolute value is strictly above the threshold; nulls never pass."""
    passes = F.lit(False)
    for c in columns:
        passes = passes | F.coalesce(F.abs(F.col(c)) > F.lit(threshold), F.lit(False))
    return passes


def rate_spike_gate(comparison: DataFrame, threshold: float = 50) -> DataFrame:
    """Runs whose difference from some baseline exceeds the threshold, up or down."""
    return comparison.where(any_beyond(DIFFS, threshold))


def attach_table_details(runs: DataFrame, details: DataFrame) -> DataFrame:
    """Left join of runs to their rule's distinct locations; unknown rules keep null locations."""
    return runs.join(details, "rule_id", "left")


def attach_baselines(runs: DataFrame, baselines: DataFrame, on: list[str]) -> DataFrame:
    """Left join of runs to their baselines; a run without history keeps null averages."""
    return runs.join(baselines.drop(*[c for c in ("rule_id", "as_of") if c not in on]), on, "left")


def rate_comparison(
    current: DataFrame, details: DataFrame, baselines: DataFrame, threshold: float = 50, on: list[str] | None = None
) -> DataFrame:
    """Each current run with its location, baselines, differences and spike flag.

    ``current`` carries ``as_of`` and ``run_date``.  A run pairs with every
    distinct location row of its rule; a rule without one keeps a row with null
    location.  A null percentage gives null differences and no spike.
    """
    on = on or ["rule_id", "as_of"]
    extra = [c for c in on if c not in ("rule_id", "as_of")]
    runs = current.select(
        *extra,
        "as_of",
        "rule_id",
        "run_date",
        parse_percent().alias("invalid_percent"),
        F.col("col_tot_cnt").alias("total_count"),
    )
    joined = attach_baselines(attach_table_details(runs, details), baselines, on)
    out = baseline_deltas(joined, "invalid_percent", dict(zip(AVERAGES, DIFFS)))
    return out.withColumn("spiking", any_beyond(DIFFS, threshold)).select(
        "as_of", "rule_id", *REPORT_KEYS, "run_date", "invalid_percent", "total_count", *AVERAGES, *DIFFS, "spiking"
    )


def rate_rollup(comparison: DataFrame) -> DataFrame:
    """Sum yesterday's rows per report day and (database, table, domain).

    Null is a group value, so runs of unknown rules form one all-null group.
    """
    sums = [F.sum(c).alias(c) for c in ["invalid_percent", "total_count"] + AVERAGES + DIFFS]
    return comparison.groupBy("as_of", *REPORT_KEYS).agg(F.max("run_date").alias("run_date"), *sums).select(
        "as_of", *REPORT_COLUMNS
    )


def table_gate(report: DataFrame, threshold: float = 50) -> DataFrame:
    """Report groups whose summed differences pass the threshold; null sums never pass."""
    return report.where(any_beyond(DIFFS, threshold))


def threshold_trial(comparison: DataFrame, thresholds: list[float]) -> DataFrame:
    """Alert days and findings each domain would have had under each threshold.

    A report group is a finding under every threshold that its furthest run is
    beyond, so the runs are reduced to that one number per group before the
    thresholds multiply anything.
    """
    furthest = F.max(F.greatest(*[F.abs(F.col(c)) for c in DIFFS]))
    groups = comparison.groupBy("as_of", *REPORT_KEYS).agg(furthest.alias("_furthest"))
    passed = F.filter(F.array(*[F.lit(float(t)) for t in sorted(set(thresholds))]), lambda t: t < F.col("_furthest"))
    per_day = groups.select("domain", "as_of", F.explode(passed).alias("threshold")).groupBy("domain", "threshold", "as_of").count()
    return per_day.groupBy("domain", "threshold").agg(F.count(F.lit(1)).alias("alert_days"), F.sum("count").alias("findings"))
