"""Per-rule, per-day aggregates: the building block of every baseline.

History is first reduced to one row per (rule, day) with sums and counts, so
later periods, joins and windows work on a table whose size is bounded by
rules x days, not by runs.  A rule that runs on every load batch (a hot key
holding a large share of all rows) collapses to one row per day here, with
map-side partial aggregation doing most of the work before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import parse_percent, run_day


def daily_rule_aggregates(results: DataFrame) -> DataFrame:
    """(rule_id, day) -> runs, sum and count of the percentage and of the total.

    NaN and null percentages are skipped, as are null totals; rows without a
    rule id or a day are left out.
    """
    pct = parse_percent()
    return (
        results.where(F.col("rule_id").isNotNull() & F.col("rule_run_dt").isNotNull())
        .groupBy("rule_id", run_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(pct).alias("pct_sum"),
            F.count(pct).alias("pct_n"),
            F.sum("col_tot_cnt").alias("tot_sum"),
            F.count("col_tot_cnt").alias("tot_n"),
        )
    )
