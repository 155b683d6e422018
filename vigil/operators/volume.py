"""Volume spikes: a table's checked row count against its week and quarter averages.

The measured quantity is ``col_tot_cnt``, the rows a rule checked.  Only rules
flagged exactly 'Y' count.  History starts the day after ``as_of - 3 months``,
so the "three-month" average really covers from that day to the end of last
month.  Tables are grouped by name alone; one name in two databases is one
table.

The averages keep the weights of the classic formulation, which pairs every
history run with every current run of the same rule after both were joined to
the catalogue: a rule run ``k`` times yesterday whose table appears in ``c``
of its ``m`` active catalogue rows weighs each history run ``c * m * k``.
Instead of materialising those pairs (a rule that runs every batch would make
the pair count explode), history is reduced to sums per rule and period and
weighted afterwards, which gives the same means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import round2
from vigil.operators.digest import active_rules
from vigil.operators.rate import baseline_deltas

VOLUME_COLUMNS = ["table_name", "today_total_count", "last_week_avg", "week_diff", "last_3_months_avg", "quarter_diff"]


def volume_baselines(current: DataFrame, baselines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per report day and table: yesterday's max count and the weighted averages.

    ``current`` holds yesterday's runs tagged with ``as_of`` for every report
    day; ``baselines`` the rules' totals as ``baselines_at`` gives them.
    """
    active = active_rules(metadata).select("rule_id", F.col("src_tbl").alias("table_name"))
    per_rule = active.groupBy("rule_id").agg(F.count(F.lit(1)).alias("m"))
    per_table = active.groupBy("rule_id", "table_name").agg(F.count(F.lit(1)).alias("c"))

    today = (
        current.join(per_rule.select("rule_id"), "rule_id", "left_semi")
        .groupBy("rule_id", "as_of")
        .agg(F.count(F.lit(1)).alias("k"), F.max("col_tot_cnt").alias("cur_max"))
    )
    sums = today.join(baselines, ["rule_id", "as_of"])
    weighted = sums.join(per_rule, "rule_id").join(per_table, "rule_id")
    w = (F.col("c") * F.col("m") * F.col("k")).cast("double")

    def wmean(s, n):
        return F.try_divide(F.sum(w * F.col(s).cast("double")), F.sum(w * F.col(n).cast("double")))

    return weighted.groupBy("as_of", "table_name").agg(
        F.max("cur_max").alias("today_total_count"),
        wmean("week_total", "week_runs").alias("last_week_avg"),
        wmean("quarter_total", "quarter_runs").alias("last_3_months_avg"),
    )


def with_raw_diffs(baselines: DataFrame) -> DataFrame:
    """Unrounded differences; a missing average counts as 0."""
    return baseline_deltas(
        baselines, "today_total_count", {"last_week_avg": "week_diff", "last_3_months_avg": "quarter_diff"}
    )


def rounded_report(df: DataFrame) -> DataFrame:
    """Averages and differences rounded to two decimals, halves away from zero."""
    cols = ["last_week_avg", "week_diff", "last_3_months_avg", "quarter_diff"]
    keys = [c for c in ("as_of",) if c in df.columns]
    return df.withColumns({c: round2(F.col(c)) for c in cols}).select(*keys, *VOLUME_COLUMNS)


def volume_report(baselines: DataFrame) -> DataFrame:
    return rounded_report(with_raw_diffs(baselines))


def volume_screen(raw: DataFrame, threshold: float = 1) -> DataFrame:
    """Rows whose unrounded week or quarter difference is strictly above the threshold (rises only)."""
    t = F.lit(threshold)
    return raw.where(F.coalesce((F.col("week_diff") > t) | (F.col("quarter_diff") > t), F.lit(False)))


def volume_spikes(baselines: DataFrame, threshold: float = 1) -> DataFrame:
    """The volume report screened before rounding by one fixed threshold."""
    return rounded_report(volume_screen(with_raw_diffs(baselines), threshold))
