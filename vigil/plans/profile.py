"""Evaluating quality rules on a monitored table: the producer of rule_results.

A rule is an id, the monitored table it checks and a predicate that is true
for an *invalid* row (a null predicate is not a failure).  All rules of a
table are evaluated in one scan: rows are grouped by (table, day) and every
rule contributes one conditional count to the same aggregation, which Spark
computes partially on each partition before the shuffle.  The grouped row is
then unpivoted into one measurement row per rule with ``inline``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table: str
    invalid: Column


def profile_rules(
    df: DataFrame,
    day: Column,
    rules: list[Rule],
    before: dt.date,
    table: Column | None = None,
) -> DataFrame:
    """One measurement row per rule and per day before ``before`` with rows.

    ``day`` gives each row's date; ``table`` names the monitored table of each
    row when one scan feeds several monitored tables (for example one source
    table split by a flag).  Without ``table`` every rule applies to every row.
    ``rule_run_dt`` is midnight of the day, ``col_invld_pct`` the unrounded
    ``100 * invalid / total``.
    """
    seg = table if table is not None else F.lit(rules[0].table if rules else "")
    scoped = df.select(seg.alias("_table"), day.cast("date").alias("_day"), *[
        (F.coalesce(r.invalid, F.lit(False)) & (seg == F.lit(r.table) if table is not None else F.lit(True))).alias(
            f"_r{i}"
        )
        for i, r in enumerate(rules)
    ]).where(F.col("_day") < F.lit(before))
    grouped = scoped.groupBy("_table", "_day").agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(f"_r{i}")).alias(f"_n{i}") for i in range(len(rules))]
    )
    cells = F.array(
        *[
            F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.table).alias("t"), F.col(f"_n{i}").alias("n"))
            for i, r in enumerate(rules)
        ]
    )
    mine = F.filter(cells, lambda c: c["t"] == F.col("_table")) if table is not None else cells
    rows = grouped.select("_day", "_total", F.inline(mine))
    return rows.select(
        "rule_id",
        F.col("_day").cast("timestamp_ntz").alias("rule_run_dt"),
        F.col("_total").cast("bigint").alias("col_tot_cnt"),
        F.col("n").cast("bigint").alias("col_invld_cnt"),
        (F.lit(100) * F.col("n")).cast("double").__truediv__(F.col("_total").cast("double")).alias("col_invld_pct"),
    )
