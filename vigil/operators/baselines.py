"""Baselines of many report days at once, as they were known on each of those days.

A result counts in a baseline from the day on which its period takes it in
until the day on which the period has moved past it.  Both days follow from the
day of the run alone: a run of a Tuesday is part of "last week" from the next
Sunday on, for seven days.  A result that is loaded late counts from the day on
which a report first sees it.  So every daily sum of a rule adds to its
periods on one day and leaves them on others, and the baselines of a report day
are the running totals up to that day.  One aggregation and one window per rule
serve any range of report days; for a single day the totals are one row per rule.

Percentages are summed in two parts, multiples of 2**-20 and the small rests.
Sums of the first are exact and rounding in the second is too small to see, so
what leaves a period leaves nothing behind in its total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import parse_percent, run_day
from vigil.functions.periods import col_month_start, col_week_start, to_date

SUMS = ["pct_sum", "pct_rest", "pct_n", "tot_sum", "tot_n"]
GRAIN = float(2**20)
#: Each period with the turns at which days enter and leave it, and the sums that are wanted of it.
PERIODS = [
    ("week", ("week_in", "week_out"), SUMS),
    ("month", ("months_in", "month_out"), SUMS[:3]),
    ("quarter", ("months_in", "quarter_out"), SUMS[:3]),
    ("biannual", ("months_in", "biannual_out"), SUMS[:3]),
    ("volume", ("months_in", "volume_out"), SUMS[3:]),
]


def load_report(hour: int = 0) -> Column:
    """The first report day after a result was loaded, if reports are made at ``hour`` o'clock.

    A result without a load time counts as loaded on the day of its run.
    """
    before = F.col("loaded_at") - F.make_dt_interval(hours=F.lit(hour))
    return F.date_add(F.coalesce(F.to_date(before), run_day()), 1)


def first_report(hour: int = 0) -> Column:
    """The first report day on which a result can count: after its load, and after its run."""
    return F.greatest(load_report(hour), F.date_add(run_day(), 1))


def rule_day_sums(results: DataFrame, hour: int | None = None, *more_keys: Column) -> DataFrame:
    """Sums and counts per rule, run day and first report day that knows the results.

    Without an ``hour`` all results count as known in time.  Null, NaN and
    infinite percentages are skipped, as are null totals; rows without a rule or
    a run time are left out.  A rule that runs on every load batch becomes one row
    per day before any shuffle.
    """
    known = F.date_add(run_day(), 1) if hour is None else first_report(hour)
    pct = F.when(F.abs(parse_percent()) < float("inf"), parse_percent())
    coarse = F.rint(pct * GRAIN) / GRAIN
    return (
        results.where(F.col("rule_id").isNotNull() & F.col("rule_run_dt").isNotNull())
        .groupBy("rule_id", run_day().alias("day"), known.alias("known"), *more_keys)
        .agg(
            F.sum(coarse).alias("pct_sum"), F.sum(pct - coarse).alias("pct_rest"), F.count(pct).alias("pct_n"),
            F.sum("col_tot_cnt").alias("tot_sum"), F.count("col_tot_cnt").alias("tot_n"),
        )
    )


def _turns() -> dict[str, Column]:
    """When a run's day enters and leaves the periods of ``functions.periods``, as report days."""
    day = F.col("day")
    week, month, later = col_week_start(day), col_month_start(day), F.add_months(day, 3)
    return {
        "week_in": F.date_add(week, 7),
        "week_out": F.date_add(week, 14),
        "months_in": F.add_months(month, 1),
        "month_out": F.add_months(month, 2),
        "quarter_out": F.add_months(month, 4),
        "biannual_out": F.add_months(month, 7),
        # Three months on; where that month is too short, the day after its last.
        "volume_out": F.date_add(later, (F.dayofmonth(later) < F.dayofmonth(day)).cast("int")),
    }


def baselines_at(sums: DataFrame, keys: DataFrame, first, last) -> DataFrame:
    """The baselines of every (rule_id, as_of) of ``keys``, report days in [first, last].

    Gives the four mean percentages, and sum and count of the totals of last
    week and of the volume quarter.  ``sums`` are rows of ``rule_day_sums``,
    several for one rule and day if they come from several loads; they should
    cover the half-year before ``first`` through the day before ``last``.
    """
    turns = _turns()
    names = list(turns)
    at = lambda when: F.greatest(when, F.col("known"), F.lit(to_date(first)))
    moves = F.array(*[F.struct(F.lit(i).alias("turn"), at(when).alias("as_of")) for i, when in enumerate(turns.values())])
    question = F.array(F.struct(F.lit(None).cast("int").alias("turn"), F.col("asked").alias("as_of")))
    # Dealt out by rule once; all that follows stays in its partition.
    rows = sums.unionByName(keys.select("rule_id", F.col("as_of").alias("asked")), allowMissingColumns=True).repartition("rule_id")
    moved = rows.select("rule_id", "asked", *SUMS, F.inline(F.when(F.col("asked").isNull(), moves).otherwise(question)))
    moved = moved.where(F.col("as_of") <= F.lit(to_date(last)))

    def change(column: str, enter: str, leave: str) -> Column:
        """How much a period's total changes on a report day."""
        turn, c = F.col("turn"), F.col(column)
        return F.sum(F.when(turn == names.index(enter), c).when(turn == names.index(leave), -c))

    changes = {f"{period}_{c}": change(c, *borders) for period, borders, columns in PERIODS for c in columns}
    per_day = moved.groupBy("rule_id", "as_of").agg(
        F.max("asked").alias("asked"), *[c.alias(name) for name, c in changes.items()]
    )
    so_far = Window.partitionBy("rule_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select("rule_id", "as_of", "asked", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in changes]).where("asked is not null")
    mean = lambda p: F.when(F.col(f"{p}_pct_n") > 0, (F.col(f"{p}_pct_sum") + F.col(f"{p}_pct_rest")) / F.col(f"{p}_pct_n"))
    return totals.select(
        "rule_id", "as_of", *[mean(p).alias(f"{p}_avg") for p in ("week", "month", "quarter", "biannual")],
        F.col("week_tot_sum").alias("week_total"), F.col("week_tot_n").alias("week_runs"),
        F.col("volume_tot_sum").alias("quarter_total"), F.col("volume_tot_n").alias("quarter_runs"),
    )
