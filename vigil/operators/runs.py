"""Selecting the runs a report is made from.

A report for ``as_of`` looks at the runs of yesterday (``as_of - 1``).  For a
range of report days, each run on day ``d`` belongs to exactly one report,
``as_of = d + 1``, so a whole backfill is one scan with ``as_of`` as a column
instead of one job per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import between_days, run_day, ts_ntz
from vigil.functions.periods import DAY, to_date


def current_runs(results: DataFrame, first, last=None, lag_days: int = 1) -> DataFrame:
    """Runs of ``as_of - lag_days`` for every report day in [first, last], tagged with as_of.

    Adds ``run_date`` (the run's day) and ``as_of`` (the report day).  The day
    condition is a timestamp range, so Parquet row groups outside it are
    skipped.  A lag of 0 reports on the report day itself.
    """
    a = to_date(first)
    b = to_date(last) if last is not None else a
    lag = dt.timedelta(days=lag_days)
    return (
        results.where(between_days(a - lag, b - lag))
        .withColumn("run_date", run_day())
        .withColumn("as_of", F.date_add(F.col("run_date"), lag_days))
    )


def trailing_history(results: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Runs whose day is strictly after ``as_of - months`` (no upper bound), with ``day``."""
    from vigil.functions.periods import add_months

    start = add_months(to_date(as_of), -months) + DAY
    return results.where(F.col("rule_run_dt") >= ts_ntz(start)).withColumn("day", run_day())


def history_between(results: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs whose day lies in [first, last], with ``day`` added."""
    return results.where(between_days(first, last)).withColumn("day", run_day())
