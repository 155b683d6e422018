"""Reports as they stood when they were made, and what late results change in them.

A report of the past knew only the results that were loaded before it ran.
``keep_reports`` stores the rate and volume reports in that state, from daily
sums that every day's loads add to.  ``alert_corrections`` compares the alert
messages of that state with those of today's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.periods import DAY, baseline_periods, date_range, to_date
from vigil.operators.baselines import load_report, rule_day_sums
from vigil.operators.rate import AVERAGES
from vigil.operators.runs import history_between
from vigil.plans import monitor
from vigil.session import small_tasks
from vigil.sources.outbox import done_days, mark_done, write_days
from vigil.sources.tables import Tables
from vigil.streaming.scratch import ensure_checkpoint_dir

REPORTS = "db_name string, table_name string, domain string, current_value double, " + ", ".join(f"{c} double" for c in AVERAGES)


def alert_corrections(t: Tables, first, last=None, digest_hour: int = 0, threshold: float = 50) -> DataFrame:
    """Alert messages that results loaded after ``digest_hour`` of their report day add, take away or change in size.

    ``sent_rows`` is the message's row count when it was sent, ``due_rows`` the
    one it has by now; the side on which there is no message is null.  The
    history is read once: its sums per run day and load serve both sides, for
    all report days.
    """
    a, b = to_date(first), to_date(last or first)
    ensure_checkpoint_dir(t.spark)
    start = baseline_periods(a).biannual_start
    now = t.as_sent(digest_hour)
    now.report_hour = None
    now.sums = rule_day_sums(history_between(t.results_between(start, b - DAY), start, b - DAY), digest_hour).checkpoint()
    sides = {
        name: monitor.daily_alert_outbox(tables, a, b, threshold=threshold).select("kind", "as_of", "group_key", F.col("row_count").alias(f"{name}_rows"))
        for name, tables in (("due", now), ("sent", now.as_sent(digest_hour)))
    }
    sent, due = F.col("sent_rows"), F.col("due_rows")
    change = F.when(sent.isNull(), "missed").when(due.isNull(), "unfounded").when(sent != due, "recount")
    both = sides["sent"].join(sides["due"], ["kind", "as_of", "group_key"], "full")
    return both.withColumn("change", change).where("change is not null").select("kind", "as_of", "group_key", "change", "sent_rows", "due_rows")


def add_loads(t: Tables, store: str, last: dt.date, hour: int) -> list[dt.date]:
    """Add the results loaded before ``hour`` o'clock of ``last`` to the stored daily sums; returns the load days added.

    Each load day is a partition of its own, replaced as a whole, so a load
    that is added twice counts once.  Results that are late lie under the day
    on which they came.
    """
    spark, report = t.spark, load_report(hour)
    done = done_days(spark, store, "sums")
    new = t.results.where(F.col("rule_run_dt").isNotNull())
    if done:
        new = new.where(F.col("loaded_at") >= F.lit(max(done)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour)))
    oldest = new.agg(F.min(report)).first()[0]
    days = [d for d in date_range(min(oldest, last), last) if d not in done] if oldest else []
    if days:
        rows = new.where(report.between(F.lit(days[0]), F.lit(last)))
        with small_tasks(spark):
            write_days(rule_day_sums(rows, hour, report.alias("as_of")).repartition("as_of"), store, "sums", days)
        mark_done(spark, store, "sums", days)
    return days


def read_sums(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily sums of all loads."""
    return spark.read.parquet(f"{store}/kind=sums").drop("as_of")


def keep_reports(t: Tables, store: str, first, last=None, hour: int = 0, rerun: bool = False) -> list[dt.date]:
    """Store the rate and volume reports of every day as they stand at ``hour`` o'clock of it; returns the days written.

    Days that are stored already are left as they are, unless ``rerun`` asks to
    replace them.  A daily call reads the results loaded since the last one,
    yesterday's runs, and the stored sums.
    """
    days = date_range(first, last or first)
    add_loads(t, store, days[-1], hour)
    missing = [d for d in days if rerun or d not in done_days(t.spark, store, "reports")]
    if missing:
        then = t.as_sent(hour)
        then.sums = read_sums(t.spark, store)
        a, b = missing[0], missing[-1]
        rate = monitor.rate_report(then, a, b).select(
            "as_of", F.lit("rate").alias("report"), "db_name", "table_name", "domain", F.col("invalid_percent").alias("current_value"), *AVERAGES
        )
        volume = monitor.volume_baselines(then, a, b).select(
            "as_of", F.lit("volume").alias("report"), "table_name", F.col("today_total_count").cast("double").alias("current_value"),
            F.col("last_week_avg").alias("week_avg"), F.col("last_3_months_avg").alias("quarter_avg"),
        )
        reports = rate.unionByName(volume, allowMissingColumns=True).where(F.col("as_of").isin(missing))
        write_days(reports.repartition("as_of"), store, "reports", missing)
        mark_done(t.spark, store, "reports", missing)
    return missing


def read_reports(spark: SparkSession, store: str, first, last) -> DataFrame:
    """The stored reports of a range of days; ``kind`` is rate or volume."""
    stored = spark.read.schema(f"report string, {REPORTS}, as_of date").parquet(f"{store}/kind=reports")
    return stored.where(F.col("as_of").between(F.lit(to_date(first)), F.lit(to_date(last)))).select(
        "as_of", F.col("report").alias("kind"), "db_name", "table_name", "domain", "current_value", *AVERAGES
    )
