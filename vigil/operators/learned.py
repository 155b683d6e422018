"""Baselines learned from each rule's or table's own history.

Fixed calendar baselines treat every rule alike.  These learn what is normal
per rule or table:

* spike scores: a robust z-score of yesterday's rate against the rule's
  half-year median and median absolute deviation (both as sketches, so a rule
  with many runs costs one sketch per partition);
* volume forecasts: each day's row count against the mean and spread of the
  same weekday over the previous eight weeks, which follows weekly seasonality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import parse_percent

# Scale factor that makes the median absolute deviation estimate a standard deviation.
MAD_SCALE = 1.4826
# Robust z-scores above this are unusual (a common cut-off for modified z-scores).
UNUSUAL_SCORE = 3.5
# Smallest spread in percentage points, so a rule that never varied does not divide by zero.
MIN_PCT_SPREAD = 0.5
ACCURACY = 10000


def spike_scores(current: DataFrame, history: DataFrame) -> DataFrame:
    """Score each current run against its rule's history.

    ``current`` holds yesterday's runs tagged with ``as_of``; ``history`` the
    rule's runs before yesterday over the learning window.
    """
    values = history.select("rule_id", parse_percent().alias("v")).where(F.col("v").isNotNull() & F.col("rule_id").isNotNull())
    med = values.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("history_runs"), F.percentile_approx("v", 0.5, ACCURACY).alias("median_pct")
    )
    mad = (
        values.join(med, "rule_id")
        .groupBy("rule_id")
        .agg(F.percentile_approx(F.abs(F.col("v") - F.col("median_pct")), 0.5, ACCURACY).alias("mad_pct"))
    )
    runs = current.where(F.col("rule_id").isNotNull()).select(
        "as_of", "rule_id", "rule_run_dt", parse_percent().alias("invalid_percent")
    )
    spread = F.greatest(F.lit(MAD_SCALE) * F.col("mad_pct"), F.lit(MIN_PCT_SPREAD))
    score = F.abs(F.col("invalid_percent") - F.col("median_pct")) / spread
    return (
        runs.join(med, "rule_id", "left")
        .join(mad, "rule_id", "left")
        .withColumn("score", score)
        .withColumn("unusual", F.coalesce(F.col("score") > F.lit(UNUSUAL_SCORE), F.lit(False)))
        .select("as_of", "rule_id", "rule_run_dt", "invalid_percent", "history_runs", "median_pct", "mad_pct", "score", "unusual")
    )


# Weeks of same-weekday history behind each forecast, and the cut-off in spreads.
FORECAST_WEEKS = 8
FORECAST_SIGMAS = 3.0


def volume_forecast(daily_volume: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Per table and day: the count, its same-weekday forecast and whether it is far off.

    ``daily_volume`` has ``table_name``, ``day`` and ``max_total`` (the day's
    checked row count reported by the table's rules).
    """
    dayno = F.datediff(F.col("day"), F.lit("1970-01-01"))
    w = (
        Window.partitionBy("table_name", F.dayofweek("day"))
        .orderBy(dayno)
        .rangeBetween(-7 * FORECAST_WEEKS, -7)
    )
    x = F.col("max_total").cast("double")
    out = daily_volume.where(F.col("max_total").isNotNull()).select(
        "table_name",
        "day",
        F.col("max_total").alias("row_count"),
        F.avg(x).over(w).alias("forecast"),
        F.stddev_samp(x).over(w).alias("spread"),
        F.count(x).over(w).alias("weeks"),
    )
    far = F.abs(F.col("row_count") - F.col("forecast")) > F.lit(FORECAST_SIGMAS) * F.greatest(
        F.col("spread"), F.lit(1.0)
    )
    return out.withColumn("outside", F.coalesce((F.col("weeks") >= min_weeks) & far, F.lit(False)))
