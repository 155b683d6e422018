"""Rate-spike alerts raised as runs arrive.

Each arriving run is compared with baselines built from every result loaded
before it: results of earlier micro-batches come from the job's own per-rule
daily aggregate deltas (one folder per batch id, summed when a batch
arrives); results earlier in the same batch come from a running sum per rule
and calendar cell in ``loaded_at`` order.  So the alerts do not depend on
where batch boundaries fall.  Alerts and deltas are written per batch id in overwrite
mode, so a replayed batch rewrites the same files and never counts twice.
The deltas are small (one row per rule and day touched) and are summed into
a snapshot every few batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import rate as rt
from vigil.operators.aggregates import daily_rule_aggregates
from vigil.sources.outbox import path_exists
from vigil.functions.columns import parse_percent, run_day

DAILY_SCHEMA = "rule_id bigint, day date, runs bigint, pct_sum double, pct_n bigint, tot_sum bigint, tot_n bigint"

#: About how many runs of a batch one task compares with what came before.
PART_RUNS = 200_000

_SUMS = ("runs", "pct_sum", "pct_n", "tot_sum", "tot_n")


def _snapshot_before(spark: SparkSession, snapshots: str, batch_id: int) -> int | None:
    """The newest snapshot covering only batches before ``batch_id``."""
    done = os.path.join(snapshots, "_done")
    if not path_exists(spark, done):
        return None
    return spark.read.parquet(done).where(F.col("upto") < batch_id).agg(F.max("upto")).first()[0]


def _known_daily(spark: SparkSession, deltas: str, batch_id: int, snapshots: str | None = None) -> DataFrame:
    """Per-rule daily sums of every batch before ``batch_id``.

    Starts from the newest snapshot older than the batch (if any) and adds the
    deltas after it, so a replayed batch sees exactly what it saw the first time.
    """
    if not path_exists(spark, deltas):
        return spark.createDataFrame([], DAILY_SCHEMA)
    log = spark.read.schema(DAILY_SCHEMA + ", batch_id bigint").parquet(deltas).where(F.col("batch_id") < batch_id)
    upto = _snapshot_before(spark, snapshots, batch_id) if snapshots else None
    parts = log.drop("batch_id")
    if upto is not None:
        snap = spark.read.schema(DAILY_SCHEMA).parquet(os.path.join(snapshots, f"upto={upto}"))
        parts = snap.unionByName(log.where(F.col("batch_id") > upto).drop("batch_id"))
    return parts.groupBy("rule_id", "day").agg(*[F.sum(c).alias(c) for c in _SUMS])


def _snapshot(spark: SparkSession, deltas: str, snapshots: str, batch_id: int) -> None:
    """Sum the deltas of batches up to ``batch_id`` into a snapshot, then record it."""
    _known_daily(spark, deltas, batch_id + 1, snapshots).write.mode("overwrite").parquet(
        os.path.join(snapshots, f"upto={batch_id}")
    )
    spark.createDataFrame([(batch_id,)], "upto bigint").write.mode("append").parquet(os.path.join(snapshots, "_done"))


def arrival_baselines(runs: DataFrame, known_daily: DataFrame) -> DataFrame:
    """Baselines per run from earlier batches plus rows of this batch loaded before it.

    ``runs`` holds the batch's rows with ``run_id``, ``as_of`` and ``run_date``.
    Runs and earlier sums are dealt out by rule once, in as many parts as the
    batch needs; only then is each run spread over its calendar cells.
    """
    spark, pct = runs.sparkSession, parse_percent()
    arrived = runs.where(F.col("rule_id").isNotNull()).select(
        "rule_id", "run_id", "as_of", "loaded_at", F.col("run_date").alias("day"), pct.alias("s"), pct.isNotNull().cast("bigint").alias("n")
    )
    known = known_daily.select("rule_id", "day", F.col("pct_sum").alias("s"), F.col("pct_n").alias("n"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), runs.count() // PART_RUNS + 1)
    rows = arrived.unionByName(known, allowMissingColumns=True).repartition(parts, "rule_id")
    adds = [cell.withField("k", F.lit(None).cast("int")) for cell in rt.day_cells(F.col("day"))]
    asks = rt.baseline_cells(F.col("as_of"))
    cells = rows.select(
        "rule_id", "run_id", "loaded_at", "s", "n", F.inline(F.when(F.col("run_id").isNull(), F.array(*adds)).otherwise(F.array(*adds, *asks)))
    )
    # Sums of earlier batches come first; runs ask before rows loaded at the same instant, so only strictly earlier rows count.
    w = (
        Window.partitionBy("rule_id", "kind", "start")
        .orderBy(F.col("run_id").isNotNull(), "loaded_at", F.col("k").isNull())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    so_far = lambda c, none: F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col(c))).over(w), none).alias(c)
    asked = cells.select("rule_id", "run_id", "k", so_far("s", F.lit(0.0)), so_far("n", F.lit(0))).where("k is not null")
    return rt.cell_means(asked, ["rule_id", "run_id"])


def start_rate_spike_alerts(
    stream: DataFrame,
    metadata: DataFrame,
    alerts_path: str,
    state_path: str,
    checkpoint_path: str,
    threshold: float = 50,
    available_now: bool = True,
    snapshot_every: int = 50,
):
    """Start the alerting query over a stream of loaded ``rule_results`` rows.

    Every ``snapshot_every`` batches the deltas are summed into a snapshot, so
    the work per batch does not grow with the number of batches.
    """
    spark = stream.sparkSession
    deltas = os.path.join(state_path, "daily_deltas")
    snapshots = os.path.join(state_path, "daily_snapshots")
    details = rt.table_details(metadata)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        runs = (
            batch.where(F.col("rule_run_dt").isNotNull())
            .withColumn("run_date", run_day())
            .withColumn("as_of", F.date_add("run_date", 1))
            .withColumn("run_id", F.monotonically_increasing_id())
            .persist()
        )
        baselines = arrival_baselines(runs, _known_daily(spark, deltas, batch_id, snapshots))
        flagged = rt.rate_comparison(runs, details, baselines, threshold, on=["run_id"]).where("spiking")
        flagged.drop("spiking", "run_id").write.mode("overwrite").parquet(os.path.join(alerts_path, f"batch_id={batch_id}"))
        daily_rule_aggregates(batch).write.mode("overwrite").parquet(os.path.join(deltas, f"batch_id={batch_id}"))
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            _snapshot(spark, deltas, snapshots, batch_id)
        runs.unpersist()
        batch.unpersist()

    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
