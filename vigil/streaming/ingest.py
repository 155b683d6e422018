"""Continuous load of the runner feed into rule_results.

Two streaming queries read the feed in arrival order:

* valid messages go through a streaming aggregation keyed by payload text.
  Its checkpointed state keeps, per payload, the earliest arrival and the
  first and latest micro-batch time (``current_timestamp()`` is the batch
  time in a stream).  In update mode every payload seen in a batch is
  emitted; it is new exactly when its first and latest batch times are equal,
  and only new payloads are written, stamped with their earliest arrival.  So
  a redelivery in a later batch is dropped and copies inside one batch load
  once.  Each batch is a load of its own, named after the checkpoint folder
  and the batch number, so a replayed batch replaces itself;
* invalid messages go, stateless, to the quarantine table with Spark's
  exactly-once file sink.

Everything runs in the JVM; the state grows with the number of distinct
payloads and is meant for the RocksDB state store provider.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.feed import parse_feed, quarantine
from vigil.sources.outbox import path_exists
from vigil.sources.results import write_results
from vigil.sources.schemas import RESULT_FEED, RULE_RESULTS

_VALUES = ["rule_id", "rule_run_dt", "col_tot_cnt", "col_invld_cnt", "col_invld_pct"]
_QUARANTINE_SCHEMA = "msg_id bigint, runner string, received_at timestamp_ntz, payload string, reason string"


def start_feed_ingest(
    spark: SparkSession,
    feed_path: str,
    results_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_filter: str | None = None,
):
    """Start the load and quarantine queries; returns both streaming queries.

    ``feed_path`` is a folder of feed files; ``file_filter`` optionally keeps
    only matching file names.
    """
    reader = spark.readStream.schema(RESULT_FEED)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parse_feed(reader.parquet(feed_path))

    valid = parsed.where(F.col("reason").isNull()).withColumn("_batch_time", F.current_timestamp())
    seen = valid.groupBy("payload").agg(
        F.min("received_at").alias("loaded_at"),
        F.min("_batch_time").alias("_first_batch"),
        F.max("_batch_time").alias("_last_batch"),
        *[F.any_value(c).alias(c) for c in _VALUES],
    )

    stream = hashlib.sha256(checkpoint_path.rstrip("/").encode()).hexdigest()[:12]

    def write_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select(*_VALUES, "loaded_at")
        write_results(new, results_path, f"stream-{stream}-{batch_id}")

    def trigger(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")

    loaded = trigger(
        seen.writeStream.outputMode("update")
        .foreachBatch(write_new)
        .option("checkpointLocation", os.path.join(checkpoint_path, "loaded"))
    ).start()
    bad = trigger(
        quarantine(parsed)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", os.path.join(checkpoint_path, "quarantine"))
    ).start()
    return loaded, bad


def read_loaded(spark: SparkSession, results_path: str) -> DataFrame:
    """The loaded rows of every batch."""
    if not path_exists(spark, results_path):
        return spark.createDataFrame([], RULE_RESULTS)
    return spark.read.schema(RULE_RESULTS).parquet(results_path).select(*[f.name for f in RULE_RESULTS.fields])


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(quarantine_path)
