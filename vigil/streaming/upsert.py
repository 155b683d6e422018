"""Keyed aggregate tables kept current from a stream of loaded results.

A streaming aggregation keeps one state row per key (for example rule and
day) in Spark's checkpointed state store, so late rows update their old key
and nothing is counted twice after a restart.  Each micro-batch's updated keys
are written to ``<table>/batch_id=<n>`` in overwrite mode, so replaying a
batch after a failure rewrites the same files.  Reading the table takes, per
key, the row of the latest batch: an upsert log with latest-wins reads.

Every batch also records the range of ``loaded_at`` it merged in
``<table>/_merged``.  ``compact`` writes the current table as a snapshot;
later reads take the snapshot plus the batches after it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.outbox import path_exists
from vigil.sources.schemas import RULE_RESULTS


def read_results_stream(
    spark: SparkSession, results_path: str, max_files_per_trigger: int | None = None, file_filter: str | None = None
) -> DataFrame:
    reader = spark.readStream.schema(RULE_RESULTS)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(results_path)


def start_keyed_upsert(
    stream: DataFrame,
    keys: list[str | Column],
    aggs: list[Column],
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Maintain ``groupBy(keys).agg(aggs)`` of the stream as an upsert log."""
    has_loaded_at = "loaded_at" in stream.columns
    extra = []
    if has_loaded_at:
        # State covers a key's whole life; ordering by batch time first leaves the latest batch's range.
        stream = stream.withColumn("_batch", F.unix_micros(F.current_timestamp()))
        extra = [
            F.min(F.struct((-F.col("_batch")).alias("batch"), F.isnull("loaded_at").alias("unknown"), "loaded_at")).alias("_lo"),
            F.max(F.struct("_batch", "loaded_at")).alias("_hi"),
        ]
    aggregated = stream.groupBy(*keys).agg(*aggs, *extra)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(table_path, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(folder)
        if has_loaded_at:  # read from the written rows, so that the batch is computed once
            rows = batch.sparkSession.read.schema(batch.schema).parquet(folder)
            span = rows.agg(F.min("_lo.loaded_at").alias("loaded_from"), F.max("_hi.loaded_at").alias("loaded_to"))
            span.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                os.path.join(table_path, "_merged", f"batch_id={batch_id}")
            )

    w = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _latest_snapshot(spark: SparkSession, table_path: str) -> int | None:
    folder = os.path.join(table_path, "_snapshots")
    if not path_exists(spark, folder):
        return None
    marks = spark.read.parquet(os.path.join(folder, "_done")).agg(F.max("upto")).first()[0]
    return marks


def read_latest(spark: SparkSession, table_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current table: for each key, the values written by its latest batch.

    When a snapshot exists, only batches after it are read; partition pruning
    on ``batch_id`` skips the older batch folders entirely.
    """
    upto = _latest_snapshot(spark, table_path)
    log = spark.read.parquet(table_path)
    if upto is not None:
        snap = spark.read.parquet(os.path.join(table_path, "_snapshots", f"upto={upto}")).withColumn(
            "batch_id", F.lit(upto)
        )
        log = snap.unionByName(log.where(F.col("batch_id") > upto).select(*snap.columns))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def compact(spark: SparkSession, table_path: str, keys: list[str], values: list[str]) -> int:
    """Write the current table as a snapshot so later reads skip the batches it covers.

    The snapshot is written first and recorded afterwards, so a stop in between
    leaves the previous snapshot in use.  Returns the last batch id covered.
    """
    upto = spark.read.parquet(table_path).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    current = read_latest(spark, table_path, keys, values)
    current.write.mode("overwrite").parquet(os.path.join(table_path, "_snapshots", f"upto={upto}"))
    spark.createDataFrame([(int(upto),)], "upto bigint").write.mode("append").parquet(
        os.path.join(table_path, "_snapshots", "_done")
    )
    return int(upto)
