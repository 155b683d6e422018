"""A Spark session configured for the monitor's jobs.

Settings that matter at scale:

* adaptive execution re-plans joins at run time, turning sort-merge joins
  with a small side (the catalogue, the owners, aggregated baselines) into
  broadcast joins once the real size is known, and splitting skewed
  partitions (a rule that runs on every load batch);
* the broadcast threshold bounds what may be broadcast; larger sides use a
  sort-merge join, so nothing unbounded is sent to every executor;
* the RocksDB state store keeps streaming state (payloads already loaded,
  per-key aggregates) off the JVM heap.

Sizing: the largest shuffled frames are per-rule daily aggregates, about
rules x days rows of ~60 bytes, so ``spark.sql.shuffle.partitions`` of
rules x days / 2,000,000 keeps partitions near 128 MB; adaptive execution
coalesces the smaller shuffles of a single report day.  File scans use
``spark.sql.files.maxPartitionBytes`` (128 MB by default) and read only the
day range a report needs when the results are stored in time order or
partitioned by run day.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of intermediate tables once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Results that are summed up in one task.
TASK_ROWS = 500_000


def build_session(app: str = "vigil", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the monitor's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0, size: int = 16 << 20) -> Iterator[None]:
    """Let tasks of the jobs run inside read about ``size`` bytes each, of files and of shuffled rows.

    Sums per rule and day take many times the memory of the compressed rows
    they are made from, so tasks of the usual 128 MB would need gigabytes.
    ``rows`` tells how many results there are: shuffles then have a partition
    for every ``TASK_ROWS`` of them, as a fixed number of partitions would grow
    with the history.
    """
    partitions = "spark.sql.shuffle.partitions"
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {name: spark.conf.get(name, None) for name in (*sizes, partitions)}
    for name in sizes:
        spark.conf.set(name, str(size))
    spark.conf.set(partitions, str(max(int(spark.conf.get(partitions)), -(-rows // TASK_ROWS))))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
