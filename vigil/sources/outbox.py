"""Writing dated output partitions: the outbox and dated report tables.

Each (kind, as_of) is its own directory, ``<path>/kind=<kind>/as_of=<date>``,
written in overwrite mode.  A rerun therefore replaces exactly its own
partition, an empty rerun leaves it empty, and other days are untouched.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigil.functions.periods import to_date


def partition_path(path: str, kind: str, as_of) -> str:
    return os.path.join(path, f"kind={kind}", f"as_of={to_date(as_of).isoformat()}")


def write_partition(df: DataFrame, path: str, kind: str, as_of) -> None:
    """Replace one (kind, as_of) partition with the rows of ``df`` for that day."""
    day = to_date(as_of)
    rows = df.where(F.col("as_of") == F.lit(day)) if "as_of" in df.columns else df
    if "kind" in rows.columns:
        rows = rows.where(F.col("kind") == F.lit(kind)).drop("kind")
    rows.drop("as_of").write.mode("overwrite").parquet(partition_path(path, kind, day))


def write_outbox(messages: DataFrame, path: str, kind: str, as_of) -> None:
    """Store one run's messages of one kind; see ``write_partition``."""
    write_partition(messages, path, kind, as_of)


def write_days(df: DataFrame, path: str, kind: str, days: list[dt.date]) -> None:
    """Replace the partitions of many days in one job, clearing days without rows.

    Days with rows are written with dynamic partition overwrite, which replaces
    only the partitions present in the data.  Partitions that exist for days
    without rows are then emptied, so a rerun of a range leaves no stale day.
    """
    written = Observation()
    rows = (df.drop("kind") if "kind" in df.columns else df).observe(written, F.collect_set("as_of").alias("days"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(os.path.join(path, f"kind={kind}"))
    )
    present = set(written.get["days"])
    empty = df.sparkSession.createDataFrame([], df.drop("kind", "as_of").schema)
    for day in days:
        if day not in present and path_exists(df.sparkSession, partition_path(path, kind, day)):
            empty.write.mode("overwrite").parquet(partition_path(path, kind, day))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def done_days(spark: SparkSession, path: str, kind: str) -> set[dt.date]:
    """Days recorded as complete in the progress log of ``path``."""
    log = os.path.join(path, "_progress", f"kind={kind}")
    if not path_exists(spark, log):
        return set()
    rows = spark.read.schema("as_of date").parquet(log).select("as_of").distinct().collect()
    return {r["as_of"] for r in rows}


def mark_done(spark: SparkSession, path: str, kind: str, days: list[dt.date]) -> None:
    """Record days as complete, after their partitions were committed."""
    if not days:
        return
    log = os.path.join(path, "_progress", f"kind={kind}")
    spark.createDataFrame([(d,) for d in days], "as_of date").write.mode("append").parquet(log)
