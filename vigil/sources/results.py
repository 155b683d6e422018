"""Writing measurements into rule_results.

The table is a folder of loads: ``load_id=<name>/run_day=<date>``.  The
profiler, the batch load and the continuous load all write this layout, so
they can share a day.  Writing a load again replaces that load alone, on all
its days; reports read the folder as one table.

Many small loads can be merged into one.  The merged load becomes visible, and
the loads in it invisible, with one small file in the table's log, so a reader
sees every row once at any time.  A merge that stops before that leaves a
folder that nobody reads.  Invisible loads stay on disk for readers that
started before the merge; writing one of them again changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import run_day
from vigil.sources.outbox import path_exists
from vigil.sources.schemas import RULE_RESULTS

MERGED = "merged-"
#: What the files of a load hold besides the results: a feed message's key and, once merged, the load that brought the row.
STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RULE_RESULTS)}, payload_key string, brought_by string, load_id string, run_day date"


def has_plain_files(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files lie directly in a folder, outside any load."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "*.parquet"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def write_results(rows: DataFrame, path: str, load_id: str) -> None:
    """Write one load of measurements, replacing an earlier attempt at it.

    Spark's readers skip plain files beside partition folders, so a table that
    still has some is refused; move them into ``load_id=<name>`` first.
    """
    if has_plain_files(rows.sparkSession, path):
        raise ValueError(f"{path} holds files outside load_id= folders, which readers would skip")
    dated = rows.withColumn("run_day", run_day())
    # Rebalancing gives few files per day and still splits a day that is too large for one.
    dated.hint("rebalance", F.col("run_day")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run_day").parquet(
        os.path.join(path, f"load_id={load_id}")
    )


def write_loads(rows: DataFrame, path: str, load_id: Column) -> None:
    """Write several loads in one job, told apart by a column; see ``write_results``."""
    dated = rows.withColumns({"load_id": load_id, "run_day": run_day()})
    dated.repartition("load_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id", "run_day").parquet(path)


def visible(spark: SparkSession, path: str) -> Column:
    """Which loads of a table make up its rows at this moment."""
    log = os.path.join(path, "_merges")
    merges = spark.read.schema("load_id string, replaced array<string>").parquet(log).collect() if path_exists(spark, log) else []
    load = F.col("load_id").cast("string")
    replaced = {old for m in merges for old in m["replaced"]}
    return ~load.isin(*replaced) & (~load.startswith(MERGED) | load.isin(*[m["load_id"] for m in merges]))


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """All results of a table of loads, with ``load_id``, ``run_day`` and the load that brought each row."""
    stored = spark.read.schema(STORED).parquet(path)
    return stored.where(visible(spark, path)).withColumn("brought_by", F.coalesce("brought_by", "load_id"))


def merge_loads(spark: SparkSession, path: str) -> str | None:
    """Merge all loads of a table into one with few files per run day; returns its name, or None if there is nothing to merge."""
    rows = read_loads(spark, path)
    loads = sorted(r["load_id"] for r in rows.select("load_id").distinct().collect())
    if len(loads) < 2:
        return None
    merged = f"{MERGED}{uuid.uuid4().hex}"
    kept = rows.where(F.col("load_id").isin(loads)).drop("load_id", "run_day")
    write_results(kept, path, merged)
    record = spark.createDataFrame([(merged, loads)], "load_id string, replaced array<string>")
    record.coalesce(1).write.mode("append").parquet(os.path.join(path, "_merges"))
    return merged


def loads_by_day(rows: DataFrame) -> DataFrame:
    """What a table of loads holds of each run day; rows without a run time come under a null day."""
    return rows.groupBy("run_day").agg(
        F.countDistinct("brought_by").alias("loads"),
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct(F.struct(*RULE_RESULTS.names)).alias("distinct_runs"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
