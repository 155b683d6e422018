"""Reports as numbered lists, ready to export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.rate import REPORT_KEYS
from vigil.streaming.scratch import ensure_checkpoint_dir

#: monotonically_increasing_id holds the partition above this many bits and the row below them.
ROW_BITS = 33


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position`` 1..n in ascending order, nulls first.

    The rows are sorted over many tasks.  Only one count per partition passes
    through a single window; it gives each partition its first position.  The
    sorted rows are checkpointed, because a second sort could cut the
    partitions elsewhere.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_at", ROW_BITS))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    row = F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.join(F.broadcast(starts), "_part").select((F.col("_before") + row + 1).alias("position"), *rows.columns)


def order_by_run_date(report: DataFrame) -> DataFrame:
    """Rate reports by run date, then database, table and domain."""
    return numbered(report, "run_date", *REPORT_KEYS)


def order_by_table(report: DataFrame) -> DataFrame:
    """Volume reports by table, each table's days together."""
    return numbered(report, "table_name", "as_of")
