"""Approximate aggregates: distinct counts and quantiles with bounded error.

Both are mergeable sketches computed with partial aggregation, so a hot rule
or a busy day costs one sketch per partition instead of a sort of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import parse_percent, is_partial_failure, run_day

# HLL sketch size (log2 of buckets): relative standard error about 0.8%.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_rules_per_day(results: DataFrame) -> DataFrame:
    """Per day, estimated distinct rules that ran and that partly failed.

    DataSketches HLL keeps an exact coupon list for small sets, so counts in
    the tens are exact; larger counts carry about 0.8% standard error.
    """
    partial_rule = F.when(is_partial_failure(), F.col("rule_id"))
    return (
        results.where(F.col("rule_run_dt").isNotNull())
        .groupBy(run_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.hll_sketch_agg("rule_id", HLL_LG_K).alias("_all"),
            F.hll_sketch_agg(partial_rule, HLL_LG_K).alias("_partial"),
        )
        .select(
            "day",
            "runs",
            F.hll_sketch_estimate("_all").alias("rules_approx"),
            F.hll_sketch_estimate("_partial").alias("partial_rules_approx"),
        )
    )


def pct_quantiles(history: DataFrame) -> DataFrame:
    """Per rule: n and approximate 50th, 90th and 99th percentile of the rate."""
    pct = parse_percent()
    q = F.percentile_approx(pct, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        history.where(F.col("rule_id").isNotNull() & pct.isNotNull())
        .groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("rule_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def volume_quantiles(history: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per checked table: n and approximate quartiles of the checked row count."""
    pairs = metadata.select("rule_id", F.col("src_tbl").alias("table_name")).distinct().where(
        F.col("table_name").isNotNull()
    )
    q = F.percentile_approx("col_tot_cnt", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        history.where(F.col("col_tot_cnt").isNotNull())
        .join(pairs, "rule_id")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("table_name", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


