"""Checks of the monitor's own inputs: bad measurements, catalogue and owner rows.

These find the rows the analyses silently drop or multiply (orphan results,
conflicting catalogue rows, owner rows routing cannot use) so the teams that
run the rule runners and maintain the catalogue can fix them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import (
    clean_addresses,
    parse_percent,
    is_active,
    normalize_domain,
    on_day,
    parse_threshold,
    run_day,
    strip_ws,
    ts_ntz,
)
from vigil.functions.periods import DAY, to_date


def _problems(checks: list[tuple[str, Column]]) -> Column:
    """The names of the checks that hold, in the given order."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def result_consistency(results: DataFrame) -> DataFrame:
    """Measurement rows whose values are missing or contradict each other."""
    tot, inv, raw = F.col("col_tot_cnt"), F.col("col_invld_cnt"), F.col("col_invld_pct")
    is_num = raw.isNotNull() & ~F.isnan(raw)
    checks = [
        ("null_run_time", F.col("rule_run_dt").isNull()),
        ("null_total", tot.isNull()),
        ("null_invalid", inv.isNull()),
        ("null_percent", raw.isNull()),
        ("nan_percent", F.isnan(raw)),
        ("negative_count", (tot < 0) | (inv < 0)),
        ("invalid_above_total", inv > tot),
        ("percent_out_of_range", is_num & ((raw < 0) | (raw > 100))),
        (
            "percent_mismatch",
            is_num & (tot > 0) & inv.isNotNull() & (F.abs(raw - F.lit(100.0) * inv / tot) > F.lit(0.01)),
        ),
    ]
    return results.withColumn("problems", _problems(checks)).where(F.size("problems") > 0)


def late_results(results: DataFrame, digest_hour: int = 0) -> DataFrame:
    """Per run day, results that landed after the next day's digest ran."""
    day = run_day()
    cutoff = F.timestamp_add("HOUR", F.lit(24 + digest_hour), day.cast("timestamp_ntz"))
    late = F.col("loaded_at") >= cutoff
    pct = parse_percent()
    partial = (pct > 0) & (pct < 100) & (F.col("col_tot_cnt") != 0)
    delay = F.timestamp_diff("MICROSECOND", F.col("rule_run_dt"), F.col("loaded_at")) / F.lit(3.6e9)
    return (
        results.where(F.col("rule_run_dt").isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(late).alias("late_runs"),
            F.count_if(late & F.coalesce(partial, F.lit(False))).alias("late_partial"),
            F.max(delay).alias("max_delay_hours"),
        )
    )


def rerun_summary(results: DataFrame) -> DataFrame:
    """Rules that ran more than once on a day: exact repeats and value spread."""
    measured = F.struct("rule_id", "rule_run_dt", "col_tot_cnt", "col_invld_cnt", "col_invld_pct")
    pct = parse_percent()
    return (
        results.where(F.col("rule_run_dt").isNotNull())
        .groupBy("rule_id", run_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct(measured).alias("distinct_runs"),
            F.min(pct).alias("min_pct"),
            F.max(pct).alias("max_pct"),
        )
        .where(F.col("runs") >= 2)
    )


def orphan_results(results: DataFrame, metadata: DataFrame) -> DataFrame:
    """Rule ids that report results but have no catalogue row."""
    return (
        results.where(F.col("rule_id").isNotNull())
        .groupBy("rule_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(run_day()).alias("first_day"),
            F.max(run_day()).alias("last_day"),
        )
        .join(metadata.select("rule_id"), "rule_id", "left_anti")
    )


def metadata_conflicts(metadata: DataFrame) -> DataFrame:
    """Rules with more than one catalogue row."""
    whole = F.struct(*metadata.columns)
    return (
        metadata.groupBy("rule_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole).alias("distinct_rows"),
            F.array_sort(F.collect_set("data_dmn")).alias("domains"),
            F.array_sort(F.collect_set("is_active_flg")).alias("flags"),
        )
        .where(F.col("rows") >= 2)
    )


def owner_row_problems(owners: DataFrame) -> DataFrame:
    """Owner rows that routing ignores or misreads."""
    parsed = owners.withColumn("_recipients", clean_addresses())
    d = F.col("domain")
    checks = [
        ("null_domain", d.isNull()),
        ("domain_not_upper", d.isNotNull() & ((d != F.upper(d)) | (d != strip_ws(d)))),
        ("bad_threshold", parse_threshold().isNull()),
        ("no_address", F.size("_recipients") == 0),
        (
            "untidy_addresses",
            F.col("tech_owner_email").isNotNull() & (F.col("tech_owner_email") != F.array_join("_recipients", ",")),
        ),
    ]
    return (
        parsed.withColumn("problems", _problems(checks))
        .where(F.size("problems") > 0)
        .select("domain", "table_name", "tech_owner_email", "table_threshold", "problems")
    )


def silent_rules(results: DataFrame, metadata: DataFrame, as_of) -> DataFrame:
    """Active rules that did not run yesterday, with their last run day before as_of."""
    a = to_date(as_of)
    yesterday = a - DAY
    active = metadata.where(is_active()).select("rule_id").distinct()
    ran = results.where(on_day(yesterday)).select("rule_id")
    last = (
        results.where(F.col("rule_run_dt") < ts_ntz(a))
        .groupBy("rule_id")
        .agg(F.max(run_day()).alias("last_run_day"))
    )
    return (
        active.join(ran, "rule_id", "left_anti")
        .join(last, "rule_id", "left")
        .select("rule_id", "last_run_day", F.date_diff(F.lit(yesterday), "last_run_day").alias("days_silent"))
    )


def domain_case_variants(metadata: DataFrame, owners: DataFrame) -> DataFrame:
    """Domain spellings that differ only in case or outer white space."""
    values = metadata.select(F.col("data_dmn").alias("v"), F.lit(1).alias("r"), F.lit(0).alias("o")).unionByName(
        owners.select(F.col("domain").alias("v"), F.lit(0).alias("r"), F.lit(1).alias("o"))
    )
    return (
        values.where(F.col("v").isNotNull())
        .groupBy(F.upper(strip_ws(F.col("v"))).alias("canonical"))
        .agg(
            F.array_sort(F.collect_set("v")).alias("spellings"),
            F.sum("r").cast("bigint").alias("rule_rows"),
            F.sum("o").cast("bigint").alias("owner_rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def ownerless_tables(metadata: DataFrame, owners: DataFrame) -> DataFrame:
    """Checked tables and domains with active rules that no owner row covers."""
    active = metadata.where(is_active() & F.col("src_tbl").isNotNull())
    tables = (
        active.join(owners.select(F.col("table_name").alias("src_tbl")), "src_tbl", "left_anti")
        .groupBy(F.col("src_tbl").alias("name"))
        .agg(F.count_distinct("rule_id").alias("active_rules"))
        .select(F.lit("table").alias("kind"), "name", "active_rules")
    )
    domains = (
        active.select("rule_id", normalize_domain().alias("name"))
        .where(F.col("name").isNotNull())
        .join(owners.select(F.col("domain").alias("name")), "name", "left_anti")
        .groupBy("name")
        .agg(F.count_distinct("rule_id").alias("active_rules"))
        .select(F.lit("domain").alias("kind"), "name", "active_rules")
    )
    return tables.unionByName(domains)
