"""Named jobs: each takes a Spark session and a source and returns a DataFrame.

A source is a directory of ``<table>.parquet`` files or ``catalog:<database>``
(see ``vigil.sources.tables``).  Report days, thresholds, environment and
message links are keyword arguments; nothing reads the wall clock.  Jobs that
report on one day return their report columns without ``as_of``; range jobs
keep it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import strip_ws
from vigil.functions.periods import baseline_periods, to_date
from vigil.operators import approx, checks, feed, graph, learned, ordering, routing, series
from vigil.operators import digest as dg
from vigil.operators import rate as rt
from vigil.operators.runs import current_runs, history_between
from vigil.operators.render import Links
from vigil.plans import corrections, monitor, outputs
from vigil.sources.results import loads_by_day, merge_loads, read_loads, write_loads
from vigil.sources.tables import Tables
from vigil.streaming.scratch import fresh_dir

DEFAULT_AS_OF = dt.date(2026, 6, 12)


def _one_day(df: DataFrame) -> DataFrame:
    return df.drop("as_of")


# Digest


def partial_failures(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dg.partial_failures(Tables(spark, source).results, as_of)


def active_domains(spark: SparkSession, source: str) -> DataFrame:
    return dg.active_domains(Tables(spark, source).metadata)


def invalid_digest(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, domain: str | None = None) -> DataFrame:
    return _one_day(monitor.digest(Tables(spark, source), as_of, domain=domain))


def domain_recipients(spark: SparkSession, source: str) -> DataFrame:
    return routing.domain_recipients(Tables(spark, source).owners)


def findings_per_domain(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(dg.findings_per_domain(monitor.digest(Tables(spark, source), as_of)))


def digest_ranking(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(monitor.digest_ranking(Tables(spark, source), as_of))


def digest_messages(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, env: str = "DEV", links: Links = Links()
) -> DataFrame:
    return monitor.digest_messages(Tables(spark, source), as_of, env=env, links=links)


def unrouted_digest_domains(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source)
    unrouted = monitor.digest_messages(t, as_of).where(F.size("recipients") == 0).select(
        F.col("group_key").alias("domain"), "row_count"
    )
    spellings = t.owners.where(F.col("domain").isNotNull()).select(
        F.upper(strip_ws(F.col("domain"))).alias("canon"), F.col("domain").alias("spelling")
    )
    near = (
        unrouted.join(spellings, unrouted["domain"] == spellings["canon"])
        .where(F.col("spelling") != F.col("domain"))
        .groupBy(unrouted["domain"])
        .agg(F.array_sort(F.collect_set("spelling")).alias("owner_spellings"))
    )
    return unrouted.join(near, "domain", "left").select(
        "domain", "row_count", F.coalesce("owner_spellings", routing.empty_recipients()).alias("owner_spellings")
    )


def fully_failed_runs(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(monitor.fully_failed_runs(Tables(spark, source), as_of))


# Rate


def rate_baselines(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(monitor.rate_baselines(Tables(spark, source), as_of)).select("rule_id", *rt.AVERAGES)


def table_details(spark: SparkSession, source: str) -> DataFrame:
    return rt.table_details(Tables(spark, source).metadata)


def rate_comparison(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, threshold: float = 50) -> DataFrame:
    return _one_day(monitor.rate_comparison(Tables(spark, source), as_of, threshold=threshold))


def rate_report(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(monitor.rate_report(Tables(spark, source), as_of))


def rate_spikes(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, threshold: float = 50) -> DataFrame:
    return _one_day(monitor.rate_spikes(Tables(spark, source), as_of, threshold=threshold))


def rate_spikes_table_gate(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, threshold: float = 50) -> DataFrame:
    return _one_day(rt.table_gate(monitor.rate_report(Tables(spark, source), as_of), threshold))


def rate_spike_rules(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, threshold: float = 50) -> DataFrame:
    return _one_day(monitor.rate_spike_rules(Tables(spark, source), as_of, threshold=threshold))


def rate_messages(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, env: str = "DEV", links: Links = Links(), threshold: float = 50
) -> DataFrame:
    return monitor.rate_messages(Tables(spark, source), as_of, env=env, links=links, threshold=threshold)


def unrouted_rate_spikes(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, threshold: float = 50) -> DataFrame:
    return _one_day(monitor.unrouted_rate_spikes(Tables(spark, source), as_of, threshold=threshold))


# Volume


def volume_baselines(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(monitor.volume_baselines(Tables(spark, source), as_of))


def volume_report(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(monitor.volume_report(Tables(spark, source), as_of))


def volume_spikes(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, threshold: float = 1) -> DataFrame:
    return _one_day(monitor.volume_spikes(Tables(spark, source), as_of, threshold=threshold))


def owner_thresholds(spark: SparkSession, source: str) -> DataFrame:
    return routing.owner_thresholds(Tables(spark, source).owners)


def volume_recipients(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(monitor.volume_recipients(Tables(spark, source), as_of))


def volume_messages(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, env: str = "DEV", links: Links = Links()
) -> DataFrame:
    return monitor.volume_messages(Tables(spark, source), as_of, env=env, links=links)


# The daily run


def daily_alert_outbox(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, env: str = "DEV", links: Links = Links(), threshold: float = 50
) -> DataFrame:
    return monitor.daily_alert_outbox(Tables(spark, source), as_of, env=env, links=links, threshold=threshold)


def outbox_by_recipient(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, env: str = "DEV") -> DataFrame:
    return _one_day(monitor.outbox_by_recipient(monitor.daily_alert_outbox(Tables(spark, source), as_of, env=env)))


def recipient_alert_load(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_day(monitor.recipient_alert_load(monitor.daily_alert_outbox(Tables(spark, source), as_of)))


# Checks of the inputs


def result_consistency(spark: SparkSession, source: str) -> DataFrame:
    return checks.result_consistency(Tables(spark, source).results)


def late_results(spark: SparkSession, source: str, digest_hour: int = 0) -> DataFrame:
    return checks.late_results(Tables(spark, source).results, digest_hour)


def rerun_summary(spark: SparkSession, source: str) -> DataFrame:
    return checks.rerun_summary(Tables(spark, source).results)


def orphan_results(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return checks.orphan_results(t.results, t.metadata)


def metadata_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return checks.metadata_conflicts(Tables(spark, source).metadata)


def owner_row_problems(spark: SparkSession, source: str) -> DataFrame:
    return checks.owner_row_problems(Tables(spark, source).owners)


def silent_rules(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source)
    return checks.silent_rules(t.results, t.metadata, as_of)


def domain_case_variants(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return checks.domain_case_variants(t.metadata, t.owners)


def ownerless_tables(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return checks.ownerless_tables(t.metadata, t.owners)


def owner_groups(spark: SparkSession, source: str) -> DataFrame:
    return graph.owner_groups(Tables(spark, source).owners)


# Daily series


def table_daily_volume(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return series.table_daily_volume(t.results, t.metadata)


def rule_daily_series(spark: SparkSession, source: str) -> DataFrame:
    return series.rule_daily_series(Tables(spark, source).results)


def domain_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return series.domain_daily_summary(t.results, t.metadata)


def quality_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return series.quality_scorecard(t.results, t.metadata)


# Approximate aggregates


def approx_distinct_rules_per_day(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_distinct_rules_per_day(Tables(spark, source).results)


def approx_pct_quantiles(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = baseline_periods(as_of)
    hist = history_between(Tables(spark, source).results, p.biannual_start, p.yesterday)
    return approx.pct_quantiles(hist)


def approx_volume_quantiles(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = baseline_periods(as_of)
    t = Tables(spark, source)
    hist = history_between(t.results, p.as_of - dt.timedelta(days=90), p.yesterday)
    return approx.volume_quantiles(hist, t.metadata)


# History ranges


def digest_history(
    spark: SparkSession,
    source: str,
    first=dt.date(2025, 1, 2),
    last=DEFAULT_AS_OF,
    env: str = "DEV",
    links: Links = Links(),
) -> DataFrame:
    return monitor.digest_messages(Tables(spark, source), first, last, env=env, links=links)


def rate_report_history(spark: SparkSession, source: str, first=dt.date(2025, 7, 1), last=DEFAULT_AS_OF) -> DataFrame:
    return monitor.rate_report(Tables(spark, source), first, last)


def rate_spike_history(
    spark: SparkSession, source: str, first=dt.date(2025, 7, 1), last=DEFAULT_AS_OF, threshold: float = 50
) -> DataFrame:
    return monitor.rate_spikes(Tables(spark, source), first, last, threshold=threshold)


def volume_report_history(spark: SparkSession, source: str, first=dt.date(2025, 4, 1), last=DEFAULT_AS_OF) -> DataFrame:
    return monitor.volume_report(Tables(spark, source), first, last)


def ordered_rate_report(spark: SparkSession, source: str, first=dt.date(2025, 7, 1), last=DEFAULT_AS_OF) -> DataFrame:
    """The rate reports of a date range as one numbered list."""
    return ordering.order_by_run_date(rate_report_history(spark, source, first, last))


def ordered_volume_report(spark: SparkSession, source: str, first=dt.date(2025, 4, 1), last=DEFAULT_AS_OF) -> DataFrame:
    """The volume reports of a date range as one numbered list."""
    return ordering.order_by_table(volume_report_history(spark, source, first, last))


def rate_threshold_trial(
    spark: SparkSession, source: str, first=dt.date(2025, 7, 1), last=DEFAULT_AS_OF, thresholds=(1, 10, 25, 50, 75)
) -> DataFrame:
    """How many rate alerts each domain would have had under other thresholds."""
    return monitor.rate_threshold_trial(Tables(spark, source), first, last, list(thresholds))


def baseline_coverage(spark: SparkSession, source: str, first=dt.date(2025, 1, 2), last=DEFAULT_AS_OF) -> DataFrame:
    """The periods each report compares with, and how many of their days have results."""
    return series.baseline_coverage(Tables(spark, source).results, to_date(first), to_date(last))


def digest_history_outbox(
    spark: SparkSession, source: str, first=dt.date(2025, 1, 2), last=DEFAULT_AS_OF, env: str = "PROD", links: Links = Links(), outbox: str | None = None, rerun: bool = True
) -> DataFrame:
    """Writes the digest messages of a date range to an outbox and reports what it then holds for each day.

    Without an ``outbox`` a new one is made in the checkpoint folder.  ``rerun``
    replaces days that are there already, for example after late results;
    without it only missing days are written.
    """
    outbox = outbox or fresh_dir(spark, "digest-history")
    outputs.backfill(spark, source, outbox, "digest", first, last, chunk_days=183, env=env, links=links, rerun=rerun)
    return outputs.outbox_by_day(spark, outbox, "digest", first, last)


def alert_corrections(
    spark: SparkSession, source: str, first=dt.date(2025, 7, 1), last=DEFAULT_AS_OF, digest_hour: int = 0, threshold: float = 50, output: str | None = None
) -> DataFrame:
    """Writes the alerts that late results correct, a partition per report day, and returns them.

    Without an ``output`` a new one is made in the checkpoint folder.
    """
    output = output or fresh_dir(spark, "alert-corrections")
    rows = corrections.alert_corrections(Tables(spark, source), first, last, digest_hour, threshold)
    return outputs.replace_days(rows.withColumnRenamed("kind", "alert"), output, "alert_corrections", first, last).withColumnRenamed("alert", "kind").select(rows.columns)


def reports_as_sent(
    spark: SparkSession, source: str, first=dt.date(2025, 7, 1), last=DEFAULT_AS_OF, run_hour: int = 0, store: str | None = None
) -> DataFrame:
    """The rate and volume reports of past days as they stood when they were made, brought up to date in their store.

    Without a ``store`` a new one is made in the checkpoint folder.
    """
    store = store or fresh_dir(spark, "reports")
    corrections.keep_reports(Tables(spark, source), store, first, last, run_hour)
    return corrections.read_reports(spark, store, first, last)


def spike_streaks(
    spark: SparkSession, source: str, first=dt.date(2026, 1, 1), last=DEFAULT_AS_OF, threshold: float = 50
) -> DataFrame:
    return series.spike_streaks(monitor.spike_days(Tables(spark, source), first, last, threshold))


# Runner feed


def ingest_result_feed(spark: SparkSession, source: str) -> DataFrame:
    return feed.loaded_rows(feed.parse_feed(Tables(spark, source).feed))


def feed_quarantine(spark: SparkSession, source: str) -> DataFrame:
    return feed.quarantine(feed.parse_feed(Tables(spark, source).feed))


def runner_feed_health(spark: SparkSession, source: str) -> DataFrame:
    return feed.runner_feed_health(feed.parse_feed(Tables(spark, source).feed))


def catch_up_alerts(
    spark: SparkSession, source: str, first=dt.date(2026, 6, 15), last=dt.date(2026, 7, 1), env: str = "PROD", links: Links = Links(), threshold: float = 50, work: str | None = None
) -> DataFrame:
    """Loads the waiting runner messages and writes the alerts of the days that were missed; returns their messages.

    The history, the quarantine and the outbox lie in the folder ``work``; a new
    one is made in the checkpoint folder, and starts with the stored results.
    """
    t = Tables(spark, source)
    if work is None:
        work = fresh_dir(spark, "catch-up")
        outputs.load_history(f"{work}/history", f"{work}/quarantine", stored=t.results)
    outputs.catch_up(t, f"{work}/history", f"{work}/quarantine", f"{work}/outbox", first, last, run=str(last), env=env, links=links, threshold=threshold)
    return outputs.read_outbox(spark, f"{work}/outbox", first, last)


def compact_result_loads(spark: SparkSession, source: str) -> DataFrame:
    """Stores the results as one load per day, merges the loads, and reports what the table then holds of each run day."""
    path = fresh_dir(spark, "result-loads")
    write_loads(Tables(spark, source).results, path, F.concat(F.lit("day-"), F.to_date("loaded_at")))
    merge_loads(spark, path)
    return loads_by_day(read_loads(spark, path))


# Learned baselines


def learned_spike_scores(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's runs scored against their rule's half-year median and spread."""
    p = baseline_periods(as_of)
    t = Tables(spark, source)
    history = history_between(t.results, p.biannual_start, p.yesterday - dt.timedelta(days=1))
    return _one_day(learned.spike_scores(current_runs(t.results, as_of), history))


def learned_volume_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Every table-day's row count against its same-weekday forecast."""
    t = Tables(spark, source)
    return learned.volume_forecast(series.table_daily_volume(t.results, t.metadata))
