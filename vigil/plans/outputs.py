"""Writing the monitor's outputs: the daily outbox and dated backfills.

``run_daily`` builds the digest, rate-spike and volume-spike messages of one
day from a single read of each input, then replaces the three outbox
partitions of that day.  A failure in any kind fails the run.

``backfill`` writes a dated output (messages or a report) for every day of a
range, in chunks of consecutive days.  Each chunk is one Spark job; after its
partitions are committed the days are recorded in a progress log, so a
restart after a stop redoes only the days that are missing or were cut off.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import run_day
from vigil.functions.periods import date_range, to_date
from vigil.operators import feed as fd
from vigil.operators.render import Links
from vigil.plans import monitor
from vigil.sources.outbox import done_days, mark_done, path_exists, write_days, write_outbox
from vigil.sources.results import read_loads, write_results
from vigil.sources.schemas import OUTBOX, RULE_RESULTS
from vigil.sources.tables import Tables

KINDS = ("digest", "rate_spike", "volume_spike")


def run_daily(
    spark: SparkSession,
    source: str,
    outbox: str,
    as_of,
    env: str = "DEV",
    links: Links = Links(),
    threshold: float = 50,
) -> DataFrame:
    """Replace the day's three outbox partitions; returns the messages written."""
    day = to_date(as_of)
    messages = monitor.daily_alert_outbox(Tables(spark, source), day, env=env, links=links, threshold=threshold)
    # One message per domain or table: small, and caching it means each input is read once.
    messages = messages.cache()
    for kind in KINDS:
        write_outbox(messages, outbox, kind, day)
    return messages


Builder = Callable[[Tables, dt.date, dt.date], DataFrame]


def builders(env: str = "DEV", links: Links = Links(), threshold: float = 50) -> dict[str, Builder]:
    """What a backfill can write, by kind."""
    return {
        "digest": lambda t, a, b: monitor.digest_messages(t, a, b, env, links),
        "rate_spike": lambda t, a, b: monitor.rate_messages(t, a, b, env, links, threshold),
        "volume_spike": lambda t, a, b: monitor.volume_messages(t, a, b, env, links),
        "rate_report": monitor.rate_report,
        "rate_spikes": lambda t, a, b: monitor.rate_spikes(t, a, b, threshold),
        "volume_report": monitor.volume_report,
    }


def _chunks(days: list[dt.date], size: int) -> list[list[dt.date]]:
    """Runs of consecutive days, each at most ``size`` long."""
    out: list[list[dt.date]] = []
    for d in sorted(days):
        if out and (d - out[-1][-1]).days == 1 and len(out[-1]) < size:
            out[-1].append(d)
        else:
            out.append([d])
    return out


def backfill(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str,
    first,
    last,
    chunk_days: int = 31,
    builder: Builder | None = None,
    env: str = "DEV",
    links: Links = Links(),
    threshold: float = 50,
    rerun: bool = False,
) -> list[dt.date]:
    """Write ``kind`` for every day in [first, last]; returns the days written.

    Days recorded as complete are skipped, unless ``rerun`` asks to replace
    them, for example after late results.
    """
    build = builder or builders(env, links, threshold)[kind]
    t = Tables(spark, source)
    done = set() if rerun else done_days(spark, output, kind)
    todo = [d for d in date_range(first, last) if d not in done]
    for chunk in _chunks(todo, chunk_days):
        write_days(build(t, chunk[0], chunk[-1]), output, kind, chunk)
        mark_done(spark, output, kind, chunk)
    return todo


def replace_days(rows: DataFrame, output: str, kind: str, first, last) -> DataFrame:
    """Replace the partitions of all days in [first, last] with rows that carry ``as_of``, and read them back."""
    spark = rows.sparkSession
    write_days(rows.repartition("as_of"), output, kind, date_range(first, last))
    stored = spark.read.schema(rows.schema).parquet(f"{output}/kind={kind}")
    return stored.where(F.col("as_of").between(F.lit(to_date(first)), F.lit(to_date(last))))


def read_outbox(spark: SparkSession, outbox: str, first, last) -> DataFrame:
    """All alert messages stored for the report days [first, last]."""
    days = F.col("as_of").between(F.lit(to_date(first)), F.lit(to_date(last)))
    return spark.read.schema(OUTBOX).parquet(outbox).where(F.col("kind").isin(*KINDS) & days).select(OUTBOX.names)


def outbox_by_day(spark: SparkSession, outbox: str, kind: str, first, last) -> DataFrame:
    """What an outbox holds of one kind: per day its messages, their findings and subjects, and how many reach nobody."""
    stored = spark.read.schema("subject string, recipients array<string>, row_count bigint, as_of date").parquet(f"{outbox}/kind={kind}")
    found = stored.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("row_count").alias("findings"),
        F.count_if(F.size("recipients") == 0).alias("unrouted"),
        F.array_sort(F.collect_list("subject")).alias("subjects"),
    )
    days = spark.range(1).select(F.explode(F.sequence(F.lit(to_date(first)), F.lit(to_date(last)))).alias("as_of"))
    return days.join(found, "as_of", "left").select(
        "as_of",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", "findings", "unrouted")],
        F.coalesce("subjects", F.array().cast("array<string>")).alias("subjects"),
    )


def write_measurements(measurements: DataFrame, path: str, load_id: str) -> None:
    """Store profiled measurements in rule_results as the load ``load_id``.

    Name the load after the set of rules: profiling the same rules again then
    replaces their rows and leaves those of all other rules alone.
    """
    write_results(measurements.withColumn("loaded_at", F.col("rule_run_dt")), path, load_id)


def load_feed(spark: SparkSession, feed: DataFrame, results_path: str, quarantine_path: str) -> tuple[int, int]:
    """Append the feed's valid rows to rule_results and its invalid messages to quarantine.

    Each row keeps the SHA-256 of its payload, so a payload redelivered in a
    later feed, or the same feed loaded again, adds nothing; row and key are
    one write, so neither can be there without the other.  The keys are read
    only over the run days of the feed.  Quarantined message ids already
    present are skipped; that check reads the quarantine only over the feed's
    arrival window.  Returns the numbers of rows appended.
    """
    parsed = fd.parse_feed(feed).cache()
    window = parsed.agg(F.min("received_at"), F.max("received_at"), F.min(run_day()), F.max(run_day())).first()
    if window[0] is None:
        parsed.unpersist()
        return 0, 0
    lo, hi = (F.lit(x).cast("timestamp_ntz") for x in window[:2])

    values = ["rule_id", "rule_run_dt", "col_tot_cnt", "col_invld_cnt", "col_invld_pct"]
    new_rows = (
        parsed.where(F.col("reason").isNull())
        .groupBy(F.sha2("payload", 256).alias("payload_key"))
        .agg(F.min("received_at").alias("loaded_at"), *[F.any_value(c).alias(c) for c in values])
    )
    if path_exists(spark, results_path):
        known = spark.read.schema("payload_key string, run_day date").parquet(results_path).where("payload_key is not null")
        known = known.where(F.col("run_day").isNull() | F.col("run_day").between(F.lit(window[2]), F.lit(window[3])))
        new_rows = new_rows.join(known.select("payload_key"), "payload_key", "left_anti")
    new_rows = new_rows.cache()

    bad = fd.quarantine(parsed)
    if path_exists(spark, quarantine_path):
        seen = spark.read.schema("msg_id bigint, received_at timestamp_ntz").parquet(quarantine_path)
        bad = bad.join(seen.where(F.col("received_at").between(lo, hi)).select("msg_id"), "msg_id", "left_anti")
    bad = bad.cache()
    counts = (new_rows.count(), bad.count())
    if counts[0]:
        write_results(new_rows.select(*values, "loaded_at", "payload_key"), results_path, f"feed-{uuid.uuid4().hex}")
    bad.write.mode("append").parquet(quarantine_path)
    for df in (new_rows, bad, parsed):
        df.unpersist()
    return counts


def load_history(history: str, quarantine: str, stored: DataFrame | None = None, feed: DataFrame | None = None, measurements: DataFrame | None = None) -> None:
    """Bring stored results, runner messages and profiled measurements into one table of loads.

    Each source has loads of its own, so they can come in any order, and one
    that is loaded again replaces or repeats nothing of the others.  Invalid
    messages go to quarantine.
    """
    if stored is not None:
        write_results(stored, history, "stored")
    if measurements is not None:
        write_measurements(measurements, history, "profiler")
    if feed is not None:
        load_feed(feed.sparkSession, feed, history, quarantine)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The rows of ``load_history`` with the source that each came from."""
    source = F.regexp_extract("brought_by", "^[a-z]+", 0)
    return read_loads(spark, history).select(source.alias("source"), "run_day", *RULE_RESULTS.names)


def catch_up(
    t: Tables, history: str, quarantine: str, outbox: str, first, last, run: str, env: str = "DEV", links: Links = Links(), threshold: float = 50
) -> list[dt.date]:
    """Load the waiting runner messages into ``history``, then write all alerts of the report days [first, last].

    ``t`` gives the feed, the catalogue and the owners.  ``run`` names the
    catch-up.  Days are logged under that name once all their messages are
    written, so after a stop the same call goes on where it ended, and days
    written before the messages were loaded are written again.  Returns the
    days written by this call.
    """
    spark = t.spark
    load_feed(spark, t.feed, history, quarantine)
    progress = f"catch-up-{run}"
    done = done_days(spark, outbox, progress)
    todo = [d for d in date_range(first, last) if d not in done]
    for chunk in _chunks(todo, 31):
        loaded = Tables(spark, results=read_loads(spark, history), metadata=t.metadata, owners=t.owners)
        messages = monitor.daily_alert_outbox(loaded, chunk[0], chunk[-1], env=env, links=links, threshold=threshold).checkpoint()
        for kind in KINDS:
            write_days(messages.where(F.col("kind") == kind), outbox, kind, chunk)
        mark_done(spark, outbox, progress, chunk)
    return todo
