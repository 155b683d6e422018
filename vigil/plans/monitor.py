"""End-to-end analyses over the monitor tables.

Every function takes ``Tables`` and a report day ``first`` (and optionally a
last day, for a range of reports) and returns a DataFrame that carries an
``as_of`` column.  Rate and volume analyses compute their baselines at once,
as does the daily run with its inputs; all else is lazy.  History is read only
as far back as the earliest report's periods need, so the scan does not grow
with the length of the history.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import join_addresses
from vigil.functions.periods import DAY, baseline_periods, to_date
from vigil.operators import digest as dg
from vigil.operators import messages as msg
from vigil.operators import rate as rt
from vigil.operators import routing
from vigil.operators import volume as vol
from vigil.operators.baselines import baselines_at, first_report, rule_day_sums
from vigil.operators.render import Links
from vigil.operators.runs import current_runs, history_between
from vigil.session import small_tasks
from vigil.sources.tables import Tables
from vigil.streaming.scratch import ensure_checkpoint_dir


def _span(first, last) -> tuple[dt.date, dt.date]:
    a = to_date(first)
    b = to_date(last) if last is not None else a
    if b < a:
        raise ValueError(f"last report day {b} is before first {a}")
    return a, b


class _Reports:
    """Inputs shared by every analysis of one range of report days.

    Yesterday's runs feed the digest, the rate and the volume analyses alike,
    and one table of baselines per rule and report day the latter two.  Built
    once per ``Tables`` and range, so the history is scanned once per run.
    """

    def __init__(self, t: Tables, a: dt.date, b: dt.date):
        self.t, self.a, self.b = t, a, b
        self.current = current_runs(t.results_between(a - DAY, b - DAY), a, b)
        if t.report_hour is not None:
            self.current = self.current.where(first_report(t.report_hour) <= F.col("as_of"))
        self._baselines = None

    @functools.cached_property
    def rows(self) -> int:
        """How many results the reports of the range are made from."""
        start, end = baseline_periods(self.a).biannual_start, self.b - DAY
        return history_between(self.t.results_between(start, end), start, end).count()

    @property
    def sums(self) -> DataFrame:
        """Daily sums per rule over the half-year before the first report day, through yesterday of the last."""
        start, end = baseline_periods(self.a).biannual_start, self.b - DAY
        if self.t.sums is None:
            return rule_day_sums(history_between(self.t.results_between(start, end), start, end), self.t.report_hour)
        stored = self.t.sums.where(F.col("day").between(F.lit(start), F.lit(end)))
        return stored if self.t.report_hour is not None else stored.withColumn("known", F.date_add("day", 1))

    @property
    def baselines(self) -> DataFrame:
        """Baselines of every rule that ran, written to the checkpoint folder once.

        Every analysis reads them there instead of scanning the history again,
        and a lost executor does not force the scan to be redone.
        """
        if self._baselines is None:
            ensure_checkpoint_dir(self.t.spark)
            ran = self.current.where(F.col("rule_id").isNotNull()).select("rule_id", "as_of").distinct()
            with small_tasks(self.t.spark, self.rows):
                self._baselines = baselines_at(self.sums, ran, self.a, self.b).checkpoint()
        return self._baselines

    def share(self) -> None:
        """Read the catalogue, the owners and yesterday's runs once for all analyses that follow.

        The runs of a longer range are left where they are: reading a few of
        their columns again costs less than writing all of them out.
        """
        ensure_checkpoint_dir(self.t.spark)
        if self.a == self.b:
            self.current = self.current.checkpoint()
        self.t.keep("rule_metadata", "data_owners")


def _reports(t: Tables, first, last) -> _Reports:
    a, b = _span(first, last)
    cache = t.__dict__.setdefault("_reports", {})
    if (a, b) not in cache:
        cache[(a, b)] = _Reports(t, a, b)
    return cache[(a, b)]


def at_once(t: Tables, first, last, make: Callable[[], DataFrame]) -> DataFrame:
    """What ``make`` returns, written to the checkpoint folder now.

    For results that are few rows but sum up all runs of a range: whoever uses
    them must not do so again, in tasks that grow with the history.
    """
    rows = make()
    ensure_checkpoint_dir(t.spark)
    with small_tasks(t.spark, _reports(t, first, last).rows):
        return rows.checkpoint()


def _range_at_once(t: Tables, first, last, make: Callable[[], DataFrame]) -> DataFrame:
    """The same for a range of report days; one day's runs are left to whoever uses them."""
    r = _reports(t, first, last)
    return at_once(t, first, last, make) if r.a < r.b else make()


# Digest


def digest(t: Tables, first, last=None, domain: str | None = None) -> DataFrame:
    return dg.invalid_digest(_reports(t, first, last).current, t.metadata, domain)


def digest_ranking(t: Tables, first, last=None) -> DataFrame:
    return dg.digest_ranking(digest(t, first, last))


def digest_messages(t: Tables, first, last=None, env: str = "DEV", links: Links = Links()) -> DataFrame:
    return msg.digest_messages(digest_ranking(t, first, last), t.owners, env, links)


def fully_failed_runs(t: Tables, first, last=None) -> DataFrame:
    return dg.fully_failed_runs(_reports(t, first, last).current, t.metadata)


# Rate


def rate_baselines(t: Tables, first, last=None, keys: DataFrame | None = None) -> DataFrame:
    """Baselines per (rule, as_of); by default for every rule id of the results."""
    r = _reports(t, first, last)
    if keys is None:
        days = F.sequence(F.lit(r.a), F.lit(r.b))
        keys = (
            t.results.where(F.col("rule_id").isNotNull())
            .select("rule_id")
            .distinct()
            .select("rule_id", F.explode(days).alias("as_of"))
        )
    return baselines_at(r.sums, keys, r.a, r.b).select("rule_id", "as_of", *rt.AVERAGES)


def rate_comparison(t: Tables, first, last=None, threshold: float = 50, with_details: bool = True) -> DataFrame:
    r = _reports(t, first, last)
    if with_details:
        details = rt.table_details(t.metadata)
    else:
        details = t.metadata.limit(0).select("rule_id", "db_name", F.col("src_tbl").alias("table_name"), F.col("data_dmn").alias("domain"))
    return rt.rate_comparison(r.current, details, r.baselines.select("rule_id", "as_of", *rt.AVERAGES), threshold)


def rate_report(t: Tables, first, last=None) -> DataFrame:
    return _range_at_once(t, first, last, lambda: rt.rate_rollup(rate_comparison(t, first, last)))


def rate_spike_rules(t: Tables, first, last=None, threshold: float = 50) -> DataFrame:
    return rate_comparison(t, first, last, threshold).where("spiking").drop("spiking")


def rate_spikes(t: Tables, first, last=None, threshold: float = 50) -> DataFrame:
    return _range_at_once(t, first, last, lambda: rt.rate_rollup(rate_comparison(t, first, last, threshold).where("spiking")))


def rate_threshold_trial(t: Tables, first, last, thresholds: list[float]) -> DataFrame:
    return _range_at_once(t, first, last, lambda: rt.threshold_trial(rate_comparison(t, first, last), thresholds))


def spike_days(t: Tables, first, last=None, threshold: float = 50) -> DataFrame:
    """Distinct (rule_id, as_of) of the runs that moved more than the threshold from some baseline."""
    spikes = lambda: rate_comparison(t, first, last, threshold, with_details=False).where("spiking and rule_id is not null")
    return _range_at_once(t, first, last, lambda: spikes().select("rule_id", "as_of").distinct())


def rate_messages(t: Tables, first, last=None, env: str = "DEV", links: Links = Links(), threshold: float = 50) -> DataFrame:
    return msg.rate_messages(rate_spikes(t, first, last, threshold), t.owners, env, links, threshold)


def unrouted_rate_spikes(t: Tables, first, last=None, threshold: float = 50) -> DataFrame:
    spikes = rate_spikes(t, first, last, threshold)
    routed = msg.rate_recipients(spikes, t.owners).select("as_of", "domain", F.lit(True).alias("_routed"))
    joined = spikes.join(routed, ["as_of", "domain"], "left")
    reason = F.when(F.col("domain").isNull(), F.lit("null domain")).when(F.col("_routed").isNull(), F.lit("no owner"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "as_of", "db_name", "table_name", "domain", "reason", "invalid_percent", "total_count"
    )


# Volume


def volume_baselines(t: Tables, first, last=None) -> DataFrame:
    r = _reports(t, first, last)
    return at_once(t, first, last, lambda: vol.volume_baselines(r.current, r.baselines, t.metadata))


def volume_report(t: Tables, first, last=None) -> DataFrame:
    return vol.volume_report(volume_baselines(t, first, last))


def volume_spikes(t: Tables, first, last=None, threshold: float = 1) -> DataFrame:
    return vol.volume_spikes(volume_baselines(t, first, last), threshold)


def volume_recipients(t: Tables, first, last=None) -> DataFrame:
    return routing.volume_recipients(volume_report(t, first, last), t.owners)


def volume_messages(t: Tables, first, last=None, env: str = "DEV", links: Links = Links()) -> DataFrame:
    return msg.volume_messages(volume_report(t, first, last), t.owners, env, links)


# The daily run


def daily_alert_outbox(
    t: Tables, first, last=None, env: str = "DEV", links: Links = Links(), threshold: float = 50
) -> DataFrame:
    """Digest, rate-spike and volume-spike messages, told apart by ``kind``."""
    _reports(t, first, last).share()
    return (
        digest_messages(t, first, last, env, links)
        .unionByName(rate_messages(t, first, last, env, links, threshold))
        .unionByName(volume_messages(t, first, last, env, links))
    )


def outbox_by_recipient(outbox: DataFrame) -> DataFrame:
    """One row per message and recipient, with the message's full To line."""
    return outbox.select(
        "as_of",
        "kind",
        "group_key",
        F.explode("recipients").alias("recipient"),
        "subject",
        join_addresses("recipients").alias("to_line"),
    )


def recipient_alert_load(outbox: DataFrame) -> DataFrame:
    """Messages and findings per recipient and kind."""
    return (
        outbox.select("as_of", "kind", "row_count", F.explode("recipients").alias("recipient"))
        .groupBy("as_of", "recipient", "kind")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("row_count").alias("findings"))
    )
