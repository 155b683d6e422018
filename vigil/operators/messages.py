"""Alert messages: one outbox row per digest domain, rate-spike domain or volume table.

The outbox row has ``kind``, ``as_of``, ``group_key``, ``subject``,
``recipients``, ``row_count`` and ``body_html``.  Messages are built for every
report day present in the input, so the same code serves a daily run and a
backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import alert_subject, date_label, html_escape
from vigil.operators.rate import AVERAGES, DIFFS, REPORT_COLUMNS
from vigil.operators.render import Links, body, html_row, html_rows
from vigil.operators import routing
from vigil.operators.digest import worst_first
from vigil.operators.routing import domain_recipients
from vigil.operators.volume import VOLUME_COLUMNS

OUTBOX_COLUMNS = ["kind", "as_of", "group_key", "subject", "recipients", "row_count", "body_html"]

DIGEST_TABLE = [
    ("Rule ID", "rule_id"),
    ("Rule Run Date", "rule_run_dt"),
    ("Table Name", "table_name"),
    ("Column Name", "column_name"),
    ("DQ Pillar", "dq_pillar"),
    ("Rule Description", "rule_description"),
    ("Total Count", "total_count"),
    ("Invalid Count", "invalid_count"),
    ("Invalid Percent", "invalid_percent"),
]

RATE_TABLE = [(c, c) for c in REPORT_COLUMNS]
VOLUME_TABLE = [(c, c) for c in VOLUME_COLUMNS]


def _outbox(df: DataFrame, kind: str, key: str, env: str, body_html) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        "as_of",
        F.col(key).alias("group_key"),
        alert_subject(kind, F.lit(env), F.col(key), F.col("as_of")).alias("subject"),
        "recipients",
        F.col("row_count").cast("bigint").alias("row_count"),
        body_html.alias("body_html"),
    )


def digest_messages(ranked: DataFrame, owners: DataFrame, env: str = "DEV", links: Links = Links()) -> DataFrame:
    """One message per (as_of, domain) of the ranked digest.

    Recipients are those of the owner domain equal to the upper-cased digest
    domain, so only upper-case owner rows match; with none the message is still
    made, with an empty recipient list.
    """
    dated = ranked.withColumn("rule_run_dt", F.to_date("rule_run_dt"))
    rows = html_rows(dated, ["as_of", "domain"], DIGEST_TABLE, "position")
    routed = routing.route_by_domain(rows, owners, keep_unowned=True)
    text = F.concat(
        F.lit("The quality checks of "),
        date_label(F.date_sub("as_of", 1)),
        F.lit(" found "),
        F.col("row_count").cast("string"),
        F.lit(" rule runs that failed on part of their rows in domain "),
        html_escape(F.col("domain")),
        F.lit("."),
    )
    html = body([F.lit("Hello,"), text], [label for label, _ in DIGEST_TABLE], F.col("rows_html"), links)
    return _outbox(routed, "digest", "domain", env, html)


def rank_rate_rows(report: DataFrame) -> DataFrame:
    """Position of each spike row inside its domain's message, highest rate first."""
    return worst_first(report, "domain", "invalid_percent", ["db_name", "table_name", "run_date", "total_count", *AVERAGES, *DIFFS])


def rate_recipients(spikes: DataFrame, owners: DataFrame) -> DataFrame:
    """Spike domains with their recipients, matched exactly as stored; empty lists dropped."""
    domains = spikes.where(F.col("domain").isNotNull()).select("as_of", "domain").distinct()
    return domains.join(domain_recipients(owners), "domain").where(F.size("recipients") > 0)


def rate_messages(
    spikes: DataFrame, owners: DataFrame, env: str = "DEV", links: Links = Links(), threshold: float = 50
) -> DataFrame:
    """One message per (as_of, domain) of the rate spikes whose domain has recipients."""
    rows = routing.route_by_domain(
        html_rows(rank_rate_rows(spikes.where(F.col("domain").isNotNull())), ["as_of", "domain"], RATE_TABLE, "position"),
        owners,
        keep_unowned=False,
    )
    text = F.concat(
        F.lit("Invalid rates of "),
        date_label(F.date_sub("as_of", 1)),
        F.lit(f" changed by more than {threshold:g} percentage points, up or down, from a baseline in "),
        F.col("row_count").cast("string"),
        F.lit(" table groups of domain "),
        html_escape(F.col("domain")),
        F.lit("."),
    )
    html = body([F.lit("Hello,"), text], [label for label, _ in RATE_TABLE], F.col("rows_html"), links)
    return _outbox(rows, "rate_spike", "domain", env, html)


def volume_messages(report: DataFrame, owners: DataFrame, env: str = "DEV", links: Links = Links()) -> DataFrame:
    """One message per (as_of, table) with owners whose threshold was passed.

    The report row is rendered first and carried through the owner pairing, so
    the report is computed once for both the table and the recipients.
    """
    rendered = report.withColumn("rows_html", html_row(report, VOLUME_TABLE))
    rows = routing.volume_recipients(rendered, owners, carry=["rows_html"])
    text = F.concat(
        F.lit("The total row count checked in table "),
        html_escape(F.col("table_name")),
        F.lit(" on "),
        date_label(F.date_sub("as_of", 1)),
        F.lit(" rose above its last-week and three-month averages by more than an owner's threshold."),
    )
    html = body([F.lit("Hello,"), text], [label for label, _ in VOLUME_TABLE], F.col("rows_html"), links)
    return _outbox(rows.withColumn("row_count", F.lit(1)), "volume_spike", "table_name", env, html)
