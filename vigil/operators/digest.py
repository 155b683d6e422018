"""The daily digest: rules that partly failed yesterday, by domain.

A run *partly failed* when ``0 < col_invld_pct < 100`` and rows were checked.
A run that failed on every row is left out of the digest on purpose (see
``fully_failed_runs``).  The digest reports every rule of a domain that has
at least one active rule, so an inactive rule in an active domain is still
reported.  Reruns and repeated catalogue rows are not de-duplicated: a rule run
``k`` times with ``m`` catalogue rows gives ``k * m`` digest rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import (
    parse_percent,
    is_active,
    is_full_failure,
    is_partial_failure,
    normalize_domain,
    on_day,
)
from vigil.functions.periods import DAY, to_date
from vigil.sources.schemas import MEASUREMENT_COLUMNS

DIGEST_COLUMNS = [
    "domain",
    "rule_id",
    "rule_run_dt",
    "table_name",
    "column_name",
    "dq_pillar",
    "rule_description",
    "total_count",
    "invalid_count",
    "invalid_percent",
]


def partial_failures(results: DataFrame, as_of) -> DataFrame:
    """Yesterday's runs that failed on some but not all checked rows, unchanged."""
    yesterday = to_date(as_of) - DAY
    return results.where(on_day(yesterday) & is_partial_failure()).select(*MEASUREMENT_COLUMNS)


def active_rules(metadata: DataFrame) -> DataFrame:
    """Catalogue rows flagged exactly 'Y' ('y', 'Y ' and null are not active)."""
    return metadata.where(is_active())


def active_domains(metadata: DataFrame) -> DataFrame:
    """Upper-cased domains that have at least one rule flagged exactly 'Y'."""
    return (
        active_rules(metadata)
        .where(F.col("data_dmn").isNotNull())
        .select(normalize_domain().alias("domain"))
        .distinct()
    )


def attach_metadata(runs: DataFrame, metadata: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each run with every catalogue row of its rule.

    Inner by default: unknown rules drop out and ``m`` catalogue rows give
    ``m`` rows per run.  Catalogue columns get their report names and the
    domain is upper-cased.
    """
    details = metadata.select(
        "rule_id",
        normalize_domain().alias("domain"),
        F.col("src_tbl").alias("table_name"),
        F.col("src_col").alias("column_name"),
        "dq_pillar",
        F.col("meas_rule_desc").alias("rule_description"),
    )
    return runs.join(details, "rule_id", how)


def in_active_domains(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Rows whose upper-cased domain has an active rule (a semi-join, no per-domain loop)."""
    return rows.join(active_domains(metadata), "domain", "left_semi")


def for_domain(rows: DataFrame, domain: str) -> DataFrame:
    """Rows of one domain, compared after upper-casing the requested name."""
    return rows.where(F.col("domain") == F.upper(F.lit(domain)))


def digest_columns(rows: DataFrame) -> DataFrame:
    """The digest's columns, in message order (with ``as_of`` first)."""
    return rows.select("as_of", *DIGEST_COLUMNS)


def _measurements(runs: DataFrame) -> DataFrame:
    return runs.select(
        "as_of",
        "rule_id",
        "rule_run_dt",
        F.col("col_tot_cnt").alias("total_count"),
        F.col("col_invld_cnt").alias("invalid_count"),
        parse_percent().alias("invalid_percent"),
    )


def invalid_digest(current: DataFrame, metadata: DataFrame, domain: str | None = None) -> DataFrame:
    """Digest rows for runs tagged with ``as_of`` (see ``runs.current_runs``).

    Each partly failed run pairs with every catalogue row of its rule; the pair
    is kept when its upper-cased domain has an active rule.  An optional domain
    filter keeps one domain, compared after upper-casing.
    """
    rows = in_active_domains(attach_metadata(_measurements(current.where(is_partial_failure())), metadata), metadata)
    if domain is not None:
        rows = for_domain(rows, domain)
    return digest_columns(rows)


def fully_failed_runs(current: DataFrame, metadata: DataFrame) -> DataFrame:
    """Yesterday's runs that failed on every checked row, with their rule details.

    No active-domain condition applies; rules without a catalogue row keep one
    row with null details.
    """
    rows = attach_metadata(_measurements(current.where(is_full_failure())), metadata, "left")
    return rows.select(
        "as_of", "rule_id", "rule_run_dt", "total_count", "invalid_count", "table_name", "column_name", "domain"
    )


def count_findings(rows: DataFrame, key: str) -> DataFrame:
    """Rows per report day and key (rows, not distinct rules); null keys form no group."""
    return rows.where(F.col(key).isNotNull()).groupBy("as_of", key).agg(F.count(F.lit(1)).alias("row_count"))


def findings_per_domain(digest: DataFrame) -> DataFrame:
    """Digest rows per report day and domain, the count shown in each message."""
    return count_findings(digest, "domain")


def worst_first(rows: DataFrame, key: str, value: str, tiebreak: list[str]) -> DataFrame:
    """Adds ``position``: 1..n inside each (as_of, key), highest ``value`` first, nulls last.

    ``tiebreak`` columns (ascending, nulls last) make the order total, so
    positions are deterministic.
    """
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return rows.withColumn("position", F.row_number().over(Window.partitionBy("as_of", key).orderBy(*order)))


def digest_ranking(digest: DataFrame) -> DataFrame:
    """Position of each digest row in its domain's message, worst first.

    Ties on the invalid percentage are broken by every other column.
    """
    return worst_first(digest, "domain", "invalid_percent", DIGEST_COLUMNS[1:-1])
