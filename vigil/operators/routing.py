"""Routing alerts to owners.

Owner rows are cleaned once per run: addresses become a sorted, distinct array
and the row-count threshold is parsed.  A bad threshold or an empty address
list makes only that owner row unusable, never the whole recipient list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import clean_addresses, parse_threshold

def empty_recipients():
    return F.array().cast("array<string>")


def owner_thresholds(owners: DataFrame) -> DataFrame:
    """Each owner row with its cleaned addresses, parsed threshold and usability."""
    return (
        owners.select(
            "domain",
            "table_name",
            clean_addresses().alias("recipients"),
            parse_threshold().alias("threshold"),
        )
        .withColumn("usable", F.col("threshold").isNotNull() & (F.size("recipients") > 0))
    )


def collect_recipients(owner_rows: DataFrame, key: str) -> DataFrame:
    """Distinct addresses over all owner rows of each non-null key, sorted.

    Addresses are exploded before the aggregation so duplicates are removed
    map-side by ``collect_set``'s partial aggregation.
    """
    exploded = owner_rows.where(F.col(key).isNotNull()).select(
        key, F.explode_outer(clean_addresses()).alias("address")
    )
    return exploded.groupBy(key).agg(F.array_sort(F.collect_set("address")).alias("recipients"))


def domain_recipients(owners: DataFrame) -> DataFrame:
    """Recipients per owner domain, matched exactly (case and spaces matter)."""
    return collect_recipients(owners, "domain")


def attach_table_owners(report: DataFrame, owner_rows: DataFrame) -> DataFrame:
    """Pair each report row with every owner row of its table (exact name match)."""
    return report.join(owner_rows, "table_name")


def threshold_breaches(pairs: DataFrame) -> DataFrame:
    """Owner pairs where both rounded differences are strictly above the owner's threshold."""
    return pairs.where((F.col("week_diff") > F.col("threshold")) & (F.col("quarter_diff") > F.col("threshold")))


def route_by_domain(groups: DataFrame, owners: DataFrame, keep_unowned: bool) -> DataFrame:
    """Attach each domain's recipients by exact match.

    With ``keep_unowned`` a domain without owners keeps an empty list (the
    digest); otherwise it and domains whose list is empty drop out (spikes).
    """
    recipients = domain_recipients(owners)
    if keep_unowned:
        return groups.join(recipients, "domain", "left").withColumn(
            "recipients", F.coalesce("recipients", empty_recipients())
        )
    return groups.join(recipients.where(F.size("recipients") > 0), "domain")


def volume_recipients(report: DataFrame, owners: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per reported table, the owners whose own threshold both rounded diffs exceed.

    ``report`` may carry an ``as_of`` column (a history of reports); columns
    named in ``carry`` are functions of the table and are passed through.
    """
    carry = carry or []
    usable = owner_thresholds(owners).where("usable").select("table_name", "recipients", "threshold")
    keys = [c for c in ("as_of",) if c in report.columns] + ["table_name"]
    pairs = attach_table_owners(report.select(*keys, "week_diff", "quarter_diff", *carry), usable)
    kept = threshold_breaches(pairs)
    return (
        kept.select(*keys, *carry, F.explode("recipients").alias("address"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("address")).alias("recipients"), *[F.any_value(c).alias(c) for c in carry])
    )
