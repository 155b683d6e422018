"""Scalar column expressions shared by the analyses.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal at midnight of a date (or at a given datetime)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def run_day(ts="rule_run_dt") -> Column:
    """Calendar date of a run; a null timestamp has no day."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def on_day(day: dt.date, ts: str = "rule_run_dt") -> Column:
    """Runs on one calendar day, written as a timestamp range so it reaches the scan."""
    return (F.col(ts) >= ts_ntz(day)) & (F.col(ts) < ts_ntz(day + dt.timedelta(days=1)))


def between_days(first: dt.date, last: dt.date, ts: str = "rule_run_dt") -> Column:
    """Runs whose day lies in [first, last], as a timestamp range."""
    return (F.col(ts) >= ts_ntz(first)) & (F.col(ts) < ts_ntz(last + dt.timedelta(days=1)))


def parse_percent(c="col_invld_pct") -> Column:
    """Invalid percentage with NaN treated as missing.

    Text input is accepted as well: it is cast with ``try_cast`` so that
    ``'NA'`` and other non-numbers become null rather than failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col.try_cast("double"), F.lit(None).cast("double"))


def is_partial_failure(pct: Column | None = None, total: Column | None = None) -> Column:
    """Failed on some but not all checked rows: 0 < pct < 100 with rows checked.

    A null percentage or a null total is not a partial failure.
    """
    p = parse_percent() if pct is None else pct
    n = F.col("col_tot_cnt") if total is None else total
    return F.coalesce((p > 0) & (p < 100) & (n != 0), F.lit(False))


def is_full_failure(pct: Column | None = None, total: Column | None = None) -> Column:
    p = parse_percent() if pct is None else pct
    n = F.col("col_tot_cnt") if total is None else total
    return F.coalesce((p == 100) & (n != 0), F.lit(False))


def is_clean_run(pct: Column | None = None) -> Column:
    p = parse_percent() if pct is None else pct
    return F.coalesce(p == 0, F.lit(False))


def normalize_domain(c="data_dmn") -> Column:
    """Full Unicode upper case, without trimming."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def is_active(c="is_active_flg") -> Column:
    """A rule is active only when its flag is exactly 'Y'."""
    return F.coalesce(F.col(c) == F.lit("Y"), F.lit(False))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_addresses(c="tech_owner_email") -> Column:
    """Comma-separated addresses as an array of trimmed, non-empty parts (case kept)."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), ","), strip_ws)
    return F.filter(parts, lambda x: x != F.lit(""))


def clean_addresses(c="tech_owner_email") -> Column:
    """Addresses as a sorted, distinct array; a null list gives an empty array.

    Sorting is by code point.
    """
    return F.array_sort(F.array_distinct(split_addresses(c)))


def join_addresses(a="recipients") -> Column:
    """A recipient array as one To line."""
    return F.array_join(F.col(a) if isinstance(a, str) else a, ", ")


def parse_threshold(c="table_threshold") -> Column:
    """Row-count threshold: apostrophes removed, outer white space trimmed.

    Only an optional minus sign followed by ASCII digits within bigint range is
    a threshold; anything else ('7.5', 'abc', '', null) gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = strip_ws(F.regexp_replace(col, "'", ""))
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def round2(c: Column) -> Column:
    """Two decimals, halves away from zero, never negative zero.

    Spark rounds the decimal text of the double, so 1.005 gives 1.01.
    """
    return F.round(c, 2) + F.lit(0.0)


def date_label(d: Column) -> Column:
    """Dates in subjects: two-digit day, English month name, four-digit year."""
    return F.date_format(d, "dd MMMM yyyy")


def alert_subject(kind: str, env: Column, key: Column, as_of: Column) -> Column:
    """Subject line of an alert; the angle brackets around env are literal."""
    if kind == "digest":
        return F.concat(F.lit("<"), env, F.lit("> DQ Invalid Records - "), date_label(as_of), F.lit(" - "), key)
    return F.concat(F.lit("<"), env, F.lit("> Spike Alert - "), key, F.lit(" - "), date_label(as_of))


def html_escape(c: Column) -> Column:
    """Escape text for HTML element content and attribute values."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out
