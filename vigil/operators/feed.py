"""Loading raw runner messages into typed rule_results rows.

Each message's payload is parsed once into Spark's VARIANT type, so field
types (number or text) can be checked without a Python UDF.  A message is
valid when it is a JSON object whose fields parse:

* ``rule_id``: an integer, or integer text;
* ``rule_run_dt``: null, or text as ``yyyy-MM-dd HH:mm:ss``,
  ``yyyy-MM-ddTHH:mm:ssZ`` (taken as is, no zone shift) or ``MM/dd/yyyy HH:mm``;
* ``col_tot_cnt``, ``col_invld_cnt``: null, integers, or digit text with
  optional comma thousands separators;
* ``col_invld_pct``: null, a number, numeric text, or ``NA``/``NaN`` (null).

Other fields are ignored.  Invalid messages go to quarantine with the first
failing check.  A redelivered payload (identical text) loads once, stamped
with its earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import strip_ws

REASONS = ["not_json", "bad_rule_id", "bad_run_time", "bad_count", "bad_percent"]

_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_COUNT_TEXT = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z"

# Accepted run-time layouts as (pattern, year, month, day, hour, minute, second group).
_TIME_LAYOUTS = [
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z", 1, 2, 3, 4, 5, 6),
    (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z", 1, 2, 3, 4, 5, 6),
    (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z", 3, 1, 2, 4, 5, None),
]


def _field(v: Column, name: str) -> tuple[Column, Column, Column]:
    """(JSON type name, text value, present-and-not-null) of one field."""
    item = F.try_variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(item)
    text = F.try_variant_get(v, f"$.{name}", "string")
    present = item.isNotNull() & (kind != F.lit("VOID"))
    return kind, text, present


def _parse_time(text: Column) -> Column:
    """Timestamp from one of the accepted layouts; null when none matches or the date is invalid."""
    out = F.lit(None).cast("timestamp_ntz")
    for pattern, y, mo, d, h, mi, s in reversed(_TIME_LAYOUTS):
        def g(i):
            return F.regexp_extract(text, pattern, i).cast("int")

        sec = g(s) if s is not None else F.lit(0)
        ts = F.when(sec < 60, F.try_make_timestamp_ntz(g(y), g(mo), g(d), g(h), g(mi), sec))
        out = F.when(text.rlike(pattern), ts).otherwise(out)
    return out


def _parse_count(kind: Column, text: Column) -> Column:
    as_int = F.when(kind.isin(*_INT_TYPES), text.try_cast("bigint"))
    as_text = F.when((kind == "STRING") & text.rlike(_COUNT_TEXT), F.replace(text, F.lit(","), F.lit("")).try_cast("bigint"))
    return F.coalesce(as_int, as_text)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Adds the parsed measurement columns and ``reason`` (null when valid)."""
    raw = F.col("payload")
    v = F.try_parse_json(raw)
    # The parser ignores text after the first value; inside brackets and braces such text is an error.
    listed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"payload":'), raw, F.lit("}")))
    alone = listed.isNotNull() & held.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    looks_like_object = strip_ws(raw).startswith("{") & strip_ws(raw).endswith("}") & alone
    parsed = feed.withColumns({"_v": v, "_obj": F.coalesce(looks_like_object & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))})
    v = F.col("_v")

    rid_kind, rid_text, rid_present = _field(v, "rule_id")
    rule_id = F.coalesce(
        F.when(rid_kind.isin(*_INT_TYPES), rid_text.try_cast("bigint")),
        F.when((rid_kind == "STRING") & rid_text.rlike(r"^-?[0-9]+\z"), rid_text.try_cast("bigint")),
    )

    t_kind, t_text, t_present = _field(v, "rule_run_dt")
    run_dt = F.when(t_kind == "STRING", _parse_time(t_text))
    time_ok = ~t_present | run_dt.isNotNull()

    counts = {}
    count_ok = F.lit(True)
    for name in ("col_tot_cnt", "col_invld_cnt"):
        kind, text, present = _field(v, name)
        value = _parse_count(kind, text)
        counts[name] = value
        count_ok = count_ok & (~present | value.isNotNull())

    p_kind, p_text, p_present = _field(v, "col_invld_pct")
    is_missing_text = (p_kind == "STRING") & p_text.isin("NA", "NaN")
    numeric = F.when(F.startswith(p_kind, F.lit("DECIMAL")) | p_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"), p_text.try_cast("double"))
    from_text = F.when((p_kind == "STRING") & p_text.rlike(_NUMERIC_TEXT), p_text.try_cast("double"))
    pct = F.when(is_missing_text, F.lit(None).cast("double")).otherwise(F.coalesce(numeric, from_text))
    pct_ok = ~p_present | is_missing_text | pct.isNotNull()

    reason = (
        F.when(~F.col("_obj"), F.lit("not_json"))
        .when(rule_id.isNull(), F.lit("bad_rule_id"))
        .when(~F.coalesce(time_ok, F.lit(False)), F.lit("bad_run_time"))
        .when(~F.coalesce(count_ok, F.lit(False)), F.lit("bad_count"))
        .when(~F.coalesce(pct_ok, F.lit(False)), F.lit("bad_percent"))
    )
    return parsed.select(
        *feed.columns,
        rule_id.alias("rule_id"),
        run_dt.alias("rule_run_dt"),
        counts["col_tot_cnt"].alias("col_tot_cnt"),
        counts["col_invld_cnt"].alias("col_invld_cnt"),
        pct.alias("col_invld_pct"),
        reason.alias("reason"),
    )


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """One rule_results row per distinct valid payload, stamped with its first arrival."""
    values = ["rule_id", "rule_run_dt", "col_tot_cnt", "col_invld_cnt", "col_invld_pct"]
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy("payload")
        .agg(F.min("received_at").alias("loaded_at"), *[F.any_value(c).alias(c) for c in values])
        .select(*values, "loaded_at")
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every invalid message, redeliveries included, with its first failing check."""
    return parsed.where(F.col("reason").isNotNull()).select("msg_id", "runner", "received_at", "payload", "reason")


def runner_feed_health(parsed: DataFrame) -> DataFrame:
    """Per runner and arrival day: messages, invalid, redelivered and late messages.

    A message is a redelivery unless it is the first copy of its payload (by
    arrival, then message id).  First copies are found with a partially
    aggregated ``min_by`` per payload rather than a window, so a payload
    delivered very many times never lands whole in one task.
    """
    late = F.col("reason").isNull() & (F.to_date("rule_run_dt") < F.date_sub(F.to_date("received_at"), 1))
    totals = parsed.groupBy("runner", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    )
    first = parsed.groupBy("payload").agg(
        F.min_by(F.struct("runner", F.to_date("received_at").alias("day")), F.struct("received_at", "msg_id")).alias("f")
    )
    firsts = first.groupBy(F.col("f.runner").alias("runner"), F.col("f.day").alias("day")).agg(
        F.count(F.lit(1)).alias("_first")
    )
    return (
        totals.join(firsts, ["runner", "day"], "left")
        .select(
            "runner",
            "day",
            "messages",
            "invalid",
            (F.col("messages") - F.coalesce("_first", F.lit(0))).alias("redelivered"),
            "late",
        )
    )
