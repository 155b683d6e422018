"""Declared schemas of the monitor's input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

RULE_RESULTS = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_run_dt", T.TimestampNTZType()),
        T.StructField("col_tot_cnt", T.LongType()),
        T.StructField("col_invld_cnt", T.LongType()),
        T.StructField("col_invld_pct", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The five measurement columns a rule runner reports; loaded_at is added on load.
MEASUREMENT_COLUMNS = ["rule_id", "rule_run_dt", "col_tot_cnt", "col_invld_cnt", "col_invld_pct"]

RULE_METADATA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("src_tbl", T.StringType()),
        T.StructField("src_col", T.StringType()),
        T.StructField("dq_pillar", T.StringType()),
        T.StructField("meas_rule_desc", T.StringType()),
        T.StructField("data_dmn", T.StringType()),
        T.StructField("is_active_flg", T.StringType()),
    ]
)

DATA_OWNERS = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("tech_owner_email", T.StringType()),
        T.StructField("table_threshold", T.StringType()),
    ]
)

RESULT_FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("runner", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("recipients", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
        T.StructField("body_html", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "rule_results": RULE_RESULTS,
    "rule_metadata": RULE_METADATA,
    "data_owners": DATA_OWNERS,
    "result_feed": RESULT_FEED,
}
