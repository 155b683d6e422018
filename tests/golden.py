"""A small hand-built monitor estate whose results are worked out by hand.

All rows are made up for the tests.  The report day is 2024-05-15, a
Wednesday, so yesterday is 2024-05-14; every run is at 06:00.
"""

from __future__ import annotations

import datetime as dt

from vigil.sources.tables import Tables

AS_OF = dt.date(2024, 5, 15)

RESULTS = [
    # rule_id, day, total, invalid, percent
    (1, "2023-10-31", 100, 90, 90.0),
    (1, "2023-11-01", 100, 40, 40.0),
    (1, "2024-02-15", 900, 270, 30.0),
    (1, "2024-02-16", 200, 40, 20.0),
    (1, "2024-04-30", 100, 10, 10.0),
    (1, "2024-05-05", 100, 4, 4.0),
    (1, "2024-05-11", 300, 18, 6.0),
    (1, "2024-05-12", 500, 250, 50.0),
    (1, "2024-05-14", 1000, 700, 70.0),
    (2, "2024-05-14", 1000, 200, 20.0),
    (3, "2024-05-06", 400, 360, 90.0),
    (3, "2024-05-14", 200, 20, 10.0),
    (4, "2024-05-14", 200, 200, 100.0),
    (5, "2024-05-14", 50, 5, 10.0),
    (9, "2024-05-14", 10, 6, 60.0),
]

METADATA = [
    (1, "core", "orders", "amount", "Validity", "amount > 0", "Sales", "Y"),
    (2, "core", "orders", "status", "Completeness", "status present", "Sales", "N"),
    (3, "core", "parts", "size", "Validity", "size in range", "SUPPLY", "Y"),
    (4, "core", "parts", "name", "Completeness", "name present", "SUPPLY", "Y"),
    (5, "old", "notes", "body", "Completeness", "body present", "Legacy", "N"),
]

OWNERS = [
    ("SALES", "orders", "a@example.com,b@example.com", "'500'"),
    ("SALES", "orders", "b@example.com, c@example.com", "800"),
    ("SUPPLY", "parts", "d@example.com", "'100'"),
]

RESULTS_DDL = "rule_id bigint, day string, col_tot_cnt bigint, col_invld_cnt bigint, col_invld_pct double"
METADATA_DDL = (
    "rule_id bigint, db_name string, src_tbl string, src_col string, dq_pillar string, "
    "meas_rule_desc string, data_dmn string, is_active_flg string"
)
OWNERS_DDL = "domain string, table_name string, tech_owner_email string, table_threshold string"


def results_frame(spark, rows=RESULTS):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, RESULTS_DDL)
    ts = F.to_timestamp_ntz(F.concat(F.col("day"), F.lit(" 06:00:00")))
    return df.select(
        "rule_id", ts.alias("rule_run_dt"), "col_tot_cnt", "col_invld_cnt", "col_invld_pct", ts.alias("loaded_at")
    )


def tables(spark, results=RESULTS, metadata=METADATA, owners=OWNERS) -> Tables:
    return Tables(
        spark,
        results=results_frame(spark, results),
        metadata=spark.createDataFrame(metadata, METADATA_DDL),
        owners=spark.createDataFrame(owners, OWNERS_DDL),
    )
