"""Edge cases of reading, parsing, rendering and grouping."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.components import components
from vigil.operators.feed import parse_feed
from vigil.operators.render import cell_text
from vigil.sources.tables import conform


def test_null_double_is_an_empty_cell(spark):
    rows = spark.createDataFrame([(1.5,), (None,)], "x double").select(cell_text(F.col("x"), T.DoubleType()).alias("t"))
    assert [r.t for r in rows.collect()] == ["1.50", ""]


def test_zoned_timestamps_become_utc_wall_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = T.StructType([T.StructField("at", T.TimestampNTZType())])
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            rows = spark.sql("select timestamp'2026-06-11 06:00:00Z' as at")
            assert str(conform(rows, want).first()["at"]) == "2026-06-11 06:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_after_the_object_is_not_json(spark):
    # Deliberately damaged messages, made up for this test.
    good = '{"rule_id":1,"rule_run_dt":"2026-06-11 06:00:00"}'
    bad = ['{"rule_id":1} x}', '{"rule_id":1}{"a":1}', '{"rule_id":1},{"a":1}', '{"rule_id":1}] {}', '{"rule_id":1}} {"a":1}']
    late = '{"rule_id":1,"rule_run_dt":"2026-06-11 06:00:00\\n"}'
    feed = spark.createDataFrame([(i, p) for i, p in enumerate([good, *bad, late])], "msg_id long, payload string")
    reasons = [r["reason"] for r in parse_feed(feed).orderBy("msg_id").collect()]
    assert reasons[0] != "not_json" and reasons[1:-1] == ["not_json"] * len(bad) and reasons[-1] == "bad_run_time"


def test_long_chain_is_one_component(spark):
    chain = [0, *range(600, 0, -1)]  # the smallest id sits next to the largest
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    found = components(links).collect()
    assert len(found) == 601 and {r["component"] for r in found} == {0}
