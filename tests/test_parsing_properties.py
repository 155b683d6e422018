"""Threshold and address parsing agree with a plain-Python model on random strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.functions.columns import clean_addresses, parse_threshold

# Random text made up for the test: the characters owner rows are typed with.
TEXT = st.one_of(st.none(), st.text(alphabet="0123456789'- .,@abcXYZ\t", max_size=14))


def model_threshold(v):
    if v is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", v.replace("'", ""))
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def model_addresses(v):
    parts = [re.sub(r"^\s+|\s+$", "", p) for p in (v or "").split(",")]
    return sorted({p for p in parts if p}, key=lambda s: s.encode("utf-8"))


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_parsing_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_threshold("v").alias("t"), clean_addresses("v").alias("a")).collect()
    for v, r in zip(values, got):
        assert r.t == model_threshold(v), v
        assert list(r.a) == model_addresses(v), v
