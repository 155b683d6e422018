"""Preference pairs as one prompt and two masked completions.

A preference pair is two conversations, one chosen over the other, that begin
alike.  Their longest common run of first turns is the prompt and is rendered
once.  What follows on each side is its completion, given as segments that say
whether a model should learn from them: it learns the assistant's words and
the end marks after them, not role headers or what others said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, FOOTER = "<|{}|>\n", "<|end|>\n"


def _safe(text: Column) -> Column:
    """Text that cannot pass for a mark: its own ``<|`` get a blank inside."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{}")
    return F.concat(F.lit(before), _safe(turn.role), F.lit(after))


def _segments(turns: Column) -> Column:
    """Per turn its header, and its words with the end mark."""
    learnt = lambda t: F.coalesce(t.role == "assistant", F.lit(False))
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    both = lambda t: F.array(segment(_header(t), F.lit(False)), segment(F.concat(_safe(t.text), F.lit(FOOTER)), learnt(t)))
    return F.flatten(F.transform(turns, both))


def preference_examples(turns: DataFrame, *, id_col: str = "pair_id") -> DataFrame:
    """One row per pair from rows (pair id, side, turn, role, text), where side is chosen or rejected.

    Returns the pair id, ``prompt_turns`` (how many turns both sides share),
    ``prompt``, ``chosen`` and ``rejected`` (arrays of segments ``text``,
    ``learn``).  Turns are ordered by number, then role and text; exact
    repeats count once; nulls equal nulls and render as nothing.  If one side
    ends where the other goes on, its completion is empty.  A side without
    turns is an empty conversation.  Other sides are ignored.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn)))
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy(F.col(id_col)).agg(side("chosen").alias("a"), side("rejected").alias("b"))
    alike = lambda x, y: x.role.eqNullSafe(y.role) & x.text.eqNullSafe(y.text)
    shorter = F.least(F.size("a"), F.size("b"))
    differs = F.array_position(F.zip_with(F.slice("a", 1, shorter), F.slice("b", 1, shorter), lambda x, y: ~alike(x, y)), True)
    pairs = pairs.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    rest = lambda c: _segments(F.slice(c, F.col("shared") + 1, F.size(c)))
    prompt = F.array_join(F.transform(_segments(F.slice("a", F.lit(1), F.col("shared"))), lambda s: s.text), "")
    return pairs.select(id_col, F.col("shared").alias("prompt_turns"), prompt.alias("prompt"), rest("a").alias("chosen"), rest("b").alias("rejected"))
