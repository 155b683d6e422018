"""A uniform random shuffle into shards of exact size.

A uniformly random order of all rows fixes how many rows of each input
partition land in each block of the output: a table with given row and column
sums that follows a multivariate hypergeometric law.  That table is drawn
first.  Each partition then deals its rows in random order to the blocks by
its line of the table, the rows are exchanged once, and every block is put in
random order.  The result is a uniform shuffle, although no task ever sees
more than its own partition or block.

The table is never held whole.  It is drawn by halving the list of partitions
again and again, with a generator seeded by the half, so each task finds its
own line in a logarithmic number of steps, and a repeated task finds the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.columns import extended
from vigil.streaming.scratch import ensure_checkpoint_dir

#: numpy draws hypergeometric numbers for populations below this.
LARGE = 10**9


def _log_chance(x: int, good: int, bad: int, draws: int) -> float:
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    return choose(good, x) + choose(bad, draws - x) - choose(good + bad, draws)


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` without replacement are good, for populations of any size.

    Large populations use rejection from the envelope that every log-concave
    law has around its most likely value.
    """
    if good + bad < LARGE:
        return int(rng.hypergeometric(good, bad, draws))
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)
    top = _log_chance(mode, good, bad, draws)
    peak = math.exp(top)
    flat = 1 + peak / 2
    while True:
        if rng.random() <= flat / (1 + flat):
            far, log_bound = rng.random() * flat / peak, 0.0
        else:
            tail = rng.standard_exponential()
            far, log_bound = (flat + tail) / peak, -tail
        x = mode + (1 if rng.random() < 0.5 else -1) * round(far)
        if low <= x <= high and math.log(rng.random()) + log_bound <= _log_chance(x, good, bad, draws) - top:
            return x


def deal(rng: np.random.Generator, room: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` random places lie in each block, given the free places of each."""
    if room.sum() < LARGE:
        return rng.multivariate_hypergeometric(room, draws, method="marginals")
    taken, rest = np.zeros_like(room), int(room.sum())
    for i, free in enumerate(room.tolist()):
        rest -= free
        taken[i] = hypergeometric(rng, free, rest, draws)
        draws -= int(taken[i])
    return taken


def partition_line(sizes: np.ndarray, blocks: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """One partition's line of the table: how many of its rows go to each block."""
    low, high, room = 0, len(sizes), blocks
    while high - low > 1:
        middle = (low + high) // 2
        left = deal(np.random.default_rng([seed, low, high]), room, int(sizes[low:middle].sum()))
        room, low, high = (left, low, middle) if partition < middle else (room - left, middle, high)
    return room


def block_layout(total: int, n_shards: int, block_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each block's shard, first slot and size; shard sizes differ by one row at most."""
    shards, firsts, sizes = [], [], []
    for shard in range(n_shards):
        rows = total // n_shards + (shard < total % n_shards)
        edges = np.linspace(0, rows, max(1, -(-rows // block_rows)) + 1).astype(np.int64)
        shards += [shard] * (len(edges) - 1)
        firsts += edges[:-1].tolist()
        sizes += np.diff(edges).tolist()
    return np.array(shards, np.int32), np.array(firsts, np.int64), np.array(sizes, np.int64)


def shuffled_shards(rows: DataFrame, n_shards: int, *, seed: int = 0, block_rows: int = 10_000) -> DataFrame:
    """All rows with their ``shard`` (from 0) and ``slot`` in it (from 0, without gaps).

    Every order of the rows is equally likely, repeated rows included, and
    shard sizes differ by at most one.  Columns already named ``shard`` or
    ``slot`` are replaced; nulls are ordinary values; an empty table stays
    empty.  One task orders at most ``block_rows`` rows.  The driver holds one
    number per partition and block.  The rows are checkpointed first, because
    a repeated task must meet the same rows in the same order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = rows.drop("shard", "slot")
    stored = kept.select(F.struct(*[kept[f"`{c}`"] for c in kept.columns]).alias("row")).checkpoint()
    found = stored.groupBy(F.spark_partition_id().alias("part")).count().collect()
    sizes = np.zeros(max([0, *(r["part"] for r in found)]) + 1, np.int64)
    for r in found:
        sizes[r["part"]] = r["count"]
    shards, firsts, blocks = block_layout(int(sizes.sum()), n_shards, block_rows)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, done = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if order is None:
                part = batch.column(1)[0].as_py()
                rng = np.random.default_rng([seed, part])
                order = rng.permutation(np.repeat(np.arange(len(blocks)), partition_line(sizes, blocks, part, seed)))
            block = order[done : done + batch.num_rows]
            done += batch.num_rows
            draw = rng.integers(-(2**63), 2**63 - 1, len(block))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shards[block]), pa.array(firsts[block]), pa.array(draw)], ["row", "shard", "first", "draw"]
            )

    schema = extended(stored.schema, "shard int, first long, draw long")
    dealt = stored.select("row", F.spark_partition_id()).mapInArrow(assign, schema)
    place = F.row_number().over(Window.partitionBy("shard", "first").orderBy("draw"))
    return dealt.select("row.*", "shard", (F.col("first") + place - 1).alias("slot"))
