"""Near-duplicate documents by one-permutation MinHash.

Every document becomes its set of distinct word shingles.  One hash function
sends each shingle to one of ``BANDS * ROWS`` bins and the smallest hash of a
bin is the bin's value; an empty bin borrows the value of a bin that a fixed
random probe order finds first, so all bins are filled independently of each
other.  Documents that agree on all bins of a band share a bucket.  At a
similarity of 0.8 two documents share no bucket at all with a probability of
5e-8.

A bucket of n documents proposes n - 1 links, from its centre to the others,
instead of all pairs.  The centre is the member that shares most buckets with
others, which in a family of edited copies is their common source.  Links are
confirmed on the full shingle sets.  Buckets that still hold several groups
then get their next centre, until a pass confirms no further link.

What is left are members that resemble their centre too little, but may be
linked with each other, as pages made from one template are.  They are compared
with all members of other groups in their buckets, a growing share of them at a
time, so that most links are found with few comparisons.  Only pairs that
cannot be linked are spared the full comparison: every document has the parity
of its shingles in each of ``PARITIES`` cells, and two documents differ in at
least as many shingles as they do in parities.

Documents with equal shingle sets are collapsed to one before any of this, so
a group of copies costs one row per copy however large it is.  From then on
only groups are joined with groups: a link found between two documents becomes
one between their groups, and the members of large groups are not gone through
again with every pass.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.components import stars
from vigil.llm.words import mix, portions, shingle_set, word_hashes
from vigil.streaming.scratch import ensure_checkpoint_dir

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
PARITIES = 1024
#: For each try and bin, the bin to borrow from.
PROBES = np.random.default_rng(20240607).integers(0, BINS, (4096, BINS))
#: Most ids that are broadcast to pick texts or rename groups; 8 bytes each. More are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation sketch of a non-empty sorted set of hashes."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = shingles[first], True
    empty, step = np.flatnonzero(~filled), 0
    while len(empty):
        source = PROBES[step % len(PROBES)][empty]
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty, step = empty[~found], step + 1
    return values


def band_keys(sketch: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sketch.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of the shingles, as bits of 64-bit integers."""
    cells = (shingles % np.uint64(PARITIES)).astype(np.intp)
    return np.packbits((np.bincount(cells, minlength=PARITIES) & 1).astype(np.uint8)).view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            words, bounds = word_hashes(batch.column(1))
            counts, marks, keys, odd = [], [], [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                shingles = shingle_set(words[a:b], size)
                counts.append(len(shingles))
                marks.append(shingles.sum().tobytes() + mix(shingles).sum().tobytes() if len(shingles) else None)
                keys.append(band_keys(bin_minima(shingles)).view(np.int64) if len(shingles) else None)
                odd.append(parities(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(marks, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in (keys, odd))],
                ["id", "n", "mark", "keys", "odd"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            words, bounds = word_hashes(batch.column(1))
            sets = [shingle_set(words[a:b], size).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return run


def _few(ids: DataFrame, count: int) -> DataFrame:
    """The same rows, to be broadcast unless there are too many."""
    return F.broadcast(ids) if count <= BROADCAST_IDS else ids


def _linked(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Names for the groups that ``pairs`` join, if the documents' full shingle sets are similar enough; none if no pair is."""
    count = pairs.count()
    if not count:
        return None
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = texts.join(_few(ids, 2 * count), "id", "left_semi").mapInArrow(_sets(size), "id long, shingles array<long>").checkpoint()
    left, right = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = F.size("set_a") + F.size("set_b") - shared
    found = pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * both)
    names = stars(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    count = names.count()
    return _few(names, count) if count else None


def _pairs(rows: DataFrame, other: str, other_group: str) -> DataFrame:
    """Distinct pairs of documents (a, b) with their groups (group_a, group_b), larger ids first in both."""
    ends = {"a": F.greatest("id", other), "b": F.least("id", other), "group_a": F.greatest("component", other_group), "group_b": F.least("component", other_group)}
    return rows.select(*[c.alias(name) for name, c in ends.items()]).distinct().checkpoint()


def _renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each ``component`` that became part of another one named after that."""
    names = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return rows.join(names, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")


def removing_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets Spark delete the shuffle files of each step once the step is written to the checkpoint folder.

    By default they stay until the driver collects garbage, and a search of many
    passes over many partitions leaves tens of thousands of them by then.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    @functools.wraps(job)
    def run(docs: DataFrame, **options) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(setting)
        conf.set(setting, "true")
        try:
            return job(docs, **options)
        finally:
            conf.set(setting, before)

    return run


@removing_shuffles
def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` over
    their shingle sets; ``component_id`` is the smallest id that links reach and
    ``kept`` marks the row that stands for the group.  A text with fewer than
    ``shingle_words`` words is one shingle.  A null or blank text has no
    shingle and is linked with nothing.  Rows that repeat an id belong
    together, and each of them is returned.  Ids are 64-bit integers and not null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("id is not null")
    sketches = texts.mapInArrow(_sketches(shingle_words), "id long, n long, mark binary, keys array<long>, odd array<long>").checkpoint()

    # Equal sets: everyone belongs to the smallest id, which alone is compared with others.
    filled = sketches.where("n > 0")
    leaders = filled.groupBy("n", "mark").agg(F.min(F.struct("id", "keys", "odd")).alias("first")).select("n", "mark", "first.*").checkpoint()
    copies = filled.select(F.col("id").alias("a"), "n", "mark").join(leaders.select(F.col("id").alias("b"), "n", "mark"), ["n", "mark"])
    copies = stars(copies.select("a", "b"))
    copies = _few(copies, copies.count())
    placed = lambda rows: rows.join(copies.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))

    members = placed(leaders.select("id", "n", "keys")).select("id", "n", "component", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = members.join(shared, "key")
    weight = buckets.groupBy("id").agg(F.sum("size").alias("weight"))
    buckets = buckets.select("key", "id", "n", "component").join(weight, "id").checkpoint()

    merged = []  # for each pass, the groups that became part of others
    while True:
        rank = F.struct("weight", (-F.col("id")).alias("order"), "id", "n", "component")
        centres = buckets.groupBy("key").agg(
            F.max(rank).alias("centre"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        open_ = buckets.join(centres.where("low < high").select("key", "centre"), "key").where("id != centre.id").checkpoint()
        larger, smaller = F.greatest("n", "centre.n"), F.least("n", "centre.n")
        near = open_.where("component != centre.component").where(100 * smaller >= percent * larger)
        names = _linked(texts, _pairs(near, "centre.id", "centre.component"), shingle_words, percent)
        if names is None:
            break
        merged.append(names)
        buckets = _renamed(open_.drop("centre"), names)

    # Nobody left is linked with a centre; now the members are compared with each other.
    rest = open_.select("key", "id", "n", "component")
    most = rest.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    for step in reversed(range((most.bit_length() + 7) // 8)):
        parts = rest.groupBy("key", "component").agg(F.count("*").alias("size")).groupBy("key")
        parts = parts.agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
        turn = F.pmod(F.xxhash64("id"), F.lit(256**step)) == 0
        members = rest.join(parts, "key").select("key", "id", "n", "component", "main", turn.alias("turn")).checkpoint()
        if members.isEmpty():
            break
        sides = members.join(leaders.select("id", "odd").join(members.select("id").distinct(), "id", "left_semi"), "id")
        # One side of every pair between two groups is outside the bucket's largest group.
        others = sides.where("component != main.component").select("key", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "component", "turn", "odd")])
        larger, smaller, total = F.greatest("n", "other_n"), F.least("n", "other_n"), F.col("n") + F.col("other_n")
        differ = sum((F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("other_odd")[i])) for i in range(PARITIES // 64)), F.lit(0))
        possible = (100 * smaller >= percent * larger) & ((100 + percent) * differ <= (100 - percent) * total)
        near = sides.join(others, "key").where("component != other_component and (turn or other_turn)").where(possible)
        names = _linked(texts, _pairs(near, "other_id", "other_component"), shingle_words, percent)
        rest = members.where("not turn").select("key", "id", "n", "component")
        if names is not None:
            merged.append(names)
            rest = _renamed(rest, names)

    named = functools.reduce(_renamed, merged, placed(sketches.select("id", "n")))
    return named.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
