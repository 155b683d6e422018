"""Exact search for the largest inner products, with metric trees.

Inner products are no distance, but they order vectors as a distance does once
every vector gets one more component that makes all lengths equal.  A metric
tree keeps such vectors in pages.  Each page knows the distance of its entries
to the page's own centre, and each entry of an inner page the radius that
covers everything below it.  Many queries go down a tree together.  Each is
taken to its most promising page first, and all queries that need a page are
scored against it by one matrix product.  The triangle inequality over stored
distances rules out entries before any distance to them is computed, and drops
a query from every page that can't hold anything better.  Vectors that spread
evenly over many dimensions leave little to rule out; a search then costs no
more than the plain products.

Spark deals the vectors out to trees of bounded size and the queries to
blocks; every tree answers every block, and the answers are merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE = 512
BRANCHES = 32
TOGETHER = 2_000  # queries that go down a tree at once
NOTHING = -(1 << 62)


@dataclass
class Page:
    """Entries (vectors or the centres of pages below) and their distance to the page's centre."""

    entries: np.ndarray
    to_centre: np.ndarray
    ids: np.ndarray | None = None
    radii: np.ndarray | None = None
    below: list[Page] | None = None


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The distance of every point (row) to each of the others (column)."""
    squares = (points**2).sum(1)[:, None] + (others**2).sum(1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


def grow(points: np.ndarray, ids: np.ndarray, centre: np.ndarray, rng: np.random.Generator) -> Page:
    """A tree over the points, split around randomly chosen centres."""
    if len(points) <= PAGE:
        return Page(points, distances(points, centre[None])[:, 0], ids=ids)
    branches = min(BRANCHES, 2 + 2 * len(points) // PAGE)
    centres = points[rng.choice(len(points), branches, replace=False)]
    nearest = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
    if np.bincount(nearest).max() > 0.9 * len(points):  # mostly equal points: any even split will do
        nearest = np.arange(len(points)) % len(centres)
    groups = [np.flatnonzero(nearest == i) for i in range(len(centres))]
    used = [i for i, g in enumerate(groups) if len(g)]
    radii = np.array([distances(points[groups[i]], centres[i][None]).max() for i in used])
    below = [grow(points[groups[i]], ids[groups[i]], centres[i], rng) for i in used]
    return Page(centres[used], distances(centres[used], centre[None])[:, 0], radii=radii, below=below)


class Answers:
    """The best ``k`` (score, id) of each query so far, ties to smaller ids."""

    def __init__(self, queries: np.ndarray, own_ids: np.ndarray, k: int, longest: float):
        self.own_ids, self.k = own_ids, k
        self.scores = np.full((len(queries), k), NOTHING)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.sizes = (queries**2).sum(1) + longest
        self.slack = 1e-7 * (1 + np.sqrt(longest)) * (1 + np.sqrt(self.sizes))  # for rounding in distances, never in scores
        self.reach = np.full(len(queries), np.inf)

    def add(self, some: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some queries (rows) with the vectors of a page (columns)."""
        least = self.scores[some, -1]
        if len(ids) > self.k + 1:  # one of them may be the query itself
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        row, column = np.nonzero(scores >= least[:, None])
        other = ids[column] != self.own_ids[some[row]]
        row, column = row[other], column[other]
        changed = np.unique(row)
        kept = some[changed]
        query = np.concatenate([some[row], np.repeat(kept, self.k)])
        score = np.concatenate([scores[row, column].astype(np.int64), self.scores[kept].ravel()])
        key = np.concatenate([ids[column], self.ids[kept].ravel()])
        order = np.lexsort((key, -score, query))
        first = np.searchsorted(query[order], kept)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[kept], self.ids[kept] = score[best], key[best]
        full = kept[self.scores[kept, -1] > NOTHING]
        self.reach[full] = np.sqrt(np.maximum(0, self.sizes[full] - 2 * self.scores[full, -1])) + self.slack[full]


class MetricTree:
    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        lengths = (vectors**2).sum(1)
        self.longest = float(lengths.max())
        points = np.column_stack([vectors, np.sqrt(self.longest - lengths)])
        self.centre = points.mean(0)
        self.root = grow(points, ids, self.centre, np.random.default_rng(5))

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> Answers:
        """Each query's ``k`` largest inner products, leaving out the vector with the query's own id."""
        points, found = np.column_stack([queries, np.zeros(len(queries))]), Answers(queries, own_ids, k, self.longest)
        everyone = np.arange(len(queries))
        queue = [(0.0, 0, everyone, np.zeros(len(queries)), distances(points, self.centre[None])[:, 0], self.root)]
        pushed = 0
        while queue:
            _, _, some, bounds, away, page = heapq.heappop(queue)
            open_ = bounds <= found.reach[some]
            some, away = some[open_], away[open_]
            if not len(some):
                continue
            reach = found.reach[some] + (page.radii.max() if page.ids is None else 0)
            needed = np.flatnonzero((page.to_centre >= (away - reach).min()) & (page.to_centre <= (away + reach).max()))
            if not len(needed):
                continue
            if page.ids is not None:
                found.add(some, queries[some] @ page.entries[needed, :-1].T, page.ids[needed])
                continue
            near = distances(points[some], page.entries[needed])
            least = np.maximum(0, near - page.radii[needed])
            nearest = near.argmin(1)
            for column, i in enumerate(needed):
                inside = least[:, column] <= found.reach[some]
                for first in (True, False):  # a query's nearest page comes before its others
                    group = np.flatnonzero(inside & ((nearest == column) == first))
                    if len(group):
                        pushed += 1
                        urgency = -1.0 if first else float(least[group, column].mean())
                        heapq.heappush(queue, (urgency, pushed, some[group], least[group, column], near[group, column], page.below[i]))
        return found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, *, id_col: str = "vec_id", vector_col: str = "vector", block_rows: int = 20_000) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product: (query_id, rank, id, score).

    Components are whole numbers.  A query is never its own answer; ties go to
    the smaller id; fewer than ``k`` other vectors are all returned.  Null
    vectors and vectors with null components take no part, shorter vectors
    count as filled up with zeros, and a repeated id with the same vector
    counts once.  Of equal vectors only the ``k + 1`` smallest ids can be
    answers, so a vector that is repeated without end costs no more than that.
    """
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", F.isnull)
    ).distinct()
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    rows, asked = usable(vectors).withColumn("n", first).where(F.col("n") <= k + 1).drop("n"), usable(queries)
    blocks = lambda n: max(1, -(-n // block_rows))
    trees, parts = blocks(vectors.count()), blocks(queries.count())
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = rows.withColumn("tree", deal(trees)).withColumn("part", every(parts))
    asked = asked.withColumn("part", deal(parts)).withColumn("tree", every(trees))

    names = ["query_id", id_col, "score"]

    def answer(some: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(some) and len(queries):
            width = max(pc.max(pc.list_value_length(t["v"])).as_py() for t in (some, queries))
            tree = MetricTree(_matrix(some["v"], width), some["id"].to_numpy())
            for at in range(0, len(queries), TOGETHER):
                asking = queries.slice(at, TOGETHER)
                own_ids = asking["id"].to_numpy()
                best = tree.search(_matrix(asking["v"], width), own_ids, k)
                query, place = np.nonzero(best.scores > NOTHING)
                found.append(np.stack([own_ids[query], best.ids[query, place], best.scores[query, place]]))
        return pa.table(list(np.concatenate(found, 1)), names=names)

    answers = rows.groupBy("tree", "part").cogroup(asked.groupBy("tree", "part")).applyInArrow(answer, f"query_id long, `{id_col}` long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return answers.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
