"""Toxicity of texts from the pieces of their words.

A text is the average of the vectors of all its subwords: the runs of 3 to 6
bytes of its lower-cased words, with the blank on either side of a word
counted in.  A linear softmax over that average gives the score.  Vectors and
softmax are trained together.  A misspelt insult shares most of its subwords
with the usual spelling, so it is met although it was never seen.

Subwords are hashed to a fixed number of vectors, which bounds the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.columns import extended
from vigil.llm.words import BLANK, LOWER, portions, utf8
from vigil.streaming.scratch import ensure_checkpoint_dir

BUCKETS = 1 << 18
SIZES = (3, 4, 5, 6)


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size: all places' buckets, which places hold a subword, and where each text begins."""
    data, offsets = utf8(texts)
    spaced = np.append(np.insert(LOWER[data], offsets[:-1], 32), np.full(max(SIZES), 32, np.uint8))
    blank = BLANK[spaced]
    spaced[blank] = 32
    places, begins = len(data) + len(texts), offsets[:-1] + np.arange(len(texts))
    run, inside = spaced[:places].astype(np.uint32), np.ones(places, bool)
    for i in range(1, max(SIZES)):
        if i > 1:
            inside &= ~blank[i - 1 : i - 1 + places]
        run = run * np.uint32(0x01000193) + spaced[i : i + places]
        if i + 1 in SIZES:
            mixed = (run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield (mixed >> np.uint32(14)).astype(np.int32), inside & ~(blank[:places] & blank[1 : 1 + places]), begins


@dataclass
class SubwordModel:
    vectors: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of label 1 for each text, 0 to 1."""
        if not len(texts):
            return np.zeros(0)
        pull = (self.vectors @ self.weights).astype(np.float32)  # what each subword adds, before averaging
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, real, begins in subwords(texts):
            total += np.add.reduceat(pull[buckets] * real, begins, dtype=np.float64)
            count += np.add.reduceat(real, begins, dtype=np.int64)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def calibrated(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log odds, by Newton steps on texts not trained on."""
    slope, offset = 1.0, 0.0
    for _ in range(50 if len(labels) else 0):
        chance = 1 / (1 + np.exp(-np.clip(slope * scores + offset, -30, 30)))
        spread, error = chance * (1 - chance) + 1e-6, chance - labels
        downhill = np.array([error @ scores + 0.01 * (slope - 1), error.sum()])
        bend = np.array([[spread @ scores**2 + 0.01, spread @ scores], [spread @ scores, spread.sum() + 1e-6]])
        step = np.clip(np.linalg.solve(bend, downhill), -1, 1)
        slope, offset = slope - step[0], offset - step[1]
    return slope, offset


def train(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, *, size: int = 4, epochs: int = 12, rate: float = 1.0, least: int = 6) -> SubwordModel:
    """Fit vectors and softmax together, by gradient steps over batches of texts.

    With two classes only the difference of the softmax's two lines matters,
    so one line is kept.  Common subwords are damped, and those of fewer than
    ``least`` texts are left out, as they would only serve to remember texts.
    The last quarter of the texts calibrates the scores.
    """
    rng = np.random.default_rng(3)
    fitted = len(labels) * 3 // 4
    odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not fitted:
        return SubwordModel(np.zeros((BUCKETS, size)), np.zeros(size), odds)
    # Text by text, as all texts' subwords in a row would take several times their memory.
    common, texts = np.zeros(BUCKETS), np.zeros(BUCKETS, np.int64)
    for some, share in zip(buckets[:fitted], shares[:fitted], strict=True):
        common[some] += share / fitted
        texts[some] += 1
    damped = np.where(texts >= least, np.maximum(common, 1e-12) ** -0.35, 0)
    length = sum(float(((share * damped[some]) ** 2).sum()) for some, share in zip(buckets[:fitted], shares[:fitted], strict=True))
    damped /= max(np.sqrt(length / fitted), 1e-12)

    vectors, weights, bias = rng.normal(0, 0.01, (BUCKETS, size)), np.full(size, size**-0.5), odds
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(fitted), -(-fitted // 32)):
            at = np.concatenate([buckets[i] for i in batch])
            share = np.concatenate([shares[i] for i in batch]) * damped[at]
            text = np.repeat(np.arange(len(batch)), [len(buckets[i]) for i in batch])
            mean = np.stack([np.bincount(text, share * vectors[at, d], len(batch)) for d in range(size)], 1)
            error = 1 / (1 + np.exp(-np.clip(mean @ weights + bias, -50, 50))) - labels[batch]
            pull, step = np.bincount(at, share * error[text], BUCKETS), rate * (1 - epoch / epochs)
            turn = 0.1 * step * (error @ mean) / len(batch)
            vectors -= (step * pull)[:, None] * weights
            weights, bias = weights - turn, bias - 0.01 * error.sum()
    vectors *= damped[:, None]
    pulls = vectors @ weights
    scores = np.array([share @ pulls[some] for some, share in zip(buckets[fitted:], shares[fitted:], strict=True)]) + bias
    slope, offset = calibrated(scores, labels[fitted:])
    return SubwordModel(vectors.astype(np.float32), weights * slope, bias * slope + offset)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 0):
        lists = [[] for _ in range(batch.num_rows)]
        for buckets, real, begins in subwords(batch.column(0)) if batch.num_rows else ():
            for some, a, b in zip(lists, begins, np.append(begins[1:], len(real)), strict=True):
                some.append(buckets[a:b][real[a:b]])
        found = [np.unique(np.concatenate(some), return_counts=True) for some in lists]
        packed = lambda i: pa.array([pair[i].astype(np.int32).tobytes() for pair in found], pa.binary())
        yield pa.RecordBatch.from_arrays([packed(0), packed(1), batch.column(1)], ["buckets", "counts", "label"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text", sample: int = 4000) -> SubwordModel:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 and labels without a document are ignored.
    Without usable labels every text gets the same score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("text", "label").mapInArrow(_features, "buckets binary, counts binary, label int")
    buckets, shares, found = [], [], []
    for row in rows.checkpoint().toLocalIterator():  # one partition at a time, so that they never lie in memory twice
        counts = np.frombuffer(row["counts"], np.int32)
        buckets.append(np.frombuffer(row["buckets"], np.int32))
        shares.append(counts.astype(np.float32) / max(counts.sum(), 1))
        found.append(row["label"])
    return train(buckets, shares, np.array(found, np.float32))


def score_toxicity(docs: DataFrame, model: SubwordModel, *, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the score of every whole text, from 0 to 1.

    A null, empty or blank text gets the score of a text without any sign.  A
    column named like ``score_col`` is replaced.
    """
    kept = docs.drop(score_col)
    rows = kept.select(F.struct(*[kept[f"`{c}`"] for c in kept.columns]).alias("row"), kept[f"`{text_col}`"].cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1, 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)), pa.float64())], ["row", "score"])

    return rows.mapInArrow(run, extended(rows.select("row").schema, "score double")).select("row.*", F.col("score").alias(score_col))
