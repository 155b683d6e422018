"""Text quality by regularised quadratic discriminant analysis.

A text is described by a few statistics of its bytes and words, transformed so
that they are roughly normal.  Each class is a normal distribution of those
statistics with a covariance of its own, shrunk towards the covariance of all
texts and towards its diagonal.  A text's score compares how well the two
classes explain it: the difference of their log densities, each a Mahalanobis
distance through the class's Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import BLANK, portions, utf8, word_hashes

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
STOP = np.zeros(256, bool)
STOP[[ord(c) for c in ".,'"]] = True
SYMBOL = ~(LETTER | DIGIT | STOP | BLANK)

STATISTICS = ("words", "word_length", "capitals", "digits", "stops", "symbols", "distinct", "repeats", "lines")


def statistics(texts: pa.Array) -> np.ndarray:
    """One line of transformed statistics per text; a text without words has the line of one empty word."""
    data, offsets = utf8(texts)
    words, bounds = word_hashes(texts)
    count = np.maximum(np.diff(bounds), 1)
    size = np.maximum(np.diff(offsets), 1)
    total = lambda mask: np.diff(np.append(0, np.cumsum(mask, dtype=np.int64))[offsets])
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][np.diff(bounds) > 0]] = False
    repeats = np.diff(np.append(0, np.cumsum(again, dtype=np.int64))[bounds])
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.float64)
    letters, rare = np.maximum(total(LETTER[data]), 1), lambda share: np.log(share + 0.002)
    return np.stack([
        np.log(count), np.log(size / count), rare(total(UPPER[data]) / letters), rare(total(DIGIT[data]) / size), rare(total(STOP[data]) / size),
        rare(total(SYMBOL[data]) / size), np.log(np.maximum(distinct, 1)) - 0.85 * np.log(count), rare(repeats / count), rare(total(data == 10) / count),
    ], 1)


def document_statistics(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) of every whole text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            lines = statistics(batch.column(1)) if batch.num_rows else np.zeros((0, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(lines), pa.list_(pa.float64()))], [id_col, "statistics"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` long, statistics array<double>")


@dataclass
class Discriminant:
    """For each class: its mean, the inverse of its Cholesky factor, and its log weight."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, lines: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each line of statistics."""
        density = [c - 0.5 * (((lines - m) @ w.T) ** 2).sum(1) for m, w, c in zip(self.means, self.whiteners, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(described: DataFrame, labels: DataFrame, *, label: str = "quality", id_col: str = "doc_id", pooled: float = 0.1, diagonal: float = 0.1) -> Discriminant:
    """Fit on all labelled rows of ``described``.

    Spark sums the counts, statistics and their products per class, so only
    these few numbers reach the driver.  ``pooled`` and ``diagonal`` are the
    weights of the common covariance and of the plain variances.  A class
    without rows takes the common distribution.
    """
    wanted = labels.where(F.col(label).isin(0, 1)).select(id_col, F.col(label).cast("int").alias("label"))
    vector = F.concat(F.array(F.lit(1.0)), "statistics")
    products = F.flatten(F.transform(vector, lambda x: F.transform(vector, lambda y: x * y)))
    sums = described.join(wanted, id_col).select("label", F.posexplode(products)).groupBy("label", "pos").agg(F.sum("col").alias("sum")).collect()
    width = len(STATISTICS) + 1
    totals = np.zeros((2, width * width))
    for row in sums:
        totals[row["label"], row["pos"]] = row["sum"]
    totals = totals.reshape(2, width, width)

    def shape(total: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n = max(total[0, 0], 1)
        mean = total[0, 1:] / n
        return total[0, 0], mean, total[1:, 1:] / n - np.outer(mean, mean)

    everyone, middle, common = shape(totals.sum(0))
    means, whiteners, constants = [], [], []
    for n, mean, own in map(shape, totals):
        mean, own = (mean, own) if n else (middle, common)
        spread = (1 - pooled) * own + pooled * common
        spread = (1 - diagonal) * spread + diagonal * np.diag(np.diag(spread)) + 1e-3 * np.eye(len(mean))
        factor = np.linalg.cholesky(spread)
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log((n + 1) / (everyone + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiteners), np.array(constants))


def score_quality(described: DataFrame, model: Discriminant, *, score_col: str = "quality_score") -> DataFrame:
    """``described`` with the chance that a text is good, from 0 to 1."""

    @F.pandas_udf("double")
    def score(lines):
        return type(lines)(model.scores(np.stack(lines.to_numpy())) if len(lines) else np.zeros(0))

    return described.withColumn(score_col, score("statistics"))
