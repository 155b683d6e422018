"""Cleans a document table for language-model training and encodes it.

Each stage takes ``(spark, docs, source)``, where ``docs`` is what the stage
before it kept and ``source`` is the folder with the other tables.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.contamination import find_benchmark_items
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.pieces import encode_pieces
from vigil.llm.quality import document_statistics, fit_quality, score_quality
from vigil.llm.queries import GOOD, TOXIC, table
from vigil.llm.toxicity import fit_toxicity, score_toxicity
from vigil.streaming.scratch import ensure_checkpoint_dir, fresh_dir


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the table does not have."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that a classifier trained on all toxicity labels does not reject.

    Every row is judged by its own text; null and empty texts stay.
    """
    score = unused(docs, "toxicity")
    model = fit_toxicity(docs, table(spark, source, "labels"))
    return score_toxicity(docs, model, score_col=score).where(F.col(score) < TOXIC).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that a classifier trained on all quality labels does not reject.

    Rows that share an id are one document, which goes if any of their texts is
    poor.  Rows without an id stay.
    """
    ensure_checkpoint_dir(spark)
    described = document_statistics(docs).checkpoint()
    model = fit_quality(described, table(spark, source, "labels"))
    poor = score_quality(described, model).where(F.col("quality_score") < GOOD).select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of every group that shares four fifths of its runs of five words.

    The document with the smallest id stays, with all rows that have this id.
    Documents without a word and rows without an id are nobody's copy and stay.
    """
    extra = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without any benchmark item; every row is judged by its own text."""
    found = unused(docs, "benchmark_items")
    return find_benchmark_items(docs, table(spark, source, "benchmark"), found_col=found).where(F.size(found) == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Piece ids of every row's text, with the byte span of each piece; an empty text has the end id alone."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs.select("doc_id", "text"), model, keep_text=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    docs, folder = table(spark, source, "documents"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(path := f"{folder}/{i}")
        docs = spark.read.parquet(path)
    return docs
