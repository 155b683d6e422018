"""The training-data operations applied to a folder of tables.

Each function takes ``(spark, source)``, where ``source`` is a folder with
``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations`` as ``<table>.parquet``, and returns one compact row per input row: digests and
scores instead of texts, ids and vectors.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.contamination import find_benchmark_items
from vigil.llm.fill_in_middle import fill_in_middle
from vigil.llm.metric_tree import top_inner_products
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.ngram_model import score_texts
from vigil.llm.periodic_runs import find_periodic_runs
from vigil.llm.pieces import encode_pieces
from vigil.llm.quality import document_statistics, fit_quality, score_quality
from vigil.llm.shards import shuffled_shards
from vigil.llm.token_records import read_token_records, write_token_records
from vigil.llm.toxicity import fit_toxicity, score_toxicity
from vigil.llm.warc import page_records, read_warc, register_warc
from vigil.streaming.scratch import ensure_checkpoint_dir, fresh_dir

#: Scores from which a document counts as toxic, and as good.
TOXIC, GOOD = 0.7, 0.3


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def fold(folds: int) -> F.Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def shuffled_document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place after a uniform shuffle of the whole documents into eight shards of equal row counts.

    Sizes and checksums are those of the texts that arrive in the shards.
    """
    placed = shuffled_shards(table(spark, source, "documents"), 8, seed=1)
    utf8 = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return placed.select(
        "doc_id", (F.length(utf8) + 1).cast("long").alias("size"), F.crc32(utf8).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_language_scores(spark: SparkSession, source: str) -> DataFrame:
    """Language-model scores of all documents, learnt from four fifths of them."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    held_out = fold(5) == 1
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labels of two thirds of them."""
    docs, held_out = table(spark, source, "documents").select("doc_id", "text"), fold(3) == 1
    model = fit_toxicity(docs, table(spark, source, "labels").where(~held_out))
    scored = score_toxicity(docs, model, score_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels of four fifths of them."""
    ensure_checkpoint_dir(spark)
    held_out = fold(5) == 0
    described = document_statistics(table(spark, source, "documents")).checkpoint()
    model = fit_quality(described, table(spark, source, "labels").where(~held_out))
    scored = score_quality(described, model, score_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item: one row per pair."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, table(spark, source, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_items").alias("item_id"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    value = lambda x: x.cast("double")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(value(x)) | (F.abs(value(x)) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * value(x)))
    rows = table(spark, source, "embeddings").where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("vector"))
    return top_inner_products(rows, rows.where("vec_id % 50 = 0"), 5)


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, source, "documents"), shingle_words=2, percent=80)


def _id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        ids, bounds = lists.flatten().to_numpy().astype("<u4"), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_records(spark: SparkSession, source: str) -> DataFrame:
    """All documents written as token id records, and what the files hold when read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = write_token_records(table(spark, source, "documents"), fresh_dir(spark, "token-records"), tokenizer, end_id=2, special_tokens=True)
    return read_token_records(manifest).mapInArrow(_id_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, source, "documents").select("doc_id", "text"), model, decoded=True, spans=False, keep_text=False)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return encoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), digest(F.array_join("piece_ids", " ")).alias("ids_sha256"),
        digest(F.col("decoded_text")).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """All pages written to web archives, equal payloads once, and what the archives hold when read back."""
    register_warc(spark)
    folder = fresh_dir(spark, "archive")
    page_records(table(spark, source, "pages"), "1970-01-01T00:00:00Z").write.format("warc").mode("append").save(folder)
    records = read_warc(spark, folder, "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint")
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def document_middles(spark: SparkSession, source: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, as digests of the form and of the text restored from it."""
    forms = fill_in_middle(table(spark, source, "documents").select("doc_id", "text"), seed=7, digests_only=True)
    return forms.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests of all runs and of the text without them."""
    found = find_periodic_runs(docs.select("doc_id", "text"), keep_text=False)
    runs = F.col("periodic_runs")
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("order"), (-r["period"]).alias("shorter"), r.alias("run")))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    most = F.col("most.run")
    return found.withColumn("most", F.array_max(ranked)).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"), most["period"].alias("period"),
        F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"), digest(listed).alias("runs_sha256"), digest(F.col("collapsed_text")).alias("collapsed_sha256"),
    )
