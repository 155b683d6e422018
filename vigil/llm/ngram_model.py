"""A bigram language model whose counts live in a log-frequency Bloom filter.

A count is stored as its level on a scale of about half again per step.  The
filter holds a gram once for every level up to its own, so probing level 1, 2,
3 ... until a miss gives the level back: a count costs as many entries as it
has levels, and most grams occur once.  An unseen gram is taken for a seen one
in about 1 of 300 cases; a count is never too low.

The filter is split into segments by the gram's hash, and a segment takes the
room that its grams need.  Workers build the segments side by side and write
them to files in the shared checkpoint folder.  A filter of bounded size is read
whole by every task that scores texts.  A larger one stays in parts: the grams
of the texts are sent to the file that knows them, and their levels come back,
so every file is read about once.  Every gram is kept, so scores follow the
same rule at any size.

Word counts are also kept exactly, for the plain unigram score.  The frequent
words' counts are sent along (at most ``frequent_words`` of them), all others
are joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.columns import extended
from vigil.llm.token_records import open_store
from vigil.llm.words import mix, portions, word_hashes
from vigil.streaming.scratch import ensure_checkpoint_dir, fresh_dir

#: How much text a task scores at once.
SCORED_BYTES = 4 << 20
START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: The fewest segments, and the most grams that one should get.
SEGMENTS, SEGMENT_GRAMS = 1 << 10, 1 << 22
PROBES = 8
BITS_PER_ENTRY = 12
#: The bytes of a segment without grams.
EMPTY = 8


def _scale() -> np.ndarray:
    steps = [1]
    while steps[-1] < 2**62:
        steps.append(max(steps[-1] + 1, steps[-1] * 3 // 2))
    return np.array(steps, np.int64)


LEVELS = _scale()
#: For each level from 0: its smallest and largest count, and the count that it stands for.
LOW, HIGH = np.append(0, LEVELS[:-1]), np.append(0, LEVELS[1:] - 1)
MEANT = (LOW + HIGH) / 2


def chains(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's words and its end, the word before each, and where texts begin."""
    words, bounds = word_hashes(texts)
    tokens = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.append(START, tokens[:-1]) if len(tokens) else tokens
    before[bounds[:-1]] = START
    return tokens, before, bounds


def pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(31) + tokens)


def segments_of(grams: np.ndarray, n_segments: int) -> np.ndarray:
    """The segment of each gram, by its first bits."""
    return (grams >> np.uint64(65 - n_segments.bit_length())).astype(np.intp) if n_segments > 1 else np.zeros(len(grams), np.intp)


class LogFrequencyFilter:
    """Segments of bits that answer how often a gram occurred, roughly."""

    def __init__(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray):
        """``begins`` and ``sizes`` have the first byte and the bytes of each segment; their number is a power of two."""
        self.data, self.begins, self.bits = data, begins.astype(np.uint64), sizes.astype(np.uint64) * np.uint64(8)

    def _places(self, grams: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The bytes and bits that stand for a gram at a level."""
        segment = segments_of(grams, len(self.bits))
        bits, begins = self.bits[segment], self.begins[segment]
        one = mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        two = mix(one) | np.uint64(1)
        for i in range(PROBES):
            bit = (one + np.uint64(i) * two) % bits
            yield (begins + (bit >> np.uint64(3))).astype(np.intp), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)

    def add(self, grams: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at, bit in self._places(grams[levels >= level], level):
                np.bitwise_or.at(self.data, at, bit)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each gram, 0 if unseen."""
        found = np.zeros(len(grams), np.int64)
        open_, level = np.arange(len(grams)), 1
        while len(open_):
            hit = np.ones(len(open_), bool)
            for at, bit in self._places(grams[open_], level):
                hit &= (self.data[at] & bit) != 0
            open_ = open_[hit]
            found[open_] = level
            level += 1
        return found


def _counts(texts: DataFrame, pairs_too: bool) -> DataFrame:
    """(gram, n) of each batch; sums are left to Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            tokens, before, bounds = chains(batch.column(0))
            grams = np.concatenate([tokens, np.full(len(bounds) - 1, START), pairs(before, tokens)]) if pairs_too else tokens
            found, n = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

    return texts.mapInArrow(run, "gram long, n long")


@dataclass
class StoredFilter:
    """A filter's files, and for each segment its file, first byte and size there.

    Every file begins with an empty segment, which stands for all without grams.
    """

    files: list[str]
    file_of: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray

    def load(self, *which: int) -> LogFrequencyFilter:
        """The filter for grams whose segments lie in the given files."""
        begins, ends = self.begins.copy(), self.begins + self.sizes
        lengths = [int(ends[self.file_of == i].max()) for i in which]
        data, done = np.zeros(EMPTY + sum(lengths), np.uint8), EMPTY
        for i, length in zip(which, lengths, strict=True):
            store, place = open_store(self.files[i])
            with store.open_input_file(place) as file:
                file.readinto(memoryview(data)[done : done + length])
            begins[self.file_of == i] += done
            done += length
        return LogFrequencyFilter(data, begins, self.sizes)

    def by_file(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order that puts the grams of one file together, and each gram's file in that order."""
        files = self.file_of[segments_of(grams, len(self.sizes))]
        order = np.argsort(files, kind="stable")
        return order, files[order]


def build_filter(texts: DataFrame, n_segments: int, folder: str) -> StoredFilter:
    """The filter over all words, pairs and text starts of a one-column table, written to a new folder."""
    shift = 65 - n_segments.bit_length()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        for batch in batches:
            grams = batch.column(0).to_numpy().view(np.uint64)
            order = np.argsort(grams)
            grams = grams[order]
            levels = np.searchsorted(LEVELS, batch.column(1).to_numpy()[order], "right")
            rows = segments_of(grams, n_segments)
            cuts = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                old = held.setdefault(int(rows[a]), ([], []))
                old[0].append(grams[a:b])
                old[1].append(levels[a:b])
        if not held:
            return
        path, sizes = f"{folder}/{uuid.uuid4().hex}", []
        store, place = open_store(path)
        store.create_dir(place.rsplit("/", 1)[0])
        with store.open_output_stream(place) as out:
            out.write(bytes(EMPTY))
            for some, theirs in held.values():
                grams, levels = np.concatenate(some), np.concatenate(theirs)
                sizes.append(int(levels.sum()) * BITS_PER_ENTRY // 8 + 8)
                part = LogFrequencyFilter(np.zeros(sizes[-1], np.uint8), np.zeros(1), np.array(sizes[-1:]))
                part.add(grams, levels)
                out.write(part.data)
        begins = EMPTY + np.cumsum([0, *sizes[:-1]])
        yield pa.RecordBatch.from_arrays([pa.array([path] * len(held)), pa.array(held, pa.int32()), pa.array(begins), pa.array(sizes)], ["file", "segment", "begin", "size"])

    counts = _counts(texts, pairs_too=True).withColumn("segment", F.shiftrightunsigned("gram", shift)).repartition("segment")
    totals = counts.groupBy("segment", "gram").agg(F.sum("n").alias("n")).select("gram", "n")
    rows = totals.mapInArrow(fill, "file string, segment int, begin long, size long").collect()
    files = sorted({r["file"] for r in rows})
    number = {file: i for i, file in enumerate(files)}
    built = StoredFilter(files, np.zeros(n_segments, np.int32), np.zeros(n_segments, np.int64), np.full(n_segments, EMPTY))
    for r in rows:
        at = r["segment"]
        built.file_of[at], built.begins[at], built.sizes[at] = number[r["file"]], r["begin"], r["size"]
    return built


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each portion of the texts as one value."""
    for batch in portions(batches, 1, SCORED_BYTES):
        if batch.num_rows:
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], ["texts"])


def _unpacked(texts: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(texts.as_buffer()).read_next_batch()


class _Portion:
    """The tokens of some texts, and the different grams whose levels their scores need."""

    def __init__(self, texts: pa.Array):
        self.tokens, before, self.bounds = chains(texts)
        self.different, self.which = np.unique(self.tokens, return_inverse=True)
        grams, self.pair = np.unique(pairs(before, self.tokens), return_inverse=True)
        self.asked = np.concatenate([[START], self.different, grams])


def _score_apart(rows: DataFrame, counts: StoredFilter, score: Callable, schema) -> DataFrame:
    """Scores from a filter too large for one task: grams go to the files that know them, and levels come back."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion, texts in zip(batch.column(0), batch.column(1), strict=True):
                asked = _Portion(_unpacked(texts).column(1)).asked
                order, files = counts.by_file(asked)
                asked, cuts = asked[order], np.flatnonzero(np.diff(files, prepend=-1, append=-1))
                grams = [asked[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([portion.as_py()] * len(grams)), pa.array(files[cuts[:-1]]), pa.array(grams, pa.binary())], ["portion", "file", "grams"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, LogFrequencyFilter] = {}
        for batch in batches:
            levels = []
            for file, grams in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                if file not in held:
                    held[file] = counts.load(file)
                levels.append(held[file].levels(np.frombuffer(grams.as_buffer(), np.uint64)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(levels, pa.binary())], ["portion", "file", "levels"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, answers in zip(batch.column(0), batch.column(1), strict=True):
                some = _unpacked(texts)
                portion = _Portion(some.column(1))
                found = np.zeros(len(portion.asked), np.int64)
                found[counts.by_file(portion.asked)[0]] = np.frombuffer(b"".join(a["levels"] for a in answers.as_py()), np.uint8)
                yield score(some.column(0), portion, found)

    packed = rows.mapInArrow(_packed, "texts binary").select(F.monotonically_increasing_id().alias("portion"), "texts").checkpoint()
    asked = packed.mapInArrow(ask, "portion long, file int, grams binary").repartition("file")
    answers = asked.mapInArrow(answer, "portion long, file int, levels binary").groupBy("portion")
    answers = answers.agg(F.array_sort(F.collect_list(F.struct("file", "levels"))).alias("answers"))
    return packed.join(answers, "portion").select("texts", "answers").mapInArrow(finish, schema)


def score_texts(
    docs: DataFrame, training: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    pair_weight: float = 0.3, filter_bytes: int = 128 << 20, frequent_words: int = 500_000,
) -> DataFrame:
    """Log10 probabilities of every whole text of ``docs``, learnt from all texts of ``training``.

    Tokens are a text's words and one end.  ``score`` mixes the chance of a
    token after the one before it (``pair_weight``) with its chance anywhere;
    both come from the filter, which a task reads whole if it takes at most
    ``filter_bytes``.
    The chances of all words anywhere add up to one; those after a given word
    add up to one at most, as pairs count with the least and the word before
    with the most that their levels allow.  ``base_score`` is the exact unigram score with
    0.5 added to every count.  Also returned: ``n_tokens``, ``n_known`` (tokens
    that occur in training) and ``train_tokens``.

    A null or blank text is an end alone.  Repeated rows count and are scored
    each time.  With empty ``training`` every token has the same chance.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = training.select(F.col(text_col).cast("string").alias("text"))
    vocabulary = _counts(texts, pairs_too=False).groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    tokens_seen, space = totals["n"], totals["n"] + 0.5 * (totals["words"] + 1)

    steps = F.array(*[F.lit(int(n)) for n in LEVELS[:-1]])
    by_level = vocabulary.groupBy("n").agg(F.count("*").alias("words")).groupBy(F.size(F.filter(steps, lambda x: x <= F.col("n"))).alias("level"))
    rough_space = sum(MEANT[r["level"]] * r["words"] for r in by_level.agg(F.sum("words").alias("words")).collect()) + 0.5 * (totals["words"] + 1)

    # The lowest count at which the words that reach it are few enough to send.
    level = F.floor(F.log2("n"))
    sizes = {r["level"]: r["count"] for r in vocabulary.groupBy(level.alias("level")).count().collect()}
    lowest, sent = max(sizes, default=0) + 1, 0
    while lowest > 0 and sent + sizes.get(lowest - 1, 0) <= frequent_words:
        lowest -= 1
        sent += sizes.get(lowest, 0)
    table = vocabulary.where(level >= lowest).toArrow()
    words = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    # There are at most as many pairs, and as many words, as tokens.
    n_segments = max(SEGMENTS, 1 << (2 * tokens_seen // SEGMENT_GRAMS).bit_length())
    counts = build_filter(texts, n_segments, fresh_dir(spark, "grams"))
    model = spark.sparkContext.broadcast((words[order], table["n"].to_numpy()[order]))

    def score(ids: pa.Array, portion: _Portion, found: np.ndarray) -> pa.RecordBatch:
        frequent, often = model.value
        tokens, bounds, different, which = portion.tokens, portion.bounds, portion.different, portion.which
        first = bounds[:-1]
        starts, levels = HIGH[found[0]], found[1 : len(different) + 1][which]
        history = np.append(starts, HIGH[levels[:-1]])
        history[first] = starts
        together = np.minimum(LOW[found[len(different) + 1 :]][portion.pair], history)
        alone = (MEANT[levels] + 0.5) / rough_space
        weight = np.where(history > 0, pair_weight, 0)
        chance = (1 - weight) * alone + weight * together / np.maximum(history, 1)

        at = np.minimum(np.searchsorted(frequent, different), max(len(frequent) - 1, 0))
        sure = frequent[at] == different if len(frequent) else np.zeros(len(different), bool)
        exact = np.where(sure, often[at], 0)[which] if len(frequent) else np.zeros(len(tokens))
        sure = sure[which]
        base = np.where(sure, np.log10((exact + 0.5) / space), 0)
        rare = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.add.reduceat(~sure, first, dtype=np.int64))).astype(np.int32), tokens[~sure].view(np.int64))
        sums = [np.diff(bounds), np.add.reduceat(sure, first, dtype=np.int64), np.add.reduceat(base, first), np.add.reduceat(np.log10(chance), first)]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, sums), rare], ["id", "n_tokens", "known", "base", "score", "rare"])

    def score_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in portions(batches, 1, SCORED_BYTES):
            if batch.num_rows:
                whole = whole or counts.load(*range(len(counts.files)))
                portion = _Portion(batch.column(1))
                yield score(batch.column(0), portion, whole.levels(portion.asked))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = extended(rows.select("id").schema, "n_tokens long, known long, base double, score double, rare array<long>")
    small = not counts.files or counts.sizes.sum() <= filter_bytes
    scored = rows.mapInArrow(score_at_once, schema) if small else _score_apart(rows, counts, score, schema)
    scored = scored.checkpoint().withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rare").alias("gram")).join(vocabulary, "gram", "left").groupBy("row")
    rare = rare.agg(F.count("n").alias("rare_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(space))).alias("rare_base"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + zero("rare_known")).alias("n_known"),
        F.lit(tokens_seen).cast("long").alias("train_tokens"), (F.col("base") + zero("rare_base")).alias("base_score"), "score",
    )
