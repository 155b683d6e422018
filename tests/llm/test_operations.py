"""Training-data operations against plain versions, on small rows that include odd ones."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from vigil.llm import near_duplicates as search
from vigil.llm import queries
from vigil.llm.contamination import find_benchmark_items, passage_distance
from vigil.llm.metric_tree import MetricTree, top_inner_products
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.ngram_model import LEVELS, build_filter, score_texts
from vigil.llm.pieces import Normalizer, character_map, encode_pieces
from vigil.llm.preferences import preference_examples
from vigil.llm.quality import document_statistics, fit_quality, score_quality
from vigil.llm.shards import deal, hypergeometric, shuffled_shards
from vigil.llm.token_records import open_store, payload_at, read_token_records, write_token_records
from vigil.llm.toxicity import fit_toxicity, score_toxicity
from vigil.llm.words import word_hashes
from vigil.operators import components
from vigil.streaming.scratch import fresh_dir

ODD = [None, "", "  \n", "one", "Größe  ½ 　 x y", "a <|endoftext|> b", "x" * 5000, "word " * 20000]


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^ \t\n\r\x0b\x0c]+", lower)


def texts(n=60, seed=1):
    """Made-up texts, some of them edited copies of others."""
    rng = random.Random(seed)
    out = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 60))) for _ in range(n)]
    for i in range(0, n, 3):
        some = out[i].split()
        some[rng.randrange(len(some))] = "zz"
        out.append(" ".join(some))
    return out + out[:5] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, slot long").repartition(5)


def test_word_hashes_agree_with_a_pattern():
    some = texts()
    hashes, bounds = word_hashes(pa.array(some))
    flat = [w for t in some for w in words(t)]
    assert np.diff(bounds).tolist() == [len(words(t)) for t in some]
    assert len(dict(zip(flat, hashes))) == len(set(zip(flat, hashes.tolist()))) == len(set(hashes.tolist()))


def test_near_duplicates_against_all_pairs(spark, docs):
    rows = {r["doc_id"]: r for r in near_duplicates(docs, shingle_words=2).collect()}
    sets = {i: {tuple(w[j : j + 2]) for j in range(max(1, len(w) - 1))} if (w := words(t)) else set() for i, t in enumerate(texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in rows.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_of_copies_are_gone_through_once(spark, monkeypatch):
    """Links found later join groups, so they are as few as the different texts."""
    word = lambda i: f"w{i}"
    text = [" ".join(map(word, range(40))), " ".join(map(word, range(41))), " ".join(map(word, range(1, 42)))]
    docs = spark.createDataFrame([(i, text[0] if i < 300 else text[i % 2 + 1]) for i in range(304)], "doc_id long, text string")
    seen, stars = [], search.stars
    monkeypatch.setattr(search, "stars", lambda links: seen.append(links.count()) or stars(links))
    rows = near_duplicates(docs, shingle_words=2).collect()
    assert {r["component_id"] for r in rows} == {0} and len(rows) == 304
    assert len(seen) > 1 and max(seen[1:]) <= 3


def test_finished_groups_are_left_as_they_are(spark, monkeypatch):
    links = lambda *pairs: spark.createDataFrame(pairs, "a long, b long")
    groups = lambda found: {tuple(r) for r in found.collect()}
    assert groups(components.components(links((5, 1), (1, 3), (4, 3), (9, 8), (8, 9), (7, 7), (2, None)))) == {(1, 1), (3, 1), (4, 1), (5, 1), (8, 8), (9, 8)}
    monkeypatch.setattr(components, "_star", None)
    assert groups(components.components(links((2, 1), (3, 1), (3, 1), (5, 4)))) == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    assert groups(components.components(links())) == set()


def test_near_duplicates_inside_a_template_family(spark):
    """Of 60 pages from one template only two, 17 and 41, are similar enough: they share 80 of 100 words."""
    page = lambda i: " ".join([*(f"common{j}" for j in range(80)), *(f"own{i}x{j}" for j in range(10 if i in (17, 41) else 11))])
    pages = spark.createDataFrame([(i, page(i)) for i in range(60)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(pages, shingle_words=1).collect()}
    assert found == {i: 17 if i == 41 else i for i in range(60)}


def test_shards_are_exact_and_complete(docs):
    rows = shuffled_shards(docs, 4, block_rows=7).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts()))) and set(rows["row"]) == {"kept"}
    sizes = [sorted(g["slot"]) for _, g in rows.groupby("shard")]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert shuffled_shards(docs.limit(0), 4).count() == 0


def test_whole_documents_are_shuffled_into_shards(spark, tmp_path, monkeypatch):
    rows = [(i, t, "en") for i, t in enumerate(["", None, "two words", "Grün", "two words"] * 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    moved = []
    monkeypatch.setattr(queries, "shuffled_shards", lambda docs, *args, **more: moved.append(docs) or shuffled_shards(docs, *args, **more))
    found = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in queries.shuffled_document_shards(spark, str(tmp_path)).collect()}
    assert found == {i: (len(utf8 := (t or "").encode()) + 1, zlib.crc32(utf8)) for i, t, _ in rows}
    assert moved[0].columns == ["doc_id", "text", "lang"]


def test_dealing_is_hypergeometric(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr("vigil.llm.shards.LARGE", 0)
    drawn = np.array([hypergeometric(rng, 40, 60, 30) for _ in range(20000)])
    assert abs(drawn.mean() - 12) < 0.1 and abs(drawn.var() - 30 * 0.4 * 0.6 * 70 / 99) < 0.2
    line = deal(rng, np.array([5, 0, 9]), 10)
    assert line.sum() == 10 and (line <= [5, 0, 9]).all()


def test_language_model_counts_and_held_out_gain(spark, docs):
    rows = score_texts(docs, docs.where("doc_id % 2 = 0")).collect()
    seen = [w for i, t in enumerate(texts()) if i % 2 == 0 for w in [*words(t), None]]
    counts = {w: seen.count(w) for w in set(seen)}
    for r in rows:
        tokens = [*words(texts()[r["doc_id"]]), None]
        known = [counts.get(w, 0) for w in tokens]
        base = np.log10((np.array(known) + 0.5) / (len(seen) + 0.5 * (len(counts) + 1))).sum()
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(map(bool, known)), len(seen))
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert score_texts(docs, docs.limit(0)).where("n_known > 0").count() == 0


def test_language_model_scores_do_not_depend_on_the_block_size(docs):
    whole, parts = ({r["doc_id"]: r["score"] for r in score_texts(docs, docs, filter_bytes=size).collect()} for size in (128 << 20, 4096))
    assert parts == whole


def test_each_gram_is_answered_by_one_file_of_the_filter(spark):
    """Files are written side by side; asking one of them is as good as asking the whole filter."""
    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(500) for _ in range(1 + i % 7)),)], "text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stored = build_filter(texts, 64, fresh_dir(spark, "grams"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    grams = word_hashes(pa.array([" ".join(f"w{i}" for i in range(500))]))[0]
    whole = stored.load(*range(len(stored.files))).levels(grams)
    assert len(stored.files) > 1 and (whole >= np.searchsorted(LEVELS, 1 + np.arange(500) % 7, "right")).all()
    order, files = stored.by_file(grams)
    apart = [stored.load(i).levels(grams[order][files == i]) for i in range(len(stored.files))]
    assert np.array_equal(np.concatenate(apart), whole[order])


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(4)
    plain_ = lambda: " ".join(rng.choices(["river", "stone", "house", "light", "green", "walks", "over"], k=80))
    # "grumblefitz" stands for an insult; it is made up for this test.
    rows = [(i, plain_() + (" grumblefitz" * 3 if i % 3 == 0 else "") if i % 5 else "### " * 40, int(i % 3 == 0), int(i % 5 > 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs = table.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, plain_() + " grumblefits" * 3)], "doc_id long, text string"))
    train = table.where("doc_id < 600")
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, fit_toxicity(docs, train.where("quality = 1"))).collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, _, t, q in rows[600:] if q]
    assert np.mean(right) > 0.95 and scores[-3] > scores[-2] == scores[-1]
    described = document_statistics(docs)
    scores = {r["doc_id"]: r["quality_score"] for r in score_quality(described, fit_quality(described, train)).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, _, q in rows[600:]]) > 0.99 and 0 <= scores[-1] <= 1


def test_benchmark_items_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank at noon"
    rows = [(1, f"Intro. {item.upper()}! end"), (2, f"x {item.replace('lazy', 'lasy')} y"), (3, "the quick brown fox sleeps"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (None, "x"), (9, "!!"), (7, item)], "item_id long, text string")
    for size in (2 << 20, 40):  # one block and several
        found = {r["doc_id"]: r["benchmark_items"] for r in find_benchmark_items(docs, items, block_bytes=size).collect()}
        assert found == {1: [7], 2: [7], 3: [], 4: [], 5: []}


def test_passage_distance_against_dynamic_programming():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 20))
        line = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(line[j] + (a != b), line[j + 1] + 1, new[j] + 1))
            line = new
        assert passage_distance(item, text, 0) == min(line)


def test_preferences_share_their_first_turns(spark):
    # Chat turns made up for this test.
    rows = [(1, s, t, r, x) for s in ("chosen", "rejected") for t, r, x in [(0, "user", "Hi <|end|>"), (1, "assistant", s), (2, "user", None)]]
    rows += [(2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"), (3, "chosen", 0, None, "a"), (3, "chosen", 0, None, "a")]
    found = {r["pair_id"]: r for r in preference_examples(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert found[1]["prompt_turns"] == 1 and found[1]["prompt"] == "<|user|>\nHi < |end|><|end|>\n"
    assert [tuple(s) for s in found[1]["rejected"]] == [("<|assistant|>\n", False), ("rejected<|end|>\n", True), ("<|user|>\n", False), ("<|end|>\n", False)]
    assert found[2]["prompt_turns"] == 1 and found[2]["chosen"] == found[2]["rejected"] == []
    assert found[3]["prompt_turns"] == 0 and len(found[3]["chosen"]) == 2 and found[3]["rejected"] == []


def test_top_inner_products_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-30, 30, (700, 6))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (901, [1, None])], "vec_id long, vector array<long>")
    found = top_inner_products(table, table.where("vec_id % 50 = 0"), 5, block_rows=300).collect()
    expected = []
    for q in range(0, 700, 50):
        order = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("spread", [2, 200])
def test_metric_tree_with_inner_pages_against_brute_force(spread):
    rng = np.random.default_rng(4)
    vectors = (rng.integers(-100, 100, (12, 8))[rng.integers(0, 12, 4000)] + rng.integers(-spread, spread + 1, (4000, 8))).astype(float)
    ids = rng.permutation(4000)
    found = MetricTree(vectors, ids).search(vectors[::40], ids[::40], 5)
    for row, scores in enumerate(vectors[::40] @ vectors.T):
        best = [i for i in np.lexsort((ids, -scores)) if i != 40 * row][:5]
        assert found.ids[row].tolist() == ids[best].tolist() and found.scores[row].tolist() == scores[best].tolist()


@pytest.mark.parametrize("special_tokens", [False, True])
def test_token_records_round_trip(spark, docs, special_tokens):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = not special_tokens
    manifest = write_token_records(docs, fresh_dir(spark, "records"), file, end_id=2, special_tokens=special_tokens)
    start = 0
    for r in read_token_records(manifest).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts()[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["token_ids"]) == (start, ids)
        start += len(ids)
    store, path = open_store(manifest.first()["path"])
    data = bytearray(store.open_input_file(f"{path}.records").read())
    data[14] ^= 1  # deliberately damaged
    with pytest.raises(ValueError, match="damaged"):
        payload_at(memoryview(bytes(data)), 0)


def test_pieces_equal_the_library_and_cover_the_text(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for r in encode_pieces(docs, file, decoded=True).collect():
        text = texts()[r["doc_id"]] or ""
        assert r["piece_ids"] == library.encode(text, add_eos=True) and r["decoded_text"] == library.decode(r["piece_ids"])
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(r["piece_starts"], r["piece_ends"])) == raw and r["row"] == "kept"


def test_compiled_character_map_normalises_like_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = Normalizer(character_map(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces)
    for text in ["ﬁne  ½ Ａ　b", "", "  a ", "é ｶﾞ\t x\n\ny", "㍿ abc  ", *filter(None, ODD[:6])]:
        assert own(text)[0] == library.normalize(text)
