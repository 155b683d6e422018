"""Periodic runs against a search over all periods."""

import random
import re

import pytest

from vigil.llm.periodic_runs import find_periodic_runs
from vigil.llm.queries import repeated_passages


def runs_of(words, periods, least):
    """All maximal stretches with a smallest period, by trying every period."""
    found = {}
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, periods * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    """Made-up word sequences, most of them with repeats."""
    rng = random.Random(4)
    out = [None, "", " \n\t", "one", "A a A a A a A a", "x " * 5, "x " * 9, " ".join("abc" * 3000), "ab " * 4000 + "c " * 4000, "w" * 200_000]
    for _ in range(400):
        words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(1, 60))
        if rng.random() < 0.5:
            a = rng.randrange(len(words))
            p = rng.randint(1, max(1, (len(words) - a) // 4))
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        out.append(rng.choice(["", " "]) + rng.choice([" ", "\n", " \r\n"]).join(words))
    return out


@pytest.mark.parametrize(("periods", "least"), [(4, 6), (2, 2)])
def test_runs_against_all_periods(spark, periods, least):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts())], "doc_id long, text string, row string").repartition(3)
    rows = {r["doc_id"]: r for r in find_periodic_runs(docs, min_periods=periods, min_words=least).collect()}
    assert len(rows) == len(texts())
    for i, text in enumerate(texts()):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        if len(words) > 5000 and periods == 2:
            continue
        want = runs_of(words, periods, least)
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert [tuple(r) for r in rows[i]["periodic_runs"]] == want
        assert rows[i]["collapsed_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (rows[i]["text"], rows[i]["row"]) == (text, "kept")


def test_report_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "x " * 6 + "y " * 6), (2, None)], "doc_id long, text string")
    one, two = repeated_passages(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 3, 10, 6, 1, 6000)
    assert tuple(two)[:6] == (2, 0, None, None, None, None)
    assert find_periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_periodic_runs(docs, min_periods=1)
