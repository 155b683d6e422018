"""Training forms against string slicing, and back again."""

import hashlib
import re

import pytest

from vigil.llm.fill_in_middle import Piece, cut, fill_in_middle, restore_texts, whole, write

TEXTS = [None, "", "\n", "one", "a\nb\nc", "ü½\n漢字\n\n x\n", "has <S> in it\nand more", "<\nP>\n<", "long\n" * 5000] + [f"l{i}\nm<{i}\nS>n" for i in range(40)]


def test_cuts_keep_every_byte():
    pieces = (Piece(b"abcdef", 1, 4), Piece(b"xyz", 0, 3))
    for at in range(-1, 9):
        left, right = cut(pieces, at)
        assert write(left) + write(right) == b"bcdxyz" and len(write(left)) == min(max(at, 0), 6)
    assert cut(whole(b""), 0) == ((), ())


def test_forms_against_slices(spark):
    docs = spark.createDataFrame([(i if i else None, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, form string").repartition(3)
    forms = fill_in_middle(docs, seed=3, percent=80, spm_percent=30)
    rows = {r["text"]: r for r in restore_texts(forms, text_col="back").collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        row, lines = rows[text], re.findall(r"[^\n]*\n|[^\n]+", text or "")
        h = hashlib.sha256(f"3:{i or None}".encode()).hexdigest()
        a, b, c, d = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or "<S>" in text or c % 100 >= 80:
            want = ("plain", None, None, text or "")
        elif d % 100 < 30:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == want
        assert row["units"] == len(lines) and row["back"] == (text or "")
        assert row["output_sha256"] == hashlib.sha256(want[3].encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        seen.add(want[0])
    assert seen == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_ambiguous_sentinels_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        fill_in_middle(docs, sentinels=("ab", "ba", "c"))
