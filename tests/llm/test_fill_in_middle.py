"""Fill-in-the-middle examples: exact round trips, and cuts against slicing the text by code points."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardbook.llm.fill_in_middle import WideCharacters, check_marks, fill_in_middle, restored_text

TEXTS = ["plain words", "", None, "é", "日本語 text 🎉🎉 end", "has <S> inside", "<", "a<P", "\n\n", "x" * 100_000 + "é", "🎉" * 30_000]


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_and_round_trip(spark):
    rows = [(i * 11 + j, t) for i, t in enumerate(TEXTS) for j in range(12)] + [(3, "shares an id"), (3, "shares an id"), (None, "no id")]
    docs = spark.createDataFrame([(*r, "own", i) for i, r in enumerate(rows)], "doc_id long, text string, form string, at int")
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "at", "n_chars", "form", "prefix_chars", "middle_chars", "output"]
    got = {r["at"]: r for r in made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, (key, text) in enumerate(rows):
        assert tuple(got[i])[2:7] == expected(key, text)
        assert got[i].restored == (text or "")


def test_no_rows_and_marks_that_overlap(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    for marks in (("<P>", "<P>", "<M>"), ("<P>", "<P>x", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            check_marks(marks)


@given(st.text(max_size=60))
def test_positions_of_characters(text):
    at = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    assert (wide.to_bytes(np.arange(len(text) + 1)) == at).all()
    assert (wide.to_chars(at) == np.arange(len(text) + 1)).all()
