"""Filter audit against applying the filters to made-up texts one after the other, in every order."""

import re
from itertools import permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from wardbook.llm.filter_audit import MEASURES, SpanTable, audit_filters, measure, transducer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_measures(text):
    words = WORD.findall(text)
    return len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))


@given(st.lists(st.text(alphabet="aAbZ é日 \n\t\x0b#|" + "\U0001f389", max_size=40), max_size=8))
def test_one_pass_measures(texts):
    raw = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
    found = measure(np.frombuffer(b"".join(raw), np.uint8), offsets, transducer())
    assert list(zip(*(found[m].tolist() for m in MEASURES))) == [brute_measures(t) for t in texts]


def test_equal_hashes_are_told_apart_by_their_bytes():
    words = [b"a", b"b", b"a" * 100, b"a" * 99 + b"b", b"a" * 100, b"b", b"a" * 20, b"a" * 19 + b"b"]
    end = np.cumsum([len(w) for w in words])
    table = SpanTable(np.frombuffer(b"".join(words), np.uint8), end - [len(w) for w in words], end, np.zeros(len(words), np.int64))
    table.hash[:] = 7
    assert table.insert_all().sum() == len(set(words))


def test_every_order(spark):
    varied, dull = " ".join(f"w{i}" for i in range(120)), "same words " * 60
    texts = [varied, varied, dull, varied.upper(), varied + " #", "short", "SHORT & loud", "", None, dull, "x" * 300_000, varied]
    docs = [(i, t, ("en", "fr", None)[i % 3], "own") for i, t in enumerate(texts)] + [(0, varied, "en", "own"), (None, varied, "fr", "own"), (None, "", "", "own")]
    labels = [(0, 1, 0), (0, 0, 1), (2, 1, 1), (3, None, 1), (5, 1, None), (99, 1, 1), (None, 1, 1)]
    good, toxic = {0, 2, 5}, {0, 2, 3}

    least = {}
    for key, text, *_ in docs:
        if key is not None:
            least[text or ""] = min(key, least.get(text or "", key))
    parts = {}
    for key, text, lang, _ in docs:
        words, distinct, chars, capitals, symbols = brute_measures(text or "")
        fails = {"A": words < 100, "B": 100 * distinct < 80 * words, "C": 100 * capitals > 10 * chars, "D": symbols > 0, "E": key is not None and least[text or ""] < key}
        parts.setdefault(lang or "", []).append(({f for f in fails if fails[f]}, key in good, key in toxic))
    want = {}
    for part, rows in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                failing = [r for r in rows if f in r[0]]
                total[f] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(r[0] == {f} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])

    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, digest string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(frame, marks).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want and len(got) == len(want)
    assert audit_filters(frame.where("doc_id < 0"), marks).count() == 0
