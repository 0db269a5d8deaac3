"""Exact duplicates against grouping in memory, on made-up texts spread over many partitions."""

import hashlib

import pytest

from wardbook.llm.exact_copies import mark_copies

LOWER = {c: c + 32 for c in range(65, 91)}
TEXTS = ["one", "ONE", "Óne", "óne", "", None, "two  words", "two words", "long " * 50_000] + ["hot"] * 40 + [f"alone {i}" for i in range(20)]


def expected(rows, pick):
    groups = {}
    for key, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(key)
    out = []
    for text, keys in groups.items():
        named = [k for k in keys if k is not None]
        keep = pick(named) if named else None
        digest = hashlib.sha256(text.encode()).digest()
        spare = keys.count(keep) - 1
        for k in keys:
            kept = k == keep
            if kept and spare:
                kept, spare = False, spare - 1
            out.append((k, keep, len(keys), kept, digest))
    return out


def in_order(rows):
    return sorted(((tuple(r[:4]), bytes(r[4])) for r in rows), key=repr)


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
def test_groups_of_equal_texts(spark, keep, pick):
    rows = [(i * 7 % 101, t) for i, t in enumerate(TEXTS)]
    rows += [(rows[3][0], rows[3][1]), (None, "hot"), (None, "nameless"), (None, "nameless"), (5, "shares an id")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, run int").repartition(13)
    got = mark_copies(docs, keep=keep, fan=3)
    assert got.columns == ["doc_id", "keep_key", "copies", "kept", "digest"]
    assert in_order(got.collect()) == in_order(expected(rows, pick))


def test_no_rows(spark):
    assert mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        mark_copies(spark.createDataFrame([], "doc_id long, text string"), keep="first")
