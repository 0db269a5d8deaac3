import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from wardbook.llm import perplexity_filter, storage
from wardbook.llm.perplexity_filter import judge, keep_fluent, log_probabilities, train


def tokens(text: str, vocabulary: set, order: int) -> list:
    words = [w if w in vocabulary else "?" for w in split(text)]
    return ["<"] * (order - 1) + words + [">"]


def split(text: str) -> list:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text).encode())
    return [w[i : i + 32] for w in words for i in range(0, len(w), 32)]


def plain_model(texts: list, order: int):
    """Log probability of a text, straight from the definition, with dictionaries."""
    seen = Counter(w for t in texts for w in split(t))
    vocabulary = {w for w, n in seen.items() if n > 1}
    others = max(1, len(seen) - len(vocabulary))
    tables = {order: Counter()}
    for t in texts:
        if split(t):
            s = tokens(t, vocabulary, order)
            tables[order].update(tuple(s[i - order + 1 : i + 1]) for i in range(order - 1, len(s)))
    for k in range(order - 1, 0, -1):
        tables[k] = Counter(g[1:] for g in tables[k + 1])
    freed, total, discounts = defaultdict(float), Counter(), {}
    for k, table in tables.items():
        n1, n2, n3, n4 = (sum(n == k for n in table.values()) for k in (1, 2, 3, 4))
        y = n1 / max(1, n1 + 2 * n2)
        raw = [1 - 2 * y * (n2 / n1 if n1 else 0), 2 - 3 * y * (n3 / n2 if n2 else 0), 3 - 4 * y * (n4 / n3 if n3 else 0)]
        discounts[k] = [min(max(d, 0.1 * j), j) for j, d in enumerate(raw, start=1)]
        for g, n in table.items():
            freed[k, g[:-1]] += discounts[k][min(n, 3) - 1]
            total[k, g[:-1]] += n

    def chance(g: tuple) -> float:
        k = len(g)
        if not k:
            return 1 / (len(vocabulary) + 2)
        if not total[k, g[:-1]]:
            return chance(g[1:])
        n = tables[k][g]
        own = n - discounts[k][min(n, 3) - 1] if n >= (2 if k == order else 1) else 0
        return (own + freed[k, g[:-1]] * chance(g[1:])) / total[k, g[:-1]]

    def log_p(text: str) -> float:
        s = tokens(text, vocabulary, order)
        return sum(math.log(chance(tuple(s[i - order + 1 : i + 1]))) for i in range(order - 1, len(s))) - s.count("?") * math.log(others)

    return log_p


@pytest.mark.parametrize("order", [2, 3])
@pytest.mark.parametrize("common", [1_000_000, 20])
def test_equals_a_plain_model(spark, monkeypatch, order, common):
    monkeypatch.setattr(perplexity_filter, "COMMON", common)
    rng = random.Random(order)
    made = lambda: " ".join(rng.choices([f"W{i}" if i % 5 else f"é{i}" for i in range(60)], [1 / (i + 1) for i in range(60)], k=rng.randint(1, 40)))
    trusted = [made() for _ in range(60)] + ["", " \n", None]
    texts = trusted + [made() for _ in range(40)] + ["never seen words", "w1", "w2 " + "é" * 50 + "x w3"]
    model = train(spark.createDataFrame([(t,) for t in trusted], "text string"), order)
    rows = spark.createDataFrame(list(enumerate(texts)), "place long, text string")
    log_p = plain_model([t or "" for t in trusted], order)
    found = {r.place: r for r in log_probabilities(rows, "place", model, order).collect()}
    assert len(found) == len(texts)
    for place, text in enumerate(texts):
        words = split(text or "")
        assert found[place].n_tokens == (len(words) + 1 if words else 0)
        assert found[place].log_p == pytest.approx(log_p(text) if words else 0, abs=1e-6)


def test_rows_are_judged_by_their_own_text(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choices("the a of ward nurse visit was seen and by in on patient".split(), k=60))
    noise = lambda: " ".join(f"{rng.random()}" for _ in range(60))
    rows = [(i, "en", prose(), "x") for i in range(60)]
    odd = [(55, "en", noise(), "same id"), (None, "en", noise(), "no id"), (None, None, prose(), "no id, fluent"), (70, "xx", "", "empty"), (71, None, None, "null"), (72, "xx", noise(), "unknown language")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, threshold string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(None, 1), (50, None)], "doc_id long, quality int")
    kept = [r.threshold for r in keep_fluent(docs, labels, quantile=1.0).collect()]
    assert sorted(x for x in kept if x != "x") == ["empty", "no id, fluent", "null"]
    assert kept.count("x") >= 59
    verdicts = judge(docs, labels, quantile=1.0)
    assert verdicts.columns == ["doc_id", "lang", "perplexity", "threshold", "kept"] and verdicts.count() == len(rows + odd)
    assert judge(docs.limit(0), labels).count() == 0
    assert keep_fluent(docs, labels.limit(0)).count() == len(rows + odd)


def test_tables_of_the_model_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "checkpoint_dir", lambda spark: str(tmp_path))
    docs = spark.createDataFrame([(i, "en", f"nurse visit {i % 3} ward") for i in range(20)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int")
    verdicts = judge(docs, labels)
    assert sorted(p.name.split("-")[1] for p in tmp_path.iterdir()) == ["rows", "scored", "trusted"]
    assert verdicts.count() == 20


def test_the_model_sent_to_the_tasks_is_removed(spark):
    rows = spark.createDataFrame([(i, f"nurse visit {i % 3} ward") for i in range(20)], "place long, text string")
    sent = lambda: sorted(os.listdir(spark.sparkContext._temp_dir))
    before = sent()
    scored = log_probabilities(rows, "place", train(rows.select("text")))
    assert sent() == before
    assert scored.where("n_tokens = 5").count() == 20
