"""Corpus operators on small made-up rows, with nulls, empty texts, repeated rows and extra columns."""

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from wardbook.llm import bpe, jaccard_join, jobs, perplexity_filter, quality_rules, secrets, token_store, toxicity, vector_graph
from wardbook.llm.jaccard_join import similar_groups
from wardbook.llm.source_mix import mix_sources
from wardbook.llm.uniform_shards import matrix_line, shuffle_into_shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, BASE, "en", "a", 0), (2, BASE.upper(), "en", "a", 0), (3, BASE + " extra", None, "b", 0), (4, "two words", "en", None, 0),
    (5, None, "en", "b", 0), (6, "", "en", "b", 0), (7, "two words", "fr", "a", 0), (7, "two words", "fr", "a", 0), (None, "x\x0b é  y ", "fr", "a", 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_similar_groups_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts = []
    for i in range(40):
        words = [f"w{rng.integers(30)}" for _ in range(rng.integers(0, 40))]
        texts.append(" ".join(words))
        for _ in range(i % 3):
            changed = list(words)
            if changed:
                changed[rng.integers(len(changed))] = "changed"
            texts.append("\n".join(changed))
    grams = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := t.split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(grams[a] & grams[b])
            if both and 100 * both >= 70 * len(grams[a] | grams[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=3, percent=70)
    assert {r.doc_id: (r.n_ngrams, r.group_id) for r in got.collect()} == {i: (len(g), group[i]) for i, g in enumerate(grams)}


def test_counts_are_merged_without_a_job_for_each_partition(spark):
    ones = np.ones(jaccard_join.PIECE, np.uint16)
    pieces = spark.createDataFrame([(i % 3, zlib.compress(ones.tobytes())) for i in range(12)], "piece int, counts binary")
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        spark.sparkContext.setJobGroup("merge", "merge")
        table = jaccard_join._merged(pieces, 1.0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert table.sum() == 2 * 3 * jaccard_join.PIECE
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("merge")) in (1, 2)


def test_quality_measures_and_empty_table(spark, docs):
    got = {r.doc_id: r for r in quality_rules.score_quality(docs).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[5].n_words, got[6].n_words) == (60, 0, 0, 0)
    text = "a b c a b c\n\na b c a b c\n#x | y"
    one = quality_rules.text_measures(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (one.n_words, one.n_dup_lines, one.n_repeat_words, one.n_symbols) == (15, 1, 12, 2)
    assert quality_rules.score_quality(docs.where("doc_id < 0")).count() == 0


def test_weak_secrets_need_a_partner(spark):
    # Made-up credentials for the test.
    rows = [(1, "username: alice password: abc1234"), (2, "password: abc1234"), (3, "username: alice " + "x " * 300 + "password: abc1234"), (4, None), (5, "token=abcdefghijkl")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: ([s.kind for s in r.strong], sorted(s.kind for s in r.linked)) for r in secrets.find_credentials(docs).collect()}
    assert found == {1: ([], ["identifier", "secret"]), 2: ([], []), 3: ([], []), 4: ([], []), 5: (["assign"], [])}
    masked = {r.doc_id: r.text for r in secrets.mask_credentials(docs).collect()}
    assert masked[1] == "username: [credential] password: [credential]" and masked[2] == rows[1][1] and masked[5] == "[credential]" and masked[4] is None


def test_long_secrets_reach_partners_after_their_end(spark):
    # Made-up tokens and addresses for the test.
    token, address = "aB3" * 150, "https://example.org/x"
    rows = [(1, f"{token} {' ' * 9}{address}"), (2, f"{'.' * 190} {token[:30]}{' ' * 195}{address}"), (3, f"{token}{' ' * 201}{address}"), (4, f"{address}{'/y' * 300} {token}")]
    masked = {r.doc_id: r.text for r in secrets.mask_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    mark = "[credential]"
    assert masked == {1: f"{mark} {' ' * 9}{mark}", 2: f"{'.' * 190} {mark}{' ' * 195}{mark}", 3: rows[2][1], 4: f"{mark} {mark}"}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(spark, name):
    from tokenizers import Tokenizer

    texts = ["", " a  b\n\nc ", "it's 12,5 o'clock... ok.", "é. É, ü x   y", "a <|endoftext|> b", "tab\tand\x1cmore ", "ab " * 500, "🙂 . , .a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer(name))
    ids = {r.doc_id: r.ids for r in bpe.encode_texts(docs, tokenizer(name)).collect()}
    assert ids == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    if name.startswith("byte"):
        assert {r.doc_id: r.text for r in bpe.round_trip(docs, tokenizer(name)).collect()} == dict(enumerate(texts))


def test_token_store_finds_every_document(docs):
    store = token_store.write_tokens(docs, tokenizer("word_bpe_49k.json"), end_id=2)
    read = token_store.read_tokens(store, token_store.find_documents(store, docs)).collect()
    assert len(read) == len(ROWS) and all(r.ids[-4:] == b"\x02\0\0\0" for r in read)
    ends = sorted((r.start, r.start + len(r.ids) // 4) for r in read)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    unknown = docs.selectExpr("doc_id + 1000 as doc_id").where("doc_id is not null")
    assert token_store.find_documents(store, unknown).count() == 0


def test_shards_are_even_and_whole(docs):
    rows = shuffle_into_shards(docs, 4, seed=3).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == len(ROWS) and all(s == list(range(len(s))) for s in sizes) and {len(s) for s in sizes} == {2, 3}
    assert shuffle_into_shards(docs.where("doc_id < 0"), 4).count() == 0
    lines = np.array([matrix_line(np.array([5, 0, 7]), np.array([4, 4, 4]), p, 9) for p in range(3)])
    assert lines.sum(0).tolist() == [4, 4, 4] and lines.sum(1).tolist() == [5, 0, 7]


def test_whole_documents_go_to_shards(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    dealt = []
    monkeypatch.setattr(jobs, "shuffle_into_shards", lambda df, n: dealt.append(df.columns) or shuffle_into_shards(df, n))
    rows = jobs.shuffled_shards(spark, str(tmp_path)).collect()
    assert dealt == [docs.columns]
    assert sorted(r.size for r in rows) == sorted(len((r[1] or "").encode()) + 1 for r in ROWS)


def test_every_prefix_of_the_mix_keeps_the_weights(spark, docs):
    rows = spark.range(3000).selectExpr("id as doc_id", "case when id % 10 < 5 then 'a' when id % 10 < 8 then 'b' else 'c' end as source")
    mixed = mix_sources(rows, {"a": 5, "b": 3, "c": 2}, block_rows=1, precision=10).orderBy("mix_block", "mix_row").collect()
    assert [r.mix_block for r in mixed] == list(range(3000))
    for source, share in (("a", 0.5), ("b", 0.3), ("c", 0.2)):
        placed = np.cumsum([r.source == source for r in mixed])
        assert np.abs(placed - share * np.arange(1, 3001)).max() < 1
    assert mix_sources(docs).count() == len(ROWS) and mix_sources(docs.where("doc_id < 0")).count() == 0


def test_mixed_documents_are_whole(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixed = jobs.mixed_sources(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "mix_block", "mix_row"]
    assert sorted(map(repr, mixed.select(*docs.columns).collect())) == sorted(map(repr, docs.collect()))


def test_token_ids_keep_the_order_of_the_mix(spark, tmp_path):
    sizes = [3, 400, 20, 900, 1, 150]
    rows = [(k, i, f"text {i} " * 9) for k, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame([(at, k, t) for at, (k, _, t) in enumerate(rows)], "doc_id long, file int, text string")
    for k in range(len(sizes)):
        table.where(f"file = {k}").coalesce(1).sortWithinPartitions("doc_id").write.parquet(str(tmp_path / f"one{k}"))
        (tmp_path / "all").mkdir(exist_ok=True)
        part = next((tmp_path / f"one{k}").glob("part-*.parquet"))
        (tmp_path / "all" / f"part-{k + 99997:05}-x-c000.parquet").write_bytes(part.read_bytes())
    got = corpus_pipeline.to_token_ids(spark, spark.read.parquet(str(tmp_path / "all")), "").collect()
    assert [(r.doc_id, r.place) for r in got] == [(i, i) for i in range(len(rows))]


def test_perplexity_tells_noise_from_prose(spark):
    rng = np.random.default_rng(2)
    words = ["river", "stone", "garden", "window", "morning", "letter", "silver", "quiet"]
    prose = [" ".join(rng.choice(words, 40)) for _ in range(60)]
    noise = ["".join(chr(c) for c in rng.integers(97, 123, 250)) for _ in range(5)]  # random letters, made up for the test
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, *noise, None, ""])], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in perplexity_filter.judge(docs, labels).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 65)) and kept[65] and kept[66]


def test_toxicity_on_unseen_texts(spark):
    # Made-up mild insults for the test.
    rng = np.random.default_rng(3)
    plain = [" ".join(f"t{x}" for x in rng.integers(0, 200, 30)) for _ in range(400)]
    texts = [t + (" blockhead" if i % 2 else "") for i, t in enumerate(plain)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.build_index(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)]) > 0.95
    assert scores[1000] == scores[1001] < 0.5


def test_examples_are_ranked_in_buckets_first(spark):
    known = spark.range(5000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    chosen = toxicity.choose_examples(known, 2)
    smallest = known.selectExpr("*", "xxhash64(doc_id) as spot").toPandas().sort_values("spot").groupby("toxic").head(2)
    assert {r.doc_id for r in chosen.collect()} == set(smallest.doc_id)
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert "[toxic#" in plan and sum("Window [" in line and "__bucket" in line.split("], [")[1] for line in plan.splitlines() if "Window [" in line) == 1


def test_rare_toxic_words_count_and_neighbours_are_exact(spark):
    # Made-up mild insults for the test, each in five of 400 toxic texts.
    rng = np.random.default_rng(5)
    plain = [" ".join(f"t{x}" for x in rng.integers(0, 60, 30)) for _ in range(900)]
    texts = [t + (f" insult{i // 2 % 80}" if i % 2 else "") for i, t in enumerate(plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = toxicity.build_index(docs, spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, toxic int"))
    rows = {r.doc_id: r for r in toxicity.score_texts(docs, index).collect()}
    assert np.mean([(rows[i].score >= 0.5) == bool(i % 2) for i in range(800, 900)]) > 0.95
    words = sorted({w for t in texts[:800] for w in t.split()})
    counts = np.array([[t.split().count(w) for w in words] for t in texts])
    weights = np.where(counts, 1 + np.log(np.maximum(counts, 1)), 0) * (np.log(901 / (1 + (counts > 0).sum(0))) + 1)
    unit = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    for i in range(800, 900):
        assert rows[i].evidence == np.lexsort([np.arange(800), -np.round(unit[:800] @ unit[i], 12)])[:3].tolist()


def test_nearest_vectors_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 8))
    x[100:300] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_graph.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort([np.arange(600), -score])[:5]) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.95 * 60 and len(got) == 60
