"""The pipeline loses no text that isn't a copy, whatever its id. All texts are made up for the test."""

import os

import numpy as np

import corpus_pipeline
from wardbook.llm import storage
from wardbook.llm.bpe import decode_texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_whole_run_with_repeated_shared_and_missing_ids(spark, tmp_path):
    rng = np.random.default_rng(5)
    words = ["river", "stone", "garden", "window", "morning", "letter", "silver", "quiet", "harbour", "candle", "meadow", "copper"]
    prose = [" ".join(rng.choice(words, 60)) for _ in range(40)]
    noise = "".join(chr(c) for c in rng.integers(97, 123, 400))
    rows = [(i, t) for i, t in enumerate(prose)]
    rows += [(3, prose[1] + " end"), (3, "silver letter garden"), (7, prose[7]), (None, prose[9]), (None, "quiet morning river"), (None, "stone window"), (None, None), (90, ""), (5, noise)]
    rows = [(i, t, "en", "ab"[k % 2], len(t or "")) for k, (i, t) in enumerate(rows)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30) if i != 5], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    made = decode_texts(corpus_pipeline.run(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    texts = sorted(r.text.removesuffix(" end") for r in made)
    assert texts == sorted([*prose, "silver letter garden", "quiet morning river", "stone window", "", ""])
    assert sorted(r.place for r in made) == list(range(len(made)))


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_only_the_found_copies_stay_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "checkpoint_dir", lambda spark: str(tmp_path))
    prose = [" ".join(f"word{(i * k) % 97}" for k in range(1, 40)) for i in range(1, 9)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(prose + prose[:3])], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(p.name.split("-")[1] for p in tmp_path.iterdir()) == ["copies", "rows"]
    assert left.count() == len(prose)
