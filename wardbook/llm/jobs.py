"""The corpus operators as jobs over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import bpe, perplexity_filter, quality_rules, secrets, token_store, toxicity, vector_graph
from wardbook.llm.exact_copies import mark_copies
from wardbook.llm.fill_in_middle import fill_in_middle, restored_text
from wardbook.llm.filter_audit import audit_filters
from wardbook.llm.jaccard_join import similar_groups
from wardbook.llm.source_mix import mix_sources
from wardbook.llm.uniform_shards import shuffle_into_shards


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def weak_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, the hard floor (under 50 words, or over half the words repeated), and the voted verdict."""
    scored = quality_rules.score_quality(_documents(spark, folder))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
    )


def linked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, counts of self-evident secrets, a digest of their spans, and all spans with linked weak parts."""
    found = secrets.find_credentials(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.ordered_spans(F.col("strong")), 256).alias("base_sha256"),
        secrets.ordered_spans(F.concat("strong", "linked")).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )


def ngram_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of 0.85 or more on four-word n-grams."""
    groups = similar_groups(_documents(spark, folder), size=4, percent=85)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("group_id").alias("component_id"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every text's token ids to binary shards, then finds each document by its key and reads it back."""
    docs = _documents(spark, folder)
    store = token_store.write_tokens(docs, _tokenizer("word_bpe_49k.json"), end_id=2)
    read = token_store.read_tokens(store, token_store.find_documents(store, docs))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's byte-level token ids and of the text decoded from them."""
    return bpe.round_trip(_documents(spark, folder), _tokenizer("byte_bpe_50k.json")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all texts uniformly at random into 16 shards whose row counts differ by one at most."""
    return shuffle_into_shards(_documents(spark, folder), 16).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their places in a mix of all sources, weighted by the square root of their row counts."""
    return mix_sources(_documents(spark, folder))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's perplexity under a model of the trusted texts, its language's threshold, and whether it is kept."""
    return perplexity_filter.judge(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's probability of being toxic, learned from four fifths of the labels; the rest is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_texts(docs, toxicity.build_index(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return vector_graph.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per language, in every order of applying them."""
    return audit_filters(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's fill-in-the-middle example and of the text restored from it."""
    made = fill_in_middle(_documents(spark, folder))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts, of which the one with the largest id is kept."""
    return mark_copies(_documents(spark, folder)).select(
        "doc_id", F.col("keep_key").alias("keep_id"), F.col("copies").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
