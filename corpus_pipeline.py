"""Prepare a table of documents for training, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on every document
that the stage before it kept. All but the last return the documents' own
columns. Ids may repeat or be missing: a row is judged by its own text. An
empty table stays empty. ``run`` writes each stage's result as Parquet to the shared
checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardbook.llm import perplexity_filter
from wardbook.llm.bpe import encode_texts
from wardbook.llm.jaccard_join import similar_groups
from wardbook.llm.secrets import mask_credentials
from wardbook.llm.source_mix import mix_sources
from wardbook.llm.storage import in_written_order, numbered_rows, passing_tables, stored, without_places


def keep_fluent(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose perplexity is far above that of trusted texts in their language; null and empty texts stay."""
    return perplexity_filter.keep_fluent(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first row of each group of near-duplicates, and all rows without text.

    Rows are told apart by their place in the table, not by their id.
    """
    rows = numbered_rows(docs, "__place")
    with passing_tables(spark):
        groups = similar_groups(rows, "__place", size=5, percent=80)
        return without_places(rows, groups.where("__place <> group_id").select("__place"), "__place", "copies").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    return mask_credentials(docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Orders the documents so that sources alternate at their target weights."""
    return mix_sources(docs).orderBy("mix_block", "mix_row").select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces texts by their token ids, in the order of the mix; ``place`` is each document's place in it."""
    return encode_texts(in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("perplexity filter", keep_fluent),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", interleave_sources),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
