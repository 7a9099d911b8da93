"""Prepare stored documents for training, in five stages that each store their result.

A stage takes the session, the documents that the one before kept and the folder of stored
tables. Whatever columns documents have pass through unchanged; the last stage adds the
shard and the place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontaminate import find_leaks
from gridcast.llm.language import UNKNOWN, identify_languages, learn_languages
from gridcast.llm.mixing import mix
from gridcast.llm.near_copies import drop_near_copies
from gridcast.llm.shards import shuffle_into_shards
from gridcast.llm.stored import stored
from gridcast.sources.tables import read_table

LEAST_SHARE = 0.5  # of a document's words in its main language
LEAST_LEAK_WORDS = 5  # in a benchmark item whose holders are dropped


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that added columns can't clash with its own."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a clear language: no letters, or no language has half of their words.

    Where no document names its language, there is nothing to tell apart and all stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    return identify_languages(_packed(docs), model).where((F.col("lang_pred") != UNKNOWN) & (F.col("share") >= LEAST_SHARE)).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose fingerprints differ in 3 bits or fewer."""
    return drop_near_copies(docs, shingle=3, max_bits=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark`` with at least ``LEAST_LEAK_WORDS`` words.

    A shorter one may be a common phrase, which says nothing about where a text comes from.
    Null texts contain none, and repeated rows go or stay together.
    """
    leaks = F.filter("leaks", lambda leak: leak["n_words"] >= LEAST_LEAK_WORDS)
    return find_leaks(_packed(docs), read_table(spark, tables_dir, "benchmark")).where(F.size(leaks) == 0).select("row.*")


def balance_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small languages to lift their share of all words; none is lost."""
    return mix(docs, docs.select("text", F.col("lang").alias("domain")), least=1.0)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put all rows in random order and deal them evenly to 16 shards."""
    return shuffle_into_shards(docs, 16)


STAGES = [
    ("language", keep_languages),
    ("near_copies", keep_one_copy),
    ("leaks", drop_leaks),
    ("mixing", balance_languages),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before stored."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
