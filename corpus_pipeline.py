"""Prepare a corpus for training: one stage after the other, each stored before the next reads it.

Documents in no known language go, passages that repeat across documents are removed, one
document of each group of near copies stays, sources are mixed to their target weights, and
the result is packed into token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import language, line_chunks, mixing, near_duplicates, packing
from staylens.llm.storage import RunTables


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text, without a letter or far from every language of the labelled ones.

    Without any labelled document no language is known, and none stays.
    """
    model = language.fit_languages(spark, docs)
    return docs.where(language.predict_language(spark, model, F.col("text"))["accepted"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages an earlier document has, and documents without any text left.

    Rows that share an id count as one document, and rows without an id keep their text.
    """
    left = line_chunks.remove_repeated_passages(spark, docs, removed=None)
    return left.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows are told apart by id and text, so of repeated rows one stays, rows that merely share
    an id are compared like any others, and null ids are allowed.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), "text")
    kept = near_duplicates.near_duplicates(spark, keyed, doc_id="key").where("kept").select("key").distinct()
    one = keyed.select("row", "key").join(kept, "key", "left_semi").dropDuplicates(["key"])
    return one.select(*(F.col("row")[name].alias(name) for name in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources and thin out large ones, in random order.

    Documents without a source are a source of their own, and repeated rows share their fate.
    """
    return mixing.mix_sources(spark, docs, copy=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens; every row counts."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(spark, docs, tokenizer)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    tables = RunTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir), name)
    return docs
