"""From raw documents to training tokens: five stages, each written to the shared folder before the next."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.decontaminate import without_leaks
from pedalflow.llm.line_dedup import without_repeated_lines
from pedalflow.llm.near_dedup import near_duplicates
from pedalflow.llm.quality import score_quality
from pedalflow.llm.settle import ensure_checkpoint_dir, python_batches, settled
from pedalflow.llm.token_coding import decode_tokens, encode_texts, load_definition


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    with python_batches(spark, 500):  # the word vectors of a text take several times its memory
        scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
        rejected = settled(scored.where("not accepted").select("doc_id"))  # so that no task scores while texts are shuffled
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of several lines seen earlier; n_chars counts what is left."""
    left = without_repeated_lines(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    dropped = near_duplicates(docs, shingle_words=5, percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), size=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    definition = load_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = settled(encode_texts(docs, definition).drop("text"))  # so that no task holds both coders at once
    return decode_tokens(encoded, definition)


STAGES = [
    ("quality", accept_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored in a new folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
