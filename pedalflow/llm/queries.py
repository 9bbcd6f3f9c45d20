"""Each corpus operator over the tables of one folder, its results as small digest columns."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.decontaminate import benchmark_hits
from pedalflow.llm.divergence import source_divergence
from pedalflow.llm.embedding_dedup import near_duplicate_vectors
from pedalflow.llm.language_id import identify_languages
from pedalflow.llm.line_dedup import without_repeated_lines
from pedalflow.llm.near_dedup import near_duplicates
from pedalflow.llm.personal_data import KINDS, personal_data
from pedalflow.llm.quality import score_quality
from pedalflow.llm.ranked_search import best_documents
from pedalflow.llm.settle import ensure_checkpoint_dir, stored
from pedalflow.llm.substring_dedup import without_repeated_passages
from pedalflow.llm.token_coding import decode_tokens, encode_texts, load_definition
from pedalflow.llm.web_archives import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike, one of each group kept."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), size=10)
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in runs of twenty words seen earlier, and a digest of what stays."""
    kept = without_repeated_passages(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_coding(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of the token ids and of the text decoded from them."""
    definition = load_definition(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), definition)
    tokens = stored(encoded.drop("text"))  # so that no task holds both coders at once
    return decode_tokens(tokens, definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: how many of each kind, and where."""

    def listed(spans: str) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(_table(spark, folder, "documents")).select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed("plain_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the shared folder, read the archives back, and list the records."""
    path = f"{ensure_checkpoint_dir(spark)}/archives-{uuid4().hex}"
    write_archives(_table(spark, folder, "pages"), path, least_bytes=0)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")

    lost = F.raise_error(F.concat(F.lit("unreadable archive: "), "file", F.lit(" "), "problem")).cast("boolean")
    return (
        read_archives(spark, path)
        .where(F.when(F.col("problem").isNull(), True).otherwise(lost))
        .select(
            page("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of at least 0.98, one of each group kept."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.98)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that stand in groups seen earlier, and a digest of what stays."""
    kept = without_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of each document, learned from the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of a language: the other sources by how much their words differ, and the terms that mark it."""
    return source_divergence(_table(spark, folder, "documents"), least_documents=10, top=10).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; the others, chosen by doc_id, are held out."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    found = identify_languages(docs, docs.where("not held_out"))
    return found.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
