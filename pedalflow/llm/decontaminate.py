"""Benchmark passages in a corpus, found by a prefix-filtered set join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.settle import settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that part words; letters, digits and all characters beyond ASCII belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A window table of at most this many rows is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text as written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def lower_words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case."""
    return words_of(F.translate(text, UPPER, LOWER))


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, window): every run of ``size`` words of an item, or all its words when it has fewer."""
    words = benchmark.select("item_id", lower_words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (size - 1)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window")
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Which words of each document lie inside a passage of a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns doc_id,
    n_words, hit_words (sorted 0-based word positions) and items (sorted item_ids
    as strings).  A passage is a window of ``size`` consecutive item words; an
    item with fewer words is one window.

    A document holds a window only if it holds the window's rarest word, so that
    word alone is looked up (rarest among all windows, the longest of equals): its place in the window gives the one position
    where the window can start, which must lie inside the document, and the words
    there are then compared one by one.

    Null and empty texts have no words and no hits; items without words match
    nothing, and items with a null id are hits without a name.  Rows that repeat a
    doc_id share their hits.  An empty ``benchmark`` hits nothing.
    """
    windows = item_windows(benchmark, size)
    small = windows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    bounded = F.broadcast if small else lambda frame: frame

    words = windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
    frequency = words.groupBy("word").agg(F.count("*").alias("times"))
    rarity = F.struct("times", (-F.length("word")).alias("brevity"), "word", "offset")
    by_rarity = (
        words.join(frequency, "word")
        .groupBy("item_id", "window")
        .agg(F.min(rarity).alias("rarest"))
        .select("item_id", "window", "rarest.word", "rarest.offset")
    )

    start = F.col("position") - F.col("offset")
    inside = (start >= 0) & (start + F.size("window") <= F.size("words"))
    hits = settled(  # read twice below
        docs.select("doc_id", lower_words_of(F.col("text")).alias("words"))
        .select("doc_id", "words", F.posexplode("words").alias("position", "word"))
        .join(bounded(by_rarity), "word")
        .where(inside & (F.slice("words", F.when(inside, start + 1).otherwise(1), F.size("window")) == F.col("window")))
        .select("doc_id", "item_id", start.alias("start"), F.size("window").alias("length"))
    )
    covered = (
        hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("word")).alias("hit_words"))
    )
    named = (
        hits.select("doc_id", F.col("item_id").cast("string").alias("item"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return (
        docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(covered.join(named, "doc_id"), "doc_id", "left")
        .withColumn("hit_words", F.coalesce("hit_words", F.array().cast("array<int>")))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged; rows with a null doc_id stay."""
    leaks = benchmark_hits(docs, benchmark, size).where(F.size("hit_words") > 0).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
