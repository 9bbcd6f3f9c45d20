"""Repeated passages of several lines, found by content-defined chunks and removed after comparing their bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.arrays import once

#: A chunk can end beside every line of at least this many characters, and beside shorter ones in proportion.
CUT_CHARACTERS = 32
#: Repeated lines stay unless a run of them holds this many characters: brackets and blank lines of code repeat anywhere.
LEAST_CHARACTERS = 150
DOCUMENT = ["doc_id", "version"]


def _characters(lines: Column) -> Column:
    """Characters of the lines, without blanks around them."""
    return F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(F.trim(line)))


def _part(array: Column, chunk: Column) -> Column:
    return F.slice(array, chunk["start"] + 1, chunk["end"] - chunk["start"])


def _chunks(texts: DataFrame) -> DataFrame:
    """(doc_id, version, start, end, hash) of every chunk: from each cut to the first one at least two lines on.

    Whether there is a cut between two lines depends on the rolling hash of these
    two and on the longer one's length.  So equal passages are cut alike however
    far they are shifted, and long lines have a cut on both sides whatever stands
    around them: a passage of two such lines is a chunk already.  Chunks without
    any visible character are left out.
    """
    marks = F.transform(
        F.split("text", "\n"), lambda line: F.struct(F.xxhash64(line).alias("hash"), F.length(F.trim(line)).alias("size"))
    )
    cut = F.zip_with(
        F.slice("marks", F.lit(1), F.size("marks") - 1),
        F.slice("marks", F.lit(2), F.size("marks")),
        lambda a, b: F.pmod(F.xxhash64(a["hash"], b["hash"]), F.lit(CUT_CHARACTERS)) < F.greatest(a["size"], b["size"]),
    )
    cuts = F.filter(F.transform(cut, lambda here, i: F.when(here, i + 1)), lambda line: line.isNotNull())
    ranges = once(
        F.concat(F.array(F.lit(0)), cuts, F.array(F.size("marks"))),
        lambda bounds: F.transform(
            bounds,
            lambda start, i: F.struct(
                start.alias("start"),
                F.when(F.get(bounds, i + 1) - start >= 2, F.get(bounds, i + 1)).otherwise(F.get(bounds, i + 2)).alias("end"),
            ),
        ),
    )
    visible = F.filter(ranges, lambda c: c["end"].isNotNull() & F.exists(_part(F.col("marks"), c), lambda m: m["size"] > 0))
    hashed = F.transform(
        visible, lambda c: F.struct(c["start"], c["end"], F.xxhash64(_part(F.col("marks"), c)["hash"]).alias("hash"))
    )
    return texts.select(*DOCUMENT, marks.alias("marks")).select(*DOCUMENT, F.inline(hashed))


def _covering(chunks: Column) -> Column:
    """Sorted chunks without every second one whose lines are all in its neighbours, so that less text is compared."""

    def spare(chunk: Column, i: Column) -> Column:
        before, after = F.get(chunks, i - 1), F.get(chunks, i + 1)
        return (i % 2 == 1) & (before["end"] >= after["start"]) & (chunk["end"] <= after["end"])

    return F.filter(chunks, lambda chunk, i: ~F.coalesce(spare(chunk, i), F.lit(False)))


def _repeated_runs(texts: DataFrame) -> DataFrame:
    """(doc_id, version, runs): where each document has lines of chunks that also stand earlier in the corpus."""
    chunks = _chunks(texts)
    first = chunks.groupBy("hash").agg(F.min(F.struct(*DOCUMENT, "start")).alias("first"), F.count("*").alias("times"))
    same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    chunk = F.struct("start", "end", "hash")
    wanted = (
        chunks.join(first.where("times > 1").select("hash", "first"), "hash")
        .groupBy(*DOCUMENT)
        .agg(
            F.sort_array(F.collect_set(F.when(~same | (F.col("start") >= F.col("first.start") + F.col("end") - F.col("start")), chunk))).alias("later"),
            F.collect_set(F.when(same & (F.col("start") == F.col("first.start")), chunk)).alias("originals"),
        )
    )

    def read(chunks: Column, later: bool) -> Column:
        return once(
            F.split("text", "\n"),
            lambda lines: F.transform(
                chunks,
                lambda c: F.struct(
                    c["start"], c["end"], c["hash"], F.lit(later).alias("later"), F.array_join(_part(lines, c), "\n").alias("passage")
                ),
            ),
        )

    passages = texts.join(wanted, DOCUMENT).select(
        *DOCUMENT, F.inline(F.concat(read(once(F.col("later"), _covering), True), read(F.col("originals"), False)))
    )
    originals = passages.where("not later").select("hash", F.col("passage").alias("original")).distinct()
    equal = passages.where("later").join(originals, "hash").where("passage = original").select(*DOCUMENT, "start", "end")

    in_order = Window.partitionBy(*DOCUMENT).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        equal.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("apart").over(in_order))
        .groupBy(*DOCUMENT, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove passages of two or more lines that also stand earlier in the corpus.

    Returns every row of ``docs`` with all its columns, ``text`` holding the
    lines left, and n_lines and n_removed, which replace columns of these names.
    Earlier means in a document with a smaller doc_id, or further up in the same
    one, so the first occurrence stays.  Candidates are chunks with equal hashes;
    a chunk counts only if its text equals that of the first one byte for byte.
    Touching chunks make a run, which goes if it holds LEAST_CHARACTERS or more.
    A few short lines at the ends of a passage, outside all its chunks, may stay.

    A null text stays null and has no lines; an empty one has one empty line.
    Rows with a null doc_id are neither compared nor changed.  Rows that repeat a
    doc_id with the same text count as one document, with other texts as several.
    """
    version = F.xxhash64("text").alias("version")
    runs = _repeated_runs(docs.where("doc_id is not null and text is not null").select("doc_id", "text", version))
    lines = F.split("text", "\n")
    long_runs = F.filter("runs", lambda run: _characters(_part(lines, run)) >= LEAST_CHARACTERS)
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_lines", "n_removed")]
    kept = once(
        F.col("cut"),
        lambda cut: F.flatten(
            F.zip_with(
                F.array_prepend(cut["end"], 0), F.array_append(cut["start"], F.size(lines)),
                lambda start, end: F.slice(lines, start + 1, end - start),
            )
        ),
    )
    removed = F.aggregate("cut", F.lit(0), lambda total, run: total + run["end"] - run["start"])
    result = {
        "text": F.when(F.size("cut") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")),
        **{name: F.col("row")[name] for name in others},
    }
    return (
        docs.select("doc_id", "text", version, F.struct(F.lit(0).alias("no column"), *others).alias("row"))
        .join(runs, DOCUMENT, "left")
        .select("doc_id", "text", "row", F.coalesce(long_runs, F.array().cast("array<struct<start:int,end:int>>")).alias("cut"))
        .select(
            *(result.get(name, F.col("doc_id")).alias(name) for name in docs.columns if name not in ("n_lines", "n_removed")),
            F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
            removed.cast("long").alias("n_removed"),
        )
    )
