"""Passages that a corpus repeats, found with full-text indexes over the repeated parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pedalflow.llm.fm_index import PassageIndex
from pedalflow.llm.settle import discard, stored
from pedalflow.llm.words import run_hashes, word_hashes

#: Words of the short runs that mark where equal passages can lie.
ANCHOR_WORDS = 6
#: Words that one index holds at most, on average.
INDEX_WORDS = 500_000
#: An anchor with more distinct surroundings than this is settled by counting windows instead of an index.
CROWDED = 5_000

STRETCHES = "doc_id long, begin long, end long"


def _anchors(hashed: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of words the place of its anchor, the run with the smallest hash; and the hashes of all runs."""
    runs = run_hashes(hashed, ANCHOR_WORDS)
    choices = window - ANCHOR_WORDS + 1
    if len(runs) < choices:
        return np.empty(0, np.int64), runs
    places = [
        np.lib.stride_tricks.sliding_window_view(runs[at : at + 65536 + choices - 1], choices).argmin(axis=1) + at
        for at in range(0, len(runs) - choices + 1, 65536)
    ]
    return np.concatenate(places) + np.concatenate([np.arange(len(p)) for p in places]), runs


def _outlines(texts: DataFrame, window: int) -> DataFrame:
    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashed = word_hashes(text)
                places, runs = _anchors(hashed, window)
                content = xxh3_128_digest(hashed.tobytes()) if len(places) else None
                rows.append((doc_id, content, runs[np.unique(places)].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "anchors"])

    return texts.mapInPandas(outline, "doc_id long, content binary, anchors array<long>")


def _segments(texts: DataFrame, window: int) -> DataFrame:
    """The stretches whose windows share one of the document's repeated anchors, with a digest of their words."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, repeated in zip(batch["doc_id"], batch["text"], batch["repeated"]):
                hashed = word_hashes(text)
                places, runs = _anchors(hashed, window)
                firsts = np.flatnonzero(np.diff(places, prepend=-1))
                lasts = np.append(firsts[1:], len(places)) - 1 + window
                anchors = runs[places[firsts]].view(np.int64)
                for i in np.flatnonzero(np.isin(anchors, repeated)):
                    content = xxh3_128_digest(hashed[firsts[i] : lasts[i]].tobytes())
                    rows.append((doc_id, firsts[i], lasts[i], anchors[i], content))
            yield pd.DataFrame(rows, columns=["doc_id", "begin", "end", "anchor", "content"])

    return texts.mapInPandas(cut, f"{STRETCHES}, anchor long, content binary")


def _with_words(texts: DataFrame) -> DataFrame:
    """The segments listed beside each text, one a row, with the hashes of their words."""
    listed = ["begin", "end", "anchor", "surroundings", "content"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, *segments in zip(batch["doc_id"], batch["text"], *(batch[name] for name in listed)):
                hashed = word_hashes(text)
                for begin, end, anchor, surroundings, content in zip(*segments):
                    words = hashed[begin:end].tobytes()
                    if xxh3_128_digest(words) == content:  # else it belongs to another text of the same doc_id
                        rows.append((doc_id, begin, end, anchor, surroundings, content, words))
            yield pd.DataFrame(rows, columns=["doc_id", *listed, "words"])

    return texts.mapInPandas(cut, f"{STRETCHES}, anchor long, surroundings long, content binary, words binary")


def _repeated_in_index(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """The stretches of one shard's segments whose windows the shard holds at an earlier place."""
    shard = shard.drop_duplicates("content").sort_values(["doc_id", "begin"], ignore_index=True)
    lengths = (shard["end"] - shard["begin"]).to_numpy()
    codes = np.unique(np.frombuffer(b"".join(shard["words"]), np.uint64), return_inverse=True)[1] + 1
    starts = np.cumsum(lengths + 1) - lengths - 1
    row, column = np.repeat(np.arange(len(shard)), lengths), np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    text = np.zeros(int(lengths.sum()) + len(shard), np.int64)  # a zero parts the segments
    text[starts[row] + column] = codes
    width = int(lengths.max())
    streamed = np.full((len(shard), width), -1, np.int64)
    streamed[row, column + (width - lengths)[row]] = codes

    first = PassageIndex(text, window).first_places(streamed)
    places = starts[:, None] + np.arange(width) - (width - lengths)[:, None]
    row, column = np.nonzero((first >= 0) & (first < places))
    begin = shard["begin"].to_numpy()[row] + column - (width - lengths)[row]
    joined = (np.diff(row, prepend=-1) == 0) & (np.diff(begin, prepend=-1) == 1)  # neighbouring windows make one stretch
    firsts = np.flatnonzero(~joined)
    lasts = np.append(firsts[1:], len(row))[: len(firsts)] - 1
    return pd.DataFrame({"doc_id": shard["doc_id"].to_numpy()[row[firsts]], "begin": begin[firsts], "end": begin[lasts] + window})


def _windows(segments: DataFrame, window: int) -> DataFrame:
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, begin + i, begin + i + window, xxh3_128_digest(words[8 * i : 8 * (i + window)]))
                for doc_id, begin, words in zip(batch["doc_id"], batch["begin"], batch["words"])
                for i in range(len(words) // 8 - window + 1)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "begin", "end", "content"])

    return segments.mapInPandas(spread, f"{STRETCHES}, content binary")


def _later(stretches: DataFrame) -> DataFrame:
    """``stretches`` with ``earlier``: whether the same content starts at an earlier place."""
    place = F.struct("doc_id", "begin")
    first = stretches.groupBy("content").agg(F.min(place).alias("first"))
    return stretches.join(first, "content").withColumn("earlier", F.col("first") < place)


def _by_document(stretches: DataFrame, *columns: str) -> DataFrame:
    """One row per document, with a list of each column."""
    return stretches.groupBy("doc_id").agg(*(F.collect_list(name).alias(name) for name in columns))


def _copies_and_anchors(texts: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Whether each document's text is a copy of an earlier one; and the repeated anchors of those that aren't copies."""
    outlines = stored(_outlines(texts, window))
    contents = outlines.where("content is not null").select("doc_id", F.lit(0).alias("begin"), "content").distinct()
    copies = stored(_later(contents).select("doc_id", "earlier"))
    originals = outlines.join(copies.where("not earlier").select("doc_id"), "doc_id", "left_semi")
    anchors = originals.select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    by_document = stored(anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated")))
    discard(outlines)
    return copies, by_document


def _equal_and_differing(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """By document: segments that occur whole at an earlier place; and first ones whose anchor has other surroundings too."""
    place = F.struct("doc_id", "begin", "end")
    firsts = stored(segments.groupBy("content").agg(F.min(place).alias("first"), F.any_value("anchor").alias("anchor")))
    equal = segments.drop("anchor").join(firsts.drop("anchor"), "content").where(F.col("first") < place)
    equal = stored(_by_document(equal, "begin", "end"))
    surroundings = firsts.groupBy("anchor").agg(F.count("*").alias("surroundings")).where("surroundings > 1")
    differing = firsts.join(surroundings, "anchor").select("first.*", "anchor", "surroundings", "content")
    differing = stored(_by_document(differing, "begin", "end", "anchor", "surroundings", "content"))
    discard(firsts)
    return equal, differing


def repeated_stretches(texts: DataFrame, window: int) -> DataFrame:
    """One row per document with lists ``begin`` and ``end``: word ranges of windows whose words also start earlier in the corpus.

    Words take several times the space of their texts once they are cut into
    segments, so segments are compared by digest, and only those still open
    then get their words.  What a step stored is deleted after its last use.
    """
    copies, anchors = _copies_and_anchors(texts, window)
    segments = stored(_segments(texts.join(anchors, "doc_id"), window))
    discard(anchors)
    equal, differing = _equal_and_differing(segments)
    discard(segments)
    open_segments = stored(_with_words(texts.join(differing, "doc_id")))
    discard(differing)

    crowded = F.col("surroundings") > CROWDED
    total = open_segments.agg(F.sum(F.col("end") - F.col("begin"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // INDEX_WORDS + 1)).alias("shard")
    indexed = (
        open_segments.where(~crowded)
        .groupBy(shard)
        .applyInPandas(lambda rows: _repeated_in_index(rows, window), STRETCHES)
    )
    counted = _later(_windows(open_segments.where(crowded), window)).where("earlier").select("doc_id", "begin", "end")
    whole = copies.where("earlier").select("doc_id", F.lit(0).alias("begin"), F.lit(2**62).alias("end"))
    listed = equal.select("doc_id", F.inline(F.arrays_zip("begin", "end")))
    found = stored(_by_document(whole.unionByName(listed).unionByName(indexed).unionByName(counted), "begin", "end"))
    discard(copies, equal, open_segments)
    return found


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts earlier in the corpus.

    Takes doc_id and text; returns doc_id, n_words, n_removed and text, the kept
    words joined by single spaces.  Earlier means in a document with a smaller
    doc_id, or further left in the same one; repeats are judged on the texts as
    given, so of each passage the first occurrence stays.

    Copies of whole documents are settled by their content.  In the others every
    window is filed under an anchor, its short run of words with the smallest
    hash, so equal windows have equal anchors, and only surroundings of anchors
    that occur twice go further.  Equal surroundings are settled by their content
    too; the distinct ones are dealt out by anchor into shards, each with a
    compressed full-text index that the shard's surroundings are streamed
    against.  An anchor with very many distinct surroundings would overfill its
    shard; its windows are counted by content across the cluster.

    Null and empty texts have no words and come back empty.  Rows with a null
    doc_id are returned whole and are not compared.  Rows that repeat a doc_id
    with the same text count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    by_document = repeated_stretches(texts.where("doc_id is not null"), window)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, begins, ends in zip(batch["doc_id"], batch["text"], batch["begin"], batch["end"]):
                words = (text or b"").split()
                kept = words
                if begins is not None:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, np.minimum(begins, len(words)), 1)
                    np.add.at(change, np.minimum(ends, len(words)), -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])

    return (
        texts.join(by_document, "doc_id", "left")
        .mapInPandas(remove, "doc_id long, n_words long, n_removed long, text binary")
        .withColumn("text", F.col("text").cast("string"))
    )
