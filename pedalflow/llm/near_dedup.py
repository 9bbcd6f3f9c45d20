"""Near-duplicate documents by an inverted join of MinHash coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pedalflow.llm.components import connected_components
from pedalflow.llm.settle import settled
from pedalflow.llm.words import run_hashes, word_hashes

#: Coordinates of a signature, and how many two documents must share to be compared.  At a similarity of 0.8
#: the number shared is binomial with mean 38.4 and deviation 2.8, so a true pair falls short about once in 10^5.
COORDINATES = 48
MATCHES = 25

#: A posting list with more members outside its largest group than this is compared in blocks, not as rows of pairs.
FEW_OUTSIDE = 16
#: Members that meet in one task when a list is compared in blocks: those outside the largest group, and all.
BLOCK_OUTSIDE, BLOCK_ALL = 1024, 4096
#: Asking members of a block that are judged at a time.
SLICE = 64
#: Shingles of a document that take part in a block; sets up to this size are compared whole.
SAMPLED = 512

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_LOW_BITS = np.uint64(63)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-word shingles, A-Z in lower case; a shorter text is one shingle."""
    hashed = word_hashes(text, lower=True)
    return np.unique(run_hashes(hashed, min(words, len(hashed)) or 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the set; the low six bits hold the coordinate's number."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        values = (shingles[None, at : at + 2048] ^ _OFFSETS[:, None]) * _FACTORS[:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return ((lowest & ~_LOW_BITS) | np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "content": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "signature": [signature(s) if len(s) else None for s in sets],
                }
            )

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, content binary, signature array<long>")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [shingle_set(text, words).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": shingles})

    return docs.mapInPandas(collect, "doc_id long, shingles binary")


def _prefixes(classes: DataFrame) -> DataFrame:
    """Postings (doc_id, coordinate) that any two documents with enough matches must share at least one of.

    A coordinate value that one document holds alone can match nothing, and a
    document with fewer than MATCHES others can match no one.  Of m values that
    occur elsewhere, the m - MATCHES + 1 rarest are enough: two documents that
    share MATCHES values share one among the rarest of each.
    """
    postings = classes.select("doc_id", F.explode("signature").alias("coordinate"))
    posted = postings.groupBy("coordinate").agg(F.count("*").alias("posted")).where("posted > 1")
    held = (
        postings.join(posted, "coordinate")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("posted", "coordinate"))).alias("held"))
        .where(F.size("held") >= MATCHES)
    )
    rarest = F.slice("held", F.lit(1), F.size("held") - (MATCHES - 1))
    return held.select("doc_id", F.explode(rarest.getField("coordinate")).alias("coordinate"))


def _linked(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that share enough coordinates and then enough of their full sets."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(x) + len(y) - len(np.union1d(x, y))
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    def side(table: DataFrame, key: str, column: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(key), F.col(column).alias(f"{column}_{key}"))

    matching = (
        pairs.join(side(signatures, "a", "signature"), "a")
        .join(side(signatures, "b", "signature"), "b")
        .where(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES)
        .select("a", "b")
    )
    return (
        matching.join(side(sets, "b", "shingles"), "b")
        .join(side(sets, "a", "shingles"), "a")
        .where(similar("shingles_a", "shingles_b"))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` and ``text``; returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (true for that document).
    Texts with equal sets form one class that is compared once.  Classes are
    posted under their rarest shared signature coordinates.  In a first round
    each posting list is compared with its smallest member only; a second round
    compares members that are still in different groups, all except those in a
    list's largest group with each other.  So a large group of near copies costs
    one comparison a member, and no link between groups is lost.  Lists with many
    members outside the largest group are compared in blocks of bounded size.

    Null and empty texts have no shingles and are kept alone.  Rows that repeat
    a doc_id count as one document and share its result.  Rows with a null
    doc_id link with nothing and are kept, with a null component_id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sketches = settled(_sketches(texts, shingle_words))
    classes = (
        sketches.where("content is not null and doc_id is not null")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )
    signatures = classes.select("doc_id", "signature")
    postings = settled(_prefixes(signatures))
    sets = settled(_full_sets(texts.join(postings.select("doc_id").distinct(), "doc_id", "left_semi"), shingle_words))

    smallest = postings.groupBy("coordinate").agg(F.min("doc_id").alias("a"))
    first_pairs = postings.join(smallest, "coordinate").where("a < doc_id").select("a", F.col("doc_id").alias("b"))
    first = settled(_linked(first_pairs.distinct(), signatures, sets, percent))
    second = settled(_linked(_pairs_between(postings, connected_components(first), sets, percent), signatures, sets, percent))
    groups = connected_components(first.unionByName(second)).withColumnRenamed("node", "representative")

    members = classes.select("content", F.col("doc_id").alias("representative")).join(groups, "representative", "left")
    of_class = members.select("content", F.coalesce("component", "representative").alias("class_component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return (
        sketches.join(of_class, "content", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _pairs_between(postings: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a posting list but are in different groups so far.

    Lists with few members outside their largest group give all such pairs, a
    number that grows with the list's length only.  The others are compared in
    blocks, which give only pairs that can be similar enough.
    """
    placed = postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "coordinate", "doc_id", F.coalesce("component", "doc_id").alias("grouped")
    )
    lists = (
        placed.groupBy("coordinate", "grouped")
        .count()
        .groupBy("coordinate")
        .agg(F.max_by("grouped", F.struct("count", "grouped")).alias("largest"), F.sum("count").alias("members"), F.max("count").alias("inside"))
        .select("coordinate", "largest", "members", (F.col("members") - F.col("inside")).alias("outside"))
        .where("outside > 0")
    )
    mixed = settled(placed.join(lists, "coordinate"))
    few = mixed.where(F.col("outside") <= FEW_OUTSIDE)
    others = few.where("grouped <> largest").select(
        "coordinate", F.col("doc_id").alias("other"), F.col("grouped").alias("other_group")
    )
    listed = few.join(others, "coordinate").where("grouped <> other_group").select("doc_id", "other")
    found = _pairs_in_blocks(mixed.where(F.col("outside") > FEW_OUTSIDE), sets, percent)
    return listed.unionByName(found).select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def _pairs_in_blocks(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (doc_id, other) of different groups in one list whose sampled shingles are similar enough."""

    @F.pandas_udf("binary")
    def upper_halves(lowest: pd.Series) -> pd.Series:
        return lowest.map(lambda s: (np.frombuffer(s, np.uint64) >> np.uint64(32)).astype(np.uint32).tobytes())

    samples = sets.join(mixed.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id",
        (F.octet_length("shingles") <= 8 * SAMPLED).alias("whole"),
        upper_halves(F.expr(f"substring(shingles, 1, {8 * SAMPLED})")).alias("sample"),
    )
    rows = mixed.join(samples, "doc_id")

    def number(members: str, size: int) -> Column:
        return F.ceil(F.col(members) / size).cast("long")

    def own(members: str, size: int) -> Column:
        return F.pmod(F.xxhash64("doc_id"), number(members, size))

    def every(members: str, size: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), number(members, size) - 1))

    columns = ["coordinate", "doc_id", "grouped", "whole", "sample"]
    outside = rows.where("grouped <> largest").select(
        *columns, F.lit(True).alias("asks"), own("outside", BLOCK_OUTSIDE).alias("row"), every("members", BLOCK_ALL).alias("column")
    )
    everyone = rows.select(
        *columns, F.lit(False).alias("asks"), every("outside", BLOCK_OUTSIDE).alias("row"), own("members", BLOCK_ALL).alias("column")
    )
    return (
        outside.unionByName(everyone)
        .groupBy("coordinate", "row", "column")
        .applyInPandas(lambda block: _alike(block, percent), "doc_id long, other long")
    )


def _alike(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs between the block's asking rows and its others that can reach ``percent``, judged by their samples.

    Of two sets the hashes up to the lower end of both samples are known in full.
    Whole sets are compared exactly; for others five deviations are allowed.
    """
    sides = [block[block["asks"]], block[~block["asks"]]]
    samples = [[np.frombuffer(s, np.uint32) for s in side["sample"]] for side in sides]
    if not all(samples):
        return pd.DataFrame({"doc_id": [], "other": []}, dtype=np.int64)
    shared = np.intersect1d(np.concatenate(samples[0]), np.concatenate(samples[1]))

    def places(sample: np.ndarray) -> np.ndarray:
        at = np.searchsorted(shared, sample)
        return at[shared[np.minimum(at, len(shared) - 1)] == sample] if len(shared) else at[:0]

    def holds(side: list[np.ndarray], start: int, size: int) -> np.ndarray:
        held = np.zeros((len(side), size), np.float32)
        for row, at in zip(held, side):
            low, high = np.searchsorted(at, (start, start + size))
            row[at[low:high] - start] = 1
        return held

    placed = [[places(s) for s in side] for side in samples]
    common = np.zeros((len(samples[0]), len(samples[1])), np.float32)
    for start in range(0, len(shared), 1024):
        asking, others = (holds(side, start, 1024) for side in placed)
        for row in range(0, len(common), SLICE):
            common[row : row + SLICE] += asking[row : row + SLICE] @ others.T

    ends = [
        np.array([np.iinfo(np.uint32).max if whole else sample[-1] for whole, sample in zip(side["whole"], sampled)], np.uint32)
        for side, sampled in zip(sides, samples)
    ]
    union = -common  # counts of at most twice SAMPLED, exact in four bytes
    for row, s, end in zip(union, samples[0], ends[0]):
        row += np.searchsorted(s, np.minimum(end, ends[1]), "right")
    for column, s, end in zip(union.T, samples[1], ends[1]):
        column += np.searchsorted(s, np.minimum(end, ends[0]), "right")
    np.maximum(union, 1, out=union)
    share, found = percent / 100, []
    whole, grouped = ([side[name].to_numpy() for side in sides] for name in ("whole", "grouped"))
    for at in range(0, len(union), SLICE):  # so that the memory in use is that of the two tables above
        part = slice(at, at + SLICE)
        sampled = ~(whole[0][part, None] & whole[1])
        slack = 2 / union[part] + 5 * np.sqrt(share * (1 - share) / union[part]) * sampled  # 2: hashes that agree in their upper halves
        apart = grouped[0][part, None] != grouped[1]
        row, column = np.nonzero(apart & (common[part] / union[part] >= share - slack))
        found.append((row + at, column))
    row, column = map(np.concatenate, zip(*found))
    return pd.DataFrame({"doc_id": sides[0]["doc_id"].to_numpy()[row], "other": sides[1]["doc_id"].to_numpy()[column]})
