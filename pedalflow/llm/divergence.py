"""How far the sources of each language differ in the words they use.

Within a language the counts of terms form a matrix with a row for each source
and a column for each term.  Most of it is empty.  Each block of columns is held
as a quadtree: every level says which quadrants hold any count.  Two sources are
compared by walking down the trees of both rows together, and only where one of
them has a count.  Terms that both lack lie in all-zero quadrants.  There both
shares are the same for every term, so one product prices them all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.settle import stored
from pedalflow.llm.terms import LETTERS, terms_of

#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 500_000
#: Columns of one block of the matrix, and rows of one tile of it.
BLOCK_TERMS, TILE_SOURCES = 1024, 64
#: Quadrant pairs that a walk looks at together.
FRONTIER = 1 << 20
#: Shares are whole numbers of this part of one.
PARTS = 1_000_000_000


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term, and documents with it, by language and source, summed over the rows of a task."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for (lang, source), (found, documents) in held.items():
            if found:
                yield pd.DataFrame({
                    "lang": lang, "source": source, "term": [term.decode() for term in found],
                    "found": list(found.values()), "documents": [documents[term] for term in found],
                })
        held.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = terms_of(text, LETTERS)
            found, documents = held.setdefault((lang, source), (Counter(), Counter()))
            found.update(terms)
            documents.update(set(terms))
        if sum(len(found) for found, _ in held.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def _share(found: str, total: str, terms: str) -> Column:
    """The smoothed share of a term, exact for counts of any size; null where nothing is counted."""
    return F.expr(
        f"1 + (cast({PARTS} as decimal(10, 0)) * cast({found} + 2 as decimal(20, 0))) div nullif({total} + 2 * {terms}, 0)"
    )


def _gap(p: str, q: str) -> Column:
    """What a term with the shares ``p`` and ``q`` adds to the divergence."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def joint_gaps(shares: np.ndarray, absent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of rows g < h: columns where either has a share, and the sum of their gaps there.

    ``shares`` is 0 where a row lacks the column; ``absent`` is then its share.
    Both results are matrices of which only the upper triangle is filled.
    """
    side = 1 << max(shares.shape[0] - 1, shares.shape[1] - 1, 1).bit_length()
    level = np.zeros((side, side), bool)
    level[: shares.shape[0], : shares.shape[1]] = shares > 0
    tree = [level]
    while len(tree[-1]) > 1:
        half = len(tree[-1]) // 2
        tree.append(tree[-1].reshape(half, 2, half, 2).any((1, 3)))

    number = np.zeros((len(shares), len(shares)), np.int64)
    total = np.zeros_like(number)
    halves = np.array([(i, j, k) for i in (0, 1) for j in (0, 1) for k in (0, 1)]).T[:, None, :]
    open_quadrants = [(len(tree) - 1, np.zeros((3, 1), np.int64))] if tree[-1].any() else []
    while open_quadrants:
        depth, nodes = open_quadrants.pop()
        if depth == 0:
            g, h, column = nodes[:, nodes[0] < nodes[1]]
            p = np.where(shares[g, column] > 0, shares[g, column], absent[g])
            q = np.where(shares[h, column] > 0, shares[h, column], absent[h])
            np.add.at(total, (g, h), (p - q) ** 2 // (p + q))
            np.add.at(number, (g, h), 1)
            continue
        g, h, column = (2 * nodes[:, :, None] + halves).reshape(3, -1)
        below = tree[depth - 1]
        used = (g <= h) & (h << (depth - 1) < len(shares)) & (below[g, column] | below[h, column])
        nodes = np.stack([g[used], h[used], column[used]])
        for start in range(0, nodes.shape[1], FRONTIER):
            open_quadrants.append((depth - 1, nodes[:, start : start + FRONTIER]))
    return number, total


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Joint gaps of the sources of one or two tiles over the terms of one block; a row without a term names a source."""
    sources, row = np.unique(rows["row"], return_inverse=True)
    column, terms = pd.factorize(rows["term"])
    counted = column >= 0
    shares = np.zeros((len(sources), len(terms)), np.int64)
    shares[row[counted], column[counted]] = rows["share"][counted]
    absent = np.zeros(len(sources), np.int64)
    absent[row] = rows["absent"]
    number, total = joint_gaps(shares, absent)
    g, h = np.nonzero(number)
    lower, upper = sources[g] // TILE_SOURCES, sources[h] // TILE_SOURCES
    own = (lower == rows["lower"].iloc[0]) & (upper == rows["upper"].iloc[0])
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "g": sources[g], "h": sources[h], "seen": number[g, h], "value": total[g, h]})[own]


def _present_gaps(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, g, h, seen, value): for rows g < h of a language the terms that either uses, and the sum of their gaps."""
    named = groups.where("terms > 0").withColumn("block", F.explode(F.expr(f"sequence(0L, terms div {BLOCK_TERMS})")))
    cells = (
        counts.withColumn("block", F.expr(f"pmod(xxhash64(term), 1 + terms div {BLOCK_TERMS})"))
        .unionByName(named, allowMissingColumns=True)  # each block must know the sources without a term in it too
        .withColumn("tile", F.expr(f"row div {TILE_SOURCES}"))
        .withColumn("other", F.explode(F.expr(f"sequence(0L, (sources - 1) div {TILE_SOURCES})")))
        .select("lang", "block", F.least("tile", "other").alias("lower"), F.greatest("tile", "other").alias("upper"),
                "row", "term", "share", "absent")
    )
    gaps = cells.groupBy("lang", "block", "lower", "upper").applyInPandas(
        _compare_block, "lang string, g long, h long, seen long, value long"
    )
    return gaps.groupBy("lang", "g", "h").agg(F.sum("seen").alias("seen"), F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Sources of each language ranked by how much their words differ, and the terms that mark each source.

    ``docs`` has text, lang and source; null counts as an empty string.  A
    language keeps the terms that occur in at least ``least_documents`` of its
    documents.  Returns lang, source, part, item, value and rank: in part
    ``pair`` every other source of the language is an item, in part ``term`` the
    ``top`` terms that the source uses more than its language does.  Ties go to
    the smaller item.  A source without terms is compared like any other; in a
    language without kept terms all values are 0.  Repeated rows count each
    time, and an empty table gives no rows.  A source's counts are summed in
    every task before they are shuffled, however many rows it has.
    """
    named = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    rows = docs.select(*named, F.col("text").cast("binary").alias("text"))
    found = rows.mapInPandas(_count_terms, "lang string, source string, term string, found long, documents long")
    per_term = Window.partitionBy("lang", "term")  # one row for each source
    kept = stored(
        found.repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("found").alias("found"), F.sum("documents").alias("documents"))
        .withColumn("documents", F.sum("documents").over(per_term))
        .where(F.col("documents") >= least_documents)
        .select("lang", "term", "source", "found", F.sum("found").over(per_term).alias("lang_found"),
                (F.min("source").over(per_term) == F.col("source")).alias("first"))
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("found").alias("total"), F.count_if("first").alias("terms"))
    per_lang = Window.partitionBy("lang")
    groups = stored(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total", "terms"])
        .select(
            "lang", "source", "total",
            F.sum("total").over(per_lang).alias("lang_total"), F.sum("terms").over(per_lang).alias("terms"),
            F.count("*").over(per_lang).alias("sources"),
            (F.row_number().over(per_lang.orderBy("source")) - 1).cast("long").alias("row"),
        )
        .withColumn("absent", _share("0", "total", "terms"))
    )
    counts = kept.join(groups, ["lang", "source"]).withColumn("share", _share("found", "total", "terms"))

    marks = (
        counts.withColumn("usual", _share("lang_found", "lang_total", "terms")).where("share > usual")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("share", "usual").alias("value"))
    )
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(ranked).alias("rank")

    one = groups.select("lang", "source", "row", "absent", "terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("row").alias("other"), F.col("absent").alias("other_absent"))
    pairs = (
        one.join(other, "lang").where("row <> other")
        .withColumn("g", F.least("row", "other")).withColumn("h", F.greatest("row", "other"))
        .join(_present_gaps(counts, groups), ["lang", "g", "h"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(
            F.coalesce("value", F.lit(0)) + (F.col("terms") - F.coalesce("seen", F.lit(0))) * _gap("absent", "other_absent"), F.lit(0)
        ).alias("value"))
    )
    return pairs.select("*", rank).unionByName(marks.select("*", rank).where(F.col("rank") <= top))
