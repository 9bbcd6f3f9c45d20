"""The best documents for each text of a query set, found without scoring them all.

Every task indexes its documents in shards.  A shard has a list for each term,
ordered by how much the term adds to a document's score, and direct access to the
place that any document has in any list.  A query reads its lists from the top, a
stretch at a time.  It scores each new document at once by direct access, which
also marks the document's places in the other lists as seen.  The best position
of a list is the end of its unbroken seen part, and lies beyond what was read in
order.  No document unseen so far can score more than the sum over these
positions.  Reading ends when that sum is strictly below the worst score kept, so
documents of equal score are never missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.settle import stored
from pedalflow.llm.terms import LETTERS_AND_DIGITS, terms_of

#: Characters of queries that are searched for together; more queries are searched in several such blocks.
BLOCK_CHARS = 4_000_000
#: Term places of one shard, and list entries of the first stretch that a query reads.
SHARD_PLACES, FIRST_STRETCH = 1_000_000, 32


class Shard:
    """An index of some documents: ``ids``, and for each place its document, term and impact, by document and term."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.ids, self.n_terms, self.impact = ids, n_terms, impact
        self.keys = document * n_terms + term
        order = np.lexsort((-impact, term))
        self.listed, self.listed_impact = document[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))

    def look_up(self, documents: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impact and list place of each document (rows) for each term (columns); 0 and -1 where the term is missing."""
        keys = documents[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return np.where(found, self.impact[at], 0), np.where(found, self.place[at], -1)


class Best:
    """The ``top`` best (score, id) so far, equal scores by id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]

    def excludes(self, most: int) -> bool:
        """Whether no document with a score of at most ``most`` can still enter."""
        return most == 0 or (len(self.scores) == self.top and most < self.scores[-1])


def search(shard: Shard, terms: np.ndarray, repeats: np.ndarray, best: Best) -> int:
    """Add the shard's best documents for one query to ``best``; returns how many documents were scored."""
    starts, ends = shard.starts[terms], shard.starts[terms + 1]
    used = ends > starts
    terms, repeats, starts, ends = terms[used], repeats[used], starts[used], ends[used]
    read, best_position = starts.copy(), starts.copy()
    seen_place = np.zeros(len(shard.listed), bool)
    seen = np.zeros(len(shard.ids), bool)
    stretch = FIRST_STRETCH
    while True:
        open_lists = best_position < ends
        bound = int((shard.listed_impact[best_position[open_lists]] * repeats[open_lists]).sum())
        if best.excludes(bound):
            return int(seen.sum())
        stops = np.minimum(read + stretch, ends)
        met = np.concatenate([shard.listed[a:b] for a, b in zip(read, stops)])
        read, stretch = stops, 2 * stretch
        new = np.unique(met[~seen[met]])
        seen[new] = True
        impact, place = shard.look_up(new, terms)
        seen_place[place[place >= 0]] = True
        scores = impact @ repeats
        best.add(scores[scores > 0], shard.ids[new[scores > 0]])
        for i, (start, end) in enumerate(zip(best_position, ends)):
            unseen = np.flatnonzero(~seen_place[start : min(end, start + 4 * stretch)])
            best_position[i] = start + unseen[0] if len(unseen) else min(end, start + 4 * stretch)


def _count_words(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per document its number of terms, and which terms of the vocabulary it has how often, in order of their numbers."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text, LETTERS_AND_DIGITS)
                found = Counter(words)
                shared = sorted((vocabulary[word], found[word]) for word in vocabulary.keys() & found.keys())
                lengths.append(len(words))
                terms.append([term for term, _ in shared])
                counts.append([times for _, times in shared])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "length": lengths, "terms": terms, "counts": counts})

    return count


def _search_all(
    queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, top: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The best documents of a task for every query; what earlier shards found lets the search of later ones end sooner."""

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[Shard]:
        held, places = [], 0
        for batch in batches:
            for row in zip(batch["doc_id"], batch["norm"], batch["terms"], batch["counts"]):
                held.append(row)
                places += len(row[2])
                if places >= SHARD_PLACES:
                    yield index(held)
                    held, places = [], 0
        if places:
            yield index(held)

    def index(rows: list[tuple]) -> Shard:
        ids, norms, terms, counts = zip(*rows)
        document = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        term, count = np.concatenate(terms).astype(np.int64), np.concatenate(counts).astype(np.int64)
        norm = np.array(norms, np.int64)[document]
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm))
        return Shard(np.array(ids, np.int64), document, term, impact, len(weights))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(top) for _ in queries]
        for shard in shards(batches):
            for (terms, repeats), found in zip(queries, best):
                search(shard, terms, repeats, found)
        for number, found in enumerate(best):
            if len(found.ids):
                yield pd.DataFrame({"number": number, "doc_id": found.ids, "score": found.scores})

    return run


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).collect()  # one block
    texts = [Counter(terms_of(text and bytes(text), LETTERS_AND_DIGITS)) for _, text in rows]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*texts)))}
    queries = [
        (np.array([vocabulary[t] for t in text], np.int64), np.array(list(text.values()), np.int64)) for text in texts
    ]
    counted = stored(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
            _count_words(vocabulary), "doc_id long, length long, terms array<int>, counts array<int>"
        )
    )
    n_docs, n_words = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("count") + 1))).alias("weight")
    weights = np.zeros(len(vocabulary), np.int64)
    for term, value in holding.select("term", weight).collect():  # at most the terms of one block
        weights[term] = value
    norm = F.expr(f"25 + cast(75 * length as decimal(20, 0)) * {n_docs} div {max(1, n_words)}").alias("norm")
    found = counted.where("size(terms) > 0").select("doc_id", norm, "terms", "counts").mapInPandas(
        _search_all(queries, weights, top), "number long, doc_id long, score long"
    )
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame(
        [(number, item) for number, (item, _) in enumerate(rows)], f"number long, item_id {items.schema['item_id'].dataType.simpleString()}"
    )
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(names, "number").select("item_id", "rank", "doc_id", "score")
    )


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each text of ``items`` by the terms they share, rare terms and short documents first.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Returns
    item_id, rank, doc_id and score.  Documents that share no term with an item,
    or only terms that nearly every document has, score 0 and are left out.
    Equal scores are ranked by doc_id.  Null and empty texts have no terms, as
    document and as item.  Repeated items are searched for once; repeated
    documents each take a rank.  Items are searched in blocks of bounded size,
    each against all documents.
    """
    items = items.select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(number == block), top) for block in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
