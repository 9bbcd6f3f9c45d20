"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pedalflow.llm import ranked_search
from pedalflow.llm.ranked_search import Best, Shard, best_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain(docs, items, top=10):
    """Every document scored for every item."""
    counted = [(doc, terms(text)) for doc, text in docs]
    lengths = [sum(words.values()) for _, words in counted]
    n_docs, n_words = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(word for _, words in counted for word in words)
    weight = {word: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for word, n in holding.items()}
    result = set()
    for item, text in set(items):
        scores = []
        for (doc, words), length in zip(counted, lengths):
            norm = 25 + 75 * length * n_docs // max(1, n_words)
            score = sum(n * weight[w] * (10**9 * words[w] // (1000 * words[w] + 8 * norm)) for w, n in terms(text).items() if words[w])
            if score:
                scores.append((-score, doc))
        result |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    source = random.Random(2)
    words = [f"{a}{b}" for a in ["Alp", "bé", "7", "ж"] for b in range(40)]
    text = lambda most: " ".join(words[int(source.paretovariate(0.6)) % len(words)] for _ in range(source.randint(0, most)))
    docs = [(i, text(60)) for i in range(700)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "alp1 " * 50_000), (2003, "-- !")]
    items = [(i, text(25)) for i in range(30)] + [(40, None), (41, ""), (42, "nowhere"), (0, None), (50, "Alp1 alp1 ALP1 7")]
    return docs, [*items, items[3]]


def test_equals_scoring_every_document(spark, rows, monkeypatch):
    docs, items = rows
    for block, stretch in ((ranked_search.BLOCK_CHARS, 32), (1_000, 1)):
        monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
        monkeypatch.setattr(ranked_search, "FIRST_STRETCH", stretch)
        frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, number string")
        found = best_documents(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
        assert {tuple(r) for r in found} == plain(docs, items) and len(found) == len(plain(docs, items))


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0


def test_reading_ends_before_the_lists_do():
    source = np.random.default_rng(3)
    impact = np.sort(source.pareto(1.0, (5_000, 3)) * 1000, axis=0)[::-1].astype(np.int64) + 1
    document = np.repeat(np.arange(5_000), 3)
    shard = Shard(np.arange(5_000), document, np.tile(np.arange(3), 5_000), impact.reshape(-1), 3)
    best = Best(10)
    assert search(shard, np.arange(3), np.ones(3, np.int64), best) < 100
    assert best.ids.tolist() == list(range(10))
