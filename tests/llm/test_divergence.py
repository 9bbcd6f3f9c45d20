"""Source divergence against a plain count of every term for every pair."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pedalflow.llm import divergence
from pedalflow.llm.divergence import joint_gaps, source_divergence

COLUMNS = "doc_id long, text string, lang string, source string, term string"


def plain(rows, least, top=10):
    """All terms for all pairs, one at a time."""
    found, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        groups[lang].add(source)
        found[lang, source].update(terms)
        documents[lang].update(set(terms))
    result = set()
    for lang, sources in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= least]
        whole = sum((found[lang, source] for source in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        usual, all_shares = shares(whole), {source: shares(found[lang, source]) for source in sources}
        for source, own in all_shares.items():
            pairs = [(-sum(gap(own[t], other[t]) for t in kept), item.encode(), item) for item, other in all_shares.items() if item != source]
            marks = [(-gap(own[t], usual[t]), t.encode(), t) for t in kept if found[lang, source][t] and own[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                result |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return result


def made_up_rows():
    source = random.Random(4)
    words = ["Aa", "b", "été", "中文", "x1y", "zz", "Ж", "qq", "q", "w"]
    rows = [
        (i, " ".join(source.choices(words[: source.randint(1, 10)], k=source.randint(0, 12))), source.choice(["en", "fr", None]),
         source.choice(["a", "b", "c", None, "é"]), "clash")
        for i in range(120)
    ]
    return [*rows, *rows[:9], (500, None, "en", "silent", ""), (501, "", None, None, ""), (502, "word " * 50_000, "en", "a", ""),
            (503, "alone", "de", "a", ""), (504, "lone", "de", "b", "")]


def test_equals_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    found = source_divergence(spark.createDataFrame(rows, COLUMNS), least_documents=5).collect()
    assert {tuple(r) for r in found} == plain(rows, 5) and len(found) == len(plain(rows, 5))
    assert {r.value for r in found if r.lang == "de"} == {0}


def test_no_rows_without_documents(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_many_sources_are_compared_in_tiles(spark):
    source = random.Random(5)
    rows = [(i, " ".join(source.choices("abcdefghij", k=3)), "en", f"s{i % 150}", "") for i in range(600)]
    found = {tuple(r) for r in source_divergence(spark.createDataFrame(rows, COLUMNS), least_documents=2).collect()}
    assert found == plain(rows, 2)


def test_walk_in_small_steps_gives_the_same_sums(monkeypatch):
    monkeypatch.setattr(divergence, "FRONTIER", 3)
    source = np.random.default_rng(1)
    shares = source.integers(1, 10**9, (5, 37)) * (source.random((5, 37)) < 0.2)
    absent = source.integers(1, 50, 5)
    number, total = joint_gaps(shares, absent)
    p = np.where(shares > 0, shares, absent[:, None])
    for g in range(5):
        for h in range(g + 1, 5):
            used = (shares[g] > 0) | (shares[h] > 0)
            assert number[g, h] == used.sum() and total[g, h] == ((p[g] - p[h]) ** 2 // (p[g] + p[h]))[used].sum()
