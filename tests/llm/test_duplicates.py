"""Near duplicates, repeated passages, lines and vectors against direct comparison on small rows."""

import hashlib
import os
import random
from urllib.parse import urlparse

import numpy as np
import pytest
from pedalflow.llm import near_dedup, substring_dedup
from pedalflow.llm.components import connected_components
from pedalflow.llm.embedding_dedup import near_duplicate_vectors
from pedalflow.llm.line_dedup import without_repeated_lines
from pedalflow.llm.near_dedup import near_duplicates
from pedalflow.llm.settle import ensure_checkpoint_dir
from pedalflow.llm.substring_dedup import without_repeated_passages

DOCS = "doc_id long, text string, kept string, component string"


def prose(seed: int, words: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choices("abcdefgh", k=4)) for _ in range(words)]


def odd_documents() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, nulls, empty and very long ones."""
    base, shared = prose(1, 200), prose(2, 60)
    near = [base[:i] + ["changed"] + base[i + 1 :] for i in (10, 90, 150)]
    texts = [" ".join(base), *map(" ".join, near), " ".join(base).upper(), " ".join(near[0]), "", None, "   ", "one two", "one two"]
    texts += [" ".join(prose(10 + i, 30) + shared + prose(50 + i, 5 * i)) for i in range(6)]
    texts += ["same " * 100, " ".join(prose(3, 30_000)), " ".join(shared + shared)]
    return [(i, text, "x", "y") for i, text in enumerate(texts)]


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected_groups(rows: list[tuple], size: int) -> dict[int, int]:
    sets = {row[0]: shingles(row[1], size) for row in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_direct_comparison(spark, size):
    rows = odd_documents()
    found = near_duplicates(spark.createDataFrame(rows, DOCS), size).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_groups(rows, size)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(text, size)) for i, text, *_ in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("sampled", [512, 100])
def test_near_duplicates_in_blocks_equal_direct_comparison(spark, monkeypatch, sampled):
    monkeypatch.setattr(near_dedup, "FEW_OUTSIDE", 0)
    monkeypatch.setattr(near_dedup, "BLOCK_OUTSIDE", 3)
    monkeypatch.setattr(near_dedup, "BLOCK_ALL", 5)
    monkeypatch.setattr(near_dedup, "SAMPLED", sampled)
    base, source = prose(4, 240), random.Random(5)
    rows = odd_documents()
    for i in range(40):  # made-up near copies, on both sides of the threshold
        text = list(base)
        for at in source.sample(range(240), i % 10):
            text[at] = f"changed{i if i % 3 else 0}"
        rows.append((100 + i, " ".join(text), "x", "y"))
    found = near_duplicates(spark.createDataFrame(rows, DOCS), 4).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_groups(rows, 4)


def test_near_duplicates_with_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), (r.component_id or 0), r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False),
    ]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


@pytest.mark.parametrize("crowded", [5_000, 1])
def test_repeated_passages_equal_direct_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    rows, window, seen, expected = odd_documents(), 20, set(), {}
    for doc_id, text, *_ in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            gone |= set(range(i, i + window)) if passage in seen else set()
            seen.add(passage)
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = without_repeated_passages(spark.createDataFrame(rows, DOCS), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_repeated_passages_without_rows_or_ids(spark):
    text = " ".join(prose(4, 30))
    found = without_repeated_passages(spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string"), 20)
    assert {(r.doc_id, r.n_removed) for r in found.collect()} == {(None, 0), (1, 0)}
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), 20).count() == 0


def test_repeated_passages_leave_less_on_disk_than_their_texts(spark):
    shared = prose(6, 400)
    rows = [(i, " ".join([*prose(100 + i, 20), f"end{i}", *shared])) for i in range(300)]
    folder = urlparse(ensure_checkpoint_dir(spark)).path

    def size() -> int:
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = size()
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(i, 400 if i else 0) for i in range(300)]
    assert size() - before < sum(len(text) for _, text in rows)


def lines_left(spark, texts: dict[int, str]) -> dict[int, str]:
    return {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}


def test_repeated_lines_go_and_all_others_stay(spark):
    passage = [f"line {i} of a shared passage" for i in range(40)]
    rows = [
        (1, "\n".join(["first", *passage, "end"])),
        (2, "\n".join(["other", "start", *passage, "and", "end"])),
        (3, "only\ntwo"), (4, None), (5, ""), (None, "\n".join(passage)), (6, "\n".join(f"{i}" for i in range(20_000))),
        (7, "\n" * 5_000), (8, "\n" * 5_000),
    ]
    docs = spark.createDataFrame([(*row, "x", row[0]) for row in rows], "doc_id long, text string, n_lines string, version long")
    found = {r.doc_id: r for r in without_repeated_lines(docs.union(docs.where("doc_id = 3"))).collect()}
    given = dict(rows)
    assert all(found[i].text == given[i] and found[i].n_removed == 0 for i in given if i != 2)
    assert all(found[i].version == i for i in given) and found[4].n_lines == 0 and found[5].n_lines == 1
    left = found[2].text.split("\n")
    assert {"other", "start", "and", "end"} >= set(left) - {passage[0], passage[-1]} >= {"other", "start", "and"}
    assert found[2].n_lines == 44 and len(left) == 44 - found[2].n_removed
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_with_another_text_are_cut_where_their_own_lines_repeat(spark):
    passage = "\n".join(f"line {i} of a passage that several rows share" for i in range(8))
    rows = [(1, passage), (2, f"start\n{passage}"), (2, "a text of its own\nwith two lines"), (2, f"start\n{passage}")]
    found = [r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found) == sorted([passage, "start", "start", rows[2][1]])


def test_code_keeps_its_brackets_and_blank_lines(spark):
    code = lambda name: f"int {name}(int {name}_a) {{\n  if ({name}_a) {{\n    {name}_b();\n  }}\n}}\n\n\nint {name}_end;\n}}\n\n"
    texts = {i: code(name) for i, name in enumerate(["open", "close", "send", "fetch"])}
    assert lines_left(spark, texts) == texts


def test_repeated_lines_against_direct_comparison(spark):
    """Passages of two to eight lines and over fifty words: nothing else goes, and at least nine in ten go whole."""
    source = random.Random(7)
    sentence = lambda words: " ".join("".join(source.choices("abcdefgh", k=source.randint(1, 8))) for _ in range(words))
    shared = [[sentence(52 // size + source.randint(1, 6)) for _ in range(size)] for size in range(2, 9) for _ in range(12)]
    texts = {}
    for copy in range(3):
        for i, passage in enumerate(shared):
            around = [[sentence(source.randint(1, 12)) for _ in range(source.randint(0, 5))] for _ in range(2)]
            texts[1000 * copy + i] = "\n".join([*around[0], *passage, *around[1]])
    seen, expected = set(), {}
    for i, text in texts.items():
        lines = text.split("\n")
        pairs = [*zip(lines, lines[1:])]
        gone = {k + d for k, pair in enumerate(pairs) if pair in seen for d in (0, 1)}
        expected[i] = [line for k, line in enumerate(lines) if k not in gone]
        seen.update(pairs)
    found = {i: text.split("\n") if text else [] for i, text in lines_left(spark, texts).items()}
    for i, lines in expected.items():
        rest = iter(found[i])
        assert all(line in rest for line in lines)
    repeated = [i for i in texts if i >= 1000]
    assert sum(found[i] == expected[i] for i in repeated) >= 0.9 * len(repeated)


def test_vectors_equal_direct_comparison(spark, monkeypatch):
    from pedalflow.llm import embedding_dedup

    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 20)
    source = np.random.default_rng(1)
    centres = source.normal(size=(30, 8))
    vectors = [centres[i % 30] + source.normal(size=8) * 0.06 for i in range(290)] + [centres[0]] * 10
    rows = [(i, i % 2, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [1.0] * 7]
    rows += [(1000 + i, 0, v) for i, v in enumerate(odd)] + [(2000, None, rows[0][2])]
    unit = np.stack([v / np.linalg.norm(v) for v in vectors])
    label = np.arange(300) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    group = np.arange(300)
    for _ in range(300):
        group = np.where(linked, group[None], 10**6).min(axis=1)
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(300)] == group.tolist()
    assert all(r.kept and r.n_links == 0 for i, r in found.items() if i >= 1000) and len(found) == len(rows)


def test_no_two_vectors_are_compared_twice(spark, monkeypatch):
    """Vectors that point everywhere have partners in nearly every cell, which must not multiply the work."""
    from pedalflow.llm import embedding_dedup

    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 20)
    vectors = np.random.default_rng(3).normal(size=(300, 32))
    classes = spark.createDataFrame([("a", i, 1, v.tolist()) for i, v in enumerate(vectors)], "label string, vec_id long, copies long, embedding array<double>")
    centres = vectors[:10] / np.linalg.norm(vectors[:10], axis=1, keepdims=True)
    met = embedding_dedup._in_blocks(embedding_dedup._in_cells(classes, centres, 0.98)).toPandas()
    compared = 0
    for (low, high), pair in met.groupby(["low", "high"]):
        one, other = (pair["block"] == low).sum(), (pair["block"] == high).sum()
        compared += one * (one - 1) // 2 if low == high else one * other
    assert 0 < compared <= 300 * 299 // 2


def test_digest_of_kept_words_is_of_plain_text(spark):
    found = without_repeated_passages(spark.createDataFrame([(1, " a\tb\n c ")], "doc_id long, text string"), 20).first()
    assert hashlib.sha256(found.text.encode()).hexdigest() == hashlib.sha256(b"a b c").hexdigest()
