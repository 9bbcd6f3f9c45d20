"""Language identification: held-out accuracy on made-up languages, and odd rows."""

import random

import numpy as np
from pedalflow.llm.language_id import WINDOW, ByteNetwork, identify_languages, windows

PARTS = {"aa": ["the", "ing", "wh", "ed"], "bb": ["ción", "ez", "ar", "ñ"], "cc": ["ch", "ü", "sch", "ei"], "rare": ["ж", "ий", "ов"]}


def made_up_text(lang, source, words):
    return " ".join("".join(source.choices(PARTS[lang], k=source.randint(1, 4))) for _ in range(words)).title()


def test_accuracy_on_texts_not_learned_from(spark):
    source = random.Random(1)
    rows = [(i, lang, made_up_text(lang, source, source.choice([3, 40, 300]))) for i in range(600)
            for lang in ["rare" if i % 30 == 0 else source.choice(["aa", "aa", "bb", "cc"])]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 400")).collect()}
    held_out = [(lang, found[i].lang_pred) for i, lang, _ in rows if i >= 400]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(a == b for a, b in held_out if a == "rare")
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_rows(spark):
    source = random.Random(2)
    rows = [(i, lang, made_up_text(lang, source, 30), 0.5) for i in range(60) for lang in ("aa", "bb")]
    odd = [(900, None, None, None), (901, "aa", "", 0.1), (902, "aa", "12 + 3 !", 0.1), (903, "bb", made_up_text("bb", source, 60_000), 0.1)]
    docs = spark.createDataFrame([*rows, *rows[:3], *odd], "doc_id long, lang string, text string, score double")
    found = identify_languages(docs, docs).collect()
    assert len(found) == docs.count()
    got = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert got[900] == got[901] == got[902] == ("und", 0.0) and got[903][0] == "bb"
    assert {r.lang_pred for r in identify_languages(docs, docs.where("lang is null")).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).count() == 0


def test_windows_hold_the_whole_text():
    cut = windows("Ärger, 12 X".encode() * 100)
    assert cut.shape[1] == WINDOW and cut.tobytes().decode().split() == ["Ärger", *["xÄrger"] * 99, "x"]
    assert windows(None).shape == windows(b"").shape == (1, WINDOW)


def test_slopes_equal_differences_of_the_loss():
    source = np.random.default_rng(0)
    rows, classes = source.integers(97, 110, (6, WINDOW)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])
    network = ByteNetwork(3)
    for name in ("tables", "output", "offset"):
        value = getattr(network, name)
        setattr(network, name, [v.astype(float) for v in value] if name == "tables" else value.astype(float))
    weights = [*network.tables, network.output, network.offset]
    loss = lambda: -np.log(network.probabilities(rows)[np.arange(6), classes]).mean()
    for weight, slope in zip(weights, network._slopes(rows, classes)):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = weight[place]
        weight[place] = before + 1e-6
        more = loss()
        weight[place] = before - 1e-6
        less = loss()
        weight[place] = before
        assert abs((more - less) / 2e-6 - slope[place]) < 1e-4
