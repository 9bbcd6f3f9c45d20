"""Benchmark passages, personal data, secrets, quality, tokens and archives on small rows."""

import gzip
import os
import random
import re

import numpy as np
import pytest
from pedalflow.llm import quality, token_coding
from pedalflow.llm.decontaminate import benchmark_hits, without_leaks
from pedalflow.llm.personal_data import find_spans, personal_data
from pedalflow.llm.quality import score_quality
from pedalflow.llm.secrets import candidates, find_secrets
from pedalflow.llm.token_coding import decode_tokens, encode_texts, load_definition
from pedalflow.llm.web_archives import read_archives, salvage, write_archives
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TEXTS = "doc_id long, text string"


def test_benchmark_passages(spark):
    item = "Zero one two three four five six seven eight nine ten eleven"
    docs = [(1, f"x {item.upper()}; y"), (2, "one two three four five six seven eight nine"), (3, None), (4, ""),
            (5, "so Short-item here"), (6, item.replace("five", "5")), (None, item)]
    items = [(1, item), (2, "short item"), (3, None), (4, "..."), (10, item)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, TEXTS)
    found = {r.doc_id: (r.n_words, r.hit_words, r.items) for r in benchmark_hits(frame, benchmark).collect()}
    assert found[1] == (14, list(range(1, 13)), ["1", "10"])
    assert found[5] == (4, [1, 2], ["2"])
    assert all(found[i][1:] == ([], []) for i in (2, 3, 4, 6)) and found[3][0] == 0
    assert {r.doc_id for r in without_leaks(frame, benchmark).collect()} == {2, 3, 4, 6, None}
    assert benchmark_hits(frame, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}


def test_plain_spans_equal_the_patterns_on_random_strings():
    source = random.Random(1)
    for _ in range(5_000):
        text = "".join(source.choice(source.choice(["0123456789", "ab.@-+", "..@ 1"])) for _ in range(30))
        spans = [s for s in find_spans(text)[0] if s[0] in PLAIN]
        assert spans == [
            (kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
            if kind == "email" or all(int(part) <= 255 for part in m[0].split("."))
        ]


@pytest.mark.parametrize(
    "text, kind, part",
    [  # made-up addresses and numbers
        ("mail joe (at) example [dot] org now", "email", "joe (at) example [dot] org"),
        ("ask joe at example dot org", "email", "joe at example dot org"),
        ("jane@example dot org", "email", "jane@example dot org"),
        ("jane at example [dot] org", "email", "jane at example [dot] org"),
        ("jane at example.com", "email", "jane at example.com"),
        ("jane (at) example.com", "email", "jane (at) example.com"),
        ("jane (at) example dot org", "email", "jane (at) example dot org"),
        ("jane@example (dot) org", "email", "jane@example (dot) org"),
        ("ask usеr＠example.org", "email", "usеr＠example.org"),
        ("host １０.0.0.1 is up", "ip", "１０.0.0.1"),
        ("ring +four four two zero seven nine four six zero nine", "phone", "+four four two zero seven nine four six zero nine"),
        ("card 4111 1111 1111 1111.", "card", "4111 1111 1111 1111"),
    ],
)
def test_disguised_data_is_found_where_it_stands(text, kind, part):
    assert [(k, text[a:b]) for k, a, b in find_spans(text)[1]] == [(kind, part)]


@pytest.mark.parametrize(
    "text", ["she arrived at noon.then left", "look at example.com", "we met at polka dot org", "back at home.it was late"]
)
def test_harmless_texts_hold_no_addresses(text):
    assert find_spans(text)[1] == []


def test_many_signs_and_disguises_in_one_long_text():
    assert find_spans(" @a.b" * 80_000)[1] == []
    assert len(find_spans("joe (at) example.org, " * 5_000 + "x@y.org " * 5_000)[1]) == 10_000  # made-up addresses


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a" * 1_000_000), (4, "9" * 200_000), (None, "a@b.c"), (5, "we met at noon, dot")]
    found = {r.doc_id: len(r.spans) for r in personal_data(spark.createDataFrame(rows, TEXTS)).collect()}
    assert found == {1: 0, 2: 0, 3: 0, 4: 0, None: 1, 5: 0}


def test_secrets_are_told_from_harmless_strings(spark):
    source = random.Random(3)
    word = lambda: "".join(source.choices(["the", "ing", "ation", "er", "st"], k=7))
    key = lambda: "".join(source.choices("0123456789abcdef", k=24))  # made-up credentials
    rows = [(i, f"set password={key()} here and {word()} there", "src") for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "", "x")], "doc_id long, text string, path string")
    labelled = candidates(docs).withColumn("secret", F.col("key") == "password").where("doc_id < 150")
    words = spark.createDataFrame([("thening",), ("sterationing",)], "word string")
    found = find_secrets(docs, labelled, words).where("doc_id >= 150").collect()
    assert len(found) == 100 and all(r.secret == any(c.isdigit() for c in r.value) for r in found)
    assert find_secrets(docs, labelled.limit(0), words).where("probability is not null or not secret").count() == 0


def test_every_string_of_a_word_is_a_candidate(spark):
    key = "0123456789abcdef" * 2  # made-up credentials, here and below
    texts = [f'{{"token":"{key}","user":"bob"}}', f"https://a.example/x?key={key}&q=x", "password=hunter22", "password: hunter22", "a plain word"]
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], "doc_id long, text string, path string")
    found = {(r.doc_id, r.key, r.value) for r in candidates(docs).collect()}
    assert found == {(0, "token", key), (1, "key", key), (2, "password", "hunter22"), (3, "", "hunter22")}


def test_classifiers_sum_up_many_partitions_in_two_stages(spark):
    rows = spark.range(0, 400, 1, 16).select(
        (F.col("id") % 2).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
        array_to_vector(F.array(F.rand(1), F.col("id") % 3)).alias("metadata"),
    )
    spark.sparkContext.setJobGroup("fit", "fit")
    try:
        quality._fit(rows, "metadata")
        tracker = spark.sparkContext.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("fit")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs and all(len(job.stageIds) <= 2 for job in jobs)


def test_quality_on_held_out_documents(spark):
    source = random.Random(5)
    good = lambda: " ".join("".join(source.choices("abcdeilnorst", k=source.randint(2, 8))) for _ in range(60))
    bad = lambda: " ".join(f"{w.upper()}!!" for w in good().split())
    rows = [(i, good() if i % 3 else bad(), "en", f"s{i % 5}", "extra") for i in range(600)] + [(700, None, None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    found = {r.doc_id: r.accepted for r in score_quality(docs, labels).collect()}
    assert sum(found[i] == (i % 3 > 0) for i in range(300, 600)) >= 295 and found[700]
    assert score_quality(docs, labels.limit(0)).where("accepted").count() == len(rows)


def test_toxic_documents_are_rejected_however_well_written(spark):
    source = random.Random(6)
    prose = lambda: ["".join(source.choices("abcdeilnorst", k=source.randint(2, 4))) for _ in range(60)]
    insults = ["blockhead", "nitwit", "dimwit"]  # made-up documents
    rows = [(i, " ".join(prose() + (insults if i % 3 == 0 else []) + prose()), "en", "s") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.accepted for r in score_quality(docs, labels).collect()}
    assert sum(found[i] == (i % 3 > 0) for i in range(300, 600)) >= 285


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_joined_parts_of_words_equal_whole_encoding(tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_coding, "LEAF", 7)
    tokenizer, source = Tokenizer.from_file(tokenizer_path), random.Random(1)
    for _ in range(1_000):
        alphabet = source.choice(["a", "ab", "abcdeinrst", "é1aß", "'strve!?"])
        text = "".join(source.choices(alphabet, k=source.randint(1, 150)))
        ids, word = [], []
        for kind, part in token_coding.cut(text, tokenizer, 13):
            if kind == token_coding.TEXT:
                ids += tokenizer.encode(part, add_special_tokens=False).ids
                continue
            word.append((part, token_coding._word_tokens(tokenizer, part)))
            if kind == token_coding.WORD_END:
                ids += [token for token, _ in token_coding.join_pieces(tokenizer, word)[1]]
                word = []
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_tokens_of_odd_rows(spark, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [None, "", " \n ", "Some text,\nwith <|endoftext|> in it", "ab" * 3_000, "a b " * 2_000, "Some text,\nwith"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, *texts])], "doc_id long, text string, number int")
    definition = load_definition(spark, tokenizer_path)
    found = decode_tokens(encode_texts(docs, definition, piece=1_000), definition).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoding_leaves_no_vocabulary_in_the_calling_process(spark, tokenizer_path):
    token_coding._tokenizer.cache_clear()
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert len(encode_texts(docs, load_definition(spark, tokenizer_path)).first().token_ids) == 8
    assert token_coding._tokenizer.cache_info().currsize == 0


def test_archives_give_back_all_pages(spark, scratch):
    pages = [(1, "http://a/ b\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n" * 9)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    found = {r.record_id: r for r in read_archives(spark, f"{scratch}/a").collect()}
    payloads = {i: (html or "").encode() for i, _, html in pages}
    assert {i: found[f"<urn:page:{i}>"].payload_bytes for i in payloads} == {i: len(p) for i, p in payloads.items()}
    assert all(found[f"<urn:page:{i}>"].payload == payloads[i] for i in (1, 3, 5))
    assert {i: found[f"<urn:page:{i}>"].refers_to for i in (2, 4)} == {2: "<urn:page:1>", 4: "<urn:page:3>"}


def test_damaged_archives_lose_only_the_damaged_records():
    from pedalflow.llm.web_archives import _record

    members = [_record(i, "u", f"page {i}".encode() * 50, None, "2020-01-01T00:00:00Z") for i in range(5)]
    broken = members[1][:60] + b"\x00\x00\x00" + members[1][63:]  # deliberately corrupted
    whole = b"".join([members[0], broken, members[2], b"junk", members[3], members[4][:-20]])
    rows = list(salvage(whole))
    assert [r["record_id"] for r in rows if "record_id" in r] == [f"<urn:page:{i}>" for i in (0, 2, 3)]
    gaps = [(r["offset"], r["length"]) for r in rows if "problem" in r]
    assert gaps == [(len(members[0]), len(broken)), (whole.index(b"junk"), 4), (len(whole) - len(members[4]) + 20, len(members[4]) - 20)]
    plain = [gzip.decompress(m) for m in members]
    changed = gzip.compress(b"".join([*plain[:2], plain[2].replace(b"page 2", b"page x", 1), *plain[3:]]))
    assert [r.get("record_id") for r in salvage(changed)] == ["<urn:page:0>", "<urn:page:1>", None, "<urn:page:3>", "<urn:page:4>"]
    rows = list(salvage(plain[0] + plain[1].replace(b"page 1", b"page x", 1) + plain[2]))
    assert [r.get("record_id") for r in rows] == ["<urn:page:0>", None, "<urn:page:2>"]


def test_members_of_several_records_keep_those_before_the_damage():
    from pedalflow.llm.web_archives import _record

    source = random.Random(4)
    page = lambda: "".join(source.choices("abcdefghijklmnop", k=3_000)).encode()
    records = [gzip.decompress(_record(i, "u", page(), None, "2020-01-01T00:00:00Z")) for i in range(60)]
    member, last = gzip.compress(b"".join(records)), _record(99, "u", b"last", None, "2020-01-01T00:00:00Z")
    middle = len(member) // 2
    damaged = member[:middle] + b"\xff" * 40 + member[middle + 40 :]  # deliberately corrupted
    for data, end in ((damaged + last, ["<urn:page:99>"]), (member[:middle], []), (member[:-4], [])):
        rows = list(salvage(data))
        found = [r["record_id"] for r in rows if "record_id" in r]
        least = 60 if data == member[:-4] else 25
        assert found == [f"<urn:page:{i}>" for i in range(len(found) - len(end))] + end and len(found) >= least
        assert least == 60 or any(r.get("problem") for r in rows)
