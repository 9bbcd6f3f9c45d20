"""Byte-pair tokens of whole texts, with long unbroken words encoded in parts and joined."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of a text that one task encodes in one go; longer texts are cut.
PIECE = 50_000
#: Characters of an unbroken word that are encoded in one go; longer words are halved until they fit.
LEAF = 2_000
#: Words whose tokens a task remembers before it starts afresh.
KNOWN_WORDS = 500_000
#: Tokens on each side of a join that are first encoded again.
WINDOW = 8

TEXT, WORD, WORD_END = 0, 1, 2  # kinds of pieces: whole words, part of a word, its last part


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def load_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, read by Spark so that any storage the cluster knows will do."""
    return spark.read.text(path, wholetext=True).first()[0]


def _halves(word: str) -> list[str]:
    if len(word) <= LEAF:
        return [word]
    middle = len(word) // 2
    return _halves(word[:middle]) + _halves(word[middle:])


def cut(text: str, tokenizer: Tokenizer, piece: int = PIECE) -> Iterator[tuple[int, str]]:
    """Pieces (kind, string) of a text: cut at blanks where there are any, and inside words longer than ``piece``.

    A blank always parts words, so pieces cut there have the tokens of the whole.
    A stretch without blanks is first split into words as the tokenizer does it;
    of those, the ones too long for one go are halved.
    """
    start = 0
    while len(text) - start > piece:
        blank = max(text.rfind(" ", start + 1, start + piece), text.rfind("\n", start + 1, start + piece))
        if blank > 0:
            yield TEXT, text[start:blank]
            start = blank
            continue
        ends = [at for at in (text.find(" ", start + piece), text.find("\n", start + piece)) if at >= 0]
        end = min(ends, default=len(text))
        yield from _cut_unbroken(text[start:end], tokenizer)
        start = end
    yield TEXT, text[start:]


def _cut_unbroken(stretch: str, tokenizer: Tokenizer) -> Iterator[tuple[int, str]]:
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    parts = re.split(f"({'|'.join(map(re.escape, special))})", stretch) if special else [stretch]
    for part in filter(None, parts):
        if part in special:
            yield TEXT, part
            continue
        normal = tokenizer.normalizer.normalize_str(part) if tokenizer.normalizer else part
        for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            *most, last = _halves(word)
            yield from ((WORD, half) for half in most)
            yield WORD_END, last


def _word_tokens(tokenizer: Tokenizer, word: str) -> list[tuple[int, int]]:
    """(id, characters) of a word that is already in the tokenizer's alphabet."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    return [(t.id, len(t.value.removesuffix(suffix))) for t in tokenizer.model.tokenize(word)]


def join_tokens(tokenizer: Tokenizer, left: tuple, right: tuple) -> tuple[str, list[tuple[int, int]]]:
    """The tokens of two neighbouring parts of one word, joined: each part is (string, tokens).

    Tokens around the join are encoded again as one window.  Where the window has
    a token at the same place as the left part, and another at the same place as
    the right part, the three fit together: a token sequence is the encoding of
    its text exactly if each pair of neighbours is.  Otherwise the window grows.
    """
    (a, a_tokens), (b, b_tokens) = left, right
    size = WINDOW
    while True:
        head, tail = a_tokens[-size:], b_tokens[:size]
        begin, end = len(a) - sum(n for _, n in head), sum(n for _, n in tail)
        window = _word_tokens(tokenizer, a[begin:] + b[:end])
        whole_left, whole_right = size >= len(a_tokens), size >= len(b_tokens)
        starts = begin + np.cumsum([0] + [n for _, n in window])
        at = {(int(s), t): i for i, (s, t) in enumerate(zip(starts, window))}
        fit_left = (0, 0) if whole_left else _agreement(head, begin, at)
        fit_right = (len(window), len(tail)) if whole_right else _agreement(tail[:-1], len(a), at)
        if fit_left and fit_right and fit_left[0] <= fit_right[0]:
            kept = a_tokens[: len(a_tokens) - len(head) + fit_left[1]]
            return a + b, kept + window[fit_left[0] : fit_right[0]] + b_tokens[fit_right[1] :]
        size *= 2


def _agreement(tokens: list[tuple[int, int]], place: int, window: dict) -> tuple[int, int] | None:
    """(number in the window, number in ``tokens``) of the first token that both have at the same place."""
    for i, token in enumerate(tokens):
        if (place, token) in window:
            return window[place, token], i
        place += token[1]
    return None


def join_pieces(tokenizer: Tokenizer, parts: list[tuple[str, list[tuple[int, int]]]]) -> tuple:
    """Join neighbouring parts two by two until one is left."""
    while len(parts) > 1:
        paired = [join_tokens(tokenizer, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = paired + parts[len(paired) * 2 :]
    return parts[0]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _has_blank_tokens(spark: SparkSession, definition: str) -> bool:
    """Whether white space has tokens; asked in a task, as a vocabulary would stay in the memory of Spark's driver."""

    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: len(_tokenizer(definition).encode(text, add_special_tokens=False).ids))

    return spark.range(0, 1, 1, 1).select(F.pandas_udf(count, "long")(F.lit(" \n"))).first()[0] > 0


def encode_texts(docs: DataFrame, definition: str, piece: int = PIECE) -> DataFrame:
    """Add ``token_ids``, the tokens of ``text`` as little-endian unsigned 32-bit integers.

    ``definition`` is the text of a tokenizer file.  The ids are those that the
    tokenizer gives for the whole text without added special tokens; truncation
    and padding are off.  The tokenizer must drop white space, else ValueError.  Null counts as an empty text, which has no tokens.  All
    columns and rows are kept, repeated rows too; ``docs`` needs no key.

    Texts up to ``piece`` characters are encoded where they lie.  Longer ones are
    cut at blanks, and unbroken words longer than that are halved; the cluster
    encodes the parts in parallel, and the halves of words are joined pairwise.
    """

    if _has_blank_tokens(docs.sparkSession, definition):
        raise ValueError("the tokenizer has tokens for white space, so texts can't be cut there")

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, known = _tokenizer(definition), {}
        for texts in batches:
            out = []
            for at in range(0, len(texts), 64):
                split = [text.replace("\n", " ").split(" ") for text in texts.iloc[at : at + 64].fillna("")]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = list({word for words in split for word in words if word not in known})
                tokens = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                known.update((word, _packed(e.ids)) for word, e in zip(new, tokens))
                out += [b"".join(map(known.__getitem__, words)) for words in split]
            yield pd.Series(out)

    encoded = F.pandas_udf(encode, "binary")
    length = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(length <= piece).withColumn("token_ids", encoded("text"))
    return short.unionByName(_encode_long(docs.where(length > piece), definition, piece))


def _encode_long(docs: DataFrame, definition: str, piece: int) -> DataFrame:
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for content, text in zip(batch["content"], batch["text"]):
                rows = [(content, i, kind, part) for i, (kind, part) in enumerate(cut(text, tokenizer, piece))]
                yield pd.DataFrame(rows, columns=["content", "number", "kind", "part"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            ids, sizes = [], []
            for kind, part in zip(batch["kind"], batch["part"]):
                whole = kind == TEXT
                tokens = [] if whole else _word_tokens(tokenizer, part)
                ids.append(_packed(tokenizer.encode(part, add_special_tokens=False).ids if whole else [t for t, _ in tokens]))
                sizes.append(_packed([n for _, n in tokens]))
            yield batch.assign(ids=ids, sizes=sizes, part=batch["part"].where(batch["kind"] != TEXT, ""))

    def assemble(rows: pd.DataFrame) -> pd.DataFrame:
        tokenizer, ids, word = _tokenizer(definition), [], []
        for row in rows.sort_values("number").itertuples():
            tokens = np.frombuffer(row.ids, "<u4").tolist()
            if row.kind == TEXT:
                ids += tokens
                continue
            word.append((row.part, list(zip(tokens, np.frombuffer(row.sizes, "<u4").tolist()))))
            if row.kind == WORD_END:
                ids += [token for token, _ in join_pieces(tokenizer, word)[1]]
                word = []
        return pd.DataFrame({"content": [rows["content"].iloc[0]], "token_ids": [_packed(ids)]})

    keyed = docs.withColumn("content", F.sha2("text", 256))
    schema = "content string, number int, kind int, part string"
    encoded = (
        keyed.select("content", "text")
        .dropDuplicates(["content"])
        .mapInPandas(parts, schema)
        .repartition("content", "number")
        .mapInPandas(encode, f"{schema}, ids binary, sizes binary")
        .groupBy("content")
        .applyInPandas(assemble, "content string, token_ids binary")
    )
    return keyed.join(encoded, "content").drop("content")


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer makes of ``token_ids``, special tokens included; null for null."""

    def decode(ids: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(definition)
        lists = (None if x is None else np.frombuffer(x, "<u4").tolist() for x in ids)
        return pd.Series([None if x is None else tokenizer.decode(x, skip_special_tokens=False) for x in lists])

    return encoded.withColumn("decoded", F.pandas_udf(decode, "string")("token_ids"))
