"""Personal data in texts, also when it is written to be overlooked, with spans in the text as given."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_MAILBOX_END = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _mailbox(text: str, least: int, at: int) -> int:
    """Where the mailbox before the @ at ``at`` starts, looking back no further than ``least``."""
    size = 64
    while True:
        part = text[max(least, at - size) : at]
        length = _MAILBOX_END.match(part[::-1]).end()
        if length < size:
            return at - length
        size *= 4


def _emails(text: str) -> Iterator[Span]:
    """Mailbox, @ and a domain with a dot.  Starts from each @, so long words without one cost nothing."""
    end = 0
    for found in _DOMAIN.finditer(text):
        at = found.start()
        start = _mailbox(text, end, at)
        if start < at:
            end = found.end()
            yield start, end


def _ips(text: str) -> Iterator[Span]:
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            yield found.span()


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _cards(text: str) -> Iterator[Span]:
    """13 to 19 digits whose last one is right by Luhn's rule: every second digit from the right is doubled."""
    for found in _CARD.finditer(text):
        digits = _digits(found[0])[::-1]
        doubled = (d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
        if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            yield found.span()


def _phones(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            yield found.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (_emails, _ips, _cards, _phones)))

#: Characters that look like an ASCII one: Cyrillic and Greek letters, then punctuation.
LOOKALIKES = dict(
    zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTYXIJSaovpABEZHIKMNOPTYX")
) | {"․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "−": "-", " ": " "}
#: Digits spelled in English.
SPELLED = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())}

_NUMBER_WORD = rf"(?:{'|'.join(SPELLED)})"
_BRACKETED = r"(?:(?<!\s)\s+)?[\[({{<]\s*{0}\s*[\])}}>]\s*"
_HOST = r"[a-z0-9-]+(?:\.[a-z0-9-]+)*"
#: A plain "at" before a plainly written host means an address only if the host ends in one of these.
_DOMAINS = "com|org|net|edu|gov|info|biz|io|dev|uk|de|fr|nl|eu|ca|au|ch|jp"
#: Words before "at" that aren't a mailbox: "look at example.com".
_NOT_MAILBOXES = frozenset(
    "a and are arrive arrived available be been buy download find found go here hosted is it live look looked looking "
    "me meet met more now online or order page read see shop site start started stay stayed stop stopped that them "
    "there this us visit was website were work worked works you".split()
)
_DISGUISES = re.compile(
    rf"(?P<at>{_BRACKETED.format('at')})"
    rf"|(?P<said>(?<!\s)\s+at\s+(?={_HOST}(?:(?:{_BRACKETED.format('dot')}|\s+dot\s+)[a-z0-9-]|\.(?:{_DOMAINS})\b)))"
    rf"|(?P<dot>{_BRACKETED.format('dot')}|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))"
    rf"|(?P<digits>\b{_NUMBER_WORD}(?:[ -]{_NUMBER_WORD})+\b)",
    re.IGNORECASE,
)
#: Stands in every text that has a disguise, and is quicker to look for.
_HINTS = re.compile(
    rf"\bdot\b|[\[({{<]\s*at\b|\bat\s+[a-z0-9-]+\.[a-z0-9-]|\b{_NUMBER_WORD}[ -]{_NUMBER_WORD}\b", re.IGNORECASE
)


def _last_word(text: str, end: int) -> str:
    """The word that ends at ``end``, in lower case, if it is a short one."""
    return re.split(r"[^a-z0-9._%+-]", text[max(0, end - 20) : end].lower())[-1]


@cache
def _plain(char: str) -> str:
    """The ASCII character that ``char`` looks like, or itself: full-width forms, digits of any script, lookalikes."""
    if "！" <= char <= "～":
        return chr(ord(char) - 0xFEE0)
    if char.isdecimal():
        return str(int(char))
    return LOOKALIKES.get(char, char)


def normalise(text: str) -> tuple[str, list[Span]]:
    """The text without disguises, and for each of its characters the span in ``text`` that it stands for.

    First each character becomes the one it looks like, which keeps all places;
    then "(at)", "(dot)", "name at host dot org" and runs of spelled digits shrink
    to the characters meant.
    """
    plain = text if text.isascii() else "".join(map(_plain, text))
    out, spans, done = [], [], 0
    for found in _DISGUISES.finditer(plain) if _HINTS.search(plain) else ():
        if found["said"] and _last_word(plain, found.start()) in _NOT_MAILBOXES:
            continue
        out.append(plain[done : found.start()])
        spans += ((i, i + 1) for i in range(done, found.start()))
        if found["digits"]:
            for word in re.finditer(r"[a-z]+", found[0], re.IGNORECASE):
                out.append(SPELLED[word[0].lower()])
                spans.append((found.start() + word.start(), found.start() + word.end()))
        else:
            out.append("." if found["dot"] else "@")
            spans.append(found.span())
        done = found.end()
    out.append(plain[done:])
    spans += ((i, i + 1) for i in range(done, len(plain)))
    return "".join(out), spans


def find_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(plain, all) spans (kind, start, end): those written plainly, and those together with the disguised ones."""
    plain = {kind: list(find(text)) for kind, find in FINDERS.items()}
    full = plain
    if not text.isascii() or _HINTS.search(text):
        bare, places = normalise(text)
        if bare != text:
            full = {kind: list(spans) for kind, spans in plain.items()}
            for kind, find in FINDERS.items():
                starts = [start for start, _ in plain[kind]]
                for start, end in find(bare):
                    span = places[start][0], places[end - 1][1]
                    before = bisect_left(starts, span[1])  # plain spans that start before this one ends
                    if not before or plain[kind][before - 1][1] <= span[0]:
                        full[kind].append(span)
    listed = lambda found: [(kind, *span) for kind in KINDS for span in sorted(found[kind])]
    return listed(plain), listed(full)


def personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in every ``text``.

    Returns doc_id, plain_spans and spans, arrays of (kind, start, end) in
    characters of the text as given, end exclusive, ordered by kind and start.
    ``plain_spans`` are written in the usual way.  ``spans`` has these and the
    disguised ones: look-alike letters and digits, spelled digits, and words for
    the at sign and the dot.  A disguised span that overlaps a plain one of its
    kind is left out.

    Null and empty texts have no spans.  Rows are independent, so repeated rows
    and null ids are returned as they come.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(text or "") for text in batch["text"]]
            named = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in pair] for pair in found]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "plain_spans": [p for p, _ in named], "spans": [a for _, a in named]}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        find, f"doc_id long, plain_spans {span}, spans {span}"
    )
