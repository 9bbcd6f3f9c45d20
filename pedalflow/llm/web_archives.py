"""Web archives: one compressed WARC record for each page, and a reader that survives damaged files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records of one archive file at most, which bounds what a reading task holds.
FILE_RECORDS = 5_000
#: A gzip member of an empty text.  Spark's text writer puts it after each record; readers see nothing there.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORD_COLUMNS = (
    "file string, offset long, length long, problem string, record_id string, record_type string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the page's record; a revisit has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        **({"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) into new archive files under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id is a response and the others revisit it; smaller
    payloads are always responses.  A null html is an empty payload, a null url
    becomes about:blank.  Rows that repeat a page_id get a record each; page_id
    must not be null.  ``path`` must not exist yet.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    )
    digests = rows.where(F.length("payload") >= least_bytes).select("page_id", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
    revisits = (
        digests.join(first.where("pages > 1"), "digest").where("page_id > refers_to").groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first_ids = (None if pd.isna(r) else int(r) for r in batch["refers_to"])
            columns = zip(batch["page_id"], batch["url"], batch["payload"], first_ids)
            yield pd.DataFrame({"value": [_record(*row, date) for row in columns]})

    (
        rows.join(revisits, "page_id", "left")
        .select("page_id", "url", "payload", "refers_to")
        .mapInPandas(build, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", FILE_RECORDS)
        .text(path)
    )


def _parse(data: bytes, start: int) -> tuple[dict, int]:
    """The fields of the plain record at ``start`` and where it ends; ValueError if it fails a check."""
    version = re.compile(rb"WARC/\d\.\d\r\n").match(data, start)
    head_end = data.find(b"\r\n\r\n", start)
    if not version or head_end < 0:
        raise ValueError("no record header")
    lines = data[version.end() : head_end].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = head_end + 4
    end = begin + int(fields["content-length"])
    block = data[begin:end]
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"][5:] != payload_digest(block):
        raise ValueError("wrong block digest")
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    full = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload_bytes": int(full[1]) if revisit and full else len(payload),
        "payload": None if revisit else payload,
    }, end + 4


def _unpacked(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``start`` holds, where it ends, and what is wrong with it: then it ends where unpacking stopped."""
    member, out, at = zlib.decompressobj(31), [], start
    while not member.eof and at < len(data):
        # near damage, small steps keep what was packed before it
        for step in (65536, 256, 1):
            state = member.copy()
            try:
                out.append(member.decompress(data[at : at + step]))
                at += step
                break
            except zlib.error:
                member = state
        else:
            return b"".join(out), at, "damaged compression"
    end = min(at, len(data)) - len(member.unused_data)
    return b"".join(out), end, None if member.eof else "compression breaks off"


_VERSION = re.compile(rb"(?<![^\n])WARC/\d\.\d\r\n")
_NEXT_START = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/\d\.\d\r\n")


def _records(text: bytes) -> Iterator[dict]:
    """Valid records of an unpacked member, and a row with ``problem`` for each stretch between them."""
    at, lost, problem = 0, None, None
    while at < len(text):
        try:
            fields, end = _parse(text, at)
        except (ValueError, KeyError) as error:
            if lost is None:
                lost, problem = at, str(error)
            following = _VERSION.search(text, at + 1)
            at = following.start() if following else len(text)
            continue
        if lost is not None:
            yield {"problem": f"{problem}, {at - lost} unpacked bytes from {lost}"}
            lost = None
        yield fields
        at = end
    if lost is not None:
        yield {"problem": f"{problem}, {len(text) - lost} unpacked bytes from {lost}"}


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive file in order, and a row with ``problem`` for each stretch that can't be read.

    After a failed check the search goes on at the next place that looks like a
    member or a version line, until one holds a valid record.  Within a member of
    several records it goes on at the next version line, and records before the
    place where unpacking fails are kept.  Offset and length are those of the
    member in the file; gaps within it are named in ``problem``.
    """
    at, lost, problem = 0, None, None
    while at < len(data):
        if data.startswith(b"\x1f\x8b", at):
            text, end, broken = _unpacked(data, at)
            found = [{"offset": at, "length": end - at, **row} for row in _records(text)]
            valid = any("record_id" in row for row in found)
        else:
            broken, found = None, []
            try:
                fields, end = _parse(data, at)
                found, valid = [{"offset": at, "length": end - at, **fields}], True
            except (ValueError, KeyError) as error:
                broken, valid = str(error), False
        if valid or not (broken or found):
            if lost is not None and found:
                yield {"offset": lost, "length": at - lost, "problem": problem}
                lost = None
            yield from found
            at = end
            if not broken:
                continue
        if lost is None:
            lost, problem = at, broken or found[0]["problem"]
        following = _NEXT_START.search(data, at + (not valid))
        at = following.start() if following else len(data)
    if lost is not None and lost < len(data):
        yield {"offset": lost, "length": len(data) - lost, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files under ``path``, plain or compressed by record, and what was lost.

    Rows with a null ``problem`` are records.  The others log the byte range
    (offset, length) of a damaged stretch.  Of a revisit, payload_bytes and
    payload_digest are those of the full payload, which itself is null.
    """
    names = [field.split()[0] for field in RECORD_COLUMNS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"]):
                rows = []
                for row in salvage(data):
                    rows.append(dict.fromkeys(names) | row | {"file": path})
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows = []
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, RECORD_COLUMNS)
