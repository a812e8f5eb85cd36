"""Write web pages as WARC archives and read such archives back.

An archive is a row of gzip members, one per record, so that any record can be
read from its offset alone. The reader goes through an archive in order: it
decompresses a member piece by piece, takes the header lines, then as many bytes
as they announce, hashes the payload on the way and compares it with the digest
that the record declares. It holds a piece of the plain text at a time, not a
record, unless the payloads themselves are asked for.

Pages with equal payloads are stored once. The one with the greatest id keeps
the payload; the others become revisit records that refer to it.

Defined results for odd rows: a null payload is empty; a null address is left
out; white space and control characters in an address are percent-encoded; pages
without an id are stored under their payload's digest, and others never refer to
them unless none of the group has an id. Rows that repeat the id of the page
that keeps the payload keep theirs too. In archives, a damaged or cut record
gives a row that names the problem, and reading goes on with the next member.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.joins import join_weighted_lookup
from trendloom.session import ship_package

#: Shorter payloads are always stored: a revisit record would not be smaller.
MIN_REVISIT_BYTES = 1000
PIECE = 1 << 16
#: Longest header of a record or of the HTTP message in it.
MAX_HEADER = 1 << 20
GZIP = b"\x1f\x8b\x08"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """From page_id, url and html: record_id, url, payload, payload_digest and refers_to (null for stored payloads)."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    keepers = rows.groupBy("payload_digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
    joined = join_weighted_lookup(rows, keepers, "payload_digest", "copies")
    again = (F.octet_length("payload") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("keeper"))

    def name(page):
        return F.concat(F.lit("urn:page:"), page.cast("string"))

    record_id = F.coalesce(name(F.col("page_id")), F.concat(F.lit("urn:sha1:"), "payload_digest"))
    return joined.select(record_id.alias("record_id"), "url", "payload", "payload_digest", F.when(again, name(F.col("keeper"))).alias("refers_to"))


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One page as a gzip member; a revisit has the payload's HTTP header but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\s\x00-\x1f\x7f]", lambda c: quote(c[0]), url),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and REVISIT,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    pack = zlib.compressobj(wbits=31)
    return pack.compress(f"WARC/1.1\r\n{head}\r\n".encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def write_archives(records: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write the rows of ``with_revisits`` as archives of some 64 MB each into the new folder ``path``.

    Spark's text writer puts them there, so that a repeated task leaves no
    second copy and any file system that Spark knows will do. It ends each value
    with a separator. A gzip member ends with the upper byte of its length,
    which is zero below 16 MB: that byte is taken off and the separator put in
    its place. Longer records are followed by one zero byte, which is padding.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in batch.schema.names)):
                yield pa.record_batch([pa.array([record(*(v.as_py() for v in row), stamp).removesuffix(b"\0")])], names=["member"])

    ship_package(records.sparkSession)
    members = records.select("record_id", "url", "payload", "payload_digest", "refers_to").mapInArrow(pack, "member binary")
    even = members.select(F.col("member").cast("string")).hint("rebalance")
    even.write.option("lineSep", "\0").option("compression", "none").text(path)


class Damaged(Exception):
    """A record that breaks off or does not follow the format."""


class Member:
    """The plain bytes of the gzip member at ``at``, decompressed as they are read."""

    def __init__(self, data: memoryview, at: int):
        self.data, self.at, self.plain, self.unzip = data, at, b"", zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompress one piece more; false at the end of the member."""
        if self.unzip.eof:
            return False
        part = self.data[self.at : self.at + PIECE]
        try:
            plain = self.unzip.decompress(part, PIECE)
        except zlib.error as error:
            raise Damaged(str(error)) from error
        if not len(part) and not plain and not self.unzip.eof:
            raise Damaged("archive ends inside a record")
        self.at += len(part) - len(self.unzip.unused_data if self.unzip.eof else self.unzip.unconsumed_tail)
        self.plain += plain
        return True

    def header(self, limit: int) -> tuple[str, dict[str, str], int]:
        """First line, fields by lower-case name, and length of a header of ``limit`` bytes at most."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0 and len(self.plain) < limit and self.more():
            pass
        if not 0 <= end <= limit - 4:
            raise Damaged("header without end")
        first, *lines = self.plain[:end].decode("utf-8", "replace").split("\r\n")
        self.plain = self.plain[end + 4 :]
        return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4

    def read(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.plain and not self.more():
                raise Damaged("record shorter than announced")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece


def _hex_digest(value: str | None) -> str | None:
    """A declared SHA-1 in lower-case hexadecimal; other kinds of digests are not checked."""
    kind, _, digest = (value or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return digest.lower() if len(digest) == 40 else base64.b32decode(digest.upper()).hex()


def _read_record(member: Member, with_payload: bool) -> dict:
    first, fields, _ = member.header(MAX_HEADER)
    if not first.startswith("WARC/") or not fields.get("content-length", "").isdigit():
        raise Damaged("not a WARC record")
    size, announced = int(fields["content-length"]), None
    if fields.get("content-type", "").startswith("application/http") and size:
        _, http, length = member.header(min(size, MAX_HEADER))
        size -= length
        announced = http.get("content-length")
    sha, total, kept = hashlib.sha1(), 0, []
    for piece in member.read(size):
        sha.update(piece)
        total += len(piece)
        if with_payload:
            kept.append(piece)
    if b"".join(member.read(4)) != b"\r\n\r\n":
        raise Damaged("record longer than announced")
    declared, revisit = _hex_digest(fields.get("warc-payload-digest")), fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": int(announced) if revisit and (announced or "").isdigit() else total,
        "payload_digest": declared if revisit else sha.hexdigest(),
        "problem": "payload differs from its digest" if declared and not revisit and declared != sha.hexdigest() else None,
        "payload": b"".join(kept) if with_payload and not revisit else None,
    }


def read_records(data: bytes, with_payload: bool = False) -> Iterator[dict]:
    """The records of one archive in order, each with its offset."""
    data, at = memoryview(data), 0
    while at < len(data):
        if not data[at]:
            at += 1
            continue
        member, start = Member(data, at), at
        try:
            while member.plain or member.more():
                if member.plain:
                    yield {"offset": start} | _read_record(member, with_payload)
            at = member.at
        except (Damaged, ValueError) as error:
            yield {"offset": start, "problem": str(error)}
            after = bytes(data[start + 1 :]).find(GZIP)
            at = start + 1 + after if after >= 0 else len(data)


RECORD = pa.schema(
    [("archive", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string())]
    + [("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64())]
    + [("payload_digest", pa.string()), ("problem", pa.string()), ("payload", pa.binary())]
)
ROWS = 1000


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the gzip-compressed archives under ``path``.

    Columns: archive and offset, record_type, record_id, target_uri, refers_to,
    payload_bytes and payload_digest (SHA-1, of the full payload also for
    revisits), problem (null for sound records), and payload, which stays null
    unless asked for. A task holds one compressed archive at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in read_records(content.as_buffer(), with_payload):
                    rows.append({"archive": archive.as_py()} | row)
                    size += len(row.get("payload") or b"")
                    if len(rows) == ROWS or size > PIECE * ROWS:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    types = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return files.mapInArrow(read, ", ".join(f"{f.name} {types[f.type]}" for f in RECORD))
