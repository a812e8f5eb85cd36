"""WARC archives: pages come back as they were written, and damage is found."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import defaultdict

from trendloom.llm.warc import read_archives, read_records, record, with_revisits, write_archives

PAGES = "page_id long, url string, html string"


def test_pages_come_back_whole(spark, scratch_dir):
    draw = random.Random(3)
    texts = [None, "", "é", "x" * 999, "x" * 1000, "ñ" * 700, "\r\n\r\nWARC/1.1\r\n"]
    texts += ["".join(chr(draw.choice([draw.randrange(1, 128), draw.randrange(0x400, 0xD000)])) for _ in range(3000)) for _ in range(20)]
    rows = [(n, f"http://made.up/{n % 4} a\n", draw.choice(texts)) for n in range(200)] + [(1000 + n, None, t) for n, t in enumerate([*texts, "long " * (4 << 20)])]
    path = f"{scratch_dir}/archives"
    write_archives(with_revisits(spark.createDataFrame(rows, PAGES)), path)
    got = {int(r.record_id.removeprefix("urn:page:")): r for r in read_archives(spark, path, with_payload=True).collect()}

    same = defaultdict(list)
    for page_id, _, html in rows:
        same[(html or "").encode()].append(page_id)
    assert len(got) == len(rows)
    for payload, ids in same.items():
        for page_id in ids:
            row, keeper = got[page_id], max(ids) if len(payload) >= 1000 else page_id
            assert row.problem is None
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert row.refers_to == (None if page_id == keeper else f"urn:page:{keeper}")
            assert row.record_type == ("response" if page_id == keeper else "revisit")
            assert row.payload == (payload if page_id == keeper else None)
    assert got[3].target_uri == "http://made.up/3%20a%0A" and got[1000].target_uri is None


def test_odd_rows(spark, scratch_dir):
    write_archives(with_revisits(spark.createDataFrame([], PAGES)), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0
    page = "same " * 300
    rows = [(None, "a", page, 1), (7, "b", page, 2), (7, "b", page, 3), (3, None, page, 4), (None, None, None, 5)]
    write_archives(with_revisits(spark.createDataFrame(rows, PAGES + ", payload int")), f"{scratch_dir}/odd")
    got = sorted((r.record_type, r.record_id[:10], r.refers_to) for r in read_archives(spark, f"{scratch_dir}/odd").collect())
    to = "urn:page:7"
    assert got == [("response", to, None), ("response", to, None), ("response", "urn:sha1:d", None), ("revisit", "urn:page:3", to), ("revisit", "urn:sha1:" + got[4][1][9:], to)]


def _page(n: int, text: bytes, digest: str | None = None) -> bytes:
    return record(f"urn:page:{n}", "http://made.up", text, digest or hashlib.sha1(text).hexdigest(), None, "2020-01-01T00:00:00Z")


def test_archives_are_plain_gzip_and_damage_costs_one_record():
    members = [_page(n, random.Random(n).randbytes(200_000)) for n in range(5)]
    assert gzip.decompress(b"".join(members)).count(b"WARC-Record-ID") == 5
    torn = bytearray(members[1])
    torn[90_000:90_100] = bytes(100)
    wrong = _page(6, b"text", "00" * 20)
    data = members[0] + bytes(torn) + b"\0" + members[2] + wrong + gzip.compress(b"something else") + members[3] + members[4][:-50_000]
    rows = [r for r in read_records(data) if r.get("record_id") or r["offset"] in (len(members[0]), len(data) - len(members[4]) + 50_000)]
    assert [r.get("record_id") for r in rows if not r.get("problem")] == ["urn:page:0", "urn:page:2", "urn:page:3"]
    assert [r["problem"] for r in rows if r.get("record_id") == "urn:page:6"] == ["payload differs from its digest"]
    assert rows[1]["problem"] and rows[-1]["problem"] == "archive ends inside a record"
