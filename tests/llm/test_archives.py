"""WARC archives: round trips, repeated payloads, and damaged files."""

from __future__ import annotations

import glob
import gzip
import hashlib
from collections import defaultdict

import pytest

from vitalake.llm import web_archives

SCHEMA = "page_id bigint, url string, html string, payload string"


def expected(rows, least=1000):
    groups = defaultdict(list)
    for page_id, html in rows:
        groups[html or ""].append(page_id)
    for page_id, html in rows:
        body = (html or "").encode()
        keeper = max((p for p in groups[html or ""] if p is not None), default=None)
        again = len(body) >= least and page_id != keeper
        yield (page_id, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", keeper if again else None)


@pytest.fixture
def pages(spark):
    long = "é中 repeated <p>\r\n\r\n" * 100
    texts = [long, long, long, "short", "short", "", None, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "z" * 3_000_000]
    rows = [(i, f"https://site.example/{i}", t, None) for i, t in enumerate(texts)]
    rows += [(2, None, long, None), (None, "a b\r\nWARC-Type: x", long, None), (None, None, "w" * 2000, None), (None, None, "w" * 2000, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_pages_come_back(spark, pages, tmp_path):
    path = str(tmp_path / "warc")
    web_archives.write_archives(pages, path)
    got = web_archives.read_archives(spark, path).collect()
    rows = [(r.page_id, r.html) for r in pages.collect()]
    assert sorted(repr((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got) == sorted(
        map(repr, expected(rows)))
    for r in got:
        assert (r.payload is None) == (r.record_type == "revisit")
        assert r.payload is None or hashlib.sha1(r.payload).hexdigest() == r.payload_digest
    assert {r.url for r in got if r.page_id == 3} == {"https://site.example/3"}
    assert {r.url for r in got if r.page_id is None} == {None, "a%20b%0D%0AWARC-Type:%20x"}


def test_files_are_plain_gzip(pages, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "BLOCKS_PER_FILE", 1)
    monkeypatch.setattr(web_archives, "BLOCK_BYTES", 500)
    path = str(tmp_path / "warc")
    web_archives.write_archives(pages, path)
    files = glob.glob(f"{path}/part-*")
    assert len(files) > 3
    whole = b"".join(gzip.decompress(open(f, "rb").read()) for f in files)
    assert whole.count(b"WARC/1.1\r\n") == pages.count()


def test_foreign_and_damaged_archives():
    body = b"HTTP/1.1 200 OK\r\n\r\nhello"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http\r\n"
    page = head + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    got = list(web_archives.read_records(memoryview(gzip.compress(info) + gzip.compress(page))))
    assert [(r[2], r[6]) for r in got] == [("warcinfo", b"ok"), ("response", b"hello")]
    wrong = page.replace(b"Content-Type", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Type", 1)
    for damaged in (gzip.compress(wrong), gzip.compress(page)[:-12], gzip.compress(page.replace(b"hello", b"hell"))):
        with pytest.raises(ValueError):
            list(web_archives.read_records(memoryview(damaged)))


def test_query_and_empty_table(spark, pages, sf0001, tmp_path):
    web_archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert web_archives.read_archives(spark, str(tmp_path / "none")).count() == 0
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html").collect()]
    got = web_archives.archived_pages(spark, sf0001).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(rows), key=repr)
