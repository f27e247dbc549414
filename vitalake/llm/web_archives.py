"""Web pages in WARC archives, written and read by Spark tasks.

Every record is a gzip member of its own. A page whose payload occurs more than once is stored
once, as a response; the others become short revisit records that refer to it.

Archives are written by Spark's own text writer, so they may lie in any storage that Spark reaches.
That writer puts a separator behind each row. Here it is an empty gzip member, which all
readers of gzip files take as nothing.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.texts import read_table
from vitalake.sources.warehouse import run_folder, stored

RECORD_ID = "urn:x-page:"
BLOCK_BYTES = 1 << 20
BLOCKS_PER_FILE = 32
END = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
           "refers_to bigint, payload binary")


def gzip_member(content: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(content) + packer.flush()


def fields(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode()


def record(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP header only."""
    own = f"{RECORD_ID}{'' if page_id is None else page_id}"
    http = b"HTTP/1.1 200 OK\r\n" + fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)]) + b"\r\n"
    body = http + payload
    head = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{own}>"), ("WARC-Date", date),
        # Blanks and control characters would break the header.
        ("WARC-Target-URI", own if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url)),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"), ("WARC-Profile", IDENTICAL)]
    return gzip_member(b"WARC/1.1\r\n" + fields(head) + b"\r\n" + body + END)


def with_repeats(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages with digest and size of their payload, and the page that holds it if that is another one.

    Only a small table of repeated payloads meets the pages; a payload shared by very many pages is
    one row there.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"),
                         F.sha2(payload, 256).alias("content"))
    repeated = pages.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("content").alias("repeated")).agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return pages.join(stored(repeated, "repeated-payloads"), F.col("content") == F.col("repeated"), "left").select(
        "page_id", "url", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"),
        refers_to.alias("refers_to"), F.when(refers_to.isNull(), F.col("payload")).alias("payload"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, written_at: dt.datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    Of equal payloads of ``least_bytes`` or more, the page with the largest page_id is the response
    and the others revisit it. Rows that share that page_id, or a payload whose pages all lack an id,
    are responses. A null page is an empty payload; a null url leaves the record's own id as its target.
    """
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "digest", "size", "refers_to", "payload"))):
                *about, payload = (value.as_py() for value in row)
                members.append(record(*about, payload or b"", date))
                size += len(members[-1])
                if size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["block"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["block"])

    with_repeats(pages, least_bytes).mapInArrow(pack, "block binary").select(F.col("block").cast("string")).write.options(
        encoding="ISO-8859-1", lineSep=gzip_member(b"").decode("latin-1"), maxRecordsPerFile=BLOCKS_PER_FILE).text(path)


def inflated(content: memoryview, step: int = 1 << 16) -> Iterator[bytes]:
    """The content of each gzip member, decompressed piece by piece."""
    at = 0
    while at < len(content):
        member, pieces = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if at >= len(content):
                raise ValueError("the archive ends inside a record")
            piece = content[at:at + step]
            pieces.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(pieces)


def header(lines: bytes) -> dict[str, str]:
    """Fields by their lower-case names; the first line is skipped."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def page_number(reference: str | None) -> int | None:
    found = re.fullmatch(f"<{RECORD_ID}(-?[0-9]+)>", reference or "")
    return int(found[1]) if found else None


def read_records(content: memoryview) -> Iterator[tuple]:
    """The records of an archive, framed by their Content-Length; wrong lengths and digests are errors."""
    for data in inflated(content):
        at = 0
        while at < len(data):
            start = data.index(END, at) + len(END)
            about = header(data[at:start - len(END)])
            stop = start + int(about["content-length"])
            if data[stop:stop + len(END)] != END:
                raise ValueError(f"record {about.get('warc-record-id')} does not end where its length says")
            payload, size, at = data[start:stop], None, stop + len(END)
            if about.get("content-type", "").startswith("application/http"):
                http, _, payload = payload.partition(END)
                size = header(http).get("content-length")
            stated = about.get("warc-payload-digest", "").removeprefix("sha1:")
            digest = base64.b32decode(stated).hex() if stated else hashlib.sha1(payload).hexdigest()
            if about["warc-type"] == "revisit":
                payload = None
            elif digest != hashlib.sha1(payload).hexdigest():
                raise ValueError(f"the payload of record {about.get('warc-record-id')} does not have its digest")
            url, own = about.get("warc-target-uri"), about.get("warc-record-id")
            yield (page_number(own), None if own == f"<{url}>" else url, about["warc-type"],
                   int(size or 0) if payload is None else len(payload), digest, page_number(about.get("warc-refers-to")), payload)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload, of revisits
    too; ``payload`` is null for revisits, and for all rows without ``payloads``.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for *about, payload in read_records(memoryview(content.as_buffer())):
                    rows.append((*about, payload if payloads else None))
                    size += 200 + len(payload or b"")
                    if size >= BLOCK_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as archives and describe each page from the archives read back."""
    path = run_folder(spark, "web-archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
