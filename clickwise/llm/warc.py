"""Web pages in WARC files, with an index that is written first and read first.

Writing gives one index row per record: file, byte offset and length, URL and payload digest.
Reading starts from index rows: the wanted records of a file are sorted by offset, neighbours
are merged into larger byte-range reads, and only those bytes are fetched.

Every record is a gzip member of its own, as the format asks for. A payload that an earlier
page already has becomes a ``revisit`` record that refers to it. Files go to a folder that all
machines share, through pyarrow's filesystems. Each attempt of a task writes a file with a new
name, and only the index of successful attempts is kept, so repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import cut_lineage, run_output_dir

_INDEX = "id bigint, url string, file string, offset bigint, length bigint, digest string"
_RECORDS = ("id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
            "payload_digest string, payload binary")
_READ_BYTES = 4 << 20
_GAP_BYTES = 64 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Filesystem and path of a folder URI; a plain path is a local one."""
    return fs.FileSystem.from_uri(_uri(folder)) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)


def _uri(folder: str) -> str:
    """The URI as pyarrow knows it: Spark writes file:/ with one slash and often calls S3 s3a."""
    return re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", folder))


def _record(page: int, url: str | None, payload: bytes, digest: str, first: int, date: str) -> bytes:
    """A compressed response record, or a revisit record if ``first`` is another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first == page else b"")
    more = "" if first == page else f"WARC-Refers-To: <urn:x-page:{first}>\r\nWARC-Profile: {_PROFILE}\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if first == page else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:x-page:{page}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}\r\n"
            f"WARC-Payload-Digest: sha1:{digest}\r\n{more}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    gzip = zlib.compressobj(1, wbits=31)
    return gzip.compress(head.encode() + block + b"\r\n\r\n") + gzip.flush()


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page to new files in ``folder`` and return the stored index.

    Of pages with equal payloads that with the smallest id holds the payload. A null page text
    is an empty payload; ids are whole numbers, and rows without one are left out. Rows that share an
    id get a record each; if their payloads are equal too, all of them hold it or refer to the same page."""
    pages = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html"))
    digests = cut_lineage(pages.select("id", "sha1"))
    first = digests.groupBy("sha1").agg(F.min("id").alias("first"))
    # The id is part of the key, so pages with a very common payload don't meet in one task.
    pages = pages.join(digests.distinct().join(first, "sha1"), ["id", "sha1"]).select(
        "id", "url", "html", "sha1", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, file, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if file is None and batch.num_rows:
                system.create_dir(path, recursive=True)
                file = system.open_output_stream(f"{path}/{name}", compression=None)
            rows = []
            for page, url, html, sha1, own in zip(*(c.to_pylist() for c in batch.columns)):
                digest = _base32(bytes.fromhex(sha1))
                record = _record(page, url, html.encode(), digest, own, date)
                file.write(record)
                rows.append((page, url, name, at, len(record), digest))
                at += len(record)
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                    ["id", "url", "file", "offset", "length", "digest"])
        if file is not None:
            file.close()
    return cut_lineage(pages.mapInArrow(run, _INDEX))


def _parse(raw: bytes, with_payload: bool) -> tuple:
    head, _, rest = zlib.decompress(raw, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = int(fields["WARC-Record-ID"][len("<urn:x-page:"):-1])
    digest, refers = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "revisit":
        refers = int(fields["WARC-Refers-To"][len("<urn:x-page:"):-1])
        size, payload = int(re.search(rb"Content-Length: (\d+)", http)[1]), None
    else:
        size = len(payload)
        if _base32(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(f"the payload of page {page} doesn't match its digest")
    return (page, fields["WARC-Target-URI"], fields["WARC-Type"], refers, size, digest,
            payload if with_payload else None)


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the index rows name, with their payload if wanted (null for revisits)."""
    def fetch(system: fs.FileSystem, path: str, wanted: list[tuple[str, int, int]]) -> pa.RecordBatch:
        start = wanted[0][1]
        with system.open_input_file(f"{path}/{wanted[0][0]}") as file:
            raw = file.read_at(wanted[-1][1] + wanted[-1][2] - start, start)
        rows = [_parse(raw[a - start:a - start + n], with_payload) for _, a, n in wanted]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
            ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, path), wanted = open_folder(folder), []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted and (name != wanted[0][0] or offset + length - wanted[0][1] > _READ_BYTES
                               or offset - wanted[-1][1] - wanted[-1][2] > _GAP_BYTES):
                    yield fetch(system, path, wanted)
                    wanted = []
                wanted.append((name, offset, length))
        if wanted:
            yield fetch(system, path, wanted)
    # A large file is read by several tasks, each a stretch of it. The number of tasks is given, as
    # the index rows say nothing about the bytes behind them.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = (F.col("offset") / (16 * _READ_BYTES)).cast("bigint")
    ranges = index.select("file", "offset", "length").repartition(tasks, "file", stretch)
    return ranges.sortWithinPartitions("file", "offset").mapInArrow(run, _RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and read all records back: payload size, digest and revisits."""
    folder = run_output_dir(spark, "archives")
    index = write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return read_records(index, folder, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
