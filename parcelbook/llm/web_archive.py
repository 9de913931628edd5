"""Web archives with a two-level capture index.

Pages are written as compressed WARC records; a payload that was archived before
becomes a revisit record. Captures are sorted by reversed host and path and
stored in compressed blocks. A sparse directory holds the first key of every
block, so a capture is found by two binary searches and two range reads.
"""

from __future__ import annotations

import bisect
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.stored import stored
from parcelbook.plans.storage import fresh_folder

LEAST_REVISIT = 100
LINES_PER_BLOCK = 1000


def capture_key(url: str | None, page_id: int) -> str:
    """Reversed host, path and page: `http://a.b.org/x` sorts beside its host's other pages as `org,b,a)/x`."""
    rest = (url or "").split("#")[0].split("://")[-1]
    host, slash, path = rest.partition("/")
    return quote(",".join(reversed(host.lower().split("."))) + ")/" + path, safe="/?&=,)%:;+@!$'(*~") + f" {page_id + (1 << 63):020d}"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder in Spark's notation, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _squeeze(data: bytes) -> bytes:
    """One gzip member."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def record(page_id: int, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A WARC record: a response, or a revisit of page `first` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    head += [f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """What a record says: its page, type, payload size and digest, and the page it refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    said = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(said["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(said[name][10:-1]) if name in said else None
    out = {"page_id": page("WARC-Record-ID"), "record_type": said["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if said["WARC-Type"] == "revisit":
        size = int(http.decode().split("Content-Length: ")[1].split("\r\n")[0])
        return out | {"payload": None, "payload_bytes": size, "payload_digest": said["WARC-Payload-Digest"].removeprefix("sha256:")}
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive (page_id, url, html) and return captures: (key, file, offset, length).

    Of equal payloads of at least `LEAST_REVISIT` bytes the smallest page_id is a
    response and the others revisit it. A null html is an empty payload; rows
    without an id are left out. Each task attempt writes a file of its own, and
    only files of finished tasks are named in the result.
    """
    pages = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    large = pages.where(F.octet_length("html") >= LEAST_REVISIT)
    firsts = stored(large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = pages.join(firsts, "digest", "left").select("page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                keys, places, sizes = [], [], []
                for page, url, html, first in zip(*batch.columns, strict=True):
                    data = _squeeze(record(page.as_py(), url.as_py(), html.as_buffer().to_pybytes(), first.as_py()))
                    out.write(data)
                    keys.append(capture_key(url.as_py(), page.as_py()))
                    places.append(at)
                    sizes.append(len(data))
                    at += len(data)
                yield pa.record_batch([pa.array(keys, pa.string()), pa.array([name] * len(keys), pa.string()), pa.array(places, pa.int64()), pa.array(sizes, pa.int64())], ["key", "file", "offset", "length"])

    return stored(rows.mapInArrow(run, "key string, file string, offset long, length long"), "captures")


def write_index(captures: DataFrame, folder: str, lines: int = LINES_PER_BLOCK) -> list[tuple[str, str]]:
    """Write sorted, compressed index blocks and their directories; returns (first key, name) of each part.

    There is one part for each shuffle partition, so the returned list stays short.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        name, at, directory, held = f"index-{uuid.uuid4().hex}", 0, [], []
        with system.open_output_stream(f"{path}/{name}.gz", compression=None) as out:

            def close() -> int:
                data = _squeeze("\n".join(held).encode())
                out.write(data)
                directory.append(f"{held[0].split(chr(9))[0]}\t{at}\t{len(data)}")
                held.clear()
                return at + len(data)

            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    held.append("\t".join(map(str, row)))
                    if len(held) == lines:
                        at = close()
            if held:
                at = close()
        if directory:
            with system.open_output_stream(f"{path}/{name}.dir.gz", compression=None) as out:
                out.write(_squeeze("\n".join(directory).encode()))
            yield pa.record_batch([pa.array([directory[0].split("\t")[0]]), pa.array([name])], ["first", "name"])

    parts = captures.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, "first string, name string")
    return sorted(tuple(r) for r in stored(parts, "index").collect())


class Reader:
    """Finds and reads captures of one archive folder."""

    def __init__(self, folder: str, parts: list[tuple[str, str]]):
        self.system, self.path = _open(folder)
        self.parts = parts
        self.directory = lru_cache(4)(lambda name: self._lines(self.system.open_input_file(f"{self.path}/{name}.dir.gz").read()))
        self.block = lru_cache(4)(lambda name, at, size: self._lines(self.read(f"{name}.gz", at, size)))
        self.file = lru_cache(64)(lambda name: self.system.open_input_file(f"{self.path}/{name}"))

    @staticmethod
    def _lines(data: bytes) -> list[list[str]]:
        return [line.split("\t") for line in zlib.decompress(data, 31).decode().split("\n")]

    def read(self, name: str, at: int, size: int) -> bytes:
        return self.file(name).read_at(size, at)

    def find(self, key: str) -> dict | None:
        """The record of a capture key, or None."""
        part = bisect.bisect_right(self.parts, key, key=lambda p: p[0]) - 1
        if part < 0:
            return None
        name = self.parts[part][1]
        directory = self.directory(name)
        _, at, size = directory[bisect.bisect_right(directory, key, key=lambda d: d[0]) - 1]
        block = self.block(name, int(at), int(size))
        i = bisect.bisect_left(block, key, key=lambda line: line[0])
        if i == len(block) or block[i][0] != key:
            return None
        _, file, at, size = block[i]
        return parse(zlib.decompress(self.read(file, int(at), int(size)), 31))


FOUND = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}


def read_captures(wanted: DataFrame, folder: str, parts: list[tuple[str, str]]) -> DataFrame:
    """Records of the wanted (page_id, url) rows, read from the archives; pages without a capture give no row."""
    reversed_host = F.reverse(F.split(F.split_part("url", F.lit("/"), F.lit(3)), r"\."))
    near = wanted.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url")
    near = near.repartitionByRange(F.array_join(reversed_host, ","), "url", "page_id").sortWithinPartitions(F.array_join(reversed_host, ","), "url", "page_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(folder, parts)
        for batch in batches:
            found = (reader.find(capture_key(url, page)) for page, url in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            rows = [{name: r[name] for name in FOUND} for r in found if r]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(FOUND))

    return near.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive(pages: DataFrame) -> tuple[str, list[tuple[str, str]]]:
    """Write and index all pages in a new shared folder; returns what `read_captures` needs."""
    folder = fresh_folder(pages.sparkSession, "archive")
    return folder, write_index(write_archives(pages, folder), folder)
