"""Web pages as WARC records in seekable Zstandard bundles.

A bundle holds independent frames of a few hundred kilobytes, then a skippable frame that maps record
identifiers to a frame and the offset within it, then the seek table of the seekable Zstandard format.
A reader fetches one record by decompressing one frame; any Zstandard tool can unpack the whole file.

Spark writes and reads the files, so they can lie in any store that Spark reaches and a lost task leaves
no partial archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import ship_library

FRAME_BYTES = 256 * 1024          # uncompressed size at which a frame is closed
BUNDLE_BYTES = 8 * 1024 * 1024    # compressed size at which a bundle is closed
RECORD_INDEX, SEEK_TABLE = 0x184D2A50, 0x184D2A5E      # magic numbers of the two skippable frames
SEEKABLE = b"\xb1\xea\x92\x8f"    # the last four bytes of every seekable file
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = "record_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def record(record_id: str, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """One WARC record; with ``refers_to``, a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{quote(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{quote(refers_to)}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Collects records and hands out finished bundles, each without the four bytes that end the file."""

    def __init__(self, level: int = 3):
        self.compressor = zstandard.ZstdCompressor(level=level)
        self._start()

    def _start(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[tuple[str, int, int, int]] = []
        self.open: list[bytes] = []
        self.length = self.packed = 0

    def _close_frame(self) -> None:
        if self.open:
            frame = self.compressor.compress(b"".join(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.length))
            self.packed += len(frame)
            self.open, self.length = [], 0

    def add(self, record_id: str, data: bytes) -> bytes | None:
        """Append a record; returns a bundle when it has reached its size."""
        self.index.append((record_id, len(self.frames), self.length, len(data)))
        self.open.append(data)
        self.length += len(data)
        if self.length >= FRAME_BYTES:
            self._close_frame()
        return self.finish() if self.packed >= BUNDLE_BYTES else None

    def finish(self) -> bytes | None:
        """The bundle of all records so far, or None if there are none."""
        self._close_frame()
        if not self.frames:
            return None
        index = self.compressor.compress(json.dumps(self.index).encode())
        self.sizes.append((len(index) + 8, 0))
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        bundle = b"".join([*self.frames, struct.pack("<II", RECORD_INDEX, len(index)), index,
                           struct.pack("<II", SEEK_TABLE, len(table) + 9), table, struct.pack("<IB", len(self.sizes), 0)])
        self._start()
        return bundle


class BundleReader:
    """Random access to the records of one bundle."""

    def __init__(self, data: bytes):
        if data[-4:] != SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        self.data = memoryview(data)
        frames, _ = struct.unpack("<IB", self.data[-9:-4])
        start = len(data) - 9 - 8 * frames
        sizes = [struct.unpack("<II", self.data[start + 8 * i:start + 8 * i + 8]) for i in range(frames)]
        self.offsets = [0]
        for packed, _ in sizes:
            self.offsets.append(self.offsets[-1] + packed)
        self.unpack = zstandard.ZstdDecompressor().decompress
        self.index = json.loads(self.unpack(self.data[self.offsets[-2] + 8:self.offsets[-1]]))
        self.at = (-1, b"")

    def _frame(self, number: int) -> bytes:
        if self.at[0] != number:
            self.at = number, self.unpack(self.data[self.offsets[number]:self.offsets[number + 1]])
        return self.at[1]

    def records(self) -> Iterator[tuple[str, bytes]]:
        for record_id, frame, offset, length in self.index:
            yield record_id, self._frame(frame)[offset:offset + length]

    def get(self, record_id: str) -> bytes | None:
        """The record with this identifier, from the one frame that holds it."""
        found = next((x for x in self.index if x[0] == record_id), None)
        return found and self._frame(found[1])[found[2]:found[2] + found[3]]


def parse_record(record_id: str, data: bytes) -> tuple:
    """Identifier, URL, payload size and digest, type and the record it refers to, checked against the payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(http.rpartition(b": ")[2])
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"record {record_id} is damaged")
    if refers_to is not None:
        from urllib.parse import unquote
        refers_to = unquote(refers_to[len("<urn:record:"):-1])
    return record_id, fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], refers_to


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each row of ``pages`` into bundles under the new folder ``path``.

    Among rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest key
    is stored as a response and the others as revisits of it; smaller payloads are stored each time.

    A null payload counts as empty, a null URL is left out, a null key is written as an empty identifier;
    repeated rows each get a record.  An empty table gives an empty folder.  ``pages`` has no capture
    times, so all records carry ``date``.
    """
    ship_library(pages.sparkSession)
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"),
                        F.sha1(body).alias("digest"), F.octet_length(body).cast("long").alias("size"))
    copies = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
              .agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = rows.join(copies, ["digest", "size"], "left").select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"), "url", "payload", "digest", "size",
        F.when(~F.col("original").eqNullSafe(F.col("key")), F.col("original").cast("string")).alias("refers_to"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundles = BundleWriter()
        for batch in batches:
            for row in batch.itertuples(index=False):
                own_url, refers_to = (x if isinstance(x, str) else None for x in (row.url, row.refers_to))
                data = record(row.key, own_url, row.payload.encode(), row.digest, row.size, refers_to, date)
                if full := bundles.add(row.key, data):
                    yield pd.DataFrame({"bundle": [full]})
        if rest := bundles.finish():
            yield pd.DataFrame({"bundle": [rest]})

    # The text writer puts each row's bytes into a file of its own and ends it with the "line separator",
    # here the four bytes that end every seekable file.
    (known.mapInPandas(pack, "bundle binary").select(F.col("bundle").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEKABLE.decode("latin-1")).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the bundles under ``path``, with the size and SHA-1 of its full payload.

    Stored payloads are checked against their digests; a damaged record fails the job.
    """
    ship_library(spark)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = [parse_record(*x) for x in BundleReader(bytes(data)).records()]
                yield pd.DataFrame(rows, columns=["record_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.where("length > 0").select("content").mapInPandas(unpack, RECORD_COLUMNS)
