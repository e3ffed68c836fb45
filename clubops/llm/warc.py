"""Web pages as WARC archives in seekable Zstandard files.

A bundle is a row of independent Zstandard frames with whole records, followed by a table of the
frames' sizes in a skippable frame, as the seekable format lays down. Any Zstandard program reads
the bundle from start to end, and the index finds a record's frame and its place in it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.session import cut_lineage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Equal payloads from this size on are stored once.
LEAST_REVISIT = 1000

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "record string, file string, frame int, offset long, length long"
RECORDS = "record string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"


def _open(path: str) -> tuple[FileSystem, str]:
    """The file system of a folder; `file:/x` counts as `file:///x`."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return FileSystem.from_uri(path)


def record(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One response, or a revisit, which has the headers of the response but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{quote(name, safe='')}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe='%:/?#[]@!$&()*+,;=~')}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:record:{quote(refers_to, safe='')}>")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at a place in a frame, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block = data[end + 4 : end + 4 + int(head["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    name = lambda field: unquote(head[field][len("<urn:record:") : -1]) if field in head else None
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = head["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
    found = {
        "record": name("WARC-Record-ID"),
        "url": head.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": head["WARC-Type"],
        "refers_to": name("WARC-Refers-To"),
    }
    return found, end + 4 + len(block) + 4


def frames(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the table at the end of a bundle."""
    total = file.size()
    file.seek(total - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(total - 9 - 8 * count)
    sizes = [s for s, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return [(sum_, size) for sum_, size in zip(_starts(sizes), sizes, strict=True)]


def _starts(sizes: list[int]) -> Iterator[int]:
    at = 0
    for size in sizes:
        yield at
        at += size


def read_record(folder: str, file: str, frame: int, offset: int) -> dict:
    """One record by its entry in the index; only its frame is read."""
    system, path = _open(folder)
    with system.open_input_file(f"{path}/{file}") as source:
        start, size = frames(source)[frame]
        source.seek(start)
        return parse(zstandard.ZstdDecompressor().decompress(source.read(size)), offset)[0]


class _Bundle:
    """Writes one bundle, and remembers where each record is."""

    def __init__(self, folder: str):
        system, path = _open(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.held, self.size, self.written = [], 0, 0
        self.sizes: list[tuple[int, int]] = []
        self.index: list[tuple] = []

    def add(self, name: str, data: bytes) -> None:
        self.index.append((name, self.name, len(self.sizes), self.size, len(data)))
        self.held.append(data)
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
            self.file.write(packed)
            self.sizes.append((len(packed), self.size))
            self.written += len(packed)
            self.held, self.size = [], 0

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        columns = [pa.array(c) for c in zip(*self.index, strict=True)]
        columns[2] = columns[2].cast(pa.int32())
        return pa.RecordBatch.from_arrays(columns, ["record", "file", "frame", "offset", "length"])


def write_archives(
    pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write a record for every row to bundles in `folder`, a new folder that all executors share.

    Returns the index (record, file, frame, offset, length), written as a table. A null html is an
    empty payload, and a null id an empty record name. Of equal payloads of at least 1000 bytes, the
    one with the largest id is a response (all of them, if rows repeat it) and the others revisit it.
    A task that is run again writes new files, and the index names only those that count.
    """
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    large = F.octet_length("html") >= LEAST_REVISIT
    equal = rows.where(large).groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("copies"))
    equal = equal.where("copies > 1 AND response IS NOT NULL").select("digest", "response")
    refers = F.when(~F.col("id").eqNullSafe(F.col("response")) & F.col("response").isNotNull(), F.col("response"))
    text = lambda column: F.coalesce(column.cast("string"), F.lit(""))
    named = rows.join(equal, "digest", "left").select(
        text(F.col("id")).alias("id"), "url", "html", "digest", refers.cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for name, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or _Bundle(folder)
                bundle.add(name, record(name, url, html.encode(), digest, refers_to, date))
                if bundle.written >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return cut_lineage(named.mapInArrow(write, INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the bundles that `index` names; payloads are checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORDS.split(", ")])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_file(f"{path}/{name}") as file:
                    for start, size in frames(file):
                        file.seek(start)
                        data, at, found = zstandard.ZstdDecompressor().decompress(file.read(size)), 0, []
                        while at < len(data):
                            row, at = parse(data, at)
                            found.append(row if with_payload else row | {"payload": None})
                        yield pa.RecordBatch.from_pylist(found, schema)

    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    files = index.select("file").distinct()
    # As many tasks as bundles: the names alone are so small that they would all go to one. Dealt
    # without a key, as Spark leaves out a second deal by the same one.
    return files.repartition(max(files.count(), 1)).mapInArrow(read, RECORDS)
