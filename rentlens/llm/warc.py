"""Web archives as seekable Zstandard bundles of WARC records.

Every task writes one bundle at a time: records are grouped into independent Zstandard
frames, and a seek table in a skippable frame closes the file, in the public
seekable format. The index maps each record to its frame and its offset there,
so one record costs one ranged read. A payload that an earlier record holds is
written as a short revisit record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import stored
from rentlens.session import run_dir

SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 28
INDEX = "id long, bundle string, frame int, offset long, length long"


def record_uri(record_id: int | None) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def uri_record(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def make_record(record_id, url: str | None, payload: bytes, digest: bytes, refers_to, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP head, which states the payload's length."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_uri(record_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url:
        fields.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        fields.append(f"WARC-Refers-To: {record_uri(refers_to)}")
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    block = head + payload if refers_to is None else head
    fields.append(f"Content-Length: {len(block)}")
    return "\r\n".join(fields).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Header fields, HTTP fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def store_uri(uri: str) -> str:
    """``uri`` as Arrow's file systems know it: Spark calls S3 ``s3a`` or ``s3n``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


class BundleWriter:
    """Appends records to one file, frame by frame."""

    def __init__(self, folder: str):
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(store_uri(self.name))
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.filled = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its offset in it."""
        place = len(self.frames), self.filled
        self.open.append(record)
        self.filled += len(record)
        if self.filled >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.open:
            frame = self.packer.compress(b"".join(self.open))
            self.file.write(frame)
            self.frames.append((len(frame), self.filled))
            self.written += len(frame)
            self.open, self.filled = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, name: str):
        system, path = fs.FileSystem.from_uri(store_uri(name))
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{name} does not end in a seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, start = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((start, packed, full))
            start += packed
        self.last: tuple[int, bytes] = (-1, b"")

    def record(self, frame: int, offset: int, length: int) -> bytes:
        if self.last[0] != frame:
            start, packed, full = self.frames[frame]
            data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=full)
            self.last = frame, data
        return self.last[1][offset : offset + length]


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for record_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or BundleWriter(folder)
                payload = (html or "").encode("utf-8", "surrogatepass")
                record = make_record(record_id, url, payload, digest, refers_to, date)
                rows.append((record_id, bundle.name, *bundle.add(record), len(record)))
                if bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * 5
            names = ["id", "bundle", "frame", "offset", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if bundle:
            bundle.close()

    return run


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write every page as a WARC record and return the index: (id, bundle, frame, offset, length).

    Of equal payloads of at least ``least_revisit_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it. NULL pages have an empty payload.
    A row with a NULL id never revisits and is never revisited; rows that repeat the id
    of a response are responses too. ``folder`` is a URI that all executors
    reach, by default a new one in the shared work folder. A task that runs again writes new
    bundles; the index names only those of the tasks that succeeded.
    """
    folder = folder or run_dir(pages.sparkSession, "warc")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    known = rows.where("id IS NOT NULL").select("id", "digest", F.octet_length("html").alias("size"))
    known = known.where(F.col("size") >= least_revisit_bytes)
    first = known.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    first = stored(first.select("digest", "first"), "warc")
    revisits = known.join(first, "digest").where("id > first").select("id", F.col("first").alias("refers_to")).distinct()
    records = rows.join(revisits, "id", "left").select("id", "url", "html", "digest", "refers_to")
    return stored(records.mapInArrow(_writer(folder, date), INDEX), "warc")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, bundle = None, None
    for batch in batches:
        rows = []
        for _, own, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if own != name:
                name, bundle = own, BundleReader(own)
            fields, http, payload = parse_record(bundle.record(frame, offset, length))
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            kind = fields["WARC-Type"]
            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{own}: the payload of {fields['WARC-Record-ID']} does not match its digest")
            rows.append(
                (
                    uri_record(fields["WARC-Record-ID"]),
                    fields.get("WARC-Target-URI"),
                    kind,
                    uri_record(fields.get("WARC-Refers-To")),
                    int(http["Content-Length"]),
                    digest,
                    payload if kind == "response" else None,
                )
            )
        names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = list(zip(*rows)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` names: (id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload). Revisits have a NULL payload; size
    and digest are those of the payload they refer to. Payloads are checked against their digests."""
    return index.select("id", "bundle", "frame", "offset", "length").mapInArrow(
        _read,
        "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


ship_by_value(__name__)
