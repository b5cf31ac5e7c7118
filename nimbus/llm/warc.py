"""WARC archives: write pages with revisit records, and read archives in parallel by byte ranges.

Every record is a gzip member of its own. A reading task looks for the gzip
magic number in its byte range, takes a place as the start of a member only if
it decodes to a WARC header, and owns the records that start within its range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32_000_000
READ_BYTES = 1_000_000
STEP_BYTES = 16_384
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "path string, start long, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if re.match(r"[\w+.-]+:/", path) else f"file://{path}")


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP header, with the length of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: f'%{ord(c[0]):02X}', url or '')}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1_000) -> DataFrame:
    """Write pages (page_id, url, html) as gzipped WARC files; returns their path and length.

    Of equal payloads of at least least_bytes the page with the largest id is
    stored, the others revisit it. A null html is an empty payload. A task that
    runs again writes another file; only files in the returned list count.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    stored = pages.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    pages = pages.join(stored, "digest", "left").select("page_id", "url", "html", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        system, place = _file_system(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        size = 0
        with system.open_output_stream(place, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    size += out.write(_record(page_id, url, (html or "").encode(), refers_to)) or 0
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [path], "length": [size]})

    listed = f"{folder}/files.parquet"
    pages.mapInArrow(write, "path string, length long").write.parquet(listed)
    return pages.sparkSession.read.schema("path string, length long").parquet(listed)


def _member(data: bytes, file: pa.NativeFile, start: int, at: int) -> tuple[bytes, int] | None:
    """The decoded gzip member at data[at:] and its end; reads on in the file where data ends."""
    decoder, parts, place = zlib.decompressobj(31), [b""], start + at
    try:
        while not decoder.eof:
            piece = data[place - start : place - start + STEP_BYTES]
            if not piece:
                file.seek(place)
                piece = file.read(STEP_BYTES)
            if not piece:
                return None
            parts.append(decoder.decompress(piece))
            place += len(piece)
            if len(parts) < 4 and not (b"".join(parts)[:5] or b"WARC/").startswith(b"WARC/"[: len(b"".join(parts))]):
                return None
    except zlib.error:
        return None
    return b"".join(parts), place - len(decoder.unused_data)


def _parse(path: str, start: int, record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields.get("content-length") or 0)]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    kind, digest = fields.get("warc-type"), hashlib.sha1(payload).hexdigest()
    size = len(payload)
    if kind == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
        full = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size = int(full[1]) if full else None
    clean = lambda name: fields[name].strip("<>") if name in fields else None
    return path, start, kind, clean("warc-record-id"), clean("warc-refers-to"), clean("warc-target-uri"), digest, size, payload


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of gzipped WARC files, given as rows of path and length.

    payload_bytes and payload_digest (SHA-1, hex) are those of the full
    payload, also for revisits, whose own payload is empty. Bytes that are no
    WARC records are passed over.
    """
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", first.alias("first"))
    # a stated number keeps adaptive execution from merging the ranges, tiny rows that stand for much reading, into one task
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges.repartition(tasks, "path", "first")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        types = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        for batch in batches:
            for path, length, first in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows, held = [], 0
                for row in _records(path, first, min(length, first + range_bytes)):
                    rows.append(row)
                    held += len(row[-1])
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return ranges.mapInArrow(read, RECORDS)


def _records(path: str, first: int, end: int) -> Iterator[tuple]:
    """Records that start from first up to, not including, end."""
    system, place = _file_system(path)
    with system.open_input_file(place) as file:
        at = first
        data, start = b"", first
        while at < end:
            if at - start + len(MAGIC) > len(data):
                file.seek(at)
                data, start = file.read(READ_BYTES), at
                if len(data) < len(MAGIC):
                    return
            found = data.find(MAGIC, at - start)
            if found < 0:
                at = start + len(data) - len(MAGIC) + 1
                if len(data) < READ_BYTES:
                    return
                continue
            at = start + found
            if at >= end:
                return
            member = _member(data, file, start, found)
            if member is None:
                at += 1
                continue
            yield _parse(path, at, member[0])
            at = member[1]
