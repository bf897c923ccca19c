"""Web archives (WARC) written and read in parallel.

Every record is a gzip member of its own. The reader cuts files into byte
ranges: a task looks for the gzip magic in its range, takes a place for a
record only if it decodes to a record header, and reads the records that start
inside its range to their ends, wherever those lie.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeshare.llm.text import columns_of, utf8
from tradeshare.session import materialize

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:x-page:"
FILE_BYTES = 1 << 30  # an archive ends after the record that passes this size
RANGE_BYTES = 128 << 20
READ_BYTES = 1 << 20
DECODE_BYTES = 1 << 13
BATCH_BYTES = 16 << 20
RECORDS = "path string, start long, record_type string, record_id string, url string, payload_digest string, payload_bytes long, refers_to string, payload binary, intact boolean"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a response record, or as a revisit of the page ``refers_to``; the HTTP head tells the payload's length."""
    revisit = refers_to is not None
    name = "" if page_id is None else page_id
    target = url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_NAME}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": target or None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<{RECORD_NAME}{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _member(fields, http if revisit else http + payload)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for ids, urls, pages, firsts in columns_of(batches, "page_id", "url", "html", "refers_to"):
            for page_id, url, payload, first in zip(ids.to_pylist(), urls.to_pylist(), utf8(pages), firsts.to_pylist(), strict=True):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"  # a task that runs again writes new files
                    system, place = _open(path)
                    out = system.open_output_stream(place, compression=None)
                    out.write(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                out.write(page_record(page_id, url, payload, first, date))
                if out.tell() >= FILE_BYTES:
                    done.append((path, out.tell()))
                    out.close()
                    out = None
        if out is not None:
            done.append((path, out.tell()))
            out.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["path", "length"])

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record below ``folder`` and return the files, ``path, length``.

    ``pages`` has ``page_id``, ``url`` and ``html``, whose UTF-8 bytes are the
    payload; null is an empty one. Of the pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest id is a response record
    and the others revisit it; smaller payloads are all responses. Rows that
    repeat the smallest id, and rows without an id where none has one, are
    responses too. A missing url leaves the record without a target.

    Only the returned files count: a task that was lost and ran again may leave
    others in the folder. ``folder`` must be one that all machines share.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.when(F.octet_length(payload) >= least_bytes, F.unhex(F.sha2(payload, 256))).alias("digest"))
    # Written, so that the join shuffles both sides and a very large group can be split.
    groups = materialize(pages.where("digest IS NOT NULL").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payload-groups")
    later = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    system, place = _open(folder)
    system.create_dir(place, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(pages.join(groups, "digest", "left").select("page_id", "url", "html", later.alias("refers_to")).mapInArrow(_write(folder, date), "path string, length long"), "archive-files")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archives that lie in a folder, ``path, length``; their content isn't read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")


class _Window:
    """A file that is read in pieces of ``READ_BYTES``, of which the last one is kept."""

    def __init__(self, source):
        self.source, self.start, self.data = source, 0, b""

    def piece(self, at: int, size: int) -> bytes:
        """Up to ``size`` bytes from ``at``."""
        if not self.start <= at <= self.start + len(self.data) - size:
            self.start, self.data = at, self.source.read_at(max(size, READ_BYTES), at)
        return self.data[at - self.start : at - self.start + size]

    def next_magic(self, start: int, end: int) -> int:
        """The first place from ``start`` and before ``end`` that holds the gzip magic, or ``end``."""
        while start < end and len(self.piece(start, len(MAGIC))) == len(MAGIC):
            found = self.data.find(MAGIC, start - self.start)
            if found >= 0:
                return min(end, self.start + found)
            start = self.start + len(self.data) - len(MAGIC) + 1
        return end


class _Member:
    """A gzip member that is decoded piece by piece."""

    def __init__(self, window: _Window, start: int):
        self.window, self.next, self.decoder, self.ended = window, start, zlib.decompressobj(31), False

    def more(self) -> bytes:
        """The next decoded bytes; nothing at the end of the member or of a cut file."""
        while not self.ended:
            piece = self.window.piece(self.next, DECODE_BYTES)
            out = self.decoder.decompress(piece)
            self.next += len(piece) - len(self.decoder.unused_data)
            self.ended = self.decoder.eof or not piece
            if out:
                return out
        return b""

    def is_record(self) -> bytes:
        """The first decoded bytes if they start a record, else nothing."""
        head = b""
        try:
            while len(head) < len(VERSION) and (piece := self.more()):
                head += piece
        except zlib.error:
            return b""
        return head if head.startswith(VERSION) else b""


def _field(fields: dict[str, str], name: str) -> str | None:
    value = fields.get(name)
    return None if value is None else value.strip("<>")


def parse_records(data: bytes, path: str, start: int) -> Iterator[dict]:
    """The records of one decoded member; ``intact`` tells whether a record is complete and its payload has the stated digest."""
    while data.startswith(VERSION):
        head, _, rest = data.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        fields = {k.strip().lower(): v.strip() for k, _, v in pairs}
        size = int(fields.get("content-length", 0))
        block, data = rest[:size], rest[size:].lstrip(b"\r\n")
        payload, length, kind = block, len(block), fields.get("warc-type")
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            length = int(told[1]) if told and kind == "revisit" else len(payload)
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        digest = stated if kind == "revisit" else payload_digest(payload)
        yield {
            "path": path,
            "start": start,
            "record_type": kind,
            "record_id": _field(fields, "warc-record-id"),
            "url": _field(fields, "warc-target-uri"),
            "payload_digest": digest,
            "payload_bytes": length,
            "refers_to": _field(fields, "warc-refers-to"),
            "payload": None if kind == "revisit" else payload,
            "intact": len(block) == size and stated in (None, digest),
        }


def records_from(path: str, start: int, end: int) -> Iterator[dict]:
    """The records of a file whose members start from ``start`` and before ``end``."""
    system, place = _open(path)
    with system.open_input_file(place) as source:
        window = _Window(source)
        while (start := window.next_magic(start, end)) < end:
            member = _Member(window, start)
            decoded = [member.is_record()]
            if not decoded[0]:
                start += 1
                continue
            try:
                while piece := member.more():
                    decoded.append(piece)
            except zlib.error:
                member.next = start + 1  # a damaged member: what could be decoded counts, and the search goes on behind its start
            yield from parse_records(b"".join(decoded), path, start)
            start = member.next


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the given archives, ``path, length``, read in ranges of ``range_bytes``.

    Returns where each record's member starts (``path, start``), its type, id,
    url, payload with digest and length, and the id of the record that a
    revisit refers to. A revisit has no payload; its digest and length are
    those of the page it stands for. ``intact`` is false for records that are
    cut short or whose payload hasn't the stated SHA-1 digest. Files need one
    gzip member for each record, as archives have; of members with several
    records, all are read. Other members are passed over.
    """
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for columns in columns_of(batches, "path", "length", "start"):
            for path, length, start in zip(*(c.to_pylist() for c in columns), strict=True):
                for record in records_from(path, start, min(start + range_bytes, length)):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    # A stated number of partitions stays as it is: these rows are tiny, but each one is a task's work.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, RECORDS)
