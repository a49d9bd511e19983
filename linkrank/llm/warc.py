"""WARC archives of web pages: a writer, and a sequential reader that checks every digest.

An archive is a run of records, each compressed as a gzip member of its own. The
reader inflates one member at a time in small steps, reads the header lines,
takes exactly the announced number of content bytes and compares their digests,
so it never holds more than a piece of a record unless the payload is asked for.

Pages with equal payloads are stored once: the one with the smallest id as a
``response``, the others as ``revisit`` records that refer to it and keep only
the HTTP headers, with the payload's length and digest.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import open_storage
from linkrank.session import cut_lineage, scratch_path, store_rows

#: Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 100
#: A task starts a new archive once the current one has grown to this size.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """A record whose framing or digest is wrong."""


def record_id(page_id: int | None) -> str:
    """The record's URI; it follows from the page id, so other records can refer to it."""
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def header_lines(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One page as a gzip member: a response with the payload, or a revisit that refers to its equal."""
    http = header_lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(wbits=31)
    return packer.compress(header_lines("WARC/1.1", fields)) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def archive_writer(folder: str):
    """The Arrow function that writes a task's pages and returns one row per archive.

    File names are new for every attempt. Only the rows of the attempt that
    succeeded reach the caller, so archives of lost attempts are never read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        name, out, n_records = "", None, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "n_records": [n_records]})

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(column for column in batch.columns), strict=True):
                if out is None:
                    name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = storage.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html.as_py() or "").encode()
                out.write(page_record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py()))
                n_records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return run


class Member:
    """The inflated bytes of one gzip member, read in order from a stream that holds many."""

    def __init__(self, stream: BinaryIO, ahead: bytes) -> None:
        self.stream, self.ahead = stream, ahead
        self.inflater = zlib.decompressobj(wbits=31)
        self.ready = bytearray()

    def more(self) -> bool:
        """Inflate a further piece; false at the end of the member."""
        while not self.inflater.eof:
            packed = self.ahead or self.stream.read(CHUNK)
            if not packed:
                raise DamagedArchive("the archive ends inside a record")
            piece = self.inflater.decompress(packed, CHUNK)
            self.ahead = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
            if piece:
                self.ready += piece
                return True
        return False

    def head(self) -> tuple[str, dict[str, str]]:
        """The first line and the fields of a header block, up to its empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise DamagedArchive("a header block has no end")
        first, *lines = self.ready[:end].decode().split("\r\n")
        del self.ready[: end + 4]
        return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def take(self, n: int) -> Iterator[bytes]:
        """Exactly ``n`` further bytes, piece by piece."""
        while n:
            if not self.ready and not self.more():
                raise DamagedArchive("a record is shorter than announced")
            piece = bytes(self.ready[:n])
            del self.ready[: len(piece)]
            n -= len(piece)
            yield piece


@dataclass
class Record:
    """A record's fields, those of its HTTP block, and the payload if it was asked for."""

    fields: dict[str, str]
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def read_record(member: Member, with_payload: bool) -> Record:
    """Read and check the one record of a member, to its end."""
    version, fields = member.head()
    if not version.startswith("WARC/"):
        raise DamagedArchive(f"not a record: {version[:40]}")
    length = int(fields["content-length"])
    block, payload, kept = hashlib.sha256(), hashlib.sha256(), []
    head, in_payload = bytearray(), False
    for piece in member.take(length):
        block.update(piece)
        if not in_payload:
            head += piece
            if (end := head.find(b"\r\n\r\n")) < 0:
                continue
            piece, in_payload = bytes(head[end + 4 :]), True
            del head[end:]
        payload.update(piece)
        if with_payload:
            kept.append(piece)
    if b"".join(member.take(4)) != b"\r\n\r\n" or member.ready or member.more():
        raise DamagedArchive("a record does not end where announced")
    lines = head.decode().split("\r\n")[1:]
    http = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    whole = fields["warc-type"] == "response"
    for name, digest in (("warc-block-digest", block), *([("warc-payload-digest", payload)] if whole else [])):
        if fields[name] != f"sha256:{digest.hexdigest()}":
            raise DamagedArchive(f"wrong {name} in {fields['warc-record-id']}")
    return Record(fields, http, b"".join(kept) if with_payload and whole else None)


def read_archive(stream: BinaryIO, with_payload: bool = False) -> Iterator[Record]:
    """The records of an archive in order."""
    ahead = stream.read(CHUNK)
    while ahead:
        member = Member(stream, ahead)
        yield read_record(member, with_payload)
        ahead = member.ahead or stream.read(CHUNK)


def page_number(urn: str | None) -> int | None:
    """The page id in a record's URI."""
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number not in ("", "none") else None


def archive_reader(with_payload: bool):
    """The Arrow function that reads the archives named in its rows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                storage, path = open_storage(archive)
                with storage.open_input_stream(path, compression=None) as stream:
                    for record in read_archive(stream, with_payload):
                        yield {
                            "page_id": page_number(record.fields["warc-record-id"]),
                            "payload_bytes": int(record.http["content-length"]),
                            "payload_digest": record.fields["warc-payload-digest"].removeprefix("sha256:"),
                            "record_type": record.fields["warc-type"],
                            "refers_to": page_number(record.fields.get("warc-refers-to")),
                            "url": record.fields.get("warc-target-uri"),
                            "payload": record.payload,
                        }

    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("url", pa.string()),
            ("payload", pa.binary()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += 200 + len(row["payload"] or b"")
            if size >= 4 << 20:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return run


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record; one row per archive.

    ``folder`` must be shared by all executors; by default it is a new one under
    the checkpoint folder. A null ``html`` is an empty payload, a null ``url``
    leaves the target out, and repeated rows are records of their own. A page
    whose id is null is stored in full and nothing refers to it. An empty table
    writes no archive.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    )
    payload = F.coalesce("html", F.lit(""))
    digested = rows.withColumn("digest", F.sha2(payload.cast("binary"), 256))
    # Only payloads that occur more than once need their first page; they are few beside the pages.
    repeated = (
        rows.where((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy(F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
        .agg(F.min("page_id").alias("first_page"), F.max("page_id").alias("last_page"))
        .where("first_page < last_page")
        .drop("last_page")
    )
    linked = digested.join(store_rows(repeated), "digest", "left")
    refers_to = F.when(F.col("page_id") > F.col("first_page"), F.col("first_page")).alias("refers_to")
    records = linked.select("page_id", "url", "html", "digest", refers_to)
    return cut_lineage(records.mapInArrow(archive_writer(folder), "archive string, n_records bigint"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives named in column ``archive``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload also for
    a revisit, whose own ``payload`` is null. A damaged record stops the job.
    """
    schema = (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint, url string, payload binary"
    )
    return archives.select("archive").mapInArrow(archive_reader(with_payload), schema)
