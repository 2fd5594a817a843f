"""Web archives: pages written as WARC files and read back record by record.

Every record is a gzip member of its own, so a reader can start at any record and a
damaged one spoils no other.  Pages with equal content are stored once: the page with
the smallest number holds it, and the others are ``revisit`` records that name it.

The reader walks through a file with bounded memory.  It unpacks member after member
piece by piece, takes the block of each record by its ``Content-Length``, and compares
block and payload with their digests.

Files go to a folder that all executors share.  A task writes files under new names and
reports them only when it has ended, so a task that is run again leaves no double
records in the list of archives.

A null page counts as empty.  Repeated page numbers are separate records.  An empty
table gives no archives and an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.texts import kept_once, map_batches
from cinelake.session import new_run_folder

#: Payloads below this many bytes are always stored in full.
SHARED_FROM = 100
#: Bytes of payload after which a task starts the next file.
FILE_BYTES = 256 << 20
#: Packed bytes read at a time.
CHUNK = 1 << 18
CAPTURED = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One packed record; ``first`` is the page that holds the payload, null if this one does."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE}{page_id}>",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url))
    if first is not None:
        head += [f"WARC-Refers-To: <{PAGE}{first}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or a URI, and the path there."""
    if ":/" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; returns path and number of records of each file."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = F.length("payload") >= SHARED_FROM
    firsts = pages.filter(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = firsts.filter("n > 1").select("digest", "first")
    refers = F.when(large & (F.col("first") != F.col("page_id")), F.col("first"))
    rows = pages.join(firsts, "digest", "left").withColumn("first", refers)

    def write(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        store, top = _storage(folder)
        store.create_dir(top, recursive=True)
        out, path, size, n = None, "", 0, 0
        for columns in batches:
            for page_id, url, payload, digest, first in zip(*columns, strict=True):
                if out is None:
                    path, size, n = f"{top}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                out.write(_record(page_id, url, payload, digest, first))
                size, n = size + len(payload), n + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield {"path": [path], "records": [n]}
        if out is not None:
            out.close()
            yield {"path": [path], "records": [n]}

    columns = ["page_id", "url", "payload", "digest", "first"]
    return kept_once(map_batches(rows, columns, "path string, records long", write))


class _Member:
    """The unpacked bytes of one gzip member, read piece by piece."""

    def __init__(self, source: BinaryIO, packed: bytes):
        self.source, self.packed, self.ready = source, packed, b""
        self.unpacker = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Unpack some more; false at the end of the member."""
        while not self.unpacker.eof:
            packed = self.packed or self.source.read(CHUNK)
            if not packed:
                raise EOFError("the archive ends inside a record")
            part = self.unpacker.decompress(packed, CHUNK)
            self.packed = self.unpacker.unconsumed_tail or self.unpacker.unused_data
            if part:
                self.ready += part
                return True
        return False

    def head(self) -> dict[str, str]:
        """Lines up to an empty one, as names in lower case and values."""
        while b"\r\n\r\n" not in self.ready:
            if not self.more():
                raise ValueError("a record has no end of its header")
        lines, self.ready = self.ready.split(b"\r\n\r\n", 1)
        pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in pairs}

    def take(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part


def read_records(source: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order; raises if one is cut short or a digest is wrong."""
    packed = source.read(CHUNK)
    while packed:
        member = _Member(source, packed)
        head = member.head()
        block, payload, http = sha256(), sha256(), b""
        inside, found = False, 0
        for part in member.take(int(head["content-length"])):
            block.update(part)
            if not inside:
                http += part
                if b"\r\n\r\n" not in http:
                    continue
                http, part = http.split(b"\r\n\r\n", 1)
                inside = True
            payload.update(part)
            found += len(part)
        while member.more():
            pass
        if member.ready != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
        digest = head["warc-payload-digest"].removeprefix("sha256:")
        full = head["warc-type"] == "response"
        right = not full or (payload.hexdigest() == digest and found == int(fields["Content-Length"]))
        if not right or head["warc-block-digest"] != f"sha256:{block.hexdigest()}":
            raise ValueError(f"record {head['warc-record-id']} does not match its digest")
        number = lambda field: int(head[field].strip("<>").removeprefix(PAGE)) if field in head else None
        yield {
            "page_id": number("warc-record-id"),
            "payload_bytes": int(fields["Content-Length"]),
            "payload_digest": digest,
            "record_type": head["warc-type"],
            "refers_to": number("warc-refers-to"),
        }
        packed = member.packed or source.read(CHUNK)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives, which lie in ``folder``."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        store, _ = _storage(folder)
        for (paths,) in batches:
            for path in paths:
                with store.open_input_stream(path, compression=None) as source:
                    rows: list[dict] = []
                    for record in read_records(source):
                        rows.append(record)
                        if len(rows) == 10_000:
                            yield {name: [row[name] for row in rows] for name in names}
                            rows = []
                    yield {name: [row[name] for row in rows] for name in names}

    return map_batches(archives, ["path"], schema, read)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the folder archived in a new folder of the shared storage, and read back from there."""
    target = new_run_folder(spark, "archives")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(write_archives(pages, target), target)
