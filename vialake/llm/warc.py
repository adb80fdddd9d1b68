"""Web archives: write pages as WARC records, and read the records back.

Every record is a gzip member of its own, so that readers can start at any
record.  Of records with the same payload, the one with the smallest
``page_id`` is written as ``response`` and the others as ``revisit``, which
name that page and carry no payload.  The reader goes through an archive once,
inflates it piece by piece, takes as many bytes of each record as its
``Content-Length`` says, and checks the digests.

Null pages count as empty.  Repeated ``page_id``s are written as often as they
occur, one of them as the response at most; a null ``page_id`` is the response
only where no other page has its payload.  No pages, no rows.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialake.session import run_folder
from vialake.sources.tables import read_table

#: Payloads of fewer bytes are always written in full.
REVISIT_BYTES = 0
#: Records in one archive at most.
ARCHIVE_RECORDS = 20_000
#: Compressed bytes that the reader inflates at a time.
READ_BYTES = 1 << 16

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: All records bear the same date, so that writing the same pages again gives the same archives.
_DATE = "1970-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode("ascii")
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": _DATE,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        head["WARC-Refers-To"] = _name(refers_to)
        head["WARC-Profile"] = _REVISIT_PROFILE
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(b"WARC/1.1\r\n" + lines.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n") + deflate.flush()


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers."""
        return self.block.partition(b"\r\n\r\n")[2]

    @property
    def payload_bytes(self) -> int:
        """Size of the page, which a revisit names but doesn't hold."""
        http = self.block.partition(b"\r\n\r\n")[0].decode("ascii").split("\r\n")
        return int(next(line for line in http if line.startswith("Content-Length: "))[16:])


def members(archive: memoryview) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member; each member must be used up before the next."""
    at = 0

    def inflate() -> Iterator[bytes]:
        nonlocal at
        inflater = zlib.decompressobj(31)
        while not inflater.eof:
            piece = archive[at : at + READ_BYTES]
            if not piece:
                raise ValueError("the archive ends inside a record")
            at += len(piece)
            yield inflater.decompress(piece)
            at -= len(inflater.unused_data)

    while at < len(archive):
        yield inflate()


def read_records(archive: memoryview) -> Iterator[Record]:
    """The records of an archive, in order; raises ValueError where one is damaged."""
    for pieces in members(archive):
        start = bytearray()
        while (end := start.find(b"\r\n\r\n")) < 0 and (piece := next(pieces, None)) is not None:
            start += piece
        if not start:
            continue  # an empty member
        if end < 0:
            raise ValueError("a record has no end of headers")
        version, *lines = start[:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:20]!r}")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        body = start[end + 4 :]
        for piece in pieces:
            body += piece
        if body[length:] != b"\r\n\r\n":
            raise ValueError("a record is longer or shorter than its Content-Length")
        block = bytes(body[:length])
        if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError("a record's block doesn't match its digest")
        found = Record(headers, block)
        if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != f"sha1:{digest(found.payload)}":
            raise ValueError("a record's payload doesn't match its digest")
        yield found


def _with_first_page(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """``pages`` with the page that each refers to and whether it is a revisit of that."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "row", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    # Where pages repeat, the first is found from digests and ids alone.
    place = F.struct(F.col("page_id").isNull(), "page_id", "row")
    firsts = (
        rows.where(F.length("payload") >= revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") > 1)
        .select("sha1", F.col("first.page_id").alias("refers_to"), F.col("first.row").alias("first_row"))
    )
    revisit = F.coalesce(F.col("first_row") != F.col("row"), F.lit(False))
    return rows.join(firsts, "sha1", "left").select("page_id", "url", "payload", "refers_to", revisit.alias("revisit"))


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` as gzipped archives below ``path``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``row``, whose values differ
    between any two rows.

    Spark's text writer puts the records down as they are.  A gzip member ends
    with the high byte of its size, which is 0 below 16 MB; where it is not, an
    empty member follows.  The writer adds that 0 as its line separator.
    """

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = zlib.compressobj(6, zlib.DEFLATED, 31).flush()
        for batch in batches:
            written = []
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to", "revisit"))):
                page_id, url, payload, refers_to, revisit = (v.as_py() for v in row)
                member = record(page_id, url, payload, digest(payload), refers_to, revisit)
                written.append((member if member[-1] == 0 else member + empty)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], ["record"])

    (
        _with_first_page(pages, revisit_bytes)
        .mapInArrow(archive, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", ARCHIVE_RECORDS)
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """What the records of the archives below ``path`` say of their pages.

    ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` and ``refers_to``, the page that a revisit repeats.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = [
                    (
                        _page_id(r.headers["WARC-Record-ID"]),
                        r.payload_bytes,
                        r.headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        r.headers["WARC-Type"],
                        _page_id(r.headers.get("WARC-Refers-To")),
                    )
                    for r in read_records(memoryview(content.as_buffer()))
                ]
                columns = zip(*rows) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile")
    return (
        files.option("pathGlobFilter", "part-*")
        .load(path)
        .select("content")
        .mapInArrow(describe, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every row of ``pages`` to archives and return what the archives say."""
    row = F.struct("_metadata.file_path", "_metadata.row_index").alias("row")
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html", row)
    path = run_folder(spark, "web_archives")
    write_archives(pages, path)
    return read_archives(spark, path)
