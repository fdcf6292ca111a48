"""Writing web pages to WARC archives and reading archives in parallel.

An archive is a row of gzip members, one for each record, so a reader can start
at any member. ``read_warc`` splits files into byte ranges. A task looks for the
gzip magic in its range and owns the members that start there, however far they
reach. The magic also occurs by chance inside compressed data, so what follows
it counts as a record only if its header decodes; otherwise it belongs to the
member before. Where such a false start lies across the end of a range, the
pieces are put together afterwards.

Spark's own line reader finds the magic, with the magic as line separator. It
works on any file system that Spark reads. Files must not be named ``.gz``, which
would make Spark unpack them as a whole.

Of records with equal payloads of at least ``REVISIT_BYTES`` bytes only that with
the largest page id holds the payload; the others are revisit records.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import slices, utf8
from starloom.session import new_work_folder
from starloom.sources.parquet import read_table

MAGIC = b"\x1f\x8b\x08"
REVISIT_BYTES = 1000
END = "\0"  # last byte of every member: the top byte of a length below 16 MiB, or of an empty member
_FIELDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
_PLACE = "path string, block long, part int"


def _member(record: bytes) -> bytes:
    """``record`` as a gzip member that ends in a zero byte."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = pack.compress(record) + pack.flush()
    if data[-1]:  # 16 MiB or more: an empty member after it, as gzip allows
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        data += pack.compress(b"") + pack.flush()
    return data


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    head += [f"WARC-Record-ID: <urn:page:{page_id}>"] if page_id is not None else []
    head += [f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url is not None else []
    head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches):
        out = []
        for page_id, url, html, refers_to in zip(batch["page_id"].astype("Int64"), batch["url"], batch["html"], batch["refers_to"].astype("Int64")):
            payload = utf8(html)
            record = _record(None if page_id is pd.NA else page_id, url, payload, hashlib.sha1(payload).hexdigest(),
                             None if refers_to is pd.NA else refers_to)
            out.append(_member(record)[:-1])
        yield pd.DataFrame({"member": out})


def write_warc(pages: DataFrame, path: str) -> None:
    """One record for each row of ``pages`` (``page_id``, ``url``, ``html``), in archives under ``path``.

    The payload is the html in UTF-8; a null is empty. Rows without an id, or
    with equal ids, get records like all others.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.when(F.octet_length(html) >= REVISIT_BYTES, F.sha1(html.cast("binary"))).alias("digest"))
    first = (rows.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
    members = rows.select("page_id", "url", "html", "refers_to").mapInPandas(_write_members, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", END).text(path)


def _decode(data: bytes) -> tuple[bytes, bool | None]:
    """What ``data`` unpacks to, and whether its last member is whole; None if no more bytes could complete it."""
    out = []
    while data:
        unpack = zlib.decompressobj(31)
        try:
            out.append(unpack.decompress(data))
        except zlib.error:
            return b"".join(out), None
        if not unpack.eof:
            return b"".join(out), False
        data = unpack.unused_data
    return b"".join(out), True


def _starts_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data[:4096], 5) == b"WARC/"
    except zlib.error:
        return False


def _number(text: str | None) -> int | None:
    found = re.search(r"-?\d+", text or "")
    return int(found[0]) if found else None


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = block[:int(fields.get("Content-Length", 0))].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    kind = fields.get("WARC-Type")
    return (_number(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), kind, fields.get("WARC-Payload-Digest", "").rpartition(":")[2],
            int(length[1]) if length else len(payload), _number(fields.get("WARC-Refers-To")), None if kind == "revisit" else payload)


class _Members:
    """Puts pieces together to records. A member that breaks off costs no other one."""

    def __init__(self):
        self.pieces: list[bytes] = []  # of a member that has begun

    def add(self, piece: bytes) -> list[bytes]:
        """The records that this piece completes."""
        if not self.pieces and not _starts_record(piece):
            return []
        self.pieces.append(piece)
        record, whole = _decode(b"".join(self.pieces))
        if whole is None:
            return self.give_up()
        if whole:
            self.pieces = []
        return [record] if whole else []

    def give_up(self) -> list[bytes]:
        """Leave out the member that has begun; another may have begun in its later pieces."""
        later, self.pieces = self.pieces[1:], []
        return [record for piece in later for record in self.add(piece)]

    def end(self) -> list[bytes]:
        """Records in what is left when no more pieces come."""
        found = []
        while self.pieces:
            found += self.give_up()
        return found


class _Range:
    """Reads the records that start in one byte range and passes on what crosses its borders."""

    def __init__(self, path: str, block: int):
        self.path, self.block, self.parts = path, block, 0
        self.members, self.begun = _Members(), False

    def rest(self, data: bytes) -> tuple:
        """A row for bytes that belong to a member across the range's border."""
        self.parts += 1
        return (self.path, self.block, self.parts, *[None] * 7, data)

    def add(self, piece: bytes) -> list[tuple]:
        if not self.begun and not _starts_record(MAGIC + piece):
            return [] if _decode(MAGIC + piece) == (b"", True) else [self.rest(MAGIC + piece)]
        self.begun = True
        return [(self.path, self.block, 0, *_parse(record), None) for record in self.members.add(MAGIC + piece)]

    def close(self) -> list[tuple]:
        return [self.rest(piece) for piece in self.members.pieces]


_COLUMNS = [c.split()[0] for c in f"{_PLACE}, {_FIELDS}, rest binary".split(", ")]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_COLUMNS)
    return frame.astype({c: "Int64" for c in ("page_id", "payload_bytes", "refers_to")})


def _read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for batch in batches:
        out = []
        for path, block, piece in zip(batch["path"], batch["block"], batch["value"]):
            if current is None or (current.path, current.block) != (path, block):
                out += current.close() if current else []
                current = _Range(path, block)
                if block == 0 and not piece:
                    continue  # what stands before a file's first member
            out += current.add(piece)
        yield _frame(out)
    if current:
        yield _frame(current.close())


def _join_rests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records from what ranges left over; rows arrive sorted by file and place."""
    members, path = _Members(), None

    def rows(records: list[bytes]) -> list[tuple]:
        return [(path, 0, 0, *_parse(record), None) for record in records if record.startswith(b"WARC/")]

    for batch in batches:
        out = []
        for row in batch.itertuples():
            if row.path != path:
                out += rows(members.end())
                path = row.path
            out += rows(members.add(row.rest))
        yield _frame(out)
    yield _frame(rows(members.end()))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``.

    Gives ``page_id``, ``url``, ``record_type``, ``payload_digest``,
    ``payload_bytes`` (of the full payload, also for revisits), ``refers_to`` and
    ``payload`` (null for revisits). A member that breaks off is left out.
    """
    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(path)
    pieces = lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                          F.col("value").cast("binary").alias("value"))
    schema = f"{_PLACE}, {_FIELDS}, rest binary"
    ranges = pieces.mapInPandas(_read_ranges, schema)
    across = (ranges.where("rest is not null").repartition("path").sortWithinPartitions(*_COLUMNS[:3])
              .mapInPandas(_join_rests, schema))
    return ranges.where("rest is null").unionByName(across).drop("path", "block", "part", "rest")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to archives and read back, without the payloads."""
    path = new_work_folder(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
