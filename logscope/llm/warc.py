"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

Each file starts with a skippable frame that holds the dictionary, then comes
one frame for each record, so a reader can start at any record. Pages with
the same payload are stored once; the others become revisit records.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.files import mounted_folder
from logscope.llm.tables import sized, stored
from logscope.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 8 << 20
FILE_BYTES = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "tag:logscope,2026:page/"


def with_record_types(pages: DataFrame, smallest: int = 1000) -> DataFrame:
    """Decide which pages are stored and which refer to an equal one.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns ``(page_id, url,
    payload, digest, refers_to)``. The payload is the html in UTF-8, empty for
    null. Of equal payloads of at least ``smallest`` bytes the one with the
    largest ``page_id`` is stored, the others refer to it; all smaller ones are
    stored. Rows that repeat that largest id are all stored, as is a page
    without id.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    stored_once = stored(
        rows.where(F.octet_length("payload") >= smallest)
        .groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
        .where("_least < refers_to")
        .drop("_least"),
        "repeated-payloads",
    )
    return rows.join(sized(stored_once, 64), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("if(page_id < refers_to, refers_to, null)").alias("refers_to")
    )


def train_dictionary(pages: DataFrame, now: str) -> bytes:
    """A Zstandard dictionary from complete records, headers included; empty if they are too few.

    Of the 1,000 pages whose ids have the smallest hashes, those are taken in
    turn that still fit into 8 MB of html. The sample only affects how small
    the archive gets.
    """
    marked = pages.where("html <> ''").select(
        F.col("page_id").cast("long"), "url", F.col("html").cast("binary").alias("payload")
    )
    marked = marked.withColumns({"_place": F.xxhash64("page_id"), "_size": F.octet_length("payload")})
    chosen, left = {}, SAMPLE_BYTES
    for place, size in marked.select("_place", "_size").orderBy("_place", "_size").limit(SAMPLE_PAGES).collect():
        if place not in chosen and size <= left:
            chosen[place] = f"{place} {size}"
            left -= size
    sample = marked.where(F.concat_ws(" ", "_place", "_size").isin(list(chosen.values()))).dropDuplicates(["_place"])
    rows = sorted(sample.collect(), key=lambda row: row["_place"])
    records = [
        _record(row["url"], row["page_id"], bytes(row["payload"]), hashlib.sha1(row["payload"]).hexdigest(), None, now)
        for row in rows
    ]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, smallest: int = 1000) -> DataFrame:
    """Write each page as a WARC record and return the finished files, ``(path, records)``.

    Every attempt of a task writes files of its own, and only those of the
    attempt that succeeded are listed, so lost executors leave no torn or
    doubled records behind.
    """
    folder = mounted_folder(pages.sparkSession, "archives")
    os.makedirs(folder)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary(pages, now)
    return stored(
        with_record_types(pages, smallest).mapInArrow(
            lambda batches: _write(batches, folder, dictionary, now), "path string, records long"
        ),
        "archive-list",
    )


def read_archives(files: DataFrame) -> DataFrame:
    """The records of WARC files listed in ``path``.

    Size and digest are those of the payload as read; a revisit record has
    none, and gives those that it was written with.
    """
    return files.select("path").repartition(max(files.count(), 1), F.xxhash64("path")).mapInArrow(
        _read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


def _record(url: str | None, page: int | None, payload: bytes, digest: str, refers: int | None, now: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers is None else b"")
    sha1 = b32encode(bytes.fromhex(digest)).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_ID}{'' if page is None else page}>",
        f"WARC-Date: {now}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=_URL_CHARACTERS)}",
        f"WARC-Payload-Digest: sha1:{sha1}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{_RECORD_ID}{refers}>"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


_URL_CHARACTERS = "%/:?#[]@!$&'()*+,;=~"


def _write(batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, now: str) -> Iterator[pa.RecordBatch]:
    trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained)
    out, path, records = None, "", 0
    for batch in batches:
        columns = [batch.column(name) for name in ("url", "page_id", "payload", "digest", "refers_to")]
        for row in range(batch.num_rows):
            if out is None:
                path, records = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
                out = open(path, "wb")
                if dictionary:
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            out.write(packer.compress(_record(*(column[row].as_py() for column in columns), now)))
            records += 1
            if out.tell() >= FILE_BYTES:
                out.close()
                out = None
                yield pa.record_batch({"path": [path], "records": [records]})
    if out is not None:
        out.close()
        yield pa.record_batch({"path": [path], "records": [records]})


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open(path, "rb") as held:
                rows = []
                for row in read_records(held):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield _table(rows)
                        rows = []
                yield _table(rows)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, kinds.values())], list(kinds))


def read_records(held) -> Iterator[tuple]:
    """The records of one open WARC file, one after another."""
    start = held.read(8)
    trained = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_MAGIC:
        trained = zstandard.ZstdCompressionDict(held.read(struct.unpack("<II", start)[1]))
    else:
        held.seek(0)
    with zstandard.ZstdDecompressor(dict_data=trained).stream_reader(held, read_across_frames=True) as stream:
        text = _Lines(stream)
        while text.line():
            fields = {}
            while line := text.line():
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = text.take(int(fields["Content-Length"]))
            text.take(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            refers = fields.get("WARC-Refers-To")
            if refers is None:
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            else:
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = b16encode(b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))).decode().lower()
            yield (
                _page(fields["WARC-Record-ID"]),
                fields["WARC-Target-URI"],
                size,
                digest,
                fields["WARC-Type"],
                refers and _page(refers),
            )


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<" + _RECORD_ID).removesuffix(">")
    return int(number) if number else None


class _Lines:
    """Lines and byte counts from a stream, through a buffer."""

    def __init__(self, stream):
        self.stream, self.held, self.at = stream, b"", 0

    def _fill(self, size: int) -> bool:
        more = self.stream.read(max(size, 1 << 16))
        self.held, self.at = self.held[self.at :] + more, 0
        return bool(more)

    def line(self) -> bytes:
        while (end := self.held.find(b"\r\n", self.at)) < 0:
            if not self._fill(0):
                return b""
        line, self.at = self.held[self.at : end], end + 2
        return line

    def take(self, size: int) -> bytes:
        while len(self.held) - self.at < size:
            if not self._fill(size - len(self.held) + self.at):
                raise EOFError("the archive ends inside a record")
        block, self.at = self.held[self.at : self.at + size], self.at + size
        return block


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and list the records that the archives then hold."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return read_archives(write_archives(pages, smallest=1000)).drop("url")
