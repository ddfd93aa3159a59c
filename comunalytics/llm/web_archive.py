"""Web archives: pages written as WARC files and read back as a table of payload chunks.

Both directions stream lines through Spark's text source, so archives can lie wherever Spark can write, and a
payload of any length passes in chunks: one row per record and chunk, with the digest carried along.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.llm.common import table
from comunalytics.operators.common import checkpoint_dir

#: Payloads of so many bytes are stored once; later captures of the same payload refer to that record.
REVISIT_BYTES = 1000
#: Bytes of a payload chunk.
CHUNK = 1 << 20
CHUNKS = "page_id long, record_type string, refers_to long, chunk_no long, data binary, payload_bytes long, payload_digest string, complete boolean"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(*lines: Column) -> Column:
    """Header lines and the empty line that ends them; absent lines are left out."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``sha1`` and ``refers_to``: of pages with equal large payloads the largest id is kept, the others refer to it."""
    pages = pages.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    large = F.octet_length("html") >= REVISIT_BYTES
    stored = pages.where(large).groupBy("sha1").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    joined = pages.join(stored.drop("n"), "sha1", "left")
    return joined.withColumn("refers_to", F.when(large & (F.col("page_id") != F.col("stored")), F.col("stored"))).drop("stored")


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one WARC record per page to gzip files under ``path``.

    The payload is ``html`` in UTF-8 (null: empty). Large payloads that occur more than once
    are stored with the page of the largest id; the other pages get revisit records. Ids must be
    unique and not null. Control characters and spaces in an address are percent-encoded; a null address is left out.
    """
    pages = with_revisits(pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")))
    address = F.regexp_replace(F.regexp_replace("url", r"[\x00-\x1F\x7F]", "%0A"), " ", "%20")
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1"))
    revisit = F.col("refers_to").isNotNull()
    http = _header(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.octet_length("html")))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(_header(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        digest,
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ), block, F.lit("\r\n\r"))  # the text source ends each row with the last line feed
    pages.select(record.alias("value")).write.text(path, compression="gzip")


def _fields(lines: list[bytes]) -> dict[bytes, bytes]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in lines)}


def _number(urn: bytes | None) -> int | None:
    return int(urn.rstrip(b">").rpartition(b":")[2]) if urn else None


class _Record:
    """The record being read: takes the archive's bytes piece by piece, gives payload chunks as they fill."""

    def __init__(self, fields: dict[bytes, bytes]):
        self.page = _number(fields[b"warc-record-id"])
        self.kind = fields[b"warc-type"].decode()
        self.refers_to = _number(fields.get(b"warc-refers-to"))
        self.left = int(fields[b"content-length"])
        self.head = b""
        self.in_payload = False
        self.buffer, self.chunk_no, self.size, self.digest = bytearray(), 0, 0, hashlib.sha1()

    def _row(self, data: bytes, complete: bool) -> tuple:
        row = (self.page, self.kind, self.refers_to, self.chunk_no, data, self.size, self.digest.hexdigest(), complete)
        self.chunk_no += 1
        return row

    def take(self, data: bytes) -> Iterator[tuple]:
        """Take the next bytes of the block; ``data`` may hold bytes after its end, which are ignored."""
        data = data[:self.left]
        self.left -= len(data)
        if not self.in_payload:
            self.head += data
            head, found, data = self.head.partition(b"\r\n\r\n")
            self.in_payload = bool(found)
        if self.in_payload:
            for at in range(0, len(data), CHUNK):
                part = data[at:at + CHUNK]
                self.digest.update(part)
                self.size += len(part)
                self.buffer += part
                while len(self.buffer) > CHUNK:
                    yield self._row(bytes(self.buffer[:CHUNK]), False)
                    del self.buffer[:CHUNK]
        if not self.left:
            yield self._row(bytes(self.buffer), True)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    record, header, rows, held = None, [], [], 0
    for pdf in batches:
        for line in pdf["line"]:
            if record is None:
                if line.rstrip(b"\r"):
                    header.append(line)
                elif header:
                    record, header = _Record(_fields(header[1:])), []
                continue
            for row in record.take(line + b"\n"):
                rows.append(row)
                held += len(row[4])
            if not record.left:
                record = None
            if held > 8 * CHUNK or len(rows) > 5000:
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in CHUNKS.split(", ")])
                rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in CHUNKS.split(", ")])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip WARC files as payload chunks.

    One row per record and chunk: ``page_id, record_type, refers_to, chunk_no, data``, with ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hexadecimal) up to and including that chunk; ``complete`` marks a record's last one. Gzip files
    are not split, so the lines of a record arrive in order in one task.
    """
    return spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary").alias("line")).mapInPandas(_parse, CHUNKS)


def archive_index(chunks: DataFrame) -> DataFrame:
    """One row per record with size and digest of the full payload; a revisit has those of the record it refers to."""
    records = chunks.where("complete").drop("data", "chunk_no", "complete")
    stored = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest"))
    return records.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("size", "payload_bytes").alias("payload_bytes"), F.coalesce("digest", "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write all pages to an archive under ``output_path`` (default: a new folder beside the checkpoints) and list what it holds."""
    path = output_path or f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archive(table(spark, data_dir, "pages"), path)
    return archive_index(read_archive(spark, path))
