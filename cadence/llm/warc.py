"""Web archives (WARC 1.1) written from and read back into a chunked record table.

A payload is never held whole: it travels as rows of record id, chunk number and
at most ``CHUNK_BYTES`` bytes, in order, with a digest carried from chunk to
chunk. Every task writes files of its own; a manifest names those that count.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tables import broadcast_small, read_pages, stored
from cadence.session import fresh_folder

CHUNK_BYTES = 256 * 1024
#: A file is closed at the end of the record that takes it over this size.
FILE_BYTES = 256 * 1024 * 1024
MAX_BROADCAST_REVISITS = 200_000
CHUNKS = ("record_id string, uri string, type string, refers_to string, payload_bytes long, "
          "chunk int, last boolean, data binary, digest string")


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, payload) with payload_bytes, sha1 and refers_to.

    Among records with equal payloads of at least ``min_bytes`` bytes, all but
    those with the smallest page_id refer to it. Only digests are shuffled, and
    they are combined first, so a payload that a third of all pages share is no
    burden. Rows without a page_id, and repeated rows of the smallest, are
    records of their own.
    """
    keyed = pages.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1("payload"))
    digests = stored(keyed.where("page_id is not null").where(F.col("payload_bytes") >= min_bytes).select("page_id", "sha1"), "warc-digests")
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last")).where("refers_to < _last")
    revisits = stored(digests.join(first, "sha1").where("page_id != refers_to")
                      .select(F.col("page_id").alias("_page"), F.col("sha1").alias("_sha1"), "refers_to").distinct(), "warc-revisits")
    return keyed.join(broadcast_small(revisits, MAX_BROADCAST_REVISITS),
                      (F.col("page_id") == F.col("_page")) & (F.col("sha1") == F.col("_sha1")), "left").drop("_page", "_sha1")


def chunk_rows(records: DataFrame) -> DataFrame:
    """One row per chunk of each payload, in order; revisits have one empty chunk."""
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    n = F.greatest(F.ceil(F.octet_length(payload) / CHUNK_BYTES), F.lit(1)).cast("int")
    return (records.withColumn("chunk", F.explode(F.sequence(F.lit(0), n - 1)))
            .select("page_id", "url", "refers_to", "payload_bytes", "sha1", "chunk", (F.col("chunk") == n - 1).alias("last"),
                    F.substring(payload, F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)).alias("data")))


def _header_value(value) -> str:
    return " ".join(str(value).split())


def record_head(row: dict) -> bytes:
    """WARC header of a record and, for a response, the HTTP header that its payload follows."""
    http = b"" if row["refers_to"] is not None else (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode())
    fields = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": _header_value(row["url"] or ""),
        "WARC-Payload-Digest": "sha1:" + base32_sha1(bytes.fromhex(row["sha1"])),
        "Payload-Length": row["payload_bytes"],
    }
    if row["refers_to"] is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response",
               "Content-Length": len(http) + (row["payload_bytes"] if http else 0)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode("utf-8", "replace") + http


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` as gzipped WARC files under ``folder``; returns the manifest (path, n_records).

    A task that is repeated after a failure writes new files, and the manifest,
    stored beside them, names only those of the task that succeeded. Each record
    is a gzip member of its own. A payload whose digest differs from its header fails the job.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = packer = digest = None
        written = n_records = 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files, base = fs.FileSystem.from_uri(folder)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    files.create_dir(base, recursive=True)
                    out, path, written, n_records = files.open_output_stream(f"{base}/{name}", compression=None), name, 0, 0
                if row["chunk"] == 0:
                    packer, digest = zlib.compressobj(6, zlib.DEFLATED, 31), hashlib.sha1()
                    written += out.write(packer.compress(record_head(row)))
                digest.update(row["data"])
                written += out.write(packer.compress(row["data"]))
                if row["last"]:
                    if row["refers_to"] is None and digest.hexdigest() != row["sha1"]:
                        raise ValueError(f"payload of page {row['page_id']} changed while it was written")
                    written += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    n_records += 1
                    if written >= FILE_BYTES:
                        out.close()
                        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n_records]})
                        out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n_records]})

    return stored(chunk_rows(records).mapInArrow(write, "path string, n_records long"), "warc-manifest")


class _Reader:
    """Reads lines and byte runs from a gzipped stream without holding more than a chunk."""

    def __init__(self, stream):
        self.stream, self.packed, self.unpacker, self.ready = stream, b"", zlib.decompressobj(31), b""
        self.line_bytes = 0

    def _more(self) -> bool:
        if self.unpacker.eof:
            self.packed = self.unpacker.unused_data or self.packed
            self.unpacker = zlib.decompressobj(31)
        if not self.packed:
            self.packed = self.stream.read(CHUNK_BYTES)
            if not self.packed:
                return False
        self.ready += self.unpacker.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.unpacker.unconsumed_tail if not self.unpacker.eof else b""
        return True

    def line(self) -> bytes | None:
        """The next line without its end; None after the last."""
        while (end := self.ready.find(b"\r\n")) < 0:
            if not self._more():
                return None
        found, self.ready = self.ready[:end], self.ready[end + 2:]
        self.line_bytes += end + 2
        return found

    def take(self, most: int) -> bytes:
        """At least one and at most ``most`` bytes."""
        while not self.ready:
            if not self._more():
                raise EOFError("the archive ends within a record")
        found, self.ready = self.ready[:most], self.ready[most:]
        return found


def _head(reader: _Reader) -> dict[str, str]:
    fields = {}
    while line := reader.line():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_chunks(stream) -> Iterator[dict]:
    """Chunk rows of all records in a gzipped WARC stream, whoever wrote it.

    The payload is what follows the HTTP header, or the whole block of other records. Its digest and size
    are worked out while reading and stand on a record's last chunk. A revisit has no payload of
    its own: its digest and size are those that its header states, null if it doesn't.
    """
    reader = _Reader(stream)
    while (line := reader.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue  # the two line ends after a record
        fields = _head(reader)
        left = int(fields["content-length"])
        if left and fields.get("content-type", "").startswith("application/http"):
            before = reader.line_bytes
            _head(reader)
            left -= reader.line_bytes - before
        about = {"record_id": fields["warc-record-id"], "uri": fields.get("warc-target-uri"), "type": fields["warc-type"],
                 "refers_to": fields.get("warc-refers-to")}
        digest, chunk, n_bytes = hashlib.sha1(), 0, 0
        while True:
            data = reader.take(min(left, CHUNK_BYTES)) if left else b""
            digest.update(data)
            left -= len(data)
            n_bytes += len(data)
            if left:
                payload = {"digest": None, "payload_bytes": None}
            elif about["type"] == "revisit":
                stated, size = fields.get("warc-payload-digest"), fields.get("payload-length")
                payload = {"digest": stated and stated.removeprefix("sha1:"), "payload_bytes": size and int(size)}
            else:
                payload = {"digest": base32_sha1(digest.digest()), "payload_bytes": n_bytes}
            yield about | payload | {"chunk": chunk, "last": not left, "data": data}
            chunk += 1
            if not left:
                break


def read_archives(manifest: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """Chunk rows (record_id, uri, type, refers_to, payload_bytes, chunk, last, data, digest) of the manifest's files.

    A file is read by one task as a stream. Without data only the last chunk's
    row of each record is returned, whose digest still covers the full payload.
    """
    schema = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()), ("digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["path"].to_pylist():
                files, base = fs.FileSystem.from_uri(folder)
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    rows, held = [], 0
                    for row in read_chunks(stream):
                        if with_data or row["last"]:
                            rows.append(row if with_data else row | {"data": None})
                            held += len(row["data"]) + 500
                        if held > 8 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = max(manifest.count(), 1)
    return manifest.select("path").repartition(files).mapInArrow(read, CHUNKS)


def page_of(record: Column) -> Column:
    """page_id in a record id, null if it has none."""
    return F.regexp_extract(F.coalesce(record, F.lit("")), r"<urn:page:(-?\d+)>", 1).try_cast("long")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, then read back type, size and digest of each record."""
    pages = read_pages(spark, root).select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    folder = fresh_folder(spark, "warc")
    manifest = write_archives(mark_revisits(pages), folder)
    records = read_archives(manifest, folder, with_data=False)
    return records.select(page_of(F.col("record_id")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                          F.col("type").alias("record_type"), page_of(F.col("refers_to")).alias("refers_to"))
