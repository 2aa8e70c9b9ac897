"""Web archives: pages written as compressed WARC 1.1 files and read back as a table of chunks.

Payloads pass in chunks: a row holds one piece of one record, and digests and
lengths are carried from piece to piece, so no task holds a whole oversized
record.  Pages with equal payloads are stored once; the others are revisit
records that refer to the stored one.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygl.llm.shared import Workspace

#: Characters of a payload in one row on the way to the archives, and bytes in one row on the way back.
CHUNK = 1 << 18
_RECORD = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = ("record_id string, page_id long, url string, record_type string, refers_to long, chunk_no int, is_last boolean, "
                "payload binary, bytes_so_far long, digest_so_far string, payload_bytes long, payload_digest string")


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _number(urn: str | None) -> int | None:
    text = (urn or "").strip("<>").removeprefix(_RECORD)
    return int(text) if text.lstrip("-").isdigit() else None


def record_head(page_id: int | None, url: str | None, size: int, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    """WARC header and HTTP header of a page; a revisit keeps the HTTP header with the payload's full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_RECORD}{page_id}>",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{base32_digest(sha1)}", f"Content-Length: {len(http) + (0 if revisit else size)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='/:?#[]@!$&()*+,;=-._~')}")
    if revisit:
        lines += [f"WARC-Refers-To: <{_RECORD}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def _writer(folder: str, date: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One archive for each task attempt; only those named in the returned rows count."""
        store, root = fs.FileSystem.from_uri(folder)
        path, out, member, digest, records = f"{root}/{uuid.uuid4().hex}.warc.gz", None, None, None, 0
        for batch in batches:
            for row in (r for i in range(0, batch.num_rows, 100) for r in batch.slice(i, 100).to_pylist()):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                if row["chunk_no"] == 0:
                    member, digest, records = zlib.compressobj(1, wbits=31), hashlib.sha1(), records + 1
                    sha1 = bytes.fromhex(row["sha1"])
                    out.write(member.compress(record_head(
                        row["page_id"], row["url"], row["size"], sha1, row["refers_to"], date)))
                piece = (row["piece"] or "").encode("utf-8")
                digest.update(piece)
                out.write(member.compress(piece))
                if row["is_last"]:
                    if row["refers_to"] is None and digest.digest() != sha1:
                        raise ValueError(f"payload of page {row['page_id']} changed while it was written")
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pa.record_batch({"path": pa.array([path]), "records": pa.array([records], pa.int64())})

    return write


def write_archives(pages: DataFrame, workspace: Workspace, date: dt.datetime | None = None) -> DataFrame:
    """Write a record for each row of pages (page_id, url, html) and return the archives' paths and record counts.

    Of the rows with one payload, that with the largest page_id is a response and
    the others refer to it.  NULL payloads count as empty.  Rows that repeat the
    largest page_id, or have none, are responses of their own.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    shared = (rows.groupBy("sha1").agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1")
              .select("sha1", "largest"))
    revisit = F.when(F.col("page_id") < F.col("largest"), F.col("largest"))
    typed = rows.join(shared, "sha1", "left").select(
        "page_id", "url", "sha1", F.octet_length("html").cast("long").alias("size"), revisit.alias("refers_to"),
        F.when(revisit.isNull(), F.col("html")).otherwise("").alias("html"))
    chunks = F.greatest(F.lit(1), F.ceil(F.length("html") / CHUNK)).cast("int")
    pieces = (typed.withColumn("chunks", chunks)
              .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("page_id", "url", "sha1", "size", "refers_to", "chunk_no",
                      (F.col("chunk_no") == F.col("chunks") - 1).alias("is_last"),
                      F.substring("html", F.col("chunk_no") * CHUNK + 1, F.lit(CHUNK)).alias("piece")))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return workspace.write(pieces.mapInArrow(_writer(workspace.path("archives"), stamp), "path string, records long"), "manifest")


class _Member:
    """Decompressed bytes of a stream of gzip members, by line or by number."""

    def __init__(self, stream):
        self.stream, self.inflate, self.raw, self.data = stream, zlib.decompressobj(wbits=31), b"", b""

    def more(self) -> bool:
        while True:
            if self.inflate.eof:
                self.raw, self.inflate = self.inflate.unused_data, zlib.decompressobj(wbits=31)
            self.raw = self.raw or self.stream.read(1 << 16)
            if not self.raw:
                return False
            data = self.inflate.decompress(self.raw, CHUNK)
            self.raw = b"" if self.inflate.eof else self.inflate.unconsumed_tail
            if data:
                self.data += data
                return True

    def head(self) -> dict[str, str] | None:
        """Fields up to the next empty line, by their lower-case names; None at the end of the stream."""
        while b"\r\n\r\n" not in self.data:
            if not self.more():
                return None
        text, _, self.data = self.data.partition(b"\r\n\r\n")
        fields = (line.partition(":") for line in text.decode().split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in fields} | {"length": str(len(text) + 4)}

    def take(self, most: int) -> bytes:
        if not self.data and not self.more():
            raise EOFError("an archive ends within a record")
        piece, self.data = self.data[:most], self.data[most:]
        return piece


def _reader(folder: str, payloads: bool):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([
            ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
            ("refers_to", pa.int64()), ("chunk_no", pa.int32()), ("is_last", pa.bool_()), ("payload", pa.binary()),
            ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                member = _Member(stream)
                while (warc := member.head()) is not None:
                    http = member.head()
                    left, digest, seen, number = int(warc["content-length"]) - int(http["length"]), hashlib.sha1(), 0, 0
                    stated = warc["warc-payload-digest"].removeprefix("sha1:")
                    while True:
                        piece = member.take(min(left, CHUNK)) if left else b""
                        left, seen = left - len(piece), seen + len(piece)
                        digest.update(piece)
                        so_far = base32_digest(digest.digest())
                        if not left and warc["warc-type"] == "response" and so_far != stated:
                            raise ValueError(f"{warc['warc-record-id']} in {path} has another digest than stated")
                        url = warc.get("warc-target-uri")
                        rows.append((warc["warc-record-id"], _number(warc["warc-record-id"]), unquote(url) if url else url,
                                     warc["warc-type"], _number(warc.get("warc-refers-to")), number, not left,
                                     piece if payloads else None, seen, so_far, int(http["content-length"]), stated))
                        number, held = number + 1, held + len(piece) * payloads
                        if held > 1 << 23 or len(rows) >= 5000:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)
                            rows, held = [], 0
                        if not left:
                            break
                    end = b""
                    while len(end) < 4:
                        end += member.take(4 - len(end))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)

    return read


def read_archives(archives: DataFrame, workspace: Workspace, payloads: bool = True) -> DataFrame:
    """The chunk table of the archives that write_archives returned.

    One row for each piece of a record, with the bytes and the digest up to and
    including it.  Digests are compared with those in the headers.  Without
    payloads that column is NULL.
    """
    # A number of its own keeps Spark from merging the few small rows into one task.
    return archives.select("path").repartition(archives.count() or 1).mapInArrow(_reader(workspace.folder, payloads), CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as found in web archives written from the pages table."""
    workspace = Workspace(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), workspace)
    return read_archives(archives, workspace, payloads=False).where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
