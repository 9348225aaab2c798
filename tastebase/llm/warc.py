"""Web pages as WARC archives: a deterministic, sharded writer, and a reader.

A page's shard follows from its id alone, so equal tables give equal files,
and new pages only touch the shards of their own ids.  A task sorts the pages
of its shards by id, compresses each record as a gzip member of its own and
starts a new file when the next record would pass the size limit.  Headers,
record ids and digests are made anew from the payload; no clock, host name or
attempt number enters a file.

A file is written under a temporary name and renamed when complete.  It counts
only once the manifest, written last, names it.  A task that is run again
replaces its files by equal ones.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebase.llm.base import saved

PAGES_PER_SHARD = 2048
FILE_BYTES = 64 * 2**20       # compressed
RECORD_DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 2**20
_MANIFEST = "file string, shard long, records long, bytes long, sha256 string"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def payload_digest(html: Column) -> Column:
    """Hex SHA-1 of the payload, the page's text in UTF-8; a null page has an empty payload."""
    return F.sha1(F.coalesce(html, F.lit("")).cast("binary"))


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``original``: for a repeated payload the smallest page id that has it, else null.

    Pages that share the smallest id, or whose group has no ids, stay originals.
    """
    narrow = pages.select("page_id", payload_digest(F.col("html")).alias("digest"))
    first = (narrow.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
             .where("n > 1 and original is not null").select("digest", "original"))
    # Saved, so that both sides of the join are shuffled and a payload that
    # many pages share can be split over tasks.
    first = saved(first, "repeated-payloads")
    pages = pages.select("page_id", "url", "html", payload_digest(F.col("html")).alias("digest"))
    repeated = ~F.col("page_id").eqNullSafe(F.col("original"))
    return (pages.join(first, "digest", "left")
            .select("page_id", "url", "html", F.when(repeated, F.col("original")).alias("original")))


def _record_urn(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def warc_record(page_id: int | None, url: str | None, html: str | None, original: int | None) -> bytes:
    """One response or revisit record, uncompressed.

    A revisit carries the HTTP headers only; their Content-Length is that of
    the full payload.
    """
    payload = (html or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if original is None else http
    target = "".join(c for c in url or "about:blank" if c >= " ")
    headers = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<{_record_urn(page_id, digest)}>"),
        ("WARC-Date", RECORD_DATE),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
        *([("Page-ID", page_id)] if page_id is not None else []),
        *([("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<{_record_urn(original, digest)}>"),
           ("Refers-To-Page-ID", original)] if original is not None else []),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def _gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip header without name and time
    return packer.compress(record) + packer.flush()


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The store of a path or URI, and the path in it."""
    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


class _ShardFiles:
    """Writes the members of one shard into files of bounded size."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.fs, self.folder = filesystem(folder)
        self.shard, self.limit, self.number, self.out = shard, limit, 0, None

    def add(self, member: bytes) -> Iterator[tuple]:
        if self.out and self.size + len(member) > self.limit:
            yield self.close()
        if not self.out:
            self.name = f"pages-{self.shard}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.fs.open_output_stream(self.temporary, compression=None)
            self.records, self.size, self.sha = 0, 0, hashlib.sha256()
        self.out.write(member)
        self.sha.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)

    def close(self) -> tuple:
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        self.out, self.number = None, self.number + 1
        return self.name, self.shard, self.records, self.size, self.sha.hexdigest()


def write_archives(pages: DataFrame, folder: str, pages_per_shard: int = PAGES_PER_SHARD,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all pages below ``folder``, a new folder on storage that all executors share; return the manifest.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Pages without id are
    dealt to shards of their own by their content.
    """
    fs, path = filesystem(folder)
    fs.create_dir(f"{path}/archives", recursive=True)
    by_content = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(64))
    shard = F.coalesce(F.floor(F.col("page_id") / pages_per_shard), by_content)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = None
        for batch in batches:
            done = []
            for shard, page_id, url, html, original in batch.itertuples(index=False):
                if files is None or files.shard != shard:
                    done += [files.close()] if files else []
                    files = _ShardFiles(f"{folder}/archives", int(shard), file_bytes)
                ids = [None if pd.isna(x) else int(x) for x in (page_id, original)]
                done += files.add(_gzip_member(warc_record(ids[0], url, html, ids[1])))
            yield pd.DataFrame(done, columns=["file", "shard", "records", "bytes", "sha256"])
        if files:
            yield pd.DataFrame([files.close()], columns=["file", "shard", "records", "bytes", "sha256"])

    # Ids travel as text: pandas would turn a column with nulls into doubles.
    rows = (with_originals(pages).withColumn("shard", shard).repartition("shard")
            .sortWithinPartitions("shard", "page_id", "url", "html")
            .select("shard", F.col("page_id").cast("string"), "url", "html", F.col("original").cast("string")))
    rows.mapInPandas(write, _MANIFEST).write.parquet(f"{folder}/manifest.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/manifest.parquet")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise ValueError("the archive ends inside a record")
    return data


class _Members(io.RawIOBase):
    """The decompressed bytes of all gzip members of a file, in bounded steps."""

    def __init__(self, file: BinaryIO):
        self.file, self.rest, self.unpack = file, b"", zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self.unpack.eof:
                self.rest, self.unpack = self.unpack.unused_data or self.rest, zlib.decompressobj(31)
            self.rest = self.rest or self.file.read(_READ)
            if not self.rest:
                return 0
            data = self.unpack.decompress(self.rest, len(buffer))
            self.rest = self.unpack.unconsumed_tail if not self.unpack.eof else b""
            if data:
                buffer[:len(data)] = data
                return len(data)


def read_records(file: BinaryIO, with_payload: bool) -> Iterator[tuple]:
    """The records of one archive; digests and sizes of responses are computed from what is stored."""
    stream = io.BufferedReader(_Members(file), _READ)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError("not at the start of a record")
        head = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in iter(stream.readline, b"\r\n"))
        block = _read_exactly(stream, int(head["Content-Length"]))
        _read_exactly(stream, 4)
        http, _, payload = block.partition(b"\r\n\r\n")
        response = head["WARC-Type"] == "response"
        size = len(payload) if response else int(http.rpartition(b"Content-Length: ")[2])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else head["WARC-Payload-Digest"][5:]
        if head["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
        ids = [int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page-ID")]
        yield ids[0], size, digest, head["WARC-Type"], ids[1], head["WARC-Target-URI"], payload if with_payload else None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """All records of the archives that the manifest in ``folder`` names, a file per task at a time.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``url`` and ``payload`` (null unless asked
    for, and for revisits empty).
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = filesystem(f"{folder}/archives")
        names = [x.split()[0] for x in _RECORDS.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with fs.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for row in read_records(file, with_payload):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if len(rows) == 5000 or held > 32 * _READ:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    files = spark.read.parquet(f"{folder}/manifest.parquet").select("file")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file").mapInPandas(read, _RECORDS)
