"""Web archives (WARC) in which repeated payloads are stored once.

Only headers, a digest and a length per page, are shuffled to find pages with
equal payloads. The newest page keeps the payload as a response record; the
others become revisit records that refer to it. Each task then writes its pages
to archive files with fresh headers, one gzip member per record.

Files are written under a temporary name and moved once complete. Their names
follow from the partition, so a task that runs twice replaces its own files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import saved
from encore.session import fresh_dir

FILE_BYTES = 1 << 26  # an archive file is closed once it is this long
LEAST_BYTES = 1000  # smaller payloads are not worth a reference
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, uri string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _page(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        **({} if refers_to is None else {"WARC-Profile": PROFILE, "WARC-Refers-To": _page(refers_to)}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of every record in an archive file."""
    file = gzip.GzipFile(fileobj=io.BytesIO(archive))

    def header(lines: io.BufferedIOBase) -> dict[str, str]:
        found = {}
        while (line := lines.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            found[name] = value
        return found

    while first := file.readline():
        if not first.strip():
            continue
        own = header(file)
        block = io.BytesIO(file.read(int(own["Content-Length"])))
        block.readline()
        yield own, header(block), block.read()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url",
                   payload_column: str = "html", date: str | None = None) -> DataFrame:
    """Write every page to an archive below ``folder`` (a path or URI that all executors reach).

    Returns one row per file: (file, records). Of pages with equal payloads of at
    least ``LEAST_BYTES`` bytes, the one with the largest id is the response.
    A NULL payload is empty. Pages that repeat both the largest id and its payload
    are responses too; pages without an id refer to others but are never referred to.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(payload_column), F.lit(""))
    pages = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(uri_column).alias("uri"),
                         html.alias("payload"), F.sha1(html.cast("binary")).alias("digest"))
    originals = (pages.where(F.octet_length("payload") >= LEAST_BYTES).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                 .where("copies > 1 AND original IS NOT NULL").select("digest", "original"))
    placed = (pages.join(saved(originals, "originals"), "digest", "left")
              .select("page_id", "uri", "payload", "digest",
                      F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to")))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        context, done, out, count = TaskContext.get(), [], None, 0

        def close() -> None:
            out.close()
            name = f"{root}/part-{context.partitionId():06d}-{len(done):04d}.warc.gz"
            store.move(draft, name)
            done.append((name, count))

        for batch in batches:
            for page in zip(*(batch.column(i) for i in range(5))):
                page_id, uri, payload, digest, refers_to = (x.as_py() for x in page)
                if out is None:
                    draft, count = f"{root}/_draft-{context.taskAttemptId()}-{len(done)}", 0
                    out = store.open_output_stream(draft)
                out.write(gzip.compress(record(page_id, uri, payload.encode(), digest, refers_to, date), 3, mtime=0))
                count += 1
                if out.tell() >= FILE_BYTES:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], ["file", "records"])

    return saved(placed.mapInArrow(write, "file string, records long"), "files")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record below ``folder``; length and digest of a response come from the payload itself."""

    def page(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for warc, http, payload in records(archive.as_py()):
                    whole = warc["WARC-Type"] == "response"
                    rows.append({
                        "page_id": page(warc["WARC-Record-ID"]), "uri": warc["WARC-Target-URI"], "record_type": warc["WARC-Type"],
                        "refers_to": page(warc.get("WARC-Refers-To")),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if whole else
                        base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
                        "payload_bytes": len(payload) if whole else int(http["Content-Length"])})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                        ("page_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives and list the records read back from them."""
    folder = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
