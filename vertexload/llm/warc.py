"""Writing web archives and reading them back in parallel.

Archives are WARC 1.1 files in which every record is a gzip member of its own.
That makes them splittable: a task that gets a byte range looks for the bytes
that open a gzip member, takes a place as a record's start only if a WARC
header decompresses from it, and owns the records that start in its range.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
MOST_TASKS = 50_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_RECORD_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_WRITTEN = "path string, bytes long, records long"


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark itself would use for it."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri)))


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest ``page_id`` is the response and the others revisit it.
    Rows that repeat that ``page_id``, and rows without one, stay responses.
    A NULL payload counts as empty.
    """
    pages = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("payload_digest", F.sha2("html", 256))
    first = (
        pages.where(F.octet_length("html") >= least_bytes).groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    revisit = F.col("page_id") > F.col("refers_to")
    return pages.join(first, "payload_digest", "left").withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to": F.when(revisit, F.col("refers_to")),
    })


def _lines(**headers: object) -> bytes:
    return "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in headers.items() if v is not None).encode()


def _record(page_id: int | None, url: str | None, html: str, digest: str, kind: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode("utf-8", "surrogatepass")
    http = b"HTTP/1.1 200 OK\r\n" + _lines(Content_Type="text/html; charset=utf-8", Content_Length=len(payload)) + b"\r\n"
    block = http if kind == "revisit" else http + payload
    head = b"WARC/1.1\r\n" + _lines(
        WARC_Type=kind, WARC_Record_ID=f"<urn:page:{'' if page_id is None else page_id}>", WARC_Date=date,
        WARC_Target_URI=None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        WARC_Refers_To=None if refers_to is None else f"<urn:page:{refers_to}>", WARC_Profile=REVISIT_PROFILE if kind == "revisit" else None,
        WARC_Payload_Digest=f"sha256:{digest}", Content_Type="application/http;msgtype=response", Content_Length=len(block),
    )
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head + b"\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages of :func:`mark_revisits` to new archives in ``folder``,
    one per task, and return a table of them: path, bytes, records.

    The table is kept in ``folder`` too. It lists the archives of the tasks that
    succeeded; what a lost or repeated task wrote is in no listed archive.
    """
    spark = pages.sparkSession
    uri = full_uri(spark, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, written, records, out = f"{uri}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for lo in range(0, len(batch), 100):
                for row in zip(*(c.to_pylist() for c in batch.slice(lo, 100).columns), strict=True):
                    if out is None:
                        store, place = _store(path)
                        store.create_dir(place.rpartition("/")[0], recursive=True)
                        out = store.open_output_stream(place, compression=None)  # records are compressed one by one
                    data = _record(*row, date)
                    out.write(data)
                    written, records = written + len(data), records + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [written], "records": [records]})

    columns = pages.select("page_id", "url", "html", "payload_digest", "record_type", "refers_to")
    columns.mapInArrow(write, _WRITTEN).write.parquet(f"{folder}/written")
    return spark.read.schema(_WRITTEN).parquet(f"{folder}/written")


def member_at(source: pa.NativeFile, at: int, size: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and the place after it, or None
    if no whole member with a WARC header starts there."""
    inflate, parts, have = zlib.decompressobj(31), [], 0
    source.seek(at)
    while not inflate.eof:
        data = source.read(16 << 10 if not parts else READ_BYTES)
        if not data:
            return None
        at += len(data)
        try:
            parts.append(inflate.decompress(data))
        except zlib.error:
            return None
        have += len(parts[-1])
        if have >= 7 and not b"".join(parts[:2])[:7].startswith(b"WARC/1."):
            return None
    return (b"".join(parts), at - len(inflate.unused_data)) if have >= 7 else None


def records_in(source: pa.NativeFile, lo: int, hi: int, size: int) -> Iterator[bytes]:
    """The records that start in bytes ``lo`` to ``hi`` of an archive."""
    while lo < min(hi, size):
        if found := member_at(source, lo, size):
            yield found[0]
            lo = found[1]
            continue
        # not at a record: go on to the next place that looks like one
        step = 1
        while lo + step < hi:
            source.seek(lo + step)
            data = source.read(min(READ_BYTES, hi - lo - step) + len(MAGIC) - 1)
            if (next_at := data.find(MAGIC)) >= 0:
                step += next_at
                break
            step += max(1, len(data) - len(MAGIC) + 1)
        lo += step


def parsed(record: bytes) -> dict[str, object]:
    head, _, block = record.partition(b"\r\n\r\n")
    at = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = block[: int(at["content-length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M)
    return {
        "record_id": at.get("warc-record-id", "").strip("<>"), "record_type": at.get("warc-type"), "url": at.get("warc-target-uri"),
        "refers_to": at["warc-refers-to"].strip("<>") if "warc-refers-to" in at else None, "payload_digest": at.get("warc-payload-digest"),
        "payload_bytes": int(length[1]) if length else None, "payload": None if at.get("warc-type") == "revisit" else payload,
    }


def read_archives(archives: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Every record of the archives listed in ``path`` and ``bytes``.

    Each file is read in ranges of ``range_bytes``, by as many tasks, up to
    ``MOST_TASKS``; beyond that a task reads several.
    ``payload`` is NULL for revisits; ``payload_bytes`` is the length that the
    archived response declared.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, place = _store(row["path"])
                rows, held = [], 0
                with store.open_input_file(place) as source:
                    for record in records_in(source, row["lo"], row["lo"] + range_bytes, row["bytes"]):
                        rows.append(parsed(record))
                        held += len(record)
                        if held >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("lo"))
    # An explicit number: left to itself, Spark merges so short a list into one task.
    return ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS)).mapInArrow(read, _RECORD)
