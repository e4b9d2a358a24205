"""Write pages to WARC archives with an index, and read chosen records back by byte range.

Each record is a gzip member of its own, so it can be read without the rest of its archive. The
index says where every record lies. A reader sorts the chosen entries by archive and offset and
fetches neighbours in one request, so a few records of a large crawl cost a few short reads.

Archives are read and written through ``pyarrow.fs``: local and mounted folders, HDFS, S3 and
Google Cloud Storage. Each writing task makes archives of its own names. A task that is run
again leaves its first archive behind, but the index names only those of the run that counted.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.sources.storage import scratch_dir
from starmart.sources.tables import table_path

LEAST_SHARED = 100  # bytes of a payload from which copies refer to the first one
ARCHIVE_BYTES = 1 << 30
READ_BYTES, GAP = 4 << 20, 64 << 10  # of one request, and what it may fetch in vain between two records
BATCH_BYTES = 32 << 20  # of payloads handed on together
TASK_BYTES = 64 << 20  # of archives read by one task

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, key string, url string, digest string, record_type string"
RECORD = "key string, url string, record_type string, refers_to string, digest string, payload_bytes long, payload binary"
_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    named = [c.split() for c in columns.split(", ")]
    return pa.record_batch([pa.array(values, _TYPES[kind]) for values, (_, kind) in zip(zip(*rows), named)], [name for name, _ in named])


def _store(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _record(key: str | None, url: str | None, digest: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit that has only the headers of the response."""
    name = lambda k: f"<urn:page:{quote(k, safe='')}>"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if key is None else name(key),
        "WARC-Date": date,
        "WARC-Target-URI": url if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Append each row to an archive, and yield its entry of the index."""
    store, path = _store(folder)
    archive, out = "", None
    try:
        for batch in arrays.chunks(batches, "payload"):
            entries = []
            for row in batch.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    archive = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{path}/{archive}", compression=None)
                offset = out.tell()
                out.write(gzip.compress(_record(**row, date=date), 6, mtime=0))
                kind = "response" if row["refers_to"] is None else "revisit"
                entries.append((archive, offset, out.tell() - offset, row["key"], row["url"], row["digest"], kind))
            yield _batch(entries, INDEX)
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for every page into archives under `folder`, and return their index.

    The index is stored in ``folder/index``: archive, offset, length, key, url, digest (SHA-256
    of the payload) and record_type. Of pages with equal payloads of at least 100 bytes, the one
    with the smallest key is a ``response`` with the payload; the others are ``revisit`` records
    that refer to it.

    A null payload counts as empty, a null url is left out of the record. Rows that repeat the
    smallest key are responses too, and so are copies among which no row has a key. A null key
    counts as larger than any other.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.sha2(body, 256).alias("digest"), body.alias("payload"))
    first = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    later = F.col("key").isNull() | (F.col("key") > F.col("first"))
    records = rows.join(first.where("copies > 1").drop("copies"), "digest", "left").select(
        F.col("key").cast("string").alias("key"), "url", "digest", "payload", F.when(later, F.col("first")).cast("string").alias("refers_to"))

    store, path = _store(folder)
    store.create_dir(f"{path}/archives", recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.mapInArrow(partial(_write, folder=f"{folder}/archives", date=date), INDEX).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the archives under a folder."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def requests(entries: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Gather sorted (archive, offset, length) into groups that one read fetches."""
    group: list[tuple[str, int, int]] = []
    for entry in entries:
        if group:
            (archive, start, _), (_, last, length) = group[0], group[-1]
            if entry[0] != archive or entry[1] - last - length > GAP or entry[1] + entry[2] - start > READ_BYTES:
                yield group
                group = []
        group.append(entry)
    if group:
        yield group


def _parsed(record: bytes) -> tuple:
    """The columns of RECORD from the bytes of one record."""
    fields, _, rest = record.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in fields.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(named["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    key = lambda x: unquote(x[len("<urn:page:") : -1]) if x and x.startswith("<urn:page:") else None
    kind = named["WARC-Type"]
    return (key(named["WARC-Record-ID"]), named.get("WARC-Target-URI"), kind, key(named.get("WARC-Refers-To")),
            named["WARC-Payload-Digest"].removeprefix("sha256:"), size, payload if kind == "response" else None)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = _store(folder)
    entries = ((r["archive"], r["offset"], r["length"]) for batch in batches for r in batch.to_pylist())
    name, archive = None, None
    for group in requests(entries):
        if group[0][0] != name:
            name = group[0][0]
            archive = store.open_input_file(f"{path}/{name}")
        start = group[0][1]
        data = archive.read_at(group[-1][1] + group[-1][2] - start, start)
        found, size = [], 0
        for _, offset, length in group:
            found.append(_parsed(gzip.decompress(data[offset - start : offset - start + length])))
            size += len(found[-1][-1] or b"")
            if size > BATCH_BYTES:
                yield _batch(found, RECORD)
                found, size = [], 0
        if found:
            yield _batch(found, RECORD)


def read_records(chosen: DataFrame, folder: str) -> DataFrame:
    """(key, url, record_type, refers_to, digest, payload_bytes, payload) of chosen index entries.

    `chosen` is the index of `folder` after any filter. A revisit has no payload; its size is that
    of the payload it stands for. An entry that occurs twice is read twice.
    """
    # The entries are small and what they stand for is not, so the number of tasks follows the latter.
    size = chosen.agg(F.sum("length")).first()[0] or 0
    tasks = max(chosen.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    piece = F.floor(F.col("offset") / (2 * READ_BYTES))
    sorted_entries = chosen.select("archive", "offset", "length").repartition(tasks, "archive", piece).sortWithinPartitions("archive", "offset")
    return sorted_entries.mapInArrow(partial(_read, folder=f"{folder}/archives"), RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read every record back and say what it holds."""
    folder = scratch_dir(spark, "web_archive")
    index = write_archives(spark.read.parquet(table_path(root, "pages")), folder)
    payload = F.col("payload")
    return read_records(index, folder).select(
        F.col("key").cast("long").alias("page_id"),
        F.coalesce(F.octet_length(payload), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )
