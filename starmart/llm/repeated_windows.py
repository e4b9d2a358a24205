"""Remove passages that an earlier document already has, by Rabin-Karp window hashes.

A window is 50 consecutive words. All windows of a stretch that may repeat are hashed, counted
in Spark, and the repeated ones merge into maximal runs of removed words.

Which stretches may repeat is found first and without loss: wherever 50 words repeat, the
25-word window with the least hash among them repeats too. Only these anchors, one window in
14, are counted over the whole corpus; windows that hold no repeated anchor are unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.distinct_texts import distinct_texts, keyed
from starmart.sources.tables import table_path

WINDOW = 50
ANCHOR = 25
SHARES = 16


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text: hash, text and first word."""
    for batch in arrays.chunks(batches):
        data, offsets = arrays.flat(batch.column("text"))
        starts, ends, bounds = arrays.words(data, offsets, arrays.SPACED)
        rolled = arrays.word_windows(arrays.span_hashes(data, starts, ends), ANCHOR)
        place = arrays.minimizers(rolled, WINDOW - ANCHOR + 1)
        place = place[arrays.starts_of_windows(bounds, ANCHOR)[place]]
        row = np.searchsorted(bounds, place, "right") - 1
        yield pa.record_batch({
            "anchor": rolled[place].view(np.int64),
            "text_key": batch.column("text_key").to_numpy(zero_copy_only=False)[row],
            "at": (place - bounds[row]).astype(np.int32),
        })


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window that holds a repeated anchor, and where it starts."""
    for batch in arrays.chunks(batches):
        data, offsets = arrays.flat(batch.column("text"))
        starts, ends, bounds = arrays.words(data, offsets, arrays.SPACED)
        hashes = arrays.span_hashes(data, starts, ends)
        spots = batch.column("spots")
        at = spots.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], spots.value_lengths().to_numpy(zero_copy_only=False))
        first = np.repeat(bounds[:-1], np.diff(bounds))
        near = arrays.covered(np.maximum(at + ANCHOR - WINDOW, first[at]), at + 1, int(bounds[-1]))
        place = np.flatnonzero(near & arrays.starts_of_windows(bounds, WINDOW))
        row = np.searchsorted(bounds, place, "right") - 1
        text = batch.select(["first_id", "text_key"]).take(pa.array(row))
        yield pa.record_batch({
            "window": arrays.word_windows(hashes, WINDOW)[place].view(np.int64),
            "check": (arrays.word_windows(arrays.mix(hashes), WINDOW)[place] >> np.uint64(33)).astype(np.int32),
            "first_id": text.column("first_id"),
            "text_key": text.column("text_key"),
            "at": (place - bounds[row]).astype(np.int32),
        })


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the windows found in a text into runs, and keep the words outside them."""
    for batch in arrays.chunks(batches):
        data, offsets = arrays.flat(batch.column("text"))
        starts, ends, bounds = arrays.words(data, offsets, arrays.SPACED)
        n = np.diff(bounds)
        found = batch.column("found")
        at = found.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        gone = arrays.covered(at, at + WINDOW, int(bounds[-1]))
        removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
        yield pa.record_batch({
            "text_key": batch.column("text_key"), "first_id": batch.column("first_id"),
            "n_words": n, "n_removed": np.diff(removed), "kept": _joined(data, offsets, starts, ends, bounds, ~gone),
        })


def _joined(data, offsets, starts, ends, bounds, keep) -> pa.Array:
    """The chosen words of each text with one space between them."""
    order = np.concatenate([[0], np.cumsum(keep)])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    follows = keep & (order[:-1] > order[bounds[:-1]][row])
    space = starts[follows] - 1  # the separator before a word that follows another
    take = arrays.covered(starts[keep], ends[keep], len(data))
    take[space] = True
    spaced = data.copy()
    spaced[space] = 0x20
    at = np.concatenate([[0], np.cumsum(take)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(at), pa.py_buffer(spaced[take]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """_cut, with a digest in place of the kept words."""
    for batch in _cut(batches):
        kept = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("kept")]
        yield batch.set_column(batch.schema.get_field_index("kept"), "kept", pa.array(kept, pa.string()))


def _shared_out(windows: DataFrame) -> DataFrame:
    """Windows with a share by text.

    A common passage has as many rows of one window as there are texts with it. So windows are looked
    up in shares, and what is known of a window is copied only to the shares that hold it.
    """
    return windows.withColumn("share", F.pmod("text_key", F.lit(SHARES)).cast("int"))


def _held() -> Column:
    """The shares that hold a window, as bits."""
    return F.bit_or(F.expr("shiftleft(1, share)")).alias("held")


def _each_held() -> Column:
    """A row for each share that holds the window."""
    return F.explode(F.expr(f"filter(sequence(0, {SHARES - 1}), i -> getbit(held, i) = 1)")).alias("share")


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """(id, n_words, n_removed, kept) of every document.

    A word goes when it lies in a window that also starts in a document with a smaller id;
    ``kept`` holds the other words with one space between them, or their SHA-256 if `digest`.
    Windows are judged on the texts as given.

    Rows with the same id do not remove words from each other. A null id counts as larger than
    any other. Null and empty texts, and texts under 50 words, keep all words.
    """
    rows = keyed(documents, key, text)
    texts = distinct_texts(rows)
    anchors = _shared_out(texts.mapInArrow(_anchors, "anchor long, text_key long, at int"))
    repeated = anchors.groupBy("anchor").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"), _held()).where("a < b").select("anchor", _each_held())
    spots = anchors.join(repeated, ["anchor", "share"]).groupBy("text_key").agg(F.collect_list("at").alias("spots"))
    windows = _shared_out(texts.join(spots, "text_key").mapInArrow(_windows, f"window long, check int, first_id {rows.schema['id'].dataType.simpleString()}, text_key long, at int"))
    earliest = windows.groupBy("window", "check").agg(F.min("first_id").alias("earliest"), F.count(F.lit(1)).alias("n"), _held()).where("n > 1").select(
        "window", "check", "earliest", _each_held()
    )
    later = F.col("earliest").isNotNull() & (F.col("first_id").isNull() | (F.col("first_id") > F.col("earliest")))
    found = windows.join(earliest, ["window", "check", "share"]).where(later).groupBy("text_key").agg(F.collect_list("at").alias("found"))
    cut = texts.join(found, "text_key", "left").mapInArrow(
        _digests if digest else _cut, f"text_key long, first_id {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    )
    # All windows of a copy start in the first document with that text.
    copy = (F.col("n_words") >= WINDOW) & F.col("first_id").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first_id")))
    nothing = F.lit(hashlib.sha256(b"").hexdigest() if digest else "")
    return rows.select("id", "text_key").join(cut, "text_key").select(
        "id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"), F.when(copy, nothing).otherwise(F.col("kept")).alias("kept")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return remove_repeats(documents, digest=True).select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("kept").alias("kept_sha256"))
