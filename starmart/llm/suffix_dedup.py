"""Remove every byte of text that repeats elsewhere over 200 bytes or more, by sorted suffixes.

Suffixes are sorted where a repeat must show: of any 200 bytes, the place whose 48-byte gram
has the least hash (an anchor, about one byte in 80). Equal stretches have equal anchors.
Anchors whose gram occurs once are dropped, and for the others the suffix and the text before
it are sent on, 200 and 152 bytes at most.

Spark samples splitters and range-partitions the suffixes by their leading gram. Each bucket
sorts its own by multikey quicksort, eight bytes to a character, and compares neighbours. As
suffixes with the same gram never part, no repeat straddles the boundary between two buckets.

A gram that occurs more than HOT times would fill one bucket. Windows around such anchors are
hashed one by one and counted instead, which combines on the map side and gives the same spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.distinct_texts import distinct_texts, keyed
from starmart.sources.tables import table_path

LENGTH = 200
GRAM = 48
BEFORE = LENGTH - GRAM
HOT = 50_000
BUCKET = 250_000  # suffixes, about 90 MB


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text: hash of the gram, text and first byte."""
    for batch in arrays.chunks(batches):
        data, offsets = arrays.flat(batch.column("text"))
        rolled = arrays.byte_windows(data, GRAM)
        place = arrays.minimizers(rolled, BEFORE + 1)
        row = np.searchsorted(offsets, place, "right") - 1
        inside = place + GRAM <= offsets[row + 1]
        place, row = place[inside], row[inside]
        yield pa.record_batch({
            "gram": rolled[place].view(np.int64),
            "text_key": batch.column("text_key").to_numpy(zero_copy_only=False)[row],
            "at": (place - offsets[row]).astype(np.int32),
        })


def _places(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in the flat bytes of every spot of a batch."""
    spots = batch.column("spots")
    row = np.repeat(np.arange(batch.num_rows), spots.value_lengths().to_numpy(zero_copy_only=False))
    return row, spots.flatten().to_numpy(zero_copy_only=False) + offsets[row]


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as one binary column."""
    sizes = ends - starts
    at = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data[index])])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every repeated anchor, the text from it on and the reversed text before it."""
    for batch in arrays.chunks(batches):
        data, offsets = arrays.flat(batch.column("text"))
        row, place = _places(batch, offsets)
        back = len(data) - place
        for part in np.array_split(np.arange(len(place)), len(place) // 20_000 + 1):
            r, p, b = row[part], place[part], back[part]
            yield pa.record_batch({
                "suffix": _slices(data, p, np.minimum(p + LENGTH, offsets[r + 1])),
                "before": _slices(data[::-1], b, np.minimum(b + BEFORE, len(data) - offsets[r])),
                "text_key": batch.column("text_key").take(pa.array(r)),
                "at": (p - offsets[r]).astype(np.int32),
            })


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows padded with zeros, and their lengths."""
    data, offsets = arrays.flat(column)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), width), np.uint8)
    out[np.arange(width) < sizes[:, None]] = data
    return out, sizes


def multikey_quicksort(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order of padded byte strings: sort by one 8-byte character, then each tied part by the next."""
    characters = rows.view(">u8")
    order = np.arange(len(rows))
    group = np.zeros(len(rows), np.int64)
    tied = order.copy()
    for depth in range(characters.shape[1] + 1):
        part = order[tied]
        key = characters[part, depth].astype(np.uint64) if depth < characters.shape[1] else sizes[part].astype(np.uint64)
        by = np.lexsort((key, group[tied]))
        order[tied], key = part[by], key[by]
        new = np.append(True, (key[1:] != key[:-1]) | (group[tied][1:] != group[tied][:-1]))
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        same = ~new[1:]
        tied = tied[np.append(same, False) | np.append(False, same)]
        if not len(tied):
            break
    return order


def _common(rows: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of rows a and b, pair by pair."""
    out = np.minimum(sizes[a], sizes[b])
    for part in np.array_split(np.arange(len(a)), len(a) // 50_000 + 1):
        differs = rows[a[part]] != rows[b[part]]
        found = differs.any(axis=1)
        out[part[found]] = np.minimum(out[part[found]], differs[found].argmax(axis=1))
    return out


def repeat_reach(suffix: pa.Array, before: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeats of 200 bytes or more around each anchor reach back and forward; 0, 0 if none.

    In sorted order, suffixes that share r bytes stand together. Such a run is looked at once
    for every r at which it comes together: its members are sorted by the text before them,
    where the best partner is a neighbour. With l bytes in common there, l + r bytes repeat.
    """
    ahead, ahead_sizes = _matrix(suffix, LENGTH)
    back, back_sizes = _matrix(before, BEFORE)
    order = multikey_quicksort(ahead, ahead_sizes)
    rank = np.empty(len(order), np.int64)
    rank[multikey_quicksort(back, back_sizes)] = np.arange(len(order))
    shared = _common(ahead, ahead_sizes, order[:-1], order[1:])
    reach = np.zeros((2, len(order)), np.int64)
    for r in np.unique(shared[shared >= GRAM])[::-1]:
        run = np.cumsum(np.append(False, shared < r))
        joined = np.zeros(run[-1] + 1, bool)
        joined[run[1:][shared == r]] = True
        places = np.flatnonzero(joined[run])
        members, runs = order[places], run[places]
        by = np.lexsort((rank[members], runs))
        members, runs = members[by], runs[by]
        same = np.where(runs[1:] == runs[:-1], _common(back, back_sizes, members[:-1], members[1:]), -1)
        best = np.maximum(np.append(same, -1), np.append(-1, same))
        good = best + r >= LENGTH
        reach[0, members[good]] = np.maximum(reach[0, members[good]], best[good])
        reach[1, members[good]] = np.maximum(reach[1, members[good]], r)
    return reach[0], reach[1]


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows in one batch; its byte columns may hold more than 2 GiB."""
    table = pa.Table.from_batches(batches)
    wide = pa.schema([field.with_type(pa.large_binary()) if pa.types.is_binary(field.type) else field for field in table.schema])
    return table.cast(wide).combine_chunks().to_batches()[0]


def _sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated spans around the anchors of one bucket."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    batch = _joined(held)
    back, forward = repeat_reach(batch.column("suffix"), batch.column("before"))
    found = np.flatnonzero(forward)
    at = batch.column("at").to_numpy(zero_copy_only=False)[found]
    yield pa.record_batch({
        "text_key": batch.column("text_key").take(pa.array(found)),
        "start": (at - back[found]).astype(np.int32), "end": (at + forward[found]).astype(np.int32),
    })


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every 200-byte window that holds one of the given anchors."""
    for batch in arrays.chunks(batches):
        data, offsets = arrays.flat(batch.column("text"))
        row, place = _places(batch, offsets)
        near = arrays.covered(np.maximum(place - BEFORE, offsets[row]), place + 1, len(data))
        at = np.flatnonzero(near)
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + LENGTH <= offsets[row + 1]
        at, row = at[inside], row[inside]
        yield pa.record_batch({
            "window": arrays.byte_windows(data, LENGTH)[at].view(np.int64),
            "check": arrays.byte_windows(data[::-1], LENGTH)[len(data) - LENGTH - at].view(np.int64),
            "text_key": batch.column("text_key").take(pa.array(row)),
            "start": (at - offsets[row]).astype(np.int32),
        })


def _cut(digest: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take the spans out of each text; a text that several documents have goes whole."""
        for batch in arrays.chunks(batches):
            data, offsets = arrays.flat(batch.column("text"))
            sizes = np.diff(offsets)
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            each = spans.flatten()
            starts, ends = (each.field(i).to_numpy(zero_copy_only=False) + offsets[row] for i in (0, 1))
            copied = np.flatnonzero((batch.column("copies").to_numpy(zero_copy_only=False) > 1) & (sizes >= LENGTH))
            gone = arrays.covered(np.append(starts, offsets[copied]), np.append(ends, offsets[copied + 1]), len(data))
            first = gone & ~np.append(False, gone[:-1])[: len(gone)]
            first[offsets[:-1][sizes > 0]] = gone[offsets[:-1][sizes > 0]]
            before = np.concatenate([[0], np.cumsum(gone)])[offsets]
            left = data[~gone]
            at = offsets - before
            parts = [left[a:b].tobytes() for a, b in zip(at, at[1:])]
            yield pa.record_batch({
                "text_key": batch.column("text_key"), "n_bytes": sizes, "n_removed": np.diff(before),
                "n_spans": np.diff(np.concatenate([[0], np.cumsum(first)])[offsets]),
                "kept": pa.array([hashlib.sha256(x).hexdigest().encode() for x in parts] if digest else parts, pa.binary()),
            })

    return cut


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", digest: bool = False, hot: int = HOT) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every document.

    A byte of the UTF-8 text goes when it lies in 200 bytes that also start anywhere else, in the
    same document or another; matches end with their document, and are judged on the texts as
    given. ``kept`` holds the remaining bytes, or their SHA-256 in hex if `digest`; a cut may
    fall inside a character.

    Ids only pass through, so they may be null or repeated; repeated rows are copies of each
    other and go. Null and empty texts, and texts under 200 bytes, stay as they are.
    """
    rows = keyed(documents, key, text)
    texts = distinct_texts(rows)
    anchors = texts.mapInArrow(_anchors, "gram long, text_key long, at int")
    counts = anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    spots = anchors.join(counts, "gram").groupBy("text_key").agg(
        F.collect_list(F.when(F.col("n") <= hot, F.col("at"))).alias("few"), F.collect_list(F.when(F.col("n") > hot, F.col("at"))).alias("many")
    )
    near = texts.join(spots, "text_key")
    suffixes = near.where(F.size("few") > 0).select(*texts.columns, F.col("few").alias("spots")).mapInArrow(_suffixes, "suffix binary, before binary, text_key long, at int")
    # The text has an anchor in about 77 bytes. A fixed number of buckets is not joined again by compressed size.
    n_bytes = documents.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    buckets = max(documents.sparkSession.sparkContext.defaultParallelism, 2 * n_bytes // (BEFORE + 2) // BUCKET + 1)
    spans = suffixes.repartitionByRange(buckets, F.substring("suffix", 1, GRAM)).mapInArrow(_sorted_spans, "text_key long, start int, end int")
    windows = near.where(F.size("many") > 0).select(*texts.columns, F.col("many").alias("spots")).mapInArrow(_windows, "window long, check long, text_key long, start int")
    repeated = windows.groupBy("window", "check").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    counted = windows.join(repeated, ["window", "check"]).select("text_key", "start", (F.col("start") + LENGTH).alias("end"))
    found = spans.unionByName(counted).groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = texts.join(found, "text_key", "left").mapInArrow(_cut(digest), "text_key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return rows.select("id", "text_key").join(cut, "text_key").drop("text_key")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document occur elsewhere too, and a digest of what is left."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return remove_repeats(documents, digest=True).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.col("kept").cast("string").alias("kept_sha256")
    )
