"""Mine hard negatives: for an anchor and each of its nearest rows of the same label, the rows
of other labels that score somewhat lower.

Scores are inner products of whole-number vectors, so they are exact and ties are real. The
anchors are compared with all rows in a grid of blocks, in two passes: the first finds each
anchor's positives, the second the best rows within the score window of each positive. A block
keeps only rows that can still be among the first, so the shuffle carries a few candidates for
each anchor and block, whatever the number of rows.

The candidates' scores are then packed into keys (anchor, descending score, id) and sorted on
the way to their partitions. One pass over the sorted keys opens a window at each positive and
emits the negatives that fall into it; no anchor is ever held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm import vectors

POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95  # per cent of the positive's score

BLOCK_BYTES = 32 << 20  # of the anchors that one task compares with its rows
ANCHORS, ROWS = 256, 4096  # compared at once
NONE = np.iinfo(np.int64).min


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, in floats where these hold every partial sum."""
    longest = [np.square(x, dtype=float).sum(1).max() for x in (a, b)]
    bound = np.sqrt(longest[0] * longest[1])
    kind = np.float32 if bound < 1 << 23 else np.float64 if bound < 1 << 52 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _highest(found: np.ndarray, most: int) -> np.ndarray:
    """Of rows (slot, score, id): the `most` with the highest scores in each slot, smaller ids first."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    return found[np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0]) < most]


class _Anchors:
    """Some anchors, and the best rows met so far in each of their windows."""

    def __init__(self, table: pa.RecordBatch, width: int, most: int, low: int, high: int):
        self.ids, self.labels, self.most = table.column("id").to_numpy(), table.column("label"), most
        self.vectors = vectors.matrix(table.column("x"), width)
        positives = table.column("positives")
        self.same = positives.null_count > 0
        if self.same:  # one window without limits
            self.low = np.full((len(self.ids), 1), NONE + 1)
            self.high = np.full((len(self.ids), 1), np.iinfo(np.int64).max)
        else:
            count = positives.value_lengths().to_numpy()
            there = np.arange(count.max())[None] < count[:, None]
            self.low, self.high = np.ones(there.shape, np.int64), np.zeros(there.shape, np.int64)  # empty
            hundreds, rest = np.divmod(positives.flatten().to_numpy(), 100)  # low * score may exceed a long
            self.low[there], self.high[there] = hundreds * low - (-rest * low // 100), hundreds * high + rest * high // 100
        self.found = np.zeros((0, 3), np.int64)
        self.bar = np.full(self.low.shape, NONE + 1)

    def meet(self, rows: pa.RecordBatch, x: np.ndarray) -> None:
        """Take in the rows that are among the best of a window so far."""
        scores = _scores(self.vectors, x)
        ids = rows.column("id").to_numpy()
        codes = pa.concat_arrays([self.labels, rows.column("label")]).dictionary_encode().indices.to_numpy()
        fits = codes[: len(self.ids), None] == codes[None, len(self.ids) :]
        fits = fits & (self.ids[:, None] != ids) if self.same else ~fits
        new = [self.found]
        for k in range(self.low.shape[1]):
            inside = np.where(fits & (scores >= np.maximum(self.low[:, k], self.bar[:, k])[:, None]) & (scores <= self.high[:, k, None]), scores, NONE)
            if len(ids) > self.most:
                least = np.partition(inside, len(ids) - self.most, axis=1)[:, len(ids) - self.most]
                a, b = np.nonzero(inside >= np.maximum(least, NONE + 1)[:, None])
            else:
                a, b = np.nonzero(inside > NONE)
            new.append(np.stack([a * self.low.shape[1] + k, inside[a, b], ids[b]], axis=1))
        self.found = _highest(np.concatenate(new), self.most)
        last = self.found[self.most - 1 :][self.found[self.most - 1 :, 0] == self.found[: len(self.found) - self.most + 1, 0]]
        self.bar.reshape(-1)[last[:, 0]] = last[:, 1]

    def candidates(self) -> pa.RecordBatch:
        """What was found, once for each anchor and row."""
        anchor = self.ids[self.found[:, 0] // self.low.shape[1]]
        found = np.unique(np.stack([anchor, self.found[:, 1], self.found[:, 2]], axis=1), axis=0)
        return pa.record_batch({"anchor": found[:, 0], "score": found[:, 1], "id": found[:, 2]})


def _search(batches: Iterator[pa.RecordBatch], width: int, most: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Compare the anchors of a partition, which come first, with the rows that follow.

    Anchors without known positives look for them; the others look for negatives.
    """
    parts, blocks = [], []
    for batch in batches:
        n = batch.column("is_anchor").true_count
        if n:
            parts.append(batch.slice(0, n))
        for k in range(n, batch.num_rows, ROWS):
            if parts:
                table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                blocks, parts = [_Anchors(table.slice(i, ANCHORS), width, most, low, high) for i in range(0, table.num_rows, ANCHORS)], []
            rows = batch.slice(k, ROWS)
            x = vectors.matrix(rows.column("x"), width)
            for block in blocks:
                block.meet(rows, x)
    for block in blocks:
        yield block.candidates()


def _compare(rows: DataFrame, anchors: DataFrame, blocks: int, stripes: int, width: int, most: int, low: int, high: int) -> DataFrame:
    """(anchor, score, id) of the best rows in each cell of the grid anchors x rows."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)) * stripes
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("*", every(blocks).alias("b")).select(
        F.lit(False).alias("is_anchor"), "id", "label", "x", F.lit(None).cast("array<long>").alias("positives"),
        (F.col("b") * stripes + F.pmod(F.hash("id"), F.lit(stripes))).cast("int").alias("cell"))
    met = anchors.select("*", every(stripes).alias("s")).select(
        F.lit(True).alias("is_anchor"), "id", "label", "x", "positives", (block + F.col("s")).cast("int").alias("cell"))
    cells = met.unionByName(dealt).repartitionById(blocks * stripes, "cell").sortWithinPartitions(F.desc("is_anchor")).drop("cell")
    search = partial(_search, width=width, most=most, low=low, high=high)
    return cells.mapInArrow(search, "anchor long, score long, id long")


def _mined(keys: Iterator[tuple[tuple[int, int, bool, int], None]], most: int, low: int, high: int) -> Iterator[tuple[int, ...]]:
    """Read sorted keys: a positive opens a window, and negatives fall into those that are open."""
    at, windows = None, []
    for (anchor, minus, negative, row), _ in keys:
        if anchor != at:
            at, windows = anchor, []
        if not negative:
            windows.append([row, -minus, 0])
            continue
        for window in windows:
            positive, score, rank = window
            if rank < most and low * score <= -100 * minus <= high * score:
                window[2] += 1
                yield anchor, positive, rank + 1, row, score, -minus


def mine(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", *,
    positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    `vector` holds whole numbers and `key` a whole number. An anchor's positives are the
    `positives` other rows of its label with the highest scores. Each gets the `negatives`
    highest-scoring rows of other labels whose scores lie between `low` and `high` per cent of
    its own (`high` at most 100). Equal scores go by the smaller id. A positive without such
    rows, and an anchor without positives, give no row.

    Rows without a key, label or vector, or with a null in the vector, take no part. Rows with
    the same key count as one: the one with the greatest label, then vector. A shorter vector
    counts as ending in zeros. Scores must fit a long.
    """
    if high > 100:
        raise ValueError("high must be at most 100, so that a positive comes before its negatives")
    there = F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, lambda c: c.isNotNull())
    rows = rows.where(there).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<long>").alias("x"), is_anchor.alias("is_anchor"))
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "x", "is_anchor")).alias("row")).select("id", "row.*").checkpoint()
    rows, width = vectors.same_width(rows, "x")
    anchors = rows.where("is_anchor")
    blocks = max(1, -(-anchors.count() * 8 * width // BLOCK_BYTES))
    stripes = max(1, -(-4 * rows.sparkSession.sparkContext.defaultParallelism // blocks))

    nearest = _compare(rows, anchors.withColumn("positives", F.lit(None).cast("array<long>")), blocks, stripes, width, positives, low, high)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = nearest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place").checkpoint()
    windows = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    lower = _compare(rows, anchors.join(windows, "id"), blocks, stripes, width, negatives, low, high)

    pairs = chosen.withColumn("negative", F.lit(False)).unionByName(lower.withColumn("negative", F.lit(True)))
    keys = pairs.rdd.map(lambda r: ((r.anchor, -r.score, r.negative, r.id), None))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = keys.repartitionAndSortWithinPartitions(parts, lambda k: hash(k[0])).mapPartitions(partial(_mined, most=negatives, low=low, high=high))
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return rows.sparkSession.createDataFrame(found, names, verifySchema=False)


def mine_embeddings(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """:func:`mine` for vectors of floats, in steps of 1/256. Those with an entry that is not finite take no part."""
    return mine(rows.where(vectors.finite(vector)).withColumn(vector, vectors.whole(vector, 256)), is_anchor, key, vector, label)
