"""Whiten embeddings: project them on their principal components and scale each to variance one.

The covariance comes from variances alone. For every dimension and for the sum of every pair of
dimensions, Spark adds up squares of centred whole numbers; as
Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b), the differences give all covariances. All of it is
exact, whatever the number of rows and however far the values lie from zero. Only these sums,
whose number depends on the vectors' length and not on the rows, come back to be decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import vectors
from starmart.sources.tables import table_path

COMPONENTS = 16
ROWS = 4096  # added up at once
_EXACT = pa.decimal128(38, 0)


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS):
            part = batch.slice(k, ROWS)
            yield part, vectors.matrix(part.column("x"), width)


def _fitting(x: np.ndarray, most: int) -> np.ndarray:
    """The numbers as they are if results up to `most` fit a long, else as Python's own."""
    return x if most < 1 << 63 else x.astype(object)


def _decimals(numbers: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in numbers], _EXACT)


def _totals(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The sum of each dimension over a partition."""
    total = np.zeros(width, object)
    for _, x in _parts(batches, width):
        total += _fitting(x, len(x) * int(np.abs(x).max(initial=0))).sum(0)
    yield pa.record_batch({"place": np.arange(width), "total": _decimals(total)})


def _squares(batches: Iterator[pa.RecordBatch], width: int, middle: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of squares over a partition, of each centred dimension and each sum of two."""
    total = np.zeros((width, width), object)
    for _, x in _parts(batches, width):
        x = x - middle
        x = _fitting(x, 4 * len(x) * int(np.abs(x).max(initial=0)) ** 2)
        for i in range(width):
            total[i, i] += (x[:, i] ** 2).sum()
            total[i, i + 1 :] += ((x[:, i + 1 :] + x[:, i, None]) ** 2).sum(0)
    upper = np.triu_indices(width)
    yield pa.record_batch({"place": upper[0] * width + upper[1], "total": _decimals(total[upper])})


def _summed(parts: DataFrame) -> dict[int, int]:
    return {r.place: int(r.total) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect()}


def _covariance(squares: dict[int, int], rest: np.ndarray, n: int) -> np.ndarray:
    """Covariances from the variances of dimensions and of their sums; rest: sums after centring."""
    width = len(rest)
    spread = np.zeros((width, width), object)  # n * n * variance, of i + j off the diagonal
    for place, total in squares.items():
        i, j = divmod(place, width)
        spread[i, j] = spread[j, i] = n * total - int(rest[i] if i == j else rest[i] + rest[j]) ** 2
    own = np.diag(spread).copy()
    twice = spread - own[:, None] - own[None]
    twice[np.diag_indices(width)] = 2 * own
    return (twice / (2 * n * n)).astype(float)


def _project(batches: Iterator[pa.RecordBatch], n: int, middle: np.ndarray, rest: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Deviation and whitened values of each vector."""
    largest, squared = max(map(abs, rest), default=0), sum(int(r) ** 2 for r in rest)
    for part, x in _parts(batches, len(middle)):
        x = x - middle
        most = len(middle) * int(np.abs(x).max(initial=0)) * max(int(np.abs(x).max(initial=0)), largest)
        exact = _fitting(x, most)
        own, cross = (exact**2).sum(1).tolist(), (exact * rest.astype(exact.dtype)).sum(1).tolist()
        centred = x - (rest / n).astype(float)
        yield pa.record_batch({
            "id": part.column("id"),
            "deviation": pa.array([Decimal(n * n * a - 2 * n * b + squared) for a, b in zip(own, cross)], _EXACT),
            "whitened": pa.FixedSizeListArray.from_arrays((centred @ axes).ravel(), axes.shape[1]).cast(pa.list_(pa.float64())),
        })


def _products(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Sums over a partition of whitened values and of their products."""
    total = np.zeros((count + 1, count + 1))
    for batch in batches:
        w = np.c_[np.ones(batch.num_rows), batch.column("whitened").flatten().to_numpy().reshape(-1, count)]
        total += w.T @ w
    yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})


def _identity_error(whitened: DataFrame, count: int, n: int) -> float:
    """How far the covariance of whitened values is from the identity, at most."""
    parts = whitened.mapInArrow(partial(_products, count=count), "place long, total double")
    rows = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    mean = np.array([r.total for r in rows]).reshape(count + 1, count + 1) / n
    return float(np.abs(mean[1:, 1:] - np.outer(mean[0, 1:], mean[0, 1:]) - np.eye(count)).max())


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) of every row and component.

    `vector` holds whole numbers. The components are fitted on each distinct vector once, `n` of
    them, so copies carry no weight; every row is then projected. They are numbered from 1 by
    falling variance, and `explained` is their share of it. `deviation` is the sum over the
    dimensions of (n * value - total) squared, exactly. `identity_error` is measured on the
    whitened vectors: the largest difference between their covariance and the identity.

    Rows without a vector, or with a null in it, are left out; null and repeated keys are kept.
    A shorter vector counts as ending in zeros. Components without variance are left out, so
    fewer than two distinct vectors give no rows.
    """
    spark = rows.sparkSession
    rows = rows.where(F.forall(vector, lambda c: c.isNotNull())).select(F.col(key).alias("id"), F.col(vector).cast("array<long>").alias("x"))
    rows, width = vectors.same_width(rows, "x")
    fit = rows.select("x").distinct().checkpoint()
    n = fit.count()
    totals = _summed(fit.mapInArrow(partial(_totals, width=width), "place long, total decimal(38,0)")) if n and width else {}
    total = [totals[i] for i in range(width)] if totals else []
    middle = np.array([(2 * t + n) // (2 * n) for t in total], np.int64)
    rest = np.array([t - n * int(m) for t, m in zip(total, middle)], object)
    kind = rows.schema["id"].dataType.simpleString()
    names = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not total:
        return spark.createDataFrame([], names)

    squares = _summed(fit.mapInArrow(partial(_squares, width=width, middle=middle), "place long, total decimal(38,0)"))
    spread, axes = np.linalg.eigh(_covariance(squares, rest, n))
    chosen = [i for i in np.argsort(-spread)[:components] if spread[i] > width * np.finfo(float).eps * spread.max()]
    if not chosen:
        return spark.createDataFrame([], names)
    project = partial(_project, n=n, middle=middle, rest=rest, axes=axes[:, chosen] / np.sqrt(spread[chosen]))
    columns = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    error = _identity_error(fit.select(F.lit(None).cast(kind).alias("id"), "x").mapInArrow(project, columns), len(chosen), n)
    explained = F.array(*[F.lit(float(spread[i] / spread.sum())) for i in chosen])
    return rows.mapInArrow(project, columns).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 strongest components of the distinct ones, as variance-one values."""
    rows = spark.read.parquet(table_path(root, "embeddings")).where(vectors.finite("embedding"))
    white = whiten(rows.select("vec_id", vectors.whole("embedding", 64, 1_000_000).alias("embedding")))
    return white.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained", "identity_error")
