"""Embedding columns as vectors of whole numbers, so that sums over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for a vector without null, infinite or NaN entries; false for a null vector."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def whole(vector: str, scale: int, add: int = 0) -> Column:
    """Each entry times `scale`, rounded down, plus `add`."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(add).cast("long"))


def same_width(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Vectors brought to the length of the longest by zeros at their end, and that length."""
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0
    filled = F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))
    return rows.withColumn(vector, F.when(F.size(vector) < width, filled).otherwise(F.col(vector))), width


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of whole-number vectors of one length as a matrix, one vector a row."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)
