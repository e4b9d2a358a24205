"""Each different text once, with a key that stands for it.

Exact copies are joined before anything else looks at them, by an aggregate that combines on
the map side. So a text that makes up a third of all rows costs the later steps no more than
any other, and keys stay right where document ids are null or repeated.

Keys are 64-bit hashes: among 10 billion texts about three pairs share one by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, text_key, text) of every document; a null text counts as empty."""
    text_or_none = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.col(key).alias("id"), F.xxhash64(text_or_none).alias("text_key"), text_or_none.alias("text"))


def distinct_texts(rows: DataFrame) -> DataFrame:
    """(text_key, text, first_id, copies) of every different text."""
    return rows.groupBy("text_key").agg(F.first("text").alias("text"), F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
