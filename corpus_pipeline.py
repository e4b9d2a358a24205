"""From raw documents to a training stream, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. Between stages the documents
are written as Parquet, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, mixing, ngram_join, quality_rules, site_lines
from starmart.sources.storage import scratch_dir
from starmart.sources.tables import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """Documents whose ``n_chars`` fits their changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Clean documents line by line and drop those that fail the quality rules."""
    return _measured(quality_rules.keep_good(docs))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many of its pages."""
    return _measured(site_lines.drop_boilerplate(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words."""
    return ngram_join.keep_first(docs, shingle=5, percent=80)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take benchmark items out of the text."""
    return _measured(decontamination.decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, in training order."""
    return mixing.training_order(mixing.mix(mixing.measure(docs)))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("decontamination", benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return STAGES[-1][1](spark, docs, sf_dir)
