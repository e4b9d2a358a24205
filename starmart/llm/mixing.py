"""Mix sources to target weights along a time-varying curriculum.

Each source's weight changes over the run of training. Integrating that schedule gives how
many of its words are wanted up to each point; inverting it gives every word a position.
Running totals are taken inside hash buckets of a source and across the buckets' sums, so a
source with most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.quality_rules import words_of
from starmart.sources.tables import table_path

WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MAX_REPEATS = 2
# How fast a source's weight moves over the run: weight(t) = 1 + slope * (2t - 1), t in 0..1.
SLOPES = (-0.5, 0.0, 0.5)
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: float = EPOCHS, most: float = MAX_REPEATS) -> DataFrame:
    """Words wanted of each source, from (source, source_size), one row for each source.

    `epochs` times all words are shared out by weight; the weights repeat over the sources in
    code-point order, null last. A source stops at `most` times its size and the others share
    the excess by weight, so the target is min(cap, level * weight) at the level where these
    add up to the total. With sources ordered by cap / weight, each gives the level that holds
    if exactly the sources before it are full; the greatest of these is the true one.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_fill = Window.orderBy("_fill", "_rank")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("_rank", F.row_number().over(ordered) - 1)
        .withColumns({"_weight": weight, "_cap": most * F.col("source_size")})
        .withColumn("_fill", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", (
            epochs * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
        ) / F.sum("_weight").over(onwards))
        .select("source", "source_size", "_rank", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")).alias("target"))
    )


def _position(share: Column, slope: Column) -> Column:
    """The point t of the run by which `share` of a source's words is used.

    The schedule 1 + s(2t - 1) integrates to (1 - s)t + s t^2; this solves it for t.
    """
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share)
    return F.when(slope == 0, share).otherwise(F.abs((root - (1 - slope)) / (2 * slope)))


def measure(documents: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Documents with ``size``, their words, and ``order``, a number drawn from seed, key and text."""
    return documents.withColumns({"size": word_count(F.col(text)), "order": F.xxhash64(F.lit(seed), F.col(key), F.xxhash64(F.col(text)))})


def mix(
    measured: DataFrame, source: str = "source", key: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS, epochs: float = EPOCHS, most: int = MAX_REPEATS,
    slopes: tuple[float, ...] = SLOPES,
) -> DataFrame:
    """Measured documents with what the mix takes of them and when.

    Added columns (an input column of the same name is replaced): ``source_size`` and ``target`` (words of the source, and wanted of it), ``taken`` (words
    used, repeats counted, at most `most` times ``size``) and ``uses``, one entry for each use
    with its ``position`` in the run (0 to 1) and its ``words``. The last document of a
    source is used only as far as the target reaches, so the words taken add up to the target.

    A source's documents follow each other by their ``order``, so the same rows give the same
    mix. Rows that agree in key and text are interchangeable, and each is counted. Null sources form one source of their own; null and empty texts have no words and
    are never used.
    """
    sized = measured.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), source), F.lit("")),
        "_bucket": F.shiftrightunsigned("order", 64 - (BUCKETS.bit_length() - 1)),
    }).drop("source_size", "target", "taken", "uses")
    sums = sized.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
    name = F.when(F.col("_source") != "", F.substring("_source", 2, 2**31 - 1)).alias("source")
    targets = source_targets(sums.groupBy(name).agg(F.sum("_words").alias("source_size")), weights, epochs, most)
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sums.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).join(
        targets.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "_source"
    ).select("_source", "_bucket", "_before", "source_size", "target", "_rank")
    inside = Window.partitionBy("_source", "_bucket").orderBy("order", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    added = ["source_size", "target", "taken", "uses"]
    kept = [c for c in measured.columns if c not in added]
    start = F.col("_before") + F.col("_inside")
    want = F.floor(F.col("target"))
    slope = F.element_at(F.array(*[F.lit(s) for s in slopes]), (F.col("_rank") % len(slopes) + 1).cast("int"))

    def use(lap: int) -> Column:
        begin = start + lap * F.col("source_size")
        return F.when(want > begin, F.struct(
            _position(begin / F.greatest(want, F.lit(1)), slope).alias("position"),
            F.least(F.col("size"), want - begin).alias("words"),
        ))

    uses = F.filter(F.array(*[use(lap) for lap in range(most)]), lambda u: u["words"] > 0)
    return (
        sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(buckets, ["_source", "_bucket"])
        .withColumn("uses", uses)
        .withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"]))
        .select(*kept, *added)
    )


def training_order(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The training stream: one row for each use of a document, sorted by position.

    A use that takes only part of a document holds its first words, one space between them.
    """
    first_words = F.array_join(F.slice(words_of(F.col(text)), F.lit(1), F.col("_use.words").cast("int")), " ")
    return (
        mixed.withColumn("_use", F.explode("uses"))
        .withColumns({text: F.when(F.col("_use.words") < F.col("size"), first_words).otherwise(F.col(text)), "position": F.col("_use.position")})
        .drop("uses", "_use", "order").orderBy("position")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document, in the order of first use; unused ones last."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", "text")
    # Counting words is the costly part: do it once, and keep only the counts.
    measured = measure(documents).drop("text").checkpoint()
    mixed = mix(measured).withColumn("position", F.get("uses", F.lit(0))["position"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "position").orderBy(F.col("position").asc_nulls_last(), "doc_id")
