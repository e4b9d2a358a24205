"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the links (a, b); a component is named by one of its nodes.

    In each round every node moves to its least neighbour and the links are drawn anew between
    what is left, until none is. Nodes are compared by hash, so that long chains shrink by a
    constant share each round. Links stay distributed and each round is cut by a checkpoint;
    only the question whether links are left comes back to the driver.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    named = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to")))
        moves = both.groupBy("a").agg(least.alias("m")).select(
            F.col("a").alias("node"), F.when(F.struct(F.xxhash64("a"), "a") < F.col("m"), F.col("a")).otherwise(F.col("m.to")).alias("to")
        ).checkpoint()
        if named is None:
            named = moves.withColumnRenamed("to", "component")
        else:
            named = named.join(moves.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ).checkpoint()
        links = (
            links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b")).where("a <> b").distinct().checkpoint()
        )
    return named if named is not None else links.select(F.col("a").alias("node"), F.col("a").alias("component"))
