"""Drop lines that a site repeats on many of its pages.

The share of a site's pages that hold a line tells boilerplate from text: menus, footers and
notices are everywhere on their site, whatever they say. Copies of a page count as one page,
or else the whole text of a page that is copied often would count as boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import table_path

# A sentence may be quoted or reused on a few pages in a hundred; menus, headers and footers stand on more.
MAX_RATIO = 0.05
MIN_PAGES = 5
# Boilerplate lines (8 bytes each) up to which the table of sites is sent to every executor.
BROADCAST_LINES = 500_000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def boilerplate(documents: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): for each site, hashes of the lines on more than `max_ratio` of its pages.

    A page counts once however often it repeats a line, and so do pages with the same text. At least `min_pages` pages must agree,
    so small sites lose nothing by chance. A site has at most 1 / `max_ratio` times as many such
    lines as an average page has lines.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(site)), F.lit("")).alias("site")
    hashes = F.array_distinct(F.transform(F.filter(_lines(F.col(text)), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x))))
    page = F.xxhash64(text).alias("page")
    pages = documents.select(name, page).groupBy("site").agg(F.count_distinct("page").alias("pages"))
    counts = documents.select(name, page, F.explode(hashes).alias("line")).groupBy("site", "line").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= min_pages)
    return counts.join(pages, "site").where(F.col("n") > max_ratio * F.col("pages")).groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(documents: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Documents without their site's boilerplate lines; same columns.

    Lines are compared without spaces at their ends; blank lines stay. Pages without a site form
    one site of their own. A null text stays null, a text
    of boilerplate only becomes empty.
    """
    found = boilerplate(documents, site, text, max_ratio, min_pages).withColumnsRenamed({"site": "_site", "lines": "_lines"}).checkpoint()
    total = found.agg(F.coalesce(F.sum(F.size("_lines")), F.lit(0))).first()[0]
    if total <= BROADCAST_LINES:
        found = F.broadcast(found)
    kept = F.array_join(F.filter(_lines(F.col(text)), lambda x: ~F.array_contains("_lines", F.xxhash64(F.trim(x)))), "\n")
    cleaned = F.when(F.col(text).isNotNull() & F.col("_lines").isNotNull(), kept).otherwise(F.col(text)).alias(text)
    marked = documents.withColumn("_site", F.coalesce(F.concat(F.lit("="), F.col(site)), F.lit("")))
    return marked.join(found, "_site", "left").select(*[cleaned if c == text else F.col(c) for c in documents.columns])


def without_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats all over."""
    return drop_boilerplate(spark.read.parquet(table_path(root, "documents")))
