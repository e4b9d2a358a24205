"""Refresh jobs: the weekly extract-and-stage run, the full publication of the star and its update."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import fy_label
from starmart.operators.model import (
    STAR_TABLES,
    Star,
    build_dim_enquiry_from,
    build_fact_actions_from,
    enquiries_with_case_columns,
    publish_star_to,
    write_dimensions,
    write_fact,
)
from starmart.operators.reshape import build_interactions_from
from starmart.sources import releases
from starmart.sources.storage import table_dir
from starmart.sources.tables import Sources
from starmart.sources.writers import write_by_year


def materialize_staging(staged: DataFrame, path: str) -> DataFrame:
    """Store the staged table once for every later job and read it back.

    Partitioned by financial year of the action date so that period reports
    prune files; each year is spread over many writing tasks. Readers see the
    former table until the new one is complete."""
    spark = staged.sparkSession
    out = staged.withColumn("fiscal_year", F.coalesce(fy_label(F.col("action_date")), F.lit("none")))
    seen, folder = releases.latest(spark, path), releases.new_folder(path, "staged_interactions")
    write_by_year(out, folder, "fiscal_year")
    releases.switch(spark, path, {"staged_interactions": [releases.Part(folder)]}, seen)
    return spark.read.parquet(folder)


def weekly_refresh(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Read the nine operational tables, build the flat interaction table, stage
    it, and store the staged table (in this source's folder of the shared
    storage unless a path is given)."""
    staged = build_interactions_from(Sources(spark, root), staged=True)
    return materialize_staging(staged, path or table_dir(spark, "weekly", root))


def publish_star(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the fact and four dimensions as a full refresh and report row counts."""
    return publish_star_to(Star.from_sources(spark, root), path or table_dir(spark, "star", root))


# ---------------------------------------------------------------- update

_KEYS = {"dim_client": "client_id", "dim_enquiry": "case_id", "dim_staff": "staff_name", "dim_date": "date"}


def _print(df: DataFrame, key: str) -> DataFrame:
    """Each row's key and a hash of its other columns, in which nulls count."""
    others = [c for c in sorted(df.columns) if c != key]
    return df.select(F.col(key).cast("string").alias("key"), F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("rest"))


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """How many rows of a table with a key were added, changed, removed and left as they were."""
    both = _print(old, key).withColumn("had", F.lit(True)).join(
        _print(new, key).withColumnsRenamed({"rest": "now"}).withColumn("has", F.lit(True)), "key", "full")
    return both.agg(
        F.count_if(F.col("had").isNull()).alias("rows_added"),
        F.count_if(F.col("rest") != F.col("now")).alias("rows_changed"),
        F.count_if(F.col("has").isNull()).alias("rows_removed"),
        F.count_if(F.col("rest") == F.col("now")).alias("rows_unchanged"),
    )


def paired_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The same for a table without a key: equal rows pair off, the rest were added or removed."""
    count = lambda df, n: df.select(*sorted(old.columns), F.lit(n).alias("_n"))
    groups = count(old, 1).unionAll(count(new, -1)).groupBy(*sorted(old.columns)).agg(
        F.count_if(F.col("_n") == 1).alias("had"), F.count_if(F.col("_n") == -1).alias("has"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return groups.agg(
        total(F.greatest(F.col("has") - F.col("had"), F.lit(0))).alias("rows_added"),
        F.lit(0).cast("bigint").alias("rows_changed"),
        total(F.greatest(F.col("had") - F.col("has"), F.lit(0))).alias("rows_removed"),
        total(F.least("had", "has")).alias("rows_unchanged"),
    )


def update_star_to(src: Sources, path: str, since: dt.date) -> DataFrame:
    """Bring a published star up to date with the actions dated `since` or later.

    Returns one row per table: table_name, rows_added, rows_changed, rows_removed, rows_unchanged.

    The fact gets a part with the rows of the new actions; the stored rows of earlier days are
    neither read nor written again. An enquiry's last action, deadline and minutes are derived
    anew only where it has a new action. All else in the dimensions is taken from the sources
    as they are now. Changes to earlier actions and to the clients of a case wait for the next
    full refresh.

    All five tables are switched at once. A second run with the same day replaces the part of
    the first, so it leaves the same tables.
    """
    spark, day = src.spark, since.isoformat()
    seen = releases.latest(spark, path)
    if not seen:
        raise ValueError(f"{path} holds no published star; run publish_star first")
    old = Star.from_release(spark, seen)
    contacts = src.table("contacts")
    recent = src.replaced(contacts=contacts.where(F.col("action_date") >= F.lit(since)))

    kept = releases.until(seen["fact_actions"], day)
    part = releases.Part(write_fact(build_fact_actions_from(recent), path), since=day)
    released = {"fact_actions": [*kept, part]}
    fact = Star.from_release(spark, {**seen, **released}).fact

    touched = spark.read.parquet(part.path).select("case_id").distinct()
    again = src.replaced(contacts=contacts.join(touched.withColumnRenamed("case_id", "action_case_id"), "action_case_id", "left_semi"))
    others = enquiries_with_case_columns(src, old.dim_enquiry.join(touched, "case_id", "left_anti"))
    new = Star.of(src)
    released |= write_dimensions(path, fact, new.client_attributes, build_dim_enquiry_from(again).unionByName(others), new.dim_staff, new.dim_date)
    releases.switch(spark, path, released, seen)

    now = Star.from_release(spark, released)
    earlier = F.col("action_date").isNull() | (F.col("action_date") < F.lit(since))
    none = F.lit(0).cast("bigint")
    stay = old.fact.where(earlier).agg(*[none.alias(c) for c in ("rows_added", "rows_changed", "rows_removed")], F.count(F.lit(1)).alias("rows_unchanged"))
    changes = paired_rows(old.fact.where(~earlier), now.fact.where(~earlier)).unionByName(stay)
    report = changes.groupBy(F.lit("fact_actions").alias("table_name")).agg(*[F.sum(c).alias(c) for c in stay.columns])
    for name in STAR_TABLES[1:]:
        table = changed_rows(getattr(old, name), getattr(now, name), _KEYS[name])
        report = report.unionByName(table.select(F.lit(name).alias("table_name"), "*"))
    return report
