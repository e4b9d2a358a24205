"""Exact distinct counts for any period, from one set of bitmaps a day.

Distinct clients of two months don't add up, as many come in both. A bitmap of each day's clients
and enquiries does combine, so counts for any period need no second look at the actions.

A bitmap is cut into words of 64 neighbouring ids, and words without any are left out. So a day
never takes more rows than it has clients and enquiries, however large their ids are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.model import Star


def daily_members(star: Star) -> DataFrame:
    """(what, day, word, members): the clients and enquiries with actions on each day, 64 ids to a word."""
    entity = F.explode(F.create_map(F.lit("clients"), "client_id", F.lit("enquiries"), "case_id")).alias("what", "id")
    ids = star.activity().where("action_date IS NOT NULL").select(F.to_date("action_date").alias("day"), entity)
    return ids.groupBy("what", "day", F.expr("id >> 6").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("members"))


def distinct_between(members: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(what, n): different clients and enquiries with actions from ``first`` to ``last``."""
    together = members.where(F.col("day").between(first, last)).groupBy("what", "word").agg(F.bit_or("members").alias("members"))
    return together.groupBy("what").agg(F.sum(F.bit_count("members")).alias("n"))


def served_in_last_year_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Different clients and enquiries of the twelve months up to each month with actions."""
    month = (F.year("day") * 12 + F.month("day")).alias("month")
    months = daily_members(Star.from_sources(spark, root)).groupBy("what", "word", month).agg(F.bit_or("members").alias("members"))
    # Who comes after a year without actions adds one from that month on, and who stays away for a year takes it off again.
    of_word = Window.partitionBy("what", "word").orderBy("month")
    others = lambda first, last: F.col("members").bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or("members").over(of_word.rangeBetween(first, last)), F.lit(0))))
    changes = months.select("what", "month", F.bit_count(others(-12, -1)).alias("come"), F.bit_count(others(1, 12)).alias("gone"))
    count = lambda what: F.sum(F.when(F.col("what") == what, F.col("n")).otherwise(0))
    by_month = changes.select("what", F.inline(F.array(
        F.struct("month", F.col("come").alias("n"), F.lit(True).alias("own")), F.struct((F.col("month") + 12).alias("month"), (-F.col("gone")).alias("n"), F.lit(False).alias("own")),
    ))).groupBy("month").agg(count("clients").alias("clients"), count("enquiries").alias("enquiries"), F.max("own").alias("own"))
    so_far = Window.orderBy("month")  # one row a month
    return by_month.select(
        F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), F.pmod(F.col("month") - 1, F.lit(12)) + 1, F.lit(1)).alias("month"),
        F.sum("clients").over(so_far).alias("clients"), F.sum("enquiries").over(so_far).alias("enquiries"), "own",
    ).where("own").drop("own")
