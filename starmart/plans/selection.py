"""One dashboard selection: core measures under chosen dates, filters and grouping, beside the year before."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import rules as R
from starmart.functions.dates import year_earlier
from starmart.functions.measures import blank_count, growth, safe_ratio
from starmart.operators.model import Star
from starmart.plans.cells import FACT_COLUMNS, is_member

FIRST_DAY, LAST_DAY = dt.date(2024, 10, 1), dt.date(2025, 9, 30)
FILTERS = {"region": [R.SERVICE_AREA], "enquiry_type": ["Immigration", "Asylum Support"]}
GROUPING = ("local_authority",)


def select_report(star: Star, by: tuple[str, ...], where: dict[str, list], first: dt.date, last: dt.date) -> DataFrame:
    """Measures of the actions from ``first`` to ``last`` per group, and of the same days a year earlier.

    ``by`` and ``where`` take columns of the client and enquiry dimensions and the fact's type
    and staff roles; in ``where``, None stands for null. Growth compares both periods.
    ``share_of_selected`` divides a group's clients by all selected ones, ``share_of_all`` by
    those left when no client column is filtered. Actions are counted per case and client before
    attributes are joined, so a busy case moves as one row.
    """
    wanted = list(dict.fromkeys([*by, *where]))
    client = [c for c in wanted if c in star.client_attributes.columns and c not in ("client_id", "added_date")]
    fact = [c for c in wanted if c in FACT_COLUMNS]
    enquiry = [c for c in wanted if c in star.enquiry_attributes.columns and c not in ("case_id", "client_id", *client, *fact)]
    if unknown := set(wanted) - {*client, *fact, *enquiry}:
        raise ValueError(f"unknown report columns: {sorted(unknown)}")

    bounds = {"now": (first, last), "before": year_earlier(first, last)}
    periods = F.array_compact(F.array(*[F.when(F.col("action_date").between(*days), F.lit(name)) for name, days in bounds.items()]))
    rows = (
        star.activity(*fact).select("case_id", "client_id", "n", F.explode(periods).alias("_period"), *fact)
        .groupBy("_period", "case_id", "client_id", *fact).agg(F.sum("n").alias("_n"))
        .join(star.client_attributes.select("client_id", "added_date", *client), "client_id", "left")
    )
    if enquiry:
        rows = rows.join(star.enquiry_attributes.select("case_id", *enquiry), "case_id", "left")

    def chosen(columns: list[str]) -> DataFrame:
        return reduce(DataFrame.where, [is_member(c, where[c]) for c in columns if c in where], rows)

    def clients(selected: DataFrame) -> Column:
        return selected.where(F.col("_period") == "now").agg(F.count_distinct("client_id")).scalar()

    selected = chosen(wanted)
    during = lambda name, value: F.when(F.col("_period") == name, value)
    new = lambda name: during(name, F.when(F.col("added_date").between(*bounds[name]), F.col("client_id")))
    cells = selected.groupBy(*by).agg(
        F.sum(during("now", F.col("_n"))).alias("actions"),
        blank_count(F.count_distinct(during("now", F.col("case_id")))).alias("enquiries"),
        blank_count(F.count_distinct(during("now", F.col("client_id")))).alias("clients"),
        blank_count(F.count_distinct(new("now"))).alias("new_clients"),
        F.sum(during("before", F.col("_n"))).alias("actions_last_year"),
        blank_count(F.count_distinct(during("before", F.col("client_id")))).alias("clients_last_year"),
        blank_count(F.count_distinct(new("before"))).alias("new_clients_last_year"),
    )
    return cells.select(
        "*", growth("actions", "actions_last_year").alias("actions_growth"), growth("clients", "clients_last_year").alias("clients_growth"),
        safe_ratio("clients", clients(selected), None).alias("share_of_selected"),
        safe_ratio("clients", clients(chosen(fact + enquiry)), None).alias("share_of_all"),
    )


def report_selection(
    spark: SparkSession, root: str, by: tuple[str, ...] = GROUPING, where: dict[str, list] | None = None,
    first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
) -> DataFrame:
    """The report of one selection, by default immigration and asylum enquiries in the service area."""
    return select_report(Star.from_sources(spark, root), by, FILTERS if where is None else where, first, last)
