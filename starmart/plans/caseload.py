"""Reports on the course of the work: backlog, returning clients, offices and partner agencies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import rules as R
from starmart.functions.dates import fy_label, fy_start_year
from starmart.functions.text import CONTROL_CHARACTERS, WHITE_SPACE
from starmart.operators.model import Star


def enquiry_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Enquiries opened, closed and still open at each month's end, and their mean days open.

    Openings and closings are counted per month first. Running totals over the months then give
    what is open and, from the sum of its opening days, how long that has waited.
    """
    dim = Star.from_sources(spark, root).dim_enquiry.where("opened_date IS NOT NULL")
    day = F.unix_date("opened_date").cast("bigint")
    sides = dim.select(F.explode(F.array(
        F.struct(F.col("opened_date").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), day.alias("day")),
        F.struct(
            F.when(F.col("closed_date").isNotNull(), F.greatest("closed_date", "opened_date")).alias("at"),
            F.lit(0).alias("opened"), F.lit(1).alias("closed"), (-day).alias("day"),
        ),
    )).alias("e")).select("e.*").where("at IS NOT NULL")
    counts = sides.groupBy(F.trunc("at", "month").alias("month")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("day").alias("day")
    )
    months = counts.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month")
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still = F.col("open_at_end")
    return (
        months.join(counts, "month", "left").fillna(0, ["opened", "closed", "day"])
        .withColumns({"open_at_end": F.sum(F.col("opened") - F.col("closed")).over(so_far), "_days": F.sum("day").over(so_far)})
        .select("month", "opened", "closed", "open_at_end", F.when(
            still > 0, (F.unix_date(F.last_day("month")) * still - F.col("_days")).cast("double") / still
        ).alias("avg_days_open"))
    )


def client_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Of the clients registered in each financial year, how many are served so many years later."""
    star = Star.from_sources(spark, root)
    cohort = star.dim_client.select("client_id", fy_start_year(F.col("added_date")).alias("cohort"))
    served = star.fact.select("client_id", fy_start_year(F.col("action_date")).alias("year")).where("year IS NOT NULL").distinct()
    # One row for each pair of years: small, and all that the rest needs.
    cells = served.join(cohort, "client_id").groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("active_clients"))
    latest = cells.agg(F.max("year")).scalar()
    sizes = cohort.where("cohort IS NOT NULL").groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_clients"))
    grid = sizes.withColumn("_latest", latest).where("_latest >= cohort").withColumn("year", F.explode(F.sequence("cohort", "_latest")))
    active = F.coalesce("active_clients", F.lit(0))
    return grid.join(cells, ["cohort", "year"], "left").select(
        fy_label(F.make_date("cohort", F.lit(4), F.lit(1))).alias("cohort_fy"), (F.col("year") - F.col("cohort")).cast("int").alias("years_since"),
        "cohort_clients", active.cast("bigint").alias("active_clients"), (active / F.col("cohort_clients")).alias("retention"),
    )


def office_performance_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Actions, hours, clients, enquiries and registrations per financial year and office.

    A record belongs to the office of the staff member who did it. Records are counted per staff
    name before the name is turned into an office; names without one share a null office.
    """
    star = Star.from_sources(spark, root)
    offices = star.dim_staff.select(F.col("staff_name").alias("_name"), "site")

    def by_name(rows: DataFrame, name: str, date: str, *columns: str) -> DataFrame:
        return rows.select(fy_label(F.col(date)).alias("fy_label"), F.col(name).alias("_name"), *columns).where("fy_label IS NOT NULL")

    def counted(rows: DataFrame, measure: str) -> DataFrame:
        return rows.groupBy("fy_label", "_name").agg(F.count(F.lit(1)).alias(measure)).join(offices, "_name", "left")

    def distinct(rows: DataFrame, key: str, measure: str) -> DataFrame:
        """Distinct keys of an office, whoever of its staff had them."""
        placed = rows.distinct().join(offices, "_name", "left").select("fy_label", "site", key).distinct()
        return placed.groupBy("fy_label", "site").agg(F.count(F.lit(1)).alias(measure))

    work = by_name(star.fact, "action_by", "action_date", "action_minutes").groupBy("fy_label", "_name").agg(
        F.count(F.lit(1)).alias("actions"), F.sum("action_minutes").alias("action_minutes")
    )
    parts = [
        work.join(offices, "_name", "left"),
        distinct(by_name(star.fact, "action_by", "action_date", "client_id"), "client_id", "clients_served"),
        counted(by_name(star.dim_enquiry, "created_by", "opened_date"), "enquiries_created"),
        distinct(by_name(star.activity("case_owner"), "case_owner", "action_date", "case_id"), "case_id", "enquiries_owned"),
        counted(by_name(star.dim_enquiry, "closed_by", "closed_date"), "enquiries_closed"),
        counted(by_name(star.dim_client, "added_by", "added_date"), "clients_registered"),
    ]
    cells = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("fy_label", "site")
    total = lambda name: F.sum(name).alias(name)
    return cells.agg(
        total("actions"), (F.sum("action_minutes") / 60.0).alias("action_hours"), total("clients_served"), total("enquiries_created"),
        total("enquiries_owned"), total("enquiries_closed"), total("clients_registered"),
    )


def clean_agency(name: Column | str) -> Column:
    """A name with single spaces, without control characters or space at its ends."""
    spaced = F.regexp_replace(name, f"[{WHITE_SPACE}]+", " ")
    return F.trim(F.translate(spaced, CONTROL_CHARACTERS, ""))


def referrals_by_agency_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Actions, enquiries and clients referred or signposted to each organisation per financial year.

    Spellings that differ in case or spacing are one organisation, shown in its most used one.
    """
    fact = Star.from_sources(spark, root).fact.where("action_date IS NOT NULL")
    routes = F.array(
        F.struct(F.lit("referral").alias("route"), F.col("referral_agency").alias("name")),
        F.struct(F.lit("signpost").alias("route"), F.col("signpost_agency").alias("name")),
    )
    rows = fact.select(fy_label(F.col("action_date")).alias("fy_label"), "action_id", "case_id", "client_id", F.explode(routes).alias("r")).where(
        "r.name IS NOT NULL"
    ).select("fy_label", "action_id", "case_id", "client_id", "r.route", clean_agency("r.name").alias("_spelling")).withColumn("_key", F.lower("_spelling"))
    used = rows.select("_key", "_spelling", "action_id").distinct().groupBy("_key", "_spelling").agg(F.count(F.lit(1)).alias("n"))
    names = used.groupBy("_key").agg(F.min(F.struct(-F.col("n"), "_spelling"))["_spelling"].alias("_name"))
    agency = F.when(F.col("_name") == "", F.lit(R.MISSING)).otherwise(F.col("_name"))
    cells = rows.join(names, "_key").groupBy("fy_label", "route", agency.alias("agency")).agg(
        F.count_distinct("action_id").alias("actions"), F.count_distinct("case_id").alias("enquiries"), F.count_distinct("client_id").alias("clients")
    )
    return cells.withColumn("share", F.col("actions") / F.sum("actions").over(Window.partitionBy("fy_label", "route")))
