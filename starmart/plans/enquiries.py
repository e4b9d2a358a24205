"""Enquiry (case) measures.

"Active" (total) enquiries are distinct cases with a fact row in the period.
"New" enquiries are enquiry-dimension rows opened in the period, with or
without an action in it; closed ones are rows closed in the period. The
enquiry dimension is evaluated on its own dates, so it does not see the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import rules as R
from starmart.functions.measures import blank_count, blank_minus, safe_ratio
from starmart.operators.model import Star, flag_regulated_column
from starmart.plans.report import (
    FISCAL_MONTHS_SQL,
    ENQUIRY_DATES_SQL,
    FISCAL_YEARS_SQL,
    GRAIN_SQL,
    by_calendar,
    entities_by_fy,
    fact_by_fy,
    fact_counts_by_fy,
    fy_frame,
    fy_labels,
    growth_cols,
    month_frame,
    on_frame,
    spread_over,
    with_prior_year,
)
from starmart.sources.tables import Sources


def active_enquiries(star: Star) -> DataFrame:
    """Distinct cases with a fact row in each year, per year."""
    return entities_by_fy(star, "case_id").groupBy("fy_label").agg(
        blank_count(F.count(F.lit(1))).alias("total_enquiries")
    )


def enquiries_on(star: Star, date_col: str, cols: list[str] = ()) -> DataFrame:
    """Enquiry-dimension rows placed in the calendar by one of their dates."""
    dim = star.dim_enquiry.select("case_id", date_col, *[c for c in cols if c != date_col])
    return by_calendar(dim, date_col, star)


def new_enquiries(star: Star) -> DataFrame:
    """Enquiry-dimension rows opened per financial year."""
    return enquiries_on(star, "opened_date").groupBy("fy_label").agg(
        blank_count(F.count(F.lit(1))).alias("new_enquiries")
    )


def enquiries_table(star: Star) -> DataFrame:
    """Active, new and returning enquiries per financial year, with the year's start."""
    frame = fy_frame(star).select("fy_label", "fy_start_year")
    df = on_frame(frame, [active_enquiries(star), new_enquiries(star)], ["fy_label"])
    return df.withColumn("returning_enquiries", blank_minus("total_enquiries", "new_enquiries"))


def enquiries_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Active, new and returning enquiries per financial year, with shares."""
    df = enquiries_table(Star.from_sources(spark, root))
    return df.select(
        "fy_label", "total_enquiries", "new_enquiries", "returning_enquiries",
        safe_ratio("new_enquiries", "total_enquiries").alias("new_pct"),
        safe_ratio("returning_enquiries", "total_enquiries").alias("returning_pct"),
    )


def enquiry_growth_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Active, new and returning enquiries a year earlier and their yearly growth."""
    df = enquiries_table(Star.from_sources(spark, root))
    cols = ["total_enquiries", "new_enquiries", "returning_enquiries"]
    df = with_prior_year(df, ["fy_label"], cols)
    return df.select(
        "fy_label",
        F.col("total_enquiries_last_year").alias("total_last_year"),
        F.col("new_enquiries_last_year").alias("new_last_year"),
        F.col("returning_enquiries_last_year").alias("returning_last_year"),
        *growth_cols({
            "total_growth": ("total_enquiries", "total_enquiries_last_year"),
            "new_growth": ("new_enquiries", "new_enquiries_last_year"),
            "returning_growth": ("returning_enquiries", "returning_enquiries_last_year"),
        }),
    )


def enquiry_status_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Open, closed and new-then-closed enquiries per financial year, with shares."""
    star = Star.from_sources(spark, root)
    open_all = star.dim_enquiry.agg(
        blank_count(F.count_if(F.col("closed_date").isNull())).alias("open_enquiries")
    )
    closed = enquiries_on(star, "closed_date").groupBy("fy_label").agg(
        blank_count(F.count(F.lit(1))).alias("closed_enquiries")
    )
    new_closed = enquiries_on(star, "opened_date", ["closed_date"]).groupBy("fy_label").agg(
        blank_count(F.count_if(F.col("closed_date").isNotNull())).alias("new_closed")
    )
    df = on_frame(
        fy_frame(star).select("fy_label"),
        [active_enquiries(star), spread_over(open_all, fy_labels(star)), closed, new_closed],
        ["fy_label"],
    )
    return df.select(
        "fy_label", "total_enquiries", "open_enquiries", "closed_enquiries", "new_closed",
        safe_ratio("open_enquiries", "total_enquiries").alias("open_pct"),
        safe_ratio("closed_enquiries", "total_enquiries").alias("closed_pct"),
    )


def iaa_enquiries_and_actions_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Regulated immigration advice (IAA) enquiries and actions per year, and
    their shares of all active enquiries and all actions."""
    src = Sources(spark, root)
    star = Star.of(src)
    flags = flag_regulated_column(
        star.enquiry_attributes.select("case_id", "enquiry_type", "q3_answer"), "enquiry_type", "q3_answer", src.table("regulated_rules")
    ).select("case_id", (F.col("is_iaa") == "IAA").alias("iaa"))
    rows = fact_counts_by_fy(star, "case_id").join(flags, "case_id", "left")
    iaa = F.coalesce(F.col("iaa"), F.lit(False))
    counts = rows.groupBy("fy_label").agg(
        blank_count(F.sum("n")).alias("total_actions"),
        blank_count(F.sum(F.when(iaa, F.col("n")).otherwise(0))).alias("iaa_actions"),
        blank_count(F.count(F.lit(1))).alias("total_enquiries"),
        blank_count(F.count_if(iaa)).alias("iaa_enquiries"),
    )
    df = on_frame(fy_frame(star).select("fy_label"), [counts], ["fy_label"])
    return df.select(
        "fy_label", "total_enquiries", "iaa_enquiries",
        safe_ratio("iaa_enquiries", "total_enquiries").alias("iaa_enquiries_pct"),
        "total_actions", "iaa_actions",
        safe_ratio("iaa_actions", "total_actions").alias("iaa_actions_pct"),
    )


def new_enquiries_month_share(spark: SparkSession, root: str) -> DataFrame:
    """Each financial month's share of its year's new enquiries."""
    star = Star.from_sources(spark, root)
    months = month_frame(star).select("fy_label", "fy_month_no")
    opened = enquiries_on(star, "opened_date")
    per_month = opened.groupBy("fy_label", "fy_month_no").agg(
        blank_count(F.count(F.lit(1))).alias("new_enquiries")
    )
    per_year = opened.groupBy("fy_label").agg(F.count(F.lit(1)).alias("_year_new"))
    df = on_frame(months, [per_month], ["fy_label", "fy_month_no"]).join(per_year, "fy_label", "left")
    return df.select(
        "fy_label", F.col("fy_month_no").cast("int").alias("fy_month_no"), "new_enquiries",
        safe_ratio("new_enquiries", "_year_new").alias("month_share"),
    )


def enquiry_type_share_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Per (year, enquiry type): new and active enquiries and their shares of the
    year's totals across all types. The two counts come from different base
    tables; they are unioned and summed so a null type stays one group."""
    star = Star.from_sources(spark, root)
    new = enquiries_on(star, "opened_date", ["enquiry_type"]).select(
        "fy_label", "enquiry_type", F.lit(1).alias("n_new"), F.lit(0).alias("n_total")
    )
    types = star.enquiry_attributes.select("case_id", "enquiry_type")
    active = entities_by_fy(star, "case_id").join(types, "case_id", "left").select(
        "fy_label", "enquiry_type", F.lit(0).alias("n_new"), F.lit(1).alias("n_total")
    )
    cells = new.unionByName(active).groupBy("fy_label", "enquiry_type").agg(
        F.sum("n_new").alias("new_enquiries"), F.sum("n_total").alias("total_enquiries")
    )
    years = cells.groupBy("fy_label").agg(
        F.sum("new_enquiries").alias("_year_new"), F.sum("total_enquiries").alias("_year_total")
    )
    df = cells.join(years, "fy_label")
    return df.select(
        "fy_label", "enquiry_type",
        blank_count("new_enquiries").alias("new_enquiries"),
        blank_count("total_enquiries").alias("total_enquiries"),
        safe_ratio(blank_count("new_enquiries"), "_year_new").alias("new_share"),
        safe_ratio(blank_count("total_enquiries"), "_year_total").alias("total_share"),
    )


def enquiries_by_q_answer_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Active enquiries per screening answer. ``share_as_shipped`` keeps the
    answer filter in its denominator, so it is 1 wherever there is an
    enquiry; ``share`` divides by all of the year's active enquiries."""
    star = Star.from_sources(spark, root)
    answers = star.enquiry_attributes.select("case_id", "q1_answer", "q2_answer", "q3_answer")
    pairs = entities_by_fy(star, "case_id")
    long = pairs.join(answers, "case_id", "left").selectExpr(
        "fy_label", "case_id",
        "stack(3, 1, q1_answer, 2, q2_answer, 3, q3_answer) as (question, answer)",
    )
    cells = long.groupBy("fy_label", "question", "answer").agg(F.count(F.lit(1)).alias("enquiries"))
    year = pairs.groupBy("fy_label").agg(F.count(F.lit(1)).alias("_year_total"))
    return cells.join(year, "fy_label").select(
        "fy_label", F.col("question").cast("int").alias("question"), "answer",
        F.col("enquiries").cast("bigint").alias("enquiries"),
        safe_ratio("enquiries", "enquiries").alias("share_as_shipped"),
        safe_ratio("enquiries", "_year_total").alias("share"),
    )


def enquiry_rates_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Active enquiries per served client and per financial month."""
    star = Star.from_sources(spark, root)
    served = entities_by_fy(star, "client_id").groupBy("fy_label").agg(
        blank_count(F.count(F.lit(1))).alias("clients_served")
    )
    frame = fy_frame(star).select("fy_label", "fy_months")
    df = on_frame(frame, [active_enquiries(star), served], ["fy_label"])
    return df.select(
        "fy_label", "total_enquiries", "clients_served",
        safe_ratio("total_enquiries", "clients_served").alias("enquiries_per_client"),
        F.coalesce(safe_ratio("total_enquiries", "fy_months"), F.lit(0.0)).alias("avg_enquiries_per_month"),
    )


def avg_days_to_closure_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Closures per financial year and their mean days from opening."""
    star = Star.from_sources(spark, root)
    closed = enquiries_on(star, "closed_date", ["opened_date"]).groupBy("fy_label").agg(
        blank_count(F.count(F.lit(1))).alias("closed_enquiries"),
        F.avg(F.datediff("closed_date", "opened_date")).alias("avg_days_to_closure"),
    )
    return on_frame(fy_frame(star).select("fy_label"), [closed], ["fy_label"])


def enquiries_by_service_area_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Active enquiries with an in-area client and with any other client; a
    shared case can count in both."""
    star = Star.from_sources(spark, root)
    rows = entities_by_fy(star, "case_id", ("client_id",)).join(
        star.client_attributes.select("client_id", "region"), "client_id", "left"
    )
    in_area = F.coalesce(F.col("region") == R.SERVICE_AREA, F.lit(False))
    per_case = rows.groupBy("fy_label", "case_id").agg(
        F.max(in_area.cast("int")).alias("any_in"), F.max((~in_area).cast("int")).alias("any_out")
    )
    counts = per_case.groupBy("fy_label").agg(
        blank_count(F.count(F.lit(1))).alias("total_enquiries"),
        blank_count(F.sum("any_in")).alias("wm_enquiries"),
        blank_count(F.sum("any_out")).alias("out_of_area_enquiries"),
    )
    df = on_frame(fy_frame(star).select("fy_label"), [counts], ["fy_label"])
    return df.select(
        "fy_label", "total_enquiries", "wm_enquiries", "out_of_area_enquiries",
        safe_ratio("wm_enquiries", "total_enquiries").alias("wm_pct"),
        safe_ratio("out_of_area_enquiries", "total_enquiries").alias("out_of_area_pct"),
    )


def enquiries_by_closure_band_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Active enquiries per financial year and closure band, with shares."""
    star = Star.from_sources(spark, root)
    bands = star.enquiry_attributes.select("case_id", "closure_band", "closure_band_sort")
    pairs = entities_by_fy(star, "case_id")
    cells = pairs.join(bands, "case_id", "left").groupBy("fy_label", "closure_band", "closure_band_sort").agg(
        F.count(F.lit(1)).alias("enquiries")
    )
    year = pairs.groupBy("fy_label").agg(F.count(F.lit(1)).alias("_year_total"))
    return cells.join(year, "fy_label").select(
        "fy_label", "closure_band", F.col("closure_band_sort").cast("int").alias("closure_band_sort"),
        F.col("enquiries").cast("bigint").alias("enquiries"),
        safe_ratio("enquiries", "_year_total").alias("share"),
    )


def report_by_enquiry_type(spark: SparkSession, root: str) -> DataFrame:
    """Report cells by (year, enquiry type) plus a recomputed total per year.

    Fact measures (actions, enquiries, clients) reach the type through the
    enquiry dimension; new enquiries come from the dimension's own opening
    dates. Year totals are counted again over all types, never summed, so a
    client served under two types counts once."""
    star = Star.from_sources(spark, root)
    types = star.enquiry_attributes.select("case_id", "enquiry_type")
    # one row per (year, case, client) with its action count, before the case join
    pairs = fact_by_fy(star, "case_id", "client_id").groupBy("fy_label", "case_id", "client_id").agg(
        F.sum("n").alias("n")
    )
    rows = pairs.join(types, "case_id", "left")
    opened = enquiries_on(star, "opened_date", ["enquiry_type"])
    measures = ["total_actions", "total_enquiries", "clients_served", "new_enquiries"]

    def cells(keys: list[str]) -> DataFrame:
        parts = [
            rows.groupBy(*keys).agg(F.sum("n").alias("total_actions")),
            rows.select(*keys, "case_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("total_enquiries")),
            rows.select(*keys, "client_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("clients_served")),
            opened.groupBy(*keys).agg(F.count(F.lit(1)).alias("new_enquiries")),
        ]
        long = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        return long.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])

    detail = cells(["fy_label", "enquiry_type"]).withColumn("type_level", F.lit("detail"))
    totals = cells(["fy_label"]).select(
        "fy_label", F.lit(None).cast("string").alias("enquiry_type"), F.lit("all").alias("type_level"), *measures
    )
    return detail.unionByName(totals).select(
        "fy_label", "enquiry_type", "type_level", *[blank_count(m).alias(m) for m in measures]
    )


# Active, new and returning enquiries per financial year with shares, in SQL (DuckDB).
ENQUIRIES_BY_FY_SQL = f"""
WITH g AS ({GRAIN_SQL}), fy AS ({FISCAL_YEARS_SQL}),
dim AS (SELECT DISTINCT g.case_id, CAST(c.case_date AS DATE) AS opened FROM g JOIN cases c ON c.case_id = g.case_id),
tot AS (
  SELECT fy.fy_label, count(DISTINCT g.case_id) AS n
  FROM g JOIN fy ON g.action_date BETWEEN fy.first_day AND fy.last_day GROUP BY 1
),
new AS (
  SELECT fy.fy_label, count(*) AS n FROM dim JOIN fy ON dim.opened BETWEEN fy.first_day AND fy.last_day GROUP BY 1
),
t AS (
  SELECT fy.fy_label, nullif(tot.n, 0) AS total, nullif(new.n, 0) AS new
  FROM fy LEFT JOIN tot ON tot.fy_label = fy.fy_label LEFT JOIN new ON new.fy_label = fy.fy_label
),
r AS (
  SELECT *, CASE WHEN total IS NULL AND new IS NULL THEN NULL ELSE coalesce(total, 0) - coalesce(new, 0) END AS ret FROM t
)
SELECT fy_label, CAST(total AS BIGINT) AS total_enquiries, CAST(new AS BIGINT) AS new_enquiries,
  CAST(ret AS BIGINT) AS returning_enquiries,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(new AS DOUBLE) / total END AS new_pct,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(ret AS DOUBLE) / total END AS returning_pct
FROM r
"""

# Closures per financial year and their mean days open, in SQL (DuckDB).
AVG_DAYS_TO_CLOSURE_BY_FY_SQL = f"""
WITH g AS ({GRAIN_SQL}), fy AS ({FISCAL_YEARS_SQL}),
dim AS (
  SELECT DISTINCT g.case_id, CAST(c.case_date AS DATE) AS opened, CAST(c.case_closed_at AS DATE) AS closed
  FROM g JOIN cases c ON c.case_id = g.case_id
),
agg AS (
  SELECT fy.fy_label, count(*) AS n, avg(date_diff('day', dim.opened, dim.closed)) AS avg_days
  FROM dim JOIN fy ON dim.closed BETWEEN fy.first_day AND fy.last_day GROUP BY 1
)
SELECT fy.fy_label, CAST(nullif(agg.n, 0) AS BIGINT) AS closed_enquiries, agg.avg_days AS avg_days_to_closure
FROM fy LEFT JOIN agg ON agg.fy_label = fy.fy_label
"""

# Open, closed and new-then-closed enquiries per financial year, in SQL (DuckDB).
ENQUIRY_STATUS_BY_FY_SQL = f"""
WITH g AS ({GRAIN_SQL}), fy AS ({FISCAL_YEARS_SQL}), d AS ({ENQUIRY_DATES_SQL}),
tot AS (SELECT fy.fy_label, count(DISTINCT g.case_id) AS n FROM g JOIN fy ON g.action_date BETWEEN fy.first_day AND fy.last_day GROUP BY 1),
cl AS (SELECT fy.fy_label, count(*) AS n FROM d JOIN fy ON d.closed BETWEEN fy.first_day AND fy.last_day GROUP BY 1),
nc AS (SELECT fy.fy_label, count(*) FILTER (WHERE d.closed IS NOT NULL) AS n FROM d JOIN fy ON d.opened BETWEEN fy.first_day AND fy.last_day GROUP BY 1),
op AS (SELECT nullif(count(*) FILTER (WHERE closed IS NULL), 0) AS n FROM d),
t AS (
  SELECT fy.fy_label, nullif(tot.n, 0) AS total, op.n AS open, nullif(cl.n, 0) AS closed, nullif(nc.n, 0) AS new_closed
  FROM fy CROSS JOIN op LEFT JOIN tot ON tot.fy_label = fy.fy_label LEFT JOIN cl ON cl.fy_label = fy.fy_label
  LEFT JOIN nc ON nc.fy_label = fy.fy_label
)
SELECT fy_label, CAST(total AS BIGINT) AS total_enquiries, CAST(open AS BIGINT) AS open_enquiries,
  CAST(closed AS BIGINT) AS closed_enquiries, CAST(new_closed AS BIGINT) AS new_closed,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(open AS DOUBLE) / total END AS open_pct,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(closed AS DOUBLE) / total END AS closed_pct
FROM t
"""

# Each financial month's share of its year's new enquiries, in SQL (DuckDB).
NEW_ENQUIRIES_MONTH_SHARE_SQL = f"""
WITH g AS ({GRAIN_SQL}), m AS ({FISCAL_MONTHS_SQL}), d AS ({ENQUIRY_DATES_SQL}),
c AS (SELECT m.fy_label, m.fy_month_no, count(*) AS n FROM d JOIN m ON d.opened BETWEEN m.first_day AND m.last_day GROUP BY 1, 2),
y AS (SELECT fy_label, sum(n) AS n FROM c GROUP BY 1)
SELECT m.fy_label, m.fy_month_no, CAST(c.n AS BIGINT) AS new_enquiries,
  CASE WHEN coalesce(y.n, 0) = 0 THEN 0.0 ELSE CAST(c.n AS DOUBLE) / y.n END AS month_share
FROM m LEFT JOIN c ON c.fy_label = m.fy_label AND c.fy_month_no = m.fy_month_no LEFT JOIN y ON y.fy_label = m.fy_label
"""

# Active enquiries per financial year and closure band, in SQL (DuckDB).
ENQUIRIES_BY_CLOSURE_BAND_BY_FY_SQL = f"""
WITH g AS ({GRAIN_SQL}), fy AS ({FISCAL_YEARS_SQL}), d AS ({ENQUIRY_DATES_SQL}),
b AS (
  SELECT case_id,
    CASE WHEN closed IS NULL THEN 'Open / Not yet closed' WHEN opened IS NULL THEN NULL
         WHEN date_diff('day', opened, closed) <= 30 THEN 'Under 30 days'
         WHEN date_diff('day', opened, closed) <= 90 THEN '31 - 90 days'
         WHEN date_diff('day', opened, closed) <= 180 THEN '91 - 180 days' ELSE 'Over 180 days' END AS band,
    CASE WHEN closed IS NULL THEN 5 WHEN opened IS NULL THEN NULL
         WHEN date_diff('day', opened, closed) <= 30 THEN 1 WHEN date_diff('day', opened, closed) <= 90 THEN 2
         WHEN date_diff('day', opened, closed) <= 180 THEN 3 ELSE 4 END AS sort
  FROM d
),
p AS (SELECT DISTINCT fy.fy_label, g.case_id FROM g JOIN fy ON g.action_date BETWEEN fy.first_day AND fy.last_day),
y AS (SELECT fy_label, count(*) AS n FROM p GROUP BY 1)
SELECT p.fy_label, b.band AS closure_band, CAST(b.sort AS INTEGER) AS closure_band_sort, count(*) AS enquiries,
  CAST(count(*) AS DOUBLE) / max(y.n) AS share
FROM p JOIN b ON b.case_id = p.case_id JOIN y ON y.fy_label = p.fy_label
GROUP BY p.fy_label, b.band, b.sort
"""
