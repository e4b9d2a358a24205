"""Action measures: volumes, referrals and signposts, time, rates, type shares,
service area, per-month averages and prior-year comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import rules as R
from starmart.functions.dates import fy_label
from starmart.functions.measures import blank_count, format_growth_text, safe_ratio
from starmart.operators.model import Star
from starmart.operators.reshape import interaction_rows, live_case_clients
from starmart.plans.report import (
    FISCAL_YEARS_SQL,
    FISCAL_MONTHS_SQL,
    ENQUIRY_DATES_SQL,
    GRAIN_SQL,
    by_calendar,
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


def total_actions(star: Star) -> DataFrame:
    """Fact rows per financial year, blank when none."""
    return fact_by_fy(star).groupBy("fy_label").agg(blank_count(F.sum("n")).alias("total_actions"))


def actions_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Actions, referrals, signposts, hours and per-enquiry and per-client rates.

    Row counts and sums come from one pass over the year's fact rows; the two
    distinct counts from their own (year, key) sets."""
    star = Star.from_sources(spark, root)
    rows = fact_by_fy(star, "case_id", "client_id", "referrals", "signposts", "minutes")
    counts = rows.groupBy("fy_label").agg(
        blank_count(F.sum("n")).alias("total_actions"),
        blank_count(F.sum("referrals")).alias("referrals"),
        blank_count(F.sum("signposts")).alias("signposts"),
        (F.sum("minutes") / 60.0).alias("action_hours"),
    )
    cases = rows.select("fy_label", "case_id").distinct().groupBy("fy_label").agg(F.count(F.lit(1)).alias("_cases"))
    clients = rows.select("fy_label", "client_id").distinct().groupBy("fy_label").agg(F.count(F.lit(1)).alias("_clients"))
    df = on_frame(fy_frame(star).select("fy_label"), [counts, cases, clients], ["fy_label"])
    return df.select(
        "fy_label", "total_actions", "referrals", "signposts",
        safe_ratio("referrals", "total_actions").alias("referral_rate"),
        safe_ratio("signposts", "total_actions").alias("signpost_rate"),
        "action_hours",
        safe_ratio("action_hours", "total_actions").alias("avg_action_hours"),
        safe_ratio("total_actions", "_cases").alias("actions_per_enquiry"),
        safe_ratio("total_actions", "_clients").alias("actions_per_client"),
    )


def actions_for_new_enquiries_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose case was opened in the year, whenever the action happened."""
    star = Star.from_sources(spark, root)
    opened = star.enquiry_attributes.select("case_id", "opened_date")
    per_case = star.activity().groupBy("case_id").agg(F.sum("n").alias("n"))
    rows = by_calendar(per_case.join(opened, "case_id", "inner"), "opened_date", star)
    counts = rows.groupBy("fy_label").agg(blank_count(F.sum("n")).alias("actions_for_new_enquiries"))
    return on_frame(fy_frame(star).select("fy_label"), [counts], ["fy_label"])


def action_type_share_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Actions per (year, cleaned type), as a share of the year and of all
    selected actions. Nothing is selected, so the second denominator is every
    fact row, including rows whose action date is blank. Both denominators come
    from one pass: rows are counted per (year, type), the blank-date rows
    forming a year of their own that only the grand total uses."""
    star = Star.from_sources(spark, root)
    counted = star.fact.groupBy(fy_label(F.col("action_date")).alias("_fy"), "action_type").agg(
        F.count(F.lit(1)).alias("actions")
    )
    everything = spread_over(counted.agg(F.sum("actions").alias("_total")), fy_labels(star))
    cells = counted.join(
        F.broadcast(fy_frame(star).select(F.col("fy_label").alias("_fy"))), "_fy", "inner"
    ).withColumnRenamed("_fy", "fy_label")
    year = cells.groupBy("fy_label").agg(F.sum("actions").alias("_year"))
    df = cells.join(year, "fy_label").join(everything, "fy_label")
    return df.select(
        "fy_label", "action_type", "actions",
        safe_ratio("actions", "_year").alias("share_of_year"),
        safe_ratio("actions", "_total").alias("share_of_selected"),
    )


def actions_per_month_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """The year's actions over its number of financial months; no zero fallback."""
    star = Star.from_sources(spark, root)
    df = on_frame(fy_frame(star).select("fy_label", "fy_months"), [total_actions(star)], ["fy_label"])
    return df.select(
        "fy_label", "total_actions",
        F.when(F.col("total_actions").isNotNull(), safe_ratio("total_actions", "fy_months", None)).alias(
            "actions_per_month"
        ),
    )


def _action_growth(star: Star) -> DataFrame:
    df = on_frame(fy_frame(star).select("fy_label", "fy_start_year"), [total_actions(star)], ["fy_label"])
    df = with_prior_year(df, ["fy_label"], ["total_actions"])
    return df.select(
        "fy_label", "total_actions",
        F.col("total_actions_last_year").alias("actions_last_year"),
        *growth_cols({"actions_growth": ("total_actions", "total_actions_last_year")}),
    )


def action_growth_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Actions per financial year, the previous year's, and the yearly growth."""
    return _action_growth(Star.from_sources(spark, root))


def format_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly action growth as display text: an arrow and a one-decimal percentage."""
    df = _action_growth(Star.from_sources(spark, root))
    return df.select("fy_label", format_growth_text("actions_growth").alias("growth_text"))


def actions_by_service_area_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Actions for in-area and other clients per financial year, and their shares."""
    star = Star.from_sources(spark, root)
    rows = fact_counts_by_fy(star, "client_id").join(
        star.client_attributes.select("client_id", "region"), "client_id", "left"
    )
    in_area = F.coalesce(F.col("region") == R.SERVICE_AREA, F.lit(False))
    counts = rows.groupBy("fy_label").agg(
        blank_count(F.sum("n")).alias("total_actions"),
        blank_count(F.sum(F.when(in_area, F.col("n")).otherwise(0))).alias("wm_actions"),
        blank_count(F.sum(F.when(~in_area, F.col("n")).otherwise(0))).alias("out_of_area_actions"),
    )
    df = on_frame(fy_frame(star).select("fy_label"), [counts], ["fy_label"])
    return df.select(
        "fy_label", "total_actions", "wm_actions", "out_of_area_actions",
        safe_ratio("wm_actions", "total_actions").alias("wm_pct"),
        safe_ratio("out_of_area_actions", "total_actions").alias("out_of_area_pct"),
    )


def actions_prior_year_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Actions per financial month beside the same month of the previous year."""
    star = Star.from_sources(spark, root)
    months = month_frame(star).select("fy_label", "fy_start_year", "fy_month_no")
    counts = fact_by_fy(star).groupBy("fy_label", "fy_month_no").agg(
        blank_count(F.sum("n")).alias("actions")
    )
    df = on_frame(months, [counts], ["fy_label", "fy_month_no"])
    df = with_prior_year(df, ["fy_label", "fy_month_no"], ["actions"])
    return df.select(
        "fy_label", F.col("fy_month_no").cast("int").alias("fy_month_no"), "actions",
        "actions_last_year", *growth_cols({"growth": ("actions", "actions_last_year")}),
    )


def action_minutes_before_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per financial year: actions and minutes once per action, beside the
    fanned-out interaction rows and minutes that shared cases multiply."""
    src = Sources(spark, root)
    rows = interaction_rows(src, ["action_id", "action_case_id", "action_date", "action_duration_mins"])
    rows = rows.withColumn("fy_label", fy_label(F.col("action_date")))
    fanned = rows.groupBy("fy_label").agg(
        F.count(F.lit(1)).alias("fanned_rows"),
        F.sum("action_duration_mins").cast("bigint").alias("fanned_minutes"),
    )
    linked = src.live("contacts").select(
        F.col("action_case_id").alias("case_id"), "action_date", "action_duration_mins"
    ).join(live_case_clients(src), "case_id", "left_semi")
    once = (
        linked.withColumn("fy_label", fy_label(F.col("action_date")))
        .groupBy("fy_label")
        .agg(
            F.count(F.lit(1)).alias("distinct_actions"),
            F.sum("action_duration_mins").cast("bigint").alias("minutes"),
        )
    )
    fanned = fanned.withColumnRenamed("fy_label", "_fy")
    return once.join(fanned, once["fy_label"].eqNullSafe(fanned["_fy"])).select(
        "fy_label", "distinct_actions", "minutes", "fanned_rows", "fanned_minutes"
    )


# Per financial year: actions and minutes once per action, and over fanned rows, in SQL (DuckDB).
ACTION_MINUTES_BEFORE_FANOUT_SQL = f"""
WITH g AS ({GRAIN_SQL}),
f AS (
  SELECT *, CASE WHEN action_date IS NULL THEN NULL ELSE
    CAST(year(action_date) - CASE WHEN month(action_date) < 4 THEN 1 ELSE 0 END AS VARCHAR) || '/' ||
    lpad(CAST((year(action_date) - CASE WHEN month(action_date) < 4 THEN 1 ELSE 0 END + 1) % 100 AS VARCHAR), 2, '0')
  END AS fy_label FROM g
),
once AS (SELECT DISTINCT action_id, fy_label, action_duration_mins FROM f)
SELECT o.fy_label, o.distinct_actions, o.minutes, x.fanned_rows, x.fanned_minutes
FROM (SELECT fy_label, count(*) AS distinct_actions, CAST(sum(action_duration_mins) AS BIGINT) AS minutes
      FROM once GROUP BY fy_label) o
JOIN (SELECT fy_label, count(*) AS fanned_rows, CAST(sum(action_duration_mins) AS BIGINT) AS fanned_minutes
      FROM f GROUP BY fy_label) x ON o.fy_label IS NOT DISTINCT FROM x.fy_label
"""

# Actions, referrals, signposts, hours and rates per financial year, in SQL (DuckDB).
ACTIONS_BY_FY_SQL = f"""
WITH g AS ({GRAIN_SQL}), fy AS ({FISCAL_YEARS_SQL}),
r AS (
  SELECT fy.fy_label, g.case_id, g.client_id, g.action_duration_mins,
    CASE WHEN lower(rtrim(g.action_type, ' ')) = 'referral' THEN g.action_referral_org END AS referral_agency,
    CASE WHEN lower(rtrim(g.action_type, ' ')) = 'signpost' THEN g.action_referral_org END AS signpost_agency
  FROM g JOIN fy ON g.action_date BETWEEN fy.first_day AND fy.last_day
),
a AS (
  SELECT fy_label, nullif(count(*), 0) AS total, nullif(count(referral_agency), 0) AS refs,
    nullif(count(signpost_agency), 0) AS signs, sum(action_duration_mins) / 60.0 AS hours,
    count(DISTINCT case_id) AS cases, count(DISTINCT client_id) AS clients
  FROM r GROUP BY fy_label
)
SELECT fy.fy_label, CAST(total AS BIGINT) AS total_actions, CAST(refs AS BIGINT) AS referrals,
  CAST(signs AS BIGINT) AS signposts,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE refs / total END AS referral_rate,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE signs / total END AS signpost_rate,
  CAST(hours AS DOUBLE) AS action_hours,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE hours / total END AS avg_action_hours,
  CASE WHEN coalesce(cases, 0) = 0 THEN 0.0 ELSE total / cases END AS actions_per_enquiry,
  CASE WHEN coalesce(clients, 0) = 0 THEN 0.0 ELSE total / clients END AS actions_per_client
FROM fy LEFT JOIN a ON a.fy_label = fy.fy_label
"""

# Actions per financial month beside the same month a year earlier, in SQL (DuckDB).
ACTIONS_PRIOR_YEAR_BY_MONTH_SQL = f"""
WITH g AS ({GRAIN_SQL}), m AS ({FISCAL_MONTHS_SQL}),
c AS (
  SELECT m.fy_start_year, m.fy_month_no, count(*) AS n
  FROM g JOIN m ON g.action_date BETWEEN m.first_day AND m.last_day GROUP BY 1, 2
),
cur AS (
  SELECT m.fy_label, m.fy_start_year, m.fy_month_no, c.n AS actions
  FROM m LEFT JOIN c ON c.fy_start_year = m.fy_start_year AND c.fy_month_no = m.fy_month_no
)
SELECT a.fy_label, a.fy_month_no, CAST(a.actions AS BIGINT) AS actions, CAST(b.actions AS BIGINT) AS actions_last_year,
  CASE WHEN coalesce(b.actions, 0) = 0 THEN 0.0
       ELSE CAST(coalesce(a.actions, 0) - b.actions AS DOUBLE) / b.actions END AS growth
FROM cur a LEFT JOIN cur b ON b.fy_start_year = a.fy_start_year - 1 AND b.fy_month_no = a.fy_month_no
"""

# Actions on enquiries opened in each financial year, in SQL (DuckDB).
ACTIONS_FOR_NEW_ENQUIRIES_BY_FY_SQL = f"""
WITH g AS ({GRAIN_SQL}), fy AS ({FISCAL_YEARS_SQL}), d AS ({ENQUIRY_DATES_SQL}),
c AS (
  SELECT fy.fy_label, count(*) AS n FROM g JOIN d ON d.case_id = g.case_id
  JOIN fy ON d.opened BETWEEN fy.first_day AND fy.last_day GROUP BY 1
)
SELECT fy.fy_label, CAST(c.n AS BIGINT) AS actions_for_new_enquiries FROM fy LEFT JOIN c ON c.fy_label = fy.fy_label
"""
