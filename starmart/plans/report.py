"""Reporting operators: report cells, period frames, roles, shares and prior year.

A report measure is evaluated against its own base table (fact, enquiry,
client or staff dimension), grouped by the report's cell columns, and the
per-measure results are joined onto a frame of all cells. Patterns:

* Distinct counts: reduce to one row per (cell, entity) first, then count and
  sum flags, so a report with several distinct counts never expands rows.
* Shares over a coarser grain (``ALL``): aggregate again at that grain and
  join back on its keys, never a window sum of distinct counts.
* Prior year: shift the period key by one financial year and join, so gaps
  and the calendar's first year give blanks instead of wrong neighbours.
* Values that ignore the period are spread over the calendar's years by
  exploding a literal list of labels (no cross join).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import blank_count, blank_minus, growth, safe_ratio
from starmart.operators.model import Star


def calendar_days(star: Star, date_col: str = "date") -> DataFrame:
    """Calendar days with financial year, start year and month number."""
    return star.dim_date.select(
        F.col("date").alias(date_col), "fy_label", "fy_start_year", "fy_month_no"
    )


def by_calendar(df: DataFrame, date_col: str, star: Star) -> DataFrame:
    """Attach financial year and month to rows by a date column; rows outside
    the calendar (or with a null date) drop out. The calendar is a fixed-size
    day table, so it is broadcast."""
    return df.join(F.broadcast(calendar_days(star, date_col)), date_col, "inner")


def fy_frame(star: Star) -> DataFrame:
    """One row per financial year: label, start year, first and last day, months."""
    return star.dim_date.groupBy("fy_label", "fy_start_year").agg(
        F.min("date").alias("fy_first"),
        F.max("date").alias("fy_last"),
        F.count_distinct("fy_month_no").alias("fy_months"),
    )


def month_frame(star: Star) -> DataFrame:
    """One row per financial month: label, start year, month number, first and last day."""
    return star.dim_date.groupBy("fy_label", "fy_start_year", "fy_month_no").agg(
        F.min("date").alias("m_first"), F.max("date").alias("m_last")
    )


def fy_labels(star: Star) -> list[str]:
    """The calendar's financial-year labels (a few dozen at most)."""
    return list(star.fy_labels)


def on_frame(frame: DataFrame, parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Left-join per-measure aggregates onto the frame of report cells."""
    return reduce(lambda acc, p: acc.join(p, keys, "left"), parts, frame)


def spread_over(df: DataFrame, labels: list[str], col: str = "fy_label") -> DataFrame:
    """Repeat each row once per label (values that ignore the period)."""
    return df.withColumn(col, F.explode(F.array(*[F.lit(x) for x in labels])))


def fact_by_fy(star: Star, *cols: str) -> DataFrame:
    """Numbers of actions (``n``) with their financial year and month; rows outside the calendar drop out.

    `cols` are columns of the fact and of :meth:`Star.activity`."""
    known = ("case_id", "client_id", "minutes", "referrals", "signposts")
    rows = star.activity(*[c for c in cols if c not in known])
    return by_calendar(rows.select("action_date", "n", *cols), "action_date", star)


def entities_by_fy(star: Star, entity: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (fy_label, entity) pairs among the fact rows of each year."""
    return fact_by_fy(star, entity, *extra).select("fy_label", entity, *extra).distinct()


def filter_members(df: DataFrame, col: str, values: list[str], negate: bool = False) -> DataFrame:
    """Keep rows whose value is in the list; with ``negate``, rows whose value
    is outside it and not blank (null or empty)."""
    c = F.col(col)
    if negate:
        return df.filter(c.isNotNull() & (c != "") & ~c.isin(values))
    return df.filter(c.isin(values))


def fact_counts_by_fy(star: Star, key: str) -> DataFrame:
    """Fact rows per (financial year, key), with the row count ``n``.

    Reports that attach a case or client attribute to fact rows join this
    instead of the rows themselves: the counts are combined map-side, so a
    key holding a large share of all actions arrives as one row per year."""
    return fact_by_fy(star, key).groupBy("fy_label", key).agg(F.sum("n").alias("n"))


def count_flag(cond: Column) -> Column:
    """Blank-aware conditional count."""
    return blank_count(F.count_if(cond))


def with_prior_year(df: DataFrame, keys: list[str], cols: list[str], suffix: str = "_last_year") -> DataFrame:
    """Add each measure's value for the previous financial year (same other keys).

    ``df`` must hold ``fy_start_year``; the shifted frame is joined back, so
    the first calendar year gets null.
    """
    prev = df.select(
        (F.col("fy_start_year") + 1).alias("fy_start_year"),
        *[k for k in keys if k not in ("fy_label", "fy_start_year")],
        *[F.col(c).alias(c + suffix) for c in cols],
    )
    join_keys = ["fy_start_year"] + [k for k in keys if k not in ("fy_label", "fy_start_year")]
    return df.join(prev, join_keys, "left")


def growth_cols(cols: dict[str, tuple[str, str]]) -> list[Column]:
    """Growth columns from (current, last year) pairs."""
    return [growth(cur, last).alias(name) for name, (cur, last) in cols.items()]


__all__ = [
    "blank_count", "blank_minus", "by_calendar", "calendar_days", "count_flag", "entities_by_fy",
    "fact_by_fy", "fact_counts_by_fy", "filter_members", "fy_frame", "fy_labels", "growth", "growth_cols", "month_frame", "on_frame",
    "safe_ratio", "spread_over", "with_prior_year",
]


# ---------------------------------------------------------------- SQL building blocks
# DuckDB SQL pieces for checking report jobs: the fanned-out action grain and
# the reporting calendar's financial years.

GRAIN_SQL = """
SELECT a.action_id, a.action_case_id AS case_id, l.link_client_id AS client_id,
       CAST(a.action_date AS DATE) AS action_date, a.action_duration_mins, a.action_type,
       a.action_referral_org
FROM contacts a
JOIN cases c ON c.case_id = a.action_case_id AND c.case_deleted_at IS NULL
JOIN case_client_link l ON l.link_case_id = c.case_id AND l.link_deleted_at IS NULL
JOIN client_records r ON r.client_id = l.link_client_id AND r.client_deleted_at IS NULL
WHERE a.action_deleted_at IS NULL
"""

FISCAL_YEARS_SQL = """
SELECT CAST(y AS VARCHAR) || '/' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS fy_label,
       make_date(CAST(y AS INTEGER), 4, 1) AS first_day, make_date(CAST(y + 1 AS INTEGER), 3, 31) AS last_day
FROM range(2013, 2027) t(y)
"""

FISCAL_MONTHS_SQL = """
SELECT CAST(y AS VARCHAR) || '/' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS fy_label,
       CAST(y AS INTEGER) AS fy_start_year, CAST(m AS INTEGER) AS fy_month_no,
       make_date(CAST(CASE WHEN m <= 9 THEN y ELSE y + 1 END AS INTEGER), CAST((m + 2) % 12 + 1 AS INTEGER), 1) AS first_day,
       last_day(make_date(CAST(CASE WHEN m <= 9 THEN y ELSE y + 1 END AS INTEGER), CAST((m + 2) % 12 + 1 AS INTEGER), 1)) AS last_day
FROM range(2013, 2027) t(y), range(1, 13) u(m)
"""

# Cases with at least one fact row, with their opening and closing dates.
ENQUIRY_DATES_SQL = """
SELECT DISTINCT g.case_id, CAST(c.case_date AS DATE) AS opened, CAST(c.case_closed_at AS DATE) AS closed
FROM g JOIN cases c ON c.case_id = g.case_id
"""
