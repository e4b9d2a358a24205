"""Staging: typing, staff-name casing, trimming, control stripping and the
legacy enquiry-type rename, applied to the flat interaction table in that order.

All steps are column expressions inside one projection, so staging adds no
shuffle and stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_text_date
from starmart.functions.text import stage_text, staff_name
from starmart.operators.hygiene import (
    CLIENT_DATE_FIELDS,
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    LEGACY_ENQUIRY_TYPE,
    STAFF_COLUMNS,
    coerce_types,
    proper_case_staff,
    replace_legacy,
    stage,
    strip_control_text,
    trim_text,
)
from starmart.operators.reshape import WHITE_SPACE_SQL, build_interactions_from, pivot_client_attributes_from
from starmart.sources.tables import Sources

__all__ = [
    "CLIENT_DATE_FIELDS", "DATE_COLUMNS", "INTEGER_COLUMNS", "LEGACY_ENQUIRY_TYPE", "STAFF_COLUMNS",
    "coerce_types", "parse_client_dates", "proper_case_staff", "replace_legacy", "stage",
    "stage_interactions", "stage_staff_names", "stage_text_columns", "staged_date_failures",
    "strip_control_text", "trim_text",
]

def stage_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The staged flat interaction table (each join input staged before the join)."""
    return build_interactions_from(Sources(spark, root), staged=True)


def stage_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Live actions with their type, notes and organisation trimmed and control-stripped."""
    src = Sources(spark, root)
    return src.live("contacts").select(
        "action_id",
        *[stage_text(c).alias(c) for c in ("action_type", "action_notes", "action_referral_org")],
    )


def stage_staff_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw staff name typed in actions, cases and clients, with its staff name."""
    src = Sources(spark, root)
    cases = src.live("cases")
    raw = [
        src.live("contacts").select(F.col("action_by").alias("raw_name")),
        cases.select(F.col("case_created_by").alias("raw_name")),
        cases.select(F.col("case_owner").alias("raw_name")),
        cases.select(F.col("case_closed_by").alias("raw_name")),
        src.live("client_records").select(F.col("created_by").alias("raw_name")),
    ]
    names = reduce(DataFrame.unionByName, [r.distinct() for r in raw]).distinct()
    return names.select("raw_name", staff_name("raw_name").alias("staff_name"))


def parse_client_dates_from(pivot: DataFrame, failures: Observation | None = None) -> DataFrame:
    """Client date fields parsed from text for the given pivot rows.

    ``failures`` receives, for each field, how many non-blank values are not dates, once the
    result has been computed. Without one the counts go to Spark's query listeners, under the
    name ``client_date_failures``."""
    unread = [
        F.count_if((F.coalesce(stage_text(c), F.lit("")) != "") & parse_text_date(c).isNull()).alias(c)
        for c in CLIENT_DATE_FIELDS
    ]
    observed = pivot.select("client_id", *CLIENT_DATE_FIELDS).observe(failures or "client_date_failures", *unread)
    return observed.select("client_id", *[parse_text_date(c).alias(c) for c in CLIENT_DATE_FIELDS])


def parse_client_dates(spark: SparkSession, root: str, failures: Observation | None = None) -> DataFrame:
    """Each client's text date fields as dates; unreadable values become null and are counted."""
    return parse_client_dates_from(pivot_client_attributes_from(Sources(spark, root)), failures)


def staged_date_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per client date field: values present, values parsed, and failures."""
    pivot = pivot_client_attributes_from(Sources(spark, root))
    aggs = []
    for c in CLIENT_DATE_FIELDS:
        text = stage_text(c)
        aggs += [
            F.count_if(text.isNotNull() & (text != "")).alias(f"{c}__present"),
            F.count(parse_text_date(c)).alias(f"{c}__parsed"),
        ]
    wide = pivot.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__present`, `{c}__parsed`" for c in CLIENT_DATE_FIELDS)
    return wide.selectExpr(
        f"stack({len(CLIENT_DATE_FIELDS)}, {stack}) as (column_name, present, parsed)"
    ).select(
        "column_name",
        F.col("present").cast("bigint").alias("present"),
        F.col("parsed").cast("bigint").alias("parsed"),
        (F.col("present") - F.col("parsed")).cast("bigint").alias("failed"),
    )


def _staged_sql(col: str) -> str:
    return rf"regexp_replace(trim({col}, {WHITE_SPACE_SQL}), '[\x00-\x1f\x7f-\x9f]', '', 'g')"


# Live actions with trimmed, control-stripped text columns, in SQL (DuckDB).
STAGE_TEXT_COLUMNS_SQL = f"""
SELECT action_id, {_staged_sql("action_type")} AS action_type, {_staged_sql("action_notes")} AS action_notes,
  {_staged_sql("action_referral_org")} AS action_referral_org
FROM contacts WHERE action_deleted_at IS NULL
"""
