"""Data-quality measures over the client dimension and the raw client EAV.

Signals are in-band values: ``Missing entry``, ``Invalid entry``, and null for
a value no rule maps yet (neither missing nor invalid). Per-column profiles
are one aggregate over the dimension followed by an unpivot of the small
result, never an unpivot of the client rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import rules as R
from starmart.functions.measures import blank_count, safe_ratio
from starmart.operators.model import ASSESSED_COLUMNS, Star
from starmart.sources.tables import Sources


def any_column_is(cols: list[str], value: str) -> Column:
    """True when any of the columns equals the value (nulls count as no)."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) == value, F.lit(False)) for c in cols])


def client_dq_summary(spark: SparkSession, root: str) -> DataFrame:
    """Client records assessed, those with any missing or invalid value, and the issue rate."""
    dim = Star.from_sources(spark, root).dim_client
    df = dim.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(any_column_is(ASSESSED_COLUMNS, R.MISSING)).alias("missing_entries"),
        F.count_if(any_column_is(ASSESSED_COLUMNS, R.INVALID)).alias("invalid_entries"),
    )
    return df.select(
        "total_records", "missing_entries", "invalid_entries",
        safe_ratio(F.col("missing_entries") + F.col("invalid_entries"), "total_records").alias("dq_issues_pct"),
    )


def client_dq_by_staff(spark: SparkSession, root: str) -> DataFrame:
    """Clients with missing plus clients with invalid values, per registrar."""
    dim = Star.from_sources(spark, root).dim_client
    missing = any_column_is(ASSESSED_COLUMNS, R.MISSING).cast("int")
    invalid = any_column_is(ASSESSED_COLUMNS, R.INVALID).cast("int")
    return dim.groupBy("added_by").agg(blank_count(F.sum(missing + invalid)).alias("dq_errors"))


def _postcode_error(col: str = "postcode") -> Column:
    return F.coalesce(F.col(col).isin(*R.SIGNALS), F.lit(False))


def postcode_dq_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw postcodes assessed, correct and in error. Error counts treat
    null and the empty string as values of their own."""
    dim = Star.from_sources(spark, root).dim_client
    raw, pc = F.col("post_code_raw"), F.col("postcode")
    ok = pc.isNotNull() & (pc != "") & ~pc.isin(*R.SIGNALS)
    df = dim.agg(
        F.count_distinct(F.when(raw.isNotNull() & (raw != ""), raw)).alias("assessed"),
        F.count_distinct(F.when(F.coalesce(ok, F.lit(False)), raw)).alias("dq_ok"),
        F.count_distinct(F.when(_postcode_error(), F.struct(raw))).alias("dq_error"),
    )
    return df.select("assessed", "dq_ok", "dq_error", safe_ratio("dq_error", "assessed").alias("error_pct"))


def postcode_dq_by_staff(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw postcodes in error per registrar (null and empty count as values)."""
    dim = Star.from_sources(spark, root).dim_client
    return (
        dim.filter(_postcode_error())
        .groupBy("added_by")
        .agg(F.count_distinct(F.struct("post_code_raw")).cast("bigint").alias("postcode_errors"))
    )


def field_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per assessed column: clean, missing, invalid and unmapped counts, and distinct clean values."""
    dim = Star.from_sources(spark, root).dim_client
    aggs = []
    for c in ASSESSED_COLUMNS:
        v = F.col(c)
        clean = v.isNotNull() & ~v.isin(*R.SIGNALS)
        aggs += [
            F.count_if(clean).alias(f"{c}__clean"),
            F.count_if(v == R.MISSING).alias(f"{c}__missing"),
            F.count_if(v == R.INVALID).alias(f"{c}__invalid"),
            F.count_if(v.isNull()).alias(f"{c}__unmapped"),
            F.count_distinct(F.when(clean, v)).alias(f"{c}__distinct"),
        ]
    wide = dim.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__clean`, `{c}__missing`, `{c}__invalid`, `{c}__unmapped`, `{c}__distinct`"
        for c in ASSESSED_COLUMNS
    )
    long = wide.selectExpr(
        f"stack({len(ASSESSED_COLUMNS)}, {stack}) as (column_name, clean_values, missing, invalid, unmapped, distinct_clean)"
    )
    return long.select(
        "column_name", *[F.col(c).cast("bigint").alias(c) for c in
                         ("clean_values", "missing", "invalid", "unmapped", "distinct_clean")]
    )


def attribute_value_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Live client EAV rows and distinct clients per (field, raw value), as stored."""
    rows = Sources(spark, root).live("client_attributes")
    return rows.groupBy("attr_field", "attr_value").agg(
        F.count(F.lit(1)).alias("live_rows"),
        F.count_distinct("attr_client_id").alias("clients"),
    )


# Live client EAV rows and clients per (field, raw value), in SQL (DuckDB).
ATTRIBUTE_VALUE_INVENTORY_SQL = """
SELECT attr_field, attr_value, count(*) AS live_rows, count(DISTINCT attr_client_id) AS clients
FROM client_attributes WHERE attr_deleted_at IS NULL GROUP BY attr_field, attr_value
"""
