"""Operational source tables: declared schemas, checked reads and row counts.

Every job reads its inputs through :func:`read_table`, which compares the
stored schema with the declared one before any data is scanned. A missing
column or a column of another type raises :class:`SchemaMismatch` instead of
turning into a silent null further down the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "contacts": _schema(
        ("action_id", _L), ("action_case_id", _L), ("action_date", _TS),
        ("action_by", _S), ("action_type", _S), ("action_duration_mins", _I),
        ("action_notes", _S), ("action_deadline_date", _TS),
        ("action_referral_org", _S), ("action_referral_date", _TS),
        ("action_deleted_at", _TS),
    ),
    "cases": _schema(
        ("case_id", _L), ("case_date", _TS), ("case_created_by", _S),
        ("case_type", _S), ("case_owner", _S), ("case_current_status", _S),
        ("case_status_grant_date", _TS), ("case_status_expiry_date", _TS),
        ("case_consent_type", _S), ("case_q1_answer", _S), ("case_q2_answer", _S),
        ("case_q3_answer", _S), ("case_desired_outcome", _S), ("case_notes", _S),
        ("case_actual_outcome", _S), ("case_outcome_reason", _S),
        ("case_closed_at", _TS), ("case_closed_by", _S), ("case_deleted_at", _TS),
    ),
    "case_client_link": _schema(
        ("link_case_id", _L), ("link_client_id", _L), ("link_deleted_at", _TS),
    ),
    "client_records": _schema(
        ("client_id", _L), ("is_primary_client", _I), ("created_at", _TS),
        ("created_by", _S), ("client_deleted_at", _TS),
    ),
    "staff": _schema(
        ("staff_username", _S), ("staff_access_level", _S),
        ("staff_primary_site", _S), ("staff_deleted_at", _TS),
    ),
    "client_attributes": _schema(
        ("attr_client_id", _L), ("attr_field", _S), ("attr_value", _S),
        ("attr_deleted_at", _TS),
    ),
    "case_attributes": _schema(
        ("case_attr_case_id", _L), ("case_attr_field", _S),
        ("case_attr_value", _S), ("case_attr_deleted_at", _TS),
    ),
    "client_relationships": _schema(
        ("rel_client_id", _L), ("rel_household_ref_id", _L),
        ("rel_created_at", _TS), ("rel_deleted_at", _TS),
    ),
    "case_ownership_history": _schema(
        ("hist_case_id", _L), ("hist_previous_owner", _S),
    ),
    "lookups": _schema(
        ("lookup_id", _L), ("lookup_group", _S), ("label", _S), ("is_active", _B),
    ),
    "regulated_rules": _schema(
        ("rule_id", _L), ("rule_enquiry_type", _S), ("rule_q3_answer", _S),
    ),
    "client_lists": _schema(
        ("list_id", _L), ("list_field", _S), ("list_label", _S), ("list_is_active", _B),
    ),
    "client_variants": _schema(
        ("variant_id", _L), ("variant_field", _S), ("variant_value", _S), ("variant_label", _S),
    ),
    "postcode_gazetteer": _schema(
        ("postcode", _S), ("admin_district", _S), ("admin_ward", _S), ("region", _S),
    ),
    "postcode_cache": _schema(
        ("final_postcode", _S), ("local_authority", _S), ("region", _S), ("ward", _S),
    ),
}

# The soft-delete column of each operational table; None means every row is live.
DELETED_AT: dict[str, str | None] = {
    "contacts": "action_deleted_at",
    "cases": "case_deleted_at",
    "case_client_link": "link_deleted_at",
    "client_records": "client_deleted_at",
    "staff": "staff_deleted_at",
    "client_attributes": "attr_deleted_at",
    "case_attributes": "case_attr_deleted_at",
    "client_relationships": "rel_deleted_at",
    "case_ownership_history": None,
}

OPERATIONAL_TABLES = tuple(DELETED_AT)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """The Parquet path of a source table under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema, failing on drift.

    The stored schema comes from file metadata only (one footer). The returned
    DataFrame carries exactly the declared columns, so later projections prune
    the scan further.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema, declared)
    return df.select(*declared.fieldNames())


def live_rows(df: DataFrame, deleted_at: str | None = None, active: str | None = None) -> DataFrame:
    """Soft-delete filter: keep rows whose delete timestamp is null or whose flag is true."""
    cond: Column = F.lit(True)
    if deleted_at is not None:
        cond = cond & F.col(deleted_at).isNull()
    if active is not None:
        cond = cond & (F.col(active) == F.lit(True))
    return df.filter(cond)


class Sources:
    """Lazy, schema-checked access to the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replaced(self, **tables: DataFrame) -> Sources:
        """The same sources with other rows for some tables."""
        other = Sources(self.spark, self.root)
        other._frames = self._frames | tables
        return other

    def live(self, name: str) -> DataFrame:
        return live_rows(self.table(name), DELETED_AT.get(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Rows and live rows of each of the nine operational tables.

    One aggregate per table (a single scan of its delete column), unioned into
    a nine-row report.
    """
    src = Sources(spark, root)
    parts = []
    for name in OPERATIONAL_TABLES:
        deleted = DELETED_AT[name]
        live = F.count_if(F.col(deleted).isNull()) if deleted else F.count(F.lit(1))
        df = src.table(name)
        if deleted is None:
            df = df.select(F.lit(1).alias("one"))
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                live.cast("bigint").alias("live_rows"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "live_rows")
        )
    return reduce(DataFrame.unionByName, parts)


# Rows and live rows per operational table, in SQL (DuckDB), for checking load_sources.
LOAD_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
    + (f"count(*) FILTER (WHERE {deleted} IS NULL)" if deleted else "count(*)")
    + f" AS live_rows FROM {name}"
    for name, deleted in DELETED_AT.items()
)
