"""Staging steps for flat interaction rows: typing, staff-name casing,
trimming, control stripping and the legacy enquiry-type rename.

Every step is a per-column expression, so staging adds no shuffle, stays in
whole-stage code generation, and can be applied to the inputs of a join
instead of its (larger) output. Columns whose names start with ``_`` are
internal join keys and are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_text_date
from starmart.functions.text import proper_case, strip_control, trim_ws

# Flat-table columns that become dates: timestamps are truncated, text is parsed.
DATE_COLUMNS = [
    "client_added_date", "date_of_birth", "date_of_arrival", "enquiry_date",
    "current_status_grant_date", "current_status_expiry_date", "enquiry_closed_date",
    "action_date", "action_deadline_date", "referral_date", "signpost_date",
    "last_action_date", "latest_deadline_date",
    "client_immigration_status_grant_date", "client_immigration_status_expiry_date",
]
# Minute counts, kept as whole numbers.
INTEGER_COLUMNS = ["action_time", "enquiry_time"]
# Staff-name columns, proper-cased so that they match the staff key.
STAFF_COLUMNS = ["client_added_by", "enquiry_created_by", "enquiry_owner", "enquiry_closed_by", "action_by"]
# Client EAV date fields parsed from text.
CLIENT_DATE_FIELDS = ["date_of_birth", "date_of_arrival", "status_date_granted", "status_expiry_date"]

LEGACY_ENQUIRY_TYPE = ("Legacy Value", "Current Value")


def coerce_types(df: DataFrame) -> DataFrame:
    """Dates from timestamps or text (unreadable text gives null), minutes as long."""
    out = {}
    for c in DATE_COLUMNS:
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType
        out[c] = parse_text_date(c) if isinstance(dtype, T.StringType) else F.to_date(c)
    for c in INTEGER_COLUMNS:
        if c in df.columns:
            out[c] = F.col(c).cast("bigint")
    return df.withColumns(out)


def proper_case_staff(df: DataFrame, cols: list[str] = STAFF_COLUMNS) -> DataFrame:
    """Proper-case the staff-name columns."""
    return df.withColumns({c: proper_case(c) for c in cols if c in df.columns})


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and not f.name.startswith("_")]


def trim_text(df: DataFrame) -> DataFrame:
    """Trim Unicode white space from every text column."""
    return df.withColumns({c: trim_ws(c) for c in _text_columns(df)})


def strip_control_text(df: DataFrame) -> DataFrame:
    """Delete control characters from every text column."""
    return df.withColumns({c: strip_control(c) for c in _text_columns(df)})


def replace_legacy(df: DataFrame, col: str = "enquiry_type", old: str = LEGACY_ENQUIRY_TYPE[0],
                   new: str = LEGACY_ENQUIRY_TYPE[1]) -> DataFrame:
    """Replace ``old`` as a substring wherever it occurs in ``col``."""
    if col not in df.columns:
        return df
    return df.withColumn(col, F.replace(F.col(col), F.lit(old), F.lit(new)))


def stage(flat: DataFrame) -> DataFrame:
    """Type, proper-case, trim, strip control characters, replace the legacy type.

    The same result as applying :func:`coerce_types`, :func:`proper_case_staff`,
    :func:`trim_text`, :func:`strip_control_text` and :func:`replace_legacy` in
    that order, composed per column into a single projection.
    """
    old, new = LEGACY_ENQUIRY_TYPE
    cols = []
    for field in flat.schema.fields:
        name, c = field.name, F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        if name.startswith("_"):
            pass
        elif name in DATE_COLUMNS:
            c = parse_text_date(c) if is_text else F.to_date(c)
        elif name in INTEGER_COLUMNS:
            c = c.cast("bigint")
        elif is_text:
            if name in STAFF_COLUMNS:
                c = proper_case(c)
            c = strip_control(trim_ws(c))
            if name == "enquiry_type":
                c = F.replace(c, F.lit(old), F.lit(new))
        cols.append(c.alias(name))
    return flat.select(*cols)


