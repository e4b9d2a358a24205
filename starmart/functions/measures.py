"""Blank-aware arithmetic for report measures.

A count over no rows is blank (null), not 0. In a sum or difference a blank
counts as 0 unless both sides are blank. A ratio takes its fallback when the
denominator is 0 or blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_count(count: Column | str) -> Column:
    """A count that is null instead of 0 when nothing was counted."""
    return F.nullif(_c(count), F.lit(0)).cast("bigint")


def blank_minus(a: Column | str, b: Column | str) -> Column:
    """a - b, a blank counting as 0 unless both are blank."""
    a, b = _c(a), _c(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def blank_plus(a: Column | str, b: Column | str) -> Column:
    """a + b, a blank counting as 0 unless both are blank."""
    a, b = _c(a), _c(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def safe_ratio(num: Column | str, den: Column | str, alt: float | None = 0.0) -> Column:
    """``num / den``; ``alt`` when the denominator is 0 or null."""
    num, den = _c(num), _c(den)
    fallback = F.lit(alt).cast("double")
    return F.when(F.coalesce(den, F.lit(0)) == 0, fallback).otherwise(
        num.cast("double") / den.cast("double")
    )


def growth(current: Column | str, last_year: Column | str) -> Column:
    """(current - last year) / last year; 0 when last year is 0 or blank."""
    return safe_ratio(blank_minus(current, last_year), last_year, 0.0)


def format_growth_text(g: Column | str) -> Column:
    """``▲ 12.5%`` for growth, ``▼ 12.5%`` for decline, ``0.0%`` for none; null stays null.

    The percentage is |g| x 100 rounded half-up to one decimal.
    """
    g = _c(g)
    pct = F.format_string("%.1f%%", F.round(F.abs(g) * 100, 1))
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(g > 0, F.concat(F.lit("▲ "), pct))
        .when(g < 0, F.concat(F.lit("▼ "), pct))
        .otherwise(F.lit("0.0%"))
    )
