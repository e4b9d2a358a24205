"""Parsing of free-typed date text and financial-calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import stage_text

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_text_date(col: Column | str) -> Column:
    """Date from staged text written as yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or dd/MM/yyyy.

    Anything else, including impossible calendar dates, dotted forms and
    words, gives null (never an error under ANSI mode). The shape is checked
    with a regex first so that the lenient width handling of the pattern
    parser cannot accept one-digit days or five-digit years.
    """
    s = stage_text(F.col(col) if isinstance(col, str) else col)
    return (
        F.when(s.rlike(_ISO), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(_ISO_TIME), F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(s.rlike(_DAY_FIRST), F.try_to_date(s, "dd/MM/yyyy"))
    )


def year_earlier(first: dt.date, last: dt.date) -> tuple[dt.date, dt.date]:
    """The same period a year earlier. It ends on the eve of the day after, so a leap day at the
    end of February is not lost."""

    def back(day: dt.date) -> dt.date:
        return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)

    eve = dt.timedelta(days=1)
    return back(first), back(last + eve) - eve


def fy_start_year(d: Column, start_month: int = 4) -> Column:
    """Calendar year in which the financial year holding date ``d`` starts."""
    return F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)


def fy_label(d: Column, start_month: int = 4) -> Column:
    """Financial-year label such as ``2024/25`` for a date (null stays null)."""
    y = fy_start_year(d, start_month)
    return F.concat(y.cast("string"), F.lit("/"), F.lpad(((y + 1) % 100).cast("string"), 2, "0"))


def fy_month_no(d: Column, start_month: int = 4) -> Column:
    """Month number within the financial year, 1 for the starting month."""
    return (F.pmod(F.month(d) - start_month, F.lit(12)) + 1).cast("int")
