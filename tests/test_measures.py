"""Measures for any selection: a whole year gives the yearly reports, and filters are replaced where they should be."""

import datetime as dt

import pytest

from starmart.functions.dates import year_earlier
from starmart.operators.model import Star
from starmart.plans import actions, enquiries, measures
from starmart.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources(spark, f"{data_dir}/sf0.001")


def values(src, *args):
    rows = measures.measure(Star.of(src), src.table("regulated_rules"), *args).collect()
    return {tuple(r)[:-1]: r.value for r in rows}


def test_unknown_columns_are_refused(src):
    with pytest.raises(ValueError, match="shoe_size"):
        values(src, ["shoe_size"], {}, measures.FIRST_DAY, measures.LAST_DAY)


def test_a_leap_day_is_not_lost():
    day = dt.date
    assert year_earlier(day(2024, 3, 1), day(2025, 2, 28)) == (day(2023, 3, 1), day(2024, 2, 29))
    assert year_earlier(day(2024, 2, 29), day(2024, 2, 29)) == (day(2023, 2, 28), day(2023, 2, 28))
    assert year_earlier(day(2024, 10, 1), day(2025, 9, 30)) == (day(2023, 10, 1), day(2024, 9, 30))
