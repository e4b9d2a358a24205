"""Golden cases for text hygiene, date parsing, the vocabulary cleaners and
postcode repair, each run on a small DataFrame through the real operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_text_date
from starmart.functions.measures import format_growth_text
from starmart.functions.text import proper_case, stage_text, staff_name, trim_ws
from starmart.operators.postcode import enrich_postcodes, normalize_postcode, with_final_postcode
from starmart.operators.vocabulary import (
    with_action_type_clean,
    with_employment_clean,
    with_gender_clean,
    with_nationality_clean,
)

FEMALE, MALE, OTHER = "Female (including trans woman)", "Male (including trans man)", "Other (not listed)"
MISSING, INVALID = "Missing entry", "Invalid entry"


def one_col(spark, values, name="raw"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def mapped(df, key="raw", out="clean"):
    return {r[key]: r[out] for r in df.collect()}


@pytest.fixture(scope="module")
def lookups(spark):
    rows = [
        (1, "nationality", "Afghan", True),
        (2, "nationality", "Somali", True),
        (3, "nationality", "Yugoslav", False),
        (4, "employment_status", "Student", True),
        (5, "action_type", "Advice", True),
        (6, "action_type", "Signpost", True),
        (7, "action_type", "Face to Face", False),
        (8, "nationality", "Iranian", None),
    ]
    return spark.createDataFrame(rows, "lookup_id bigint, lookup_group string, label string, is_active boolean")


def test_trim_and_control_order(spark):
    df = one_col(spark, ["\t a b  ", "x\u0001 ", " \u0002 y", None, "   "])
    got = [r[0] for r in df.select(stage_text("raw")).collect()]
    # trimming first: a space behind a deleted control character stays
    assert got == ["a b", "x", " y", None, ""]
    assert [r[0] for r in df.select(trim_ws("raw")).collect()][0] == "a b"


def test_proper_case_and_staff_names(spark):
    df = one_col(spark, ["JANE DOE", "jane doe ", "o'BRIEN", "anne-marie 2nd", None, "\tsam roe"])
    got = [r[0] for r in df.select(proper_case("raw")).collect()]
    assert got[:4] == ["Jane Doe", "Jane Doe ", "O'Brien", "Anne-Marie 2Nd"]
    assert got[4] is None
    names = [r[0] for r in df.select(staff_name("raw")).collect()]
    assert names == ["Jane Doe", "Jane Doe", "O'Brien", "Anne-Marie 2Nd", "Unknown", "Sam Roe"]


def test_parse_text_dates(spark):
    df = one_col(spark, [
        "2020-01-31", "2020-01-31 13:45:00", "31/01/2020", "31/02/2020", "31.01.2020",
        "unknown", None, " 01/02/2021 ", "2020-1-3", "2020-02-30",
    ])
    got = [r[0] for r in df.select(parse_text_date("raw")).collect()]
    assert got == [
        dt.date(2020, 1, 31), dt.date(2020, 1, 31), dt.date(2020, 1, 31), None, None,
        None, None, dt.date(2021, 2, 1), None, None,
    ]


def test_gender_cleaner(spark):
    cases = {
        None: MISSING, "none": MISSING, "  ": MISSING, "Not Recorded": MISSING,
        "N/A": "Prefer not to say", "prefer not to say": "Prefer not to say",
        "42": INVALID, "flat 2": INVALID, "mrs": INVALID, "a@b.com": INVALID, "w": INVALID,
        "femail": FEMALE, "F": FEMALE, "Transgender (She)": FEMALE, "woman": FEMALE, "girl": FEMALE,
        "mr": MALE, "boy": MALE, "Transgender (He)": MALE, "Male": MALE,
        "non-binary": "Non-binary", "NB": "Non-binary",
        "Transgender": OTHER, "trans female": OTHER, "both": OTHER, "Other (not listed)": OTHER,
        "trans other": MALE,
        "mtf": None, "mrs.": None, "zzz": None,
        "Female (including trans woman)": FEMALE,
    }
    got = mapped(with_gender_clean(one_col(spark, list(cases)), "raw", "clean"))
    assert got == cases


def test_nationality_cleaner(spark, lookups):
    cases = {
        "Afghan": "Afghan", "AFGHANISTAN": "Afghan", "afghani": "Afghan", "somali/british": "Somali",
        "XXA": INVALID, "": MISSING, None: MISSING, "afghan": None, "AFG": None,
        "Yugoslav": None, " Afghan": None, "Iranian": None, "côte d'ivoire": "Ivorian",
    }
    got = mapped(with_nationality_clean(one_col(spark, list(cases)), "raw", "clean", lookups))
    assert got == cases


def test_employment_cleaner(spark, lookups):
    cases = {
        "Student": "Student", "student": None, "none": MISSING, None: MISSING, " ": MISSING,
        "unemplyed": "Job Seeker", "Un Employed": "Job Seeker", "private": "Employed",
        "retired": "Unavailable For Work", "no permission to work": "Not Allowed To Work",
        "gov.uk": INVALID, "3": INVALID, "astronaut": None,
    }
    got = mapped(with_employment_clean(one_col(spark, list(cases)), "raw", "clean", lookups))
    assert got == cases


def test_action_type_cleaner(spark, lookups):
    cases = {
        "Face to Face": "Advice", "signposting": "Signpost", "Signpost": "Signpost",
        "Housing": INVALID, "advice": None, None: MISSING, "": MISSING, "EMAIL": "Email",
        "utilities": INVALID, "zzz": None,
    }
    got = mapped(with_action_type_clean(one_col(spark, list(cases)), "raw", "clean", lookups))
    assert got == cases


def test_postcode_forms(spark):
    norm = {
        "b11aa": "B1 1AA", "B1 1AA (home)": "B1 1AA", "B1-1AA": "B1", "WV10": "W V10",
        "n/a": "N", None: None, "--": "",
    }
    got = {r[0]: r[1] for r in one_col(spark, list(norm)).select("raw", normalize_postcode("raw")).collect()}
    assert got == norm
    final = {
        "b11aa": "B1 1AA", "B1 1AA (home)": "B1 1AA", "B1 OAB": "B1 0AB", "": MISSING, None: MISSING,
        "B1-1AA": INVALID, "WV10": INVALID, "LS1 OAB": "1S1 0AB", "FLAT 12A": "FLAT 12A",
        "CF10-1LL": "CF10 1LL", "\t": MISSING,
    }
    got = mapped(with_final_postcode(one_col(spark, list(final)), "raw", "clean"))
    assert got == final


def test_postcode_enrichment(spark):
    codes = spark.createDataFrame(
        [("EH1 1AA",), ("CF10 1AA",), ("BT1 1AA",), ("B1 1AA",), ("ZZ9 9ZZ",), (INVALID,), ("B2 2BB",)],
        "final_postcode string",
    )
    gaz = spark.createDataFrame(
        [
            ("EH1 1AA", "Edinburgh", "Ward E", None), ("CF10 1AA", "Cardiff", None, None),
            ("BT1 1AA", "Belfast", "Ward B", None), ("B1 1AA", "Birmingham", "Ladywood", "West Midlands"),
            ("B2 2BB", None, "Ward X", "West Midlands"),
        ],
        "postcode string, admin_district string, admin_ward string, region string",
    )
    cache = spark.createDataFrame(
        [("B1 1AA", "Birmingham", "West Midlands", "New Ward"), ("ZZ9 9ZZ", None, None, "Cached"),
         ("B1 1AA", "Birmingham", "West Midlands", "Old Ward")],
        "final_postcode string, local_authority string, region string, ward string",
    )
    got = {r["final_postcode"]: (r["postcode"], r["local_authority"], r["ward"], r["region"])
           for r in enrich_postcodes(codes, gaz, cache).collect()}
    assert got["EH1 1AA"] == ("EH1 1AA", "Edinburgh", "Ward E", "Scotland")
    assert got["CF10 1AA"] == ("CF10 1AA", "Cardiff", INVALID, "Wales")
    assert got["BT1 1AA"] == ("BT1 1AA", "Belfast", "Ward B", INVALID)
    assert got["B1 1AA"] == ("B1 1AA", "Birmingham", "New Ward", "West Midlands")
    assert got["ZZ9 9ZZ"] == (INVALID, INVALID, "Cached", INVALID)
    assert got[INVALID] == (INVALID,) * 4
    assert got["B2 2BB"] == (INVALID,) * 4


def test_format_growth(spark):
    df = spark.createDataFrame([(3.0,), (-0.125,), (0.0,), (None,), (0.00049,)], "g double")
    got = [r[0] for r in df.select(format_growth_text("g")).collect()]
    assert got == ["▲ 300.0%", "▼ 12.5%", "0.0%", None, "▲ 0.0%"]


def test_cleaners_keep_row_count(spark, lookups):
    values = ["Afghan", "Afghan", None, None, "x"]
    df = one_col(spark, values)
    assert with_nationality_clean(df, "raw", "c", lookups).count() == len(values)
    assert with_action_type_clean(df, "raw", "c", lookups).count() == len(values)
    assert with_employment_clean(df, "raw", "c", lookups).count() == len(values)
    assert df.select(F.col("raw")).count() == len(values)
