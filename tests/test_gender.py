"""Gender values and what the cleaner makes of them, one or more for every rule."""

import os

import pytest

from starmart.operators import vocabulary

FEMALE, MALE = "Female (including trans woman)", "Male (including trans man)"
OTHER, NON_BINARY, PREFER_NOT = "Other (not listed)", "Non-binary", "Prefer not to say"
MISSING, INVALID = "Missing entry", "Invalid entry"

# All values are made up for the test.
CASES = [
    (None, MISSING, None), ("", MISSING, None), ("  ", MISSING, None), ("None", MISSING, None), ("not recorded", MISSING, None),
    ("N/A", PREFER_NOT, None), ("I'd prefer not to", PREFER_NOT, None), ("(Prefer) not to say", PREFER_NOT, None),
    ("--", INVALID, "punctuation"), ("42", INVALID, "number or address"), ("1.5e3", INVALID, "number or address"),
    ("flat 2", INVALID, "number or address"), ("St Marks", INVALID, "number or address"), ("12 High St", INVALID, "number or address"),
    ("a@b.example", INVALID, "number or address"), ("5 Park Avenue", INVALID, "number or address"),
    (" Mrs ", INVALID, "other attribute"), ("english", INVALID, "other attribute"), ("W", INVALID, "single letter"), ("Patricia", INVALID, "personal name"),
    (FEMALE, FEMALE, None), (MALE, MALE, None), (OTHER, OTHER, None), (NON_BINARY, NON_BINARY, None), (PREFER_NOT, PREFER_NOT, None),
    ("both", OTHER, None), ("Other.", OTHER, None),
    ("trans woman", FEMALE, None), ("trans (MTF)", FEMALE, None), ("transman", MALE, None), ("trans, he/him", MALE, None), ("transgender", OTHER, None),
    ("non binary", NON_BINARY, None), ("NB", NON_BINARY, None),
    ("Femail", FEMALE, None), ("girl", FEMALE, None), ("F", FEMALE, None), ("a female", FEMALE, None), ("male / female", FEMALE, None),
    ("mlae", MALE, None), ("son", MALE, None), ("her nephew", MALE, None), ("m", MALE, None), ("male adult", MALE, None),
    ("adult", None, None), ("a male", None, None),
]


def test_every_rule(spark):
    rows = spark.createDataFrame([(i, raw) for i, (raw, *_) in enumerate(CASES)], "i int, raw string")
    got = {r.i: (r.clean, r.why) for r in vocabulary.with_gender_clean(rows, "raw", "clean", "why").collect()}
    assert [(raw, *got[i]) for i, (raw, *_) in enumerate(CASES)] == CASES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invalid_values_are_explained(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    invalid = {r.gender_raw for r in vocabulary.clean_gender_map(spark, root).collect() if r.gender_clean == INVALID}
    explained = vocabulary.explain_invalid_genders(spark, root).collect()
    assert invalid and {r.gender_raw for r in explained} == invalid and len(explained) == len(invalid)
    assert all(r.reason and r.clients > 0 for r in explained)
