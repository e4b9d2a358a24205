"""The Spark cleaners against plain-Python versions of the same rules, over
every distinct raw value in the shipped tables (sf0.01 and the odd copy)."""

import os
import re

import pytest

from starmart import rules as R
from starmart.functions.text import CONTROL_CHARACTERS, WHITE_SPACE
from starmart.operators import postcode, vocabulary
from starmart.sources.tables import Sources


def trim(s):
    return s.strip(WHITE_SPACE)


def clean(s):
    return "".join(ch for ch in s if ch not in CONTROL_CHARACTERS)


def nationality(raw, labels):
    if raw is not None and raw in labels:
        return raw
    if raw is None or trim(raw) == "":
        return R.MISSING
    return dict(R.nationality_aliases()).get(trim(raw).lower())


def employment(raw, labels):
    if raw is not None and raw in labels:
        return raw
    v = None if raw is None else trim(clean(raw)).lower()
    if v is None or v == "" or v in R.EMPLOYMENT_MISSING_WORDS:
        return R.MISSING
    if v in R.EMPLOYMENT_PHRASES:
        return R.EMPLOYMENT_PHRASES[v]
    if v in R.EMPLOYMENT_JOB_SEEKER:
        return "Job Seeker"
    if v in R.EMPLOYMENT_EMPLOYED:
        return "Employed"
    return R.INVALID if v in R.EMPLOYMENT_NOISE else None


def action_type(raw, labels):
    v = "" if raw is None else trim(clean(raw)).lower()
    if v == "":
        return R.MISSING
    if raw in labels:
        return raw
    if v in R.ACTION_TYPE_ALIASES:
        return R.ACTION_TYPE_ALIASES[v]
    return R.INVALID if v in R.action_type_topics() else None


def space_last_three(s):
    return s[:-3] + " " + s[-3:] if len(s) > 3 else s


def valid(c):
    return re.fullmatch(r"[^ ]+ [0-9]([A-Z][A-Z]|[0-9][A-Z]|[A-Z][0-9])", c) is not None


def final_postcode(raw):
    if raw is None or trim(raw) == "":
        return R.MISSING
    up = raw.upper()
    cut = re.split(r"[(/\-]", up, maxsplit=1)[0]
    c = space_last_three(re.sub("[^A-Z0-9]", "", cut))
    if valid(c):
        return c
    r = space_last_three(c.replace(" ", "").translate(str.maketrans("OIL", "011")))
    if valid(r):
        return r
    s = re.sub("[^A-Z0-9]", "", trim(raw).upper())
    inward, outward = s[-3:], s[:-3]
    if len(s) > 3 and inward.endswith("LL") and len(outward) >= 2 and re.search("[0-9]", outward):
        return outward + " " + inward
    return R.INVALID


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def active(spark, root, group):
    rows = vocabulary.controlled_labels(spark, root).collect()
    return {r.label for r in rows if r.lookup_group == group}


def test_nationality_map(spark, root):
    labels = active(spark, root, "nationality")
    rows = vocabulary.clean_nationality_map(spark, root).collect()
    assert rows and all(r.nationality_clean == nationality(r.nationality_raw, labels) for r in rows)


def test_employment_map(spark, root):
    labels = active(spark, root, "employment_status")
    rows = vocabulary.clean_employment_map(spark, root).collect()
    assert rows and all(r.employment_clean == employment(r.employment_raw, labels) for r in rows)


def test_action_type_map(spark, root):
    labels = active(spark, root, "action_type")
    rows = vocabulary.clean_action_type_map(spark, root).collect()
    raws = {r.action_type for r in Sources(spark, root).live("contacts").select("action_type").distinct().collect()}
    staged = {None if x is None else clean(trim(x)) for x in raws}
    assert {r.action_type_raw for r in rows} == staged
    assert all(r.action_type_clean == action_type(r.action_type_raw, labels) for r in rows)


def test_postcode_final_forms(spark, root):
    rows = postcode.validate_postcodes(spark, root).collect()
    assert rows and all(r.final_postcode == final_postcode(r.post_code_raw) for r in rows)
