"""A small hand-traced casework fixture run end to end: extract grain, per-case
columns, household, star build and the main measure families.

All names, dates and organisations below are made up for the test.
"""

import datetime as dt
import tempfile

import pytest

from starmart.operators import model, reshape
from starmart.plans import actions, enquiries, staff
from starmart.sources.tables import SCHEMAS, table_path


def ts(y, m, d):
    return dt.datetime(y, m, d)


@pytest.fixture(scope="module")
def golden(spark):
    root = tempfile.mkdtemp(prefix="starmart-golden-")
    deleted = ts(2024, 9, 1)
    tables = {
        "staff": [("jane doe", "Admin", "Main", None), ("sam roe", "Adviser", "Main", None)],
        "client_records": [
            (1, 1, ts(2023, 5, 10), "jane doe", None),
            (2, 0, ts(2024, 5, 1), "JANE DOE", None),
            (3, 0, ts(2024, 6, 1), "sam roe", None),
            (4, 1, ts(2024, 8, 1), "sam roe", deleted),
        ],
        "client_attributes": [
            (1, "Gender", "F", None), (1, "Gender", "Female", None), (1, "gender ", "Zed", deleted),
            (2, "Post Code", "b11aa", None), (3, "Nationality", "Afghan", None),
        ],
        "client_relationships": [
            (2, 9, ts(2024, 1, 1), None), (2, 1, ts(2024, 5, 1), None), (2, 8, ts(2024, 7, 1), deleted),
        ],
        "cases": [
            (10, ts(2023, 5, 10), "jane doe", "Immigration", "jane doe", None, None, None, None,
             None, None, "Yes", None, None, None, None, ts(2024, 4, 20), None, None),
            (11, ts(2024, 5, 1), "jane doe", "Legacy Value", "sam roe", None, None, None, None,
             None, None, None, None, None, None, None, None, None, None),
            (12, ts(2024, 6, 1), "sam roe", "Housing", "sam roe", None, None, None, None,
             None, None, None, None, None, None, None, ts(2024, 7, 1), "sam roe", None),
            (13, ts(2024, 6, 1), "sam roe", "Housing", "sam roe", None, None, None, None,
             None, None, None, None, None, None, None, None, None, deleted),
            (14, ts(2024, 8, 1), "sam roe", "Housing", "sam roe", None, None, None, None,
             None, None, None, None, None, None, None, None, None, None),
        ],
        "case_client_link": [(10, 1, None), (11, 1, None), (11, 2, None), (12, 3, None), (13, 1, None), (14, 4, None)],
        "contacts": [
            (1, 10, ts(2023, 5, 10), "jane doe", "Telephone", 30, "first", None, None, None, None),
            (2, 10, ts(2024, 4, 15), "jane doe", "Referral", 60, "second", None, "Org A", ts(2024, 4, 15), None),
            (3, 11, ts(2024, 5, 1), "sam roe", "Face to Face", 45, "joint", None, None, None, None),
            (4, 12, ts(2024, 6, 1), "sam roe", "signposting", 15, None, None, "Org B", ts(2024, 6, 1), None),
            (5, 12, ts(2024, 6, 2), "sam roe", "Email", 5, "late", None, None, None, deleted),
            (6, 13, ts(2024, 6, 3), "sam roe", "Email", 5, None, None, None, None, None),
            (7, 14, ts(2024, 8, 1), "sam roe", "Email", 5, None, None, None, None, None),
        ],
        "case_attributes": [],
        "case_ownership_history": [(10, "sam roe"), (10, None), (10, "Amy"), (10, "sam roe"), (11, None)],
        "lookups": [(1, "action_type", "Telephone", True), (2, "action_type", "Referral", True),
                    (3, "action_type", "Advice", True), (4, "action_type", "Signpost", True),
                    (5, "action_type", "Email", True)],
        "postcode_gazetteer": [("B1 1AA", "Birmingham", "Ladywood", "West Midlands")],
        "postcode_cache": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(root, name))
    return root


def by_fy(df, *cols):
    return {r["fy_label"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_grain_and_case_columns(spark, golden):
    grain = reshape.interaction_grain(spark, golden).collect()
    assert sorted((r.action_id, r.client_id) for r in grain) == [(1, 1), (2, 1), (3, 1), (3, 2), (4, 3)]
    cols = {r.case_id: (r.enquiry_time, r.last_action_info) for r in reshape.case_window_columns(spark, golden).collect()}
    assert cols == {10: (90, "second"), 11: (90, "joint"), 12: (15, None)}
    flat = reshape.build_interactions(spark, golden)
    assert flat.count() == 5 and len(flat.columns) == 80
    assert len(reshape.analytics_view_query(spark, golden).columns) == 67


def test_household_owners_pivot(spark, golden):
    hh = {r.client_id: r.household_ref for r in reshape.household_reference(spark, golden).collect()}
    assert hh == {1: 1, 2: 1, 3: None}
    owners = {r.case_id: r.previous_owners for r in reshape.previous_owners(spark, golden).collect()}
    assert owners == {10: "Amy, sam roe, sam roe", 11: None}
    pivot = {r.client_id: r.gender for r in reshape.pivot_client_attributes(spark, golden).collect()}
    assert pivot[1] == "Female"


def test_star_keys_and_split(spark, golden):
    fact = model.build_fact_actions(spark, golden).collect()
    by_action = {(r.action_id, r.client_id): r for r in fact}
    assert by_action[(3, 1)].action_type == "Advice"
    assert by_action[(4, 3)].action_type == "Signpost" and by_action[(4, 3)].signpost_agency is None
    assert by_action[(2, 1)].referral_agency == "Org A"
    assert by_action[(1, 1)].action_by == "Jane Doe"
    assert by_action[(2, 1)].case_closed_by == "Unknown"
    dim_enquiry = {r.case_id: r for r in model.build_dim_enquiry(spark, golden).collect()}
    assert set(dim_enquiry) == {10, 11, 12}
    assert dim_enquiry[11].client_id == 1 and dim_enquiry[11].enquiry_type == "Current Value"
    assert (dim_enquiry[10].closure_band, dim_enquiry[10].closure_band_sort) == ("Over 180 days", 4)
    assert (dim_enquiry[12].closure_band, dim_enquiry[12].closure_band_sort) == ("Under 30 days", 1)
    assert (dim_enquiry[11].closure_band, dim_enquiry[11].closure_band_sort) == ("Open / Not yet closed", 5)
    dim_client = {r.client_id: r for r in model.build_dim_client(spark, golden).collect()}
    assert set(dim_client) == {1, 2, 3}
    assert dim_client[1].gender == "Female (including trans woman)"
    assert dim_client[2].region == "West Midlands" and dim_client[2].ward == "Ladywood"
    assert dim_client[3].nationality is None and dim_client[1].nationality == "Missing entry"
    staff_names = {r.staff_name for r in model.build_dim_staff(spark, golden).collect()}
    assert staff_names == {"Jane Doe", "Sam Roe", "Unknown"}


def test_format_and_fanout(spark, golden):
    text = by_fy(actions.format_growth(spark, golden), "growth_text")
    assert text["2024/25"] == ("▲ 300.0%",)
    fan = by_fy(actions.action_minutes_before_fanout(spark, golden), "distinct_actions", "minutes", "fanned_rows",
                "fanned_minutes")
    assert fan["2024/25"] == (3, 120, 4, 165)
