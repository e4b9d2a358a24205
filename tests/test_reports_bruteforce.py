"""Report jobs against plain pandas computations over the collected star
tables (fact, client and enquiry dimensions) of the sf0.01 data."""

import datetime as dt
import math

import pandas as pd
import pytest

from starmart.operators import model
from starmart.plans import actions, enquiries

AREA = "West Midlands"
# stands in for a null group key in pandas groupings
NULL_KEY = "<null group>"


def fy_of(d):
    if d is None or pd.isna(d):
        return None
    y = d.year - (1 if d.month < 4 else 0)
    return f"{y}/{(y + 1) % 100:02d}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def star(spark, root):
    fact = model.build_fact_actions(spark, root).toPandas()
    fact["fy_label"] = fact["action_date"].map(fy_of)
    fact = fact[fact["fy_label"].notna()]
    fact = fact[(fact["action_date"] >= dt.date(2013, 4, 1)) & (fact["action_date"] <= dt.date(2027, 3, 31))]
    dim_client = model.build_dim_client(spark, root).toPandas()
    dim_enquiry = model.build_dim_enquiry(spark, root).toPandas()
    return fact, dim_client, dim_enquiry


def rows(df, cols):
    out = {}
    for r in df.collect():
        out[tuple(r[c] for c in cols[:1])] = tuple(r[c] for c in cols[1:])
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def blank(n):
    return None if n == 0 else int(n)


def test_actions_by_service_area(spark, root, star):
    fact, dim_client, _ = star
    f = fact.merge(dim_client[["client_id", "region"]], on="client_id", how="left")
    got = {r.fy_label: r for r in actions.actions_by_service_area_by_fy(spark, root).collect()}
    for fy, g in f.groupby("fy_label"):
        wm = int((g["region"] == AREA).sum())
        r = got[fy]
        assert r.total_actions == len(g) and r.wm_actions == blank(wm) and r.out_of_area_actions == blank(len(g) - wm)


def test_iaa(spark, root, star):
    fact, _, dim_enquiry = star
    plain = lambda text: (text or "").strip().lower()
    rules = {(plain(r.rule_enquiry_type), plain(r.rule_q3_answer)) for r in spark.read.parquet(f"{root}/regulated_rules.parquet").collect()}
    e = dim_enquiry.assign(iaa=[(plain(t), plain(a)) in rules for t, a in zip(dim_enquiry["enquiry_type"], dim_enquiry["q3_answer"])])
    f = fact.merge(e[["case_id", "iaa"]], on="case_id", how="left")
    got = {r.fy_label: r for r in enquiries.iaa_enquiries_and_actions_by_fy(spark, root).collect()}
    for fy, g in f.groupby("fy_label"):
        r = got[fy]
        assert r.total_actions == len(g) and r.iaa_actions == blank(int(g["iaa"].sum()))
        assert r.total_enquiries == g["case_id"].nunique()
        assert r.iaa_enquiries == blank(g.loc[g["iaa"], "case_id"].nunique())


def test_report_by_enquiry_type(spark, root, star):
    fact, _, dim_enquiry = star
    f = fact.merge(dim_enquiry[["case_id", "enquiry_type"]], on="case_id", how="left")
    f["enquiry_type"] = f["enquiry_type"].astype(object).where(f["enquiry_type"].notna(), None)
    got = {(r.fy_label, r.enquiry_type, r.type_level): r for r in enquiries.report_by_enquiry_type(spark, root).collect()}
    for (fy, t), g in f.groupby(["fy_label", f["enquiry_type"].fillna(NULL_KEY)]):
        r = got[(fy, None if t == NULL_KEY else t, "detail")]
        assert (r.total_actions, r.total_enquiries, r.clients_served) == (len(g), g["case_id"].nunique(), g["client_id"].nunique())
    for fy, g in f.groupby("fy_label"):
        r = got[(fy, None, "all")]
        assert (r.total_actions, r.total_enquiries, r.clients_served) == (len(g), g["case_id"].nunique(), g["client_id"].nunique())


def test_action_type_shares(spark, root, star):
    fact, _, _ = star
    total = model.build_fact_actions(spark, root).count()
    got = {(r.fy_label, r.action_type): r for r in actions.action_type_share_by_fy(spark, root).collect()}
    assert len(got) == fact.groupby(["fy_label", fact["action_type"].fillna(NULL_KEY)]).ngroups
    for (fy, t), g in fact.groupby(["fy_label", fact["action_type"].fillna(NULL_KEY)]):
        r = got[(fy, None if t == NULL_KEY else t)]
        year = (fact["fy_label"] == fy).sum()
        assert r.actions == len(g) and close(r.share_of_year, len(g) / year) and close(r.share_of_selected, len(g) / total)


def test_q_answers(spark, root, star):
    fact, _, dim_enquiry = star
    pairs = fact[["fy_label", "case_id"]].drop_duplicates().merge(dim_enquiry, on="case_id")
    got = {(r.fy_label, r.question, r.answer): r for r in enquiries.enquiries_by_q_answer_by_fy(spark, root).collect()}
    for q in (1, 2, 3):
        col = f"q{q}_answer"
        for (fy, a), g in pairs.groupby(["fy_label", pairs[col].fillna(NULL_KEY)]):
            r = got[(fy, q, None if a == NULL_KEY else a)]
            year = (pairs["fy_label"] == fy).sum()
            assert r.enquiries == len(g) and r.share_as_shipped == 1.0 and close(r.share, len(g) / year)


ASSESSED = ["gender", "nationality", "ethnic_origin", "spoken_language", "english_proficiency",
            "employment_status", "housing_status", "housing_provider", "client_immigration_status",
            "marital_status", "sexual_orientation", "religion", "disability"]


def test_client_dq(spark, root, star):
    from starmart.plans import quality
    _, dim_client, _ = star
    missing = (dim_client[ASSESSED] == "Missing entry").any(axis=1)
    invalid = (dim_client[ASSESSED] == "Invalid entry").any(axis=1)
    r = quality.client_dq_summary(spark, root).collect()[0]
    assert (r.total_records, r.missing_entries, r.invalid_entries) == (len(dim_client), blank(missing.sum()), blank(invalid.sum()))
    assert close(r.dq_issues_pct, (missing.sum() + invalid.sum()) / len(dim_client))
    by = {r.added_by: r.dq_errors for r in quality.client_dq_by_staff(spark, root).collect()}
    errors = (missing.astype(int) + invalid.astype(int)).groupby(dim_client["added_by"]).sum()
    assert by == {k: blank(v) for k, v in errors.items()}


def test_postcode_dq(spark, root, star):
    from starmart.plans import quality
    _, d, _ = star
    raw, pc = d["post_code_raw"], d["postcode"]
    err = pc.isin(["Missing entry", "Invalid entry"])
    assessed = raw[raw.notna() & (raw != "")].nunique()
    ok = raw[pc.notna() & (pc != "") & ~err].nunique()
    error = d.loc[err, "post_code_raw"].fillna(NULL_KEY).nunique()
    r = quality.postcode_dq_summary(spark, root).collect()[0]
    assert (r.assessed, r.dq_ok, r.dq_error) == (blank(assessed), blank(ok), blank(error))
    by = {r.added_by: r.postcode_errors for r in quality.postcode_dq_by_staff(spark, root).collect()}
    want = d[err].assign(k=d.loc[err, "post_code_raw"].fillna(NULL_KEY)).groupby("added_by")["k"].nunique().to_dict()
    assert by == want


def test_field_quality_profile(spark, root, star):
    from starmart.plans import quality
    _, d, _ = star
    got = {r.column_name: r for r in quality.field_quality_profile(spark, root).collect()}
    for c in ASSESSED:
        v = d[c]
        clean = v.notna() & ~v.isin(["Missing entry", "Invalid entry"])
        r = got[c]
        assert (r.clean_values, r.missing, r.invalid, r.unmapped, r.distinct_clean) == (
            clean.sum(), (v == "Missing entry").sum(), (v == "Invalid entry").sum(), v.isna().sum(), v[clean].nunique())


def test_enquiries_by_service_area(spark, root, star):
    fact, dim_client, _ = star
    f = fact.merge(dim_client[["client_id", "region"]], on="client_id", how="left")
    got = {r.fy_label: r for r in enquiries.enquiries_by_service_area_by_fy(spark, root).collect()}
    for fy, g in f.groupby("fy_label"):
        inside = g["region"] == AREA
        r = got[fy]
        assert r.total_enquiries == g["case_id"].nunique()
        assert r.wm_enquiries == blank(g.loc[inside, "case_id"].nunique())
        assert r.out_of_area_enquiries == blank(g.loc[~inside, "case_id"].nunique())


def test_enquiry_type_share(spark, root, star):
    fact, _, e = star
    e = e.assign(t=e["enquiry_type"].fillna(NULL_KEY), fy=e["opened_date"].map(fy_of))
    active = fact[["fy_label", "case_id"]].drop_duplicates().merge(e[["case_id", "t"]], on="case_id")
    got = {(r.fy_label, r.enquiry_type): r for r in enquiries.enquiry_type_share_by_fy(spark, root).collect()}
    new = e[e["fy"].notna()].groupby(["fy", "t"]).size()
    tot = active.groupby(["fy_label", "t"]).size()
    keys = set(new.index) | set(tot.index)
    keys = {k for k in keys if "2013/14" <= k[0] <= "2026/27"}
    assert len(got) == len(keys)
    for fy, t in keys:
        r = got[(fy, None if t == NULL_KEY else t)]
        assert r.new_enquiries == blank(new.get((fy, t), 0)) and r.total_enquiries == blank(tot.get((fy, t), 0))


def test_staff_workload(spark, root, star):
    from starmart.plans import staff
    fact, _, e = star
    names = {r.staff_name for r in model.build_dim_staff(spark, root).collect()}
    got = {(r.fy_label, r.staff_name): r for r in staff.staff_workload_by_fy(spark, root).collect()}
    acts = fact.assign(s=fact["action_by"].where(fact["action_by"].isin(names), NULL_KEY)).groupby(["fy_label", "s"]).size()
    for (fy, s), n in acts.items():
        assert got[(fy, None if s == NULL_KEY else s)].actions == n
    opened = e.assign(fy=e["opened_date"].map(fy_of), s=e["owner"].where(e["owner"].isin(names), NULL_KEY))
    for (fy, s), n in opened[opened["fy"].notna()].groupby(["fy", "s"]).size().items():
        if "2013/14" <= fy <= "2026/27":
            assert got[(fy, None if s == NULL_KEY else s)].new_owned == n


def fy_bounds(fy):
    y = int(fy[:4])
    return dt.date(y, 4, 1), dt.date(y + 1, 3, 31)


def served_table(fact, dim_client):
    pairs = fact[["fy_label", "client_id"]].drop_duplicates().merge(dim_client, on="client_id")
    out = {}
    for fy, g in pairs.groupby("fy_label"):
        first, last = fy_bounds(fy)
        new = int(g["added_date"].map(lambda d: d is not None and first <= d <= last).sum())
        out[fy] = (len(g), new)
    return out


def test_rates_and_staff_averages(spark, root, star):
    from starmart.plans import staff
    fact, _, e = star
    heads = model.build_dim_staff(spark, root).count()
    rates = {r.fy_label: r for r in enquiries.enquiry_rates_by_fy(spark, root).collect()}
    avgs = {r.fy_label: r for r in staff.staff_averages_by_fy(spark, root).collect()}
    closed = e.assign(fy=e["closed_date"].map(fy_of))
    for fy, g in fact.groupby("fy_label"):
        cases, clients_ = g["case_id"].nunique(), g["client_id"].nunique()
        assert close(rates[fy].enquiries_per_client, cases / clients_)
        assert close(rates[fy].avg_enquiries_per_month, cases / 12)
        c = closed[closed["fy"] == fy]
        a = avgs[fy]
        assert a.total_staff == heads
        assert close(a.avg_actions_per_staff, len(g) / heads)
        assert close(a.avg_enquiries_owned_per_staff, cases / heads)
        assert close(a.avg_enquiries_closed_per_staff, len(c) / heads)
        assert a.closed_no_staff == blank(int((c["closed_by"] == "Unknown").sum()))
