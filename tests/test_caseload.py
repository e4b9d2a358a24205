"""Backlog, retention, office, agency and selection reports against plain loops over the collected star."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from starmart.operators import model, postcode
from starmart.operators.reshape import pivot_client_attributes
from starmart.plans import caseload, selection


def year(d):
    return d.year - (d.month < 4)


def label(y):
    return f"{y}/{(y + 1) % 100:02d}"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def star(spark, root):
    jobs = (model.build_fact_actions, model.build_dim_client, model.build_dim_enquiry, model.build_dim_staff)
    return [job(spark, root).collect() for job in jobs]


def test_backlog(spark, root, star):
    cases = [(r.opened_date, r.closed_date and max(r.closed_date, r.opened_date)) for r in star[2] if r.opened_date]
    got = caseload.enquiry_backlog_by_month(spark, root).collect()
    dates = [d for pair in cases for d in pair if d]
    assert [r.month for r in sorted(got)][:: max(1, len(got) - 1)] == [min(dates).replace(day=1), max(dates).replace(day=1)]
    for r in got:
        end = (r.month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
        waiting = [(end - a).days for a, b in cases if a <= end and not (b and b <= end)]
        assert (r.opened, r.closed, r.open_at_end) == (
            sum(r.month <= a <= end for a, _ in cases), sum(bool(b) and r.month <= b <= end for _, b in cases), len(waiting))
        assert r.avg_days_open == (pytest.approx(sum(waiting) / len(waiting)) if waiting else None)


def test_retention(spark, root, star):
    fact, clients = star[0], star[1]
    served = {(r.client_id, year(r.action_date)) for r in fact if r.action_date}
    latest = max(y for _, y in served)
    cohorts = defaultdict(set)
    for c in clients:
        if c.added_date and year(c.added_date) <= latest:
            cohorts[year(c.added_date)].add(c.client_id)
    want = {
        (label(y), n, len(ids), k := sum((i, y + n) in served for i in ids), k / len(ids))
        for y, ids in cohorts.items() for n in range(latest - y + 1)
    }
    assert {tuple(r) for r in caseload.client_retention_by_cohort(spark, root).collect()} == want


def test_offices(spark, root, star):
    fact, clients, enquiries, staff = star
    site = {r.staff_name: r.site for r in staff}
    want = defaultdict(lambda: defaultdict(list))

    def note(date, name, measure, value):
        if date:
            want[label(year(date)), site.get(name)][measure].append(value)

    for r in fact:
        note(r.action_date, r.action_by, "actions", r.action_id)
        note(r.action_date, r.action_by, "minutes", r.action_minutes or 0)
        note(r.action_date, r.action_by, "clients_served", r.client_id)
        note(r.action_date, r.case_owner, "enquiries_owned", r.case_id)
    for r in enquiries:
        note(r.opened_date, r.created_by, "enquiries_created", r.case_id)
        note(r.closed_date, r.closed_by, "enquiries_closed", r.case_id)
    for r in clients:
        note(r.added_date, r.added_by, "clients_registered", r.client_id)
    got = caseload.office_performance_by_fy(spark, root).collect()
    assert {(r.fy_label, r.site) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        cell = want[r.fy_label, r.site]
        assert r.actions == (len(cell["actions"]) or None)
        assert (r.action_hours or 0) == pytest.approx(sum(cell["minutes"]) / 60)
        for name in ("clients_served", "enquiries_owned", "enquiries_created", "enquiries_closed", "clients_registered"):
            assert r[name] == (len(set(cell[name])) or None), name


def test_agencies(spark, root, star):
    rows, spellings = [], defaultdict(set)
    for r in star[0]:
        for route, name in (("referral", r.referral_agency), ("signpost", r.signpost_agency)):
            if r.action_date and name is not None:
                clean = re.sub(r"[\x00-\x1f\x7f-\x9f]", "", re.sub(r"[\s\x85]+", " ", name)).strip(" ")
                rows.append((label(year(r.action_date)), route, clean, r))
                spellings[clean].add(r.action_id)
    best = {}
    for name in sorted(spellings, key=lambda n: (-len(spellings[n]), n)):
        best.setdefault(name.lower(), name or "Missing entry")
    cells, totals = defaultdict(list), defaultdict(set)
    for fy, route, clean, r in rows:
        cells[fy, route, best[clean.lower()]].append(r)
        totals[fy, route].add(r.action_id)
    want = {
        (*key, n := len({r.action_id for r in cell}), len({r.case_id for r in cell}), len({r.client_id for r in cell}), n / len(totals[key[:2]]))
        for key, cell in cells.items()
    }
    assert {tuple(r) for r in caseload.referrals_by_agency_by_fy(spark, root).collect()} == want


@pytest.mark.parametrize("by, where", [
    (("local_authority",), selection.FILTERS), (("action_type", "enquiry_type"), {"gender": ["Missing entry", None]}),
])
def test_selection(spark, root, star, by, where):
    fact, clients, enquiries, _ = star
    client, enquiry = ({r[key]: r.asDict() for r in table} for key, table in (("client_id", clients), ("case_id", enquiries)))
    periods = {"": (dt.date(2024, 10, 1), dt.date(2025, 9, 30)), "_last_year": (dt.date(2023, 10, 1), dt.date(2024, 9, 30))}
    cells, every = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for r in fact:
        row = {**enquiry[r.case_id], **client[r.client_id], **r.asDict()}
        for name, (a, b) in periods.items():
            if not (r.action_date and a <= r.action_date <= b):
                continue
            if name == "" and all(row[c] in v for c, v in where.items() if c not in clients[0]):
                every["all"].add(r.client_id)
            if all(row[c] in v for c, v in where.items()):
                if name == "":
                    every["selected"].add(r.client_id)
                cell = cells[tuple(row[c] for c in by)]
                cell["actions" + name].append(r.action_id)
                cell["enquiries" + name].append(r.case_id)
                cell["clients" + name].append(r.client_id)
                if row["added_date"] and a <= row["added_date"] <= b:
                    cell["new_clients" + name].append(r.client_id)
    got = selection.report_selection(spark, root, by, where).collect()
    assert {tuple(r[c] for c in by) for r in got} == set(cells) and len(got) == len(cells)
    for r in got:
        cell = cells[tuple(r[c] for c in by)]
        now, before = len(cell["actions"]), len(cell["actions_last_year"])
        assert (r.actions, r.actions_last_year) == (now or None, before or None)
        for name in ("enquiries", "clients", "new_clients", "clients_last_year", "new_clients_last_year"):
            assert r[name] == (len(set(cell[name])) or None), name
        assert r.actions_growth == pytest.approx((now - before) / before if before else 0)
        for share, of in ((r.share_of_selected, "selected"), (r.share_of_all, "all")):
            assert share == (pytest.approx(r.clients / len(every[of])) if r.clients else None)


def test_postcode_corrections(spark, root):
    plain = lambda s: re.sub("[^A-Z0-9]", "", (s or "").upper())
    known = [(plain(r.postcode), r) for r in spark.read.parquet(f"{root}/postcode_gazetteer.parquet").collect()]
    unresolved = {r.post_code_raw for r in postcode.build_locations(spark, root).collect() if r.postcode == "Invalid entry"}
    typed = Counter(plain(r.post_code) for r in pivot_client_attributes(spark, root).collect() if r.post_code in unresolved)
    want = set()
    for code in set(typed) - {"", *(k for k, _ in known)}:
        near = {r.postcode for k, r in known if r.admin_district and len(k) == len(code) and sum(a != b for a, b in zip(k, code)) == 1}
        want.add((code, typed[code], len(near), near.pop() if len(near) == 1 else None))
    assert {tuple(r) for r in postcode.suggest_postcode_corrections(spark, root).collect()} == want
