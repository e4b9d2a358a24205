"""Reports for funders and partners against plain loops over the source rows."""

from collections import Counter, defaultdict

import pytest

from starmart.operators import postcode
from starmart.operators.model import build_dim_enquiry_from
from starmart.operators.reshape import pivot_case_attributes
from starmart.plans import outcomes
from starmart.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources(spark, f"{data_dir}/sf0.001")


def year(day):
    start = day.year - (day.month < 4)
    return f"{start}/{(start + 1) % 100:02d}"


def test_waiting_times(spark, src):
    days, groups = defaultdict(list), defaultdict(list)
    for r in src.live("contacts").collect():
        if r.action_date:
            days[r.action_case_id].append(r.action_date.date())
    types = {r.case_id: r.enquiry_type for r in build_dim_enquiry_from(src).collect()}
    for r in src.live("cases").collect():
        if r.case_date:
            after = [d for d in days[r.case_id] if d >= r.case_date.date()]
            kind = types.get(r.case_id, (r.case_type or "").strip() or r.case_type)
            groups[year(r.case_date), kind].append((min(after) - r.case_date.date()).days if after else None)
    got = {(r.fy_label, r.enquiry_type): tuple(r)[2:] for r in outcomes.waiting_times_by_fy(spark, src.root).collect()}
    assert {k[0] for k in got} == {k[0] for k in groups}
    for key, waits in groups.items():
        if key in got and got[key][0] == len(waits):
            known = sorted(w for w in waits if w is not None)
            within = lambda tenths: known[-(-tenths * len(known) // 10) - 1] if known else None
            assert got[key] == (len(waits), len(known), within(5), within(9))
    assert sum(v[0] for v in got.values()) == sum(map(len, groups.values()))


def test_outcomes_by_project(spark, src):
    tags = {r.case_id: {t.strip() for t in (r.project_tag, r.project_tag_2) if t and t.strip()} for r in pivot_case_attributes(spark, src.root).collect()}
    minutes, people = defaultdict(list), defaultdict(set)
    for r in src.live("contacts").collect():
        minutes[r.action_case_id] += [r.action_duration_mins] if r.action_duration_mins is not None else []
    live = {r.client_id for r in src.live("client_records").collect()}
    for r in src.live("case_client_link").collect():
        people[r.link_case_id] |= {r.link_client_id} & live
    cells = defaultdict(set)
    for r in src.live("cases").collect():
        if r.case_closed_at:
            for tag in {t.lower() for t in tags.get(r.case_id, ())} or {None}:
                cells[year(r.case_closed_at), tag, (r.case_actual_outcome or "").strip() or "Missing entry"].add(r.case_id)
    whole = Counter()
    for (fy, tag, _), cases in cells.items():
        whole[fy, tag] += len(cases)
    got = outcomes.outcomes_by_project_by_fy(spark, src.root).collect()
    assert len(got) == len(cells)
    for r in got:
        tag = r.project and r.project.lower()
        cases = cells[r.fy_label, tag, r.outcome]
        spent = [m for c in cases for m in minutes[c]]
        assert (r.enquiries, r.clients) == (len(cases), len(set().union(*(people[c] for c in cases))))
        assert r.hours == (pytest.approx(sum(spent) / 60) if spent else None) and r.share == pytest.approx(len(cases) / whole[r.fy_label, tag])


def test_no_group_is_small(spark):
    cells = [("W", "a", "x", "f", 12), ("W", "a", "y", "f", 4), ("W", "b", "y", "f", 6), ("W", "b", "z", "m", 7), ("W", None, "y", "m", 3), ("N", "c", "x", "m", 5), (None, "c", "x", "m", 6), ("S", "d", "x", "f", 1)]
    table = spark.createDataFrame(cells, "region string, local_authority string, nationality string, gender string, clients long")
    hidden = outcomes.WITHHELD
    want = {(1, "W", "a", "x", "f", 12), (2, "W", hidden, "y", "f", 10), (3, "W", hidden, hidden, "m", 10), (5, hidden, hidden, hidden, hidden, 12)}
    assert {tuple(r) for r in outcomes.safe_groups(table, 10).collect()} == want
    assert outcomes.safe_groups(table.limit(0), 10).count() == 0


def test_recovered_locations(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = outcomes.recover_client_locations(spark, root).collect()
    known = {r.postcode: r for r in Sources(spark, root).table("postcode_gazetteer").collect()}
    plain = lambda c: "".join(x for x in c.upper() if x.isascii() and x.isalnum())
    assert got and all(known[r.postcode].admin_district == r.local_authority for r in got)
    for r in got:
        a, b = plain(r.post_code_raw), plain(r.postcode)
        assert len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1
    typed = plain(got[0].post_code_raw)
    table = spark.createDataFrame([(typed, got[-1].postcode)], "typed_postcode string, suggested_postcode string")
    exact = {plain(p) for p, r in known.items() if r.admin_district}
    own = outcomes.recover_client_locations(spark, root, table).collect()
    assert {plain(r.post_code_raw) for r in own} <= exact | {typed}
    assert postcode.suggest_postcode_corrections(spark, root).columns[0] == "typed_postcode"
