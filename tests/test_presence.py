"""Distinct counts from daily bitmaps against sets of ids."""

import datetime as dt

from starmart.operators.model import Star
from starmart.plans.presence import daily_members, distinct_between, served_in_last_year_by_month


def test_counts_of_any_period_equal_sets(spark, sf001):
    star = Star.from_sources(spark, sf001)
    rows = [(r.action_date, r.client_id, r.case_id) for r in star.activity().select("action_date", "client_id", "case_id").collect() if r.action_date]
    days = [(d.date() if isinstance(d, dt.datetime) else d, client, case) for d, client, case in rows]
    members = daily_members(star).cache()
    for first, last in ((dt.date(2024, 2, 29), dt.date(2024, 2, 29)), (dt.date(2023, 11, 7), dt.date(2025, 1, 3))):
        chosen = [r for r in days if first <= r[0] <= last]
        want = {"clients": len({r[1] for r in chosen}), "enquiries": len({r[2] for r in chosen})}
        assert {r.what: r.n for r in distinct_between(members, first, last).collect()} == {k: n for k, n in want.items() if n}

    months = {}
    for day, client, case in days:
        months.setdefault(day.year * 12 + day.month - 1, []).append((client, case))
    want = []
    for month in sorted(months):
        year = [r for m in range(month - 11, month + 1) for r in months.get(m, ())]
        want.append((dt.date(month // 12, month % 12 + 1, 1), len({r[0] for r in year}), len({r[1] for r in year})))
    assert sorted(tuple(r) for r in served_in_last_year_by_month(spark, sf001).collect()) == want


def test_a_day_takes_no_more_rows_than_ids_however_large(spark):
    class Spread:
        def activity(self):
            return spark.range(50).selectExpr("timestamp'2024-05-01 10:00:00' AS action_date", "id * 1000000 AS client_id", "7L AS case_id")

    members = daily_members(Spread())
    rows = members.collect()
    assert len(rows) == 51 and all(isinstance(r.members, int) for r in rows)
    day = dt.date(2024, 5, 1)
    assert {r.what: r.n for r in distinct_between(members, day, day).collect()} == {"clients": 50, "enquiries": 1}
