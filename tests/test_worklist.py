"""The worklist stream: files arrive in batches, out of order and twice, and the stream stops in
between. The worklist must equal plain loops over all actions, each once, on any reporting day."""

import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from starmart.sources import releases
from starmart.streaming.case_worklist import keep_days, run_worklist_stream, stream_case_worklist, worklist


def named(raw):
    if raw is None:
        return "Unknown"
    cased = re.sub(r"(^|[^a-z])([a-z])", lambda m: m[1] + m[2].upper(), raw.lower())
    return re.sub(r"[\x00-\x1f\x7f-\x9f]", "", cased.strip())


def expected(cases, contacts, today):
    actions = {}
    for a in {a.action_id: a for a in contacts}.values():
        if a.action_deleted_at is None and a.action_date is not None and a.action_date.date() <= today:
            actions.setdefault(a.action_case_id, []).append(a)
    rows = []
    for c in cases:
        if c.case_deleted_at is not None or c.case_closed_at is not None:
            continue
        own = sorted(actions.get(c.case_id, []), key=lambda a: (a.action_date, -a.action_id))
        minutes = [a.action_duration_mins for a in own if a.action_duration_mins is not None]
        deadlines = [a.action_deadline_date.date() for a in own if a.action_deadline_date is not None]
        last = own[-1].action_date.date() if own else None
        missed = max((d for d in deadlines if d < today), default=None)
        rows.append((
            c.case_id, named(c.case_owner), last, own[-1].action_notes if own else None, sum(minutes) if minutes else None,
            min((d for d in deadlines if d >= today), default=None), None if missed and last >= missed else missed,
        ))
    return sorted(rows)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_worklist_of_a_whole_table(spark, data_dir, tmp_path, name):
    root = f"{data_dir}/{name}"
    cases, contacts = (spark.read.parquet(f"{root}/{t}.parquet").collect() for t in ("cases", "contacts"))
    for day in (datetime.date(2026, 6, 30), datetime.date(2025, 3, 1)):  # the second call takes in no actions anew
        assert found(stream_case_worklist(spark, root, day, str(tmp_path))) == expected(cases, contacts, day)


def test_stops_repeats_and_joined_parts_change_nothing(spark, data_dir, tmp_path):
    contacts = spark.read.parquet(f"{data_dir}/sf0.001/contacts.parquet")
    cases = spark.read.parquet(f"{data_dir}/sf0.001/cases.parquet")
    landing, base, today = f"{tmp_path}/landing", f"{tmp_path}/work", datetime.date(2026, 3, 31)
    os.makedirs(landing)

    def land(k, name):
        contacts.where(F.col("action_id") % 3 == k).coalesce(1).write.parquet(f"{tmp_path}/{name}")
        part, = (f for f in os.listdir(f"{tmp_path}/{name}") if f.endswith(".parquet"))
        os.link(f"{tmp_path}/{name}/{part}", f"{landing}/{name}.parquet")

    def run():
        run_worklist_stream(spark, landing, base, files_per_batch=1, most_parts=2).awaitTermination()
        return releases.latest(spark, base)["days"]

    land(2, "a")
    land(0, "b")
    assert len(run()) == 2
    # A stop between storing a batch and noting its end repeats the batch.
    keep_days(spark, base)(contacts.where("action_id % 3 = 0"), 1)
    land(1, "c")
    land(2, "a-again")  # delivered twice
    parts = run()
    assert len(parts) == 2  # three were joined into one
    assert found(worklist(cases, releases.read(spark, parts), today)) == expected(cases.collect(), contacts.collect(), today)
