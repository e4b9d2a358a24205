"""Publishing the star: row counts equal the jobs, every fact key has its
dimension row, and a rerun into the same folder leaves the same tables."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators import model
from starmart.plans import refresh
from starmart.sources import releases
from starmart.sources.tables import Sources
from starmart.sources.writers import write_by_year

DAY = dt.date(2026, 3, 1)


def star_rows(star):
    tables = [star.fact, star.dim_client, star.dim_enquiry, star.dim_staff, star.dim_date]
    return [Counter(map(tuple, t.select(*sorted(t.columns)).collect())) for t in tables]


def test_update_equals_full_refresh(spark, data_dir, tmp_path, monkeypatch):
    """A star built without the latest actions, brought up to date: once, after a stop, and again."""
    src = Sources(spark, os.path.join(data_dir, "sf0.001"))
    earlier = src.replaced(contacts=src.table("contacts").where(F.col("action_date").isNull() | (F.col("action_date") < F.lit(DAY))))
    out = str(tmp_path)
    model.publish_star_to(model.Star.of(earlier), out)
    before, after = star_rows(model.Star.of(earlier)), star_rows(model.Star.of(src))
    assert before != after

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(releases, "switch", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.update_star_to(src, out, DAY)
    reader = model.Star.from_published(spark, out)
    assert star_rows(reader) == before

    changes = {r.table_name: tuple(r)[1:] for r in refresh.update_star_to(src, out, DAY).collect()}
    assert star_rows(model.Star.from_published(spark, out)) == after
    assert star_rows(reader) == before  # a reader that began earlier keeps its tables
    keys = [None, *[sorted(t.columns).index(k) for t, k in [(reader.dim_client, "client_id"), (reader.dim_enquiry, "case_id"), (reader.dim_staff, "staff_name"), (reader.dim_date, "date")]]]
    for name, key, old, new in zip(model.STAR_TABLES, keys, before, after):
        if key is None:
            want = ((new - old).total(), 0, (old - new).total(), (old & new).total())
        else:
            a, b = {r[key]: r for r in old}, {r[key]: r for r in new}
            same = sum(a[k] == b[k] for k in a.keys() & b.keys())
            want = (len(b.keys() - a.keys()), len(a.keys() & b.keys()) - same, len(a.keys() - b.keys()), same)
        assert changes[name] == want, name
    assert changes["dim_enquiry"][1] > 0

    again = {r.table_name: tuple(r)[1:] for r in refresh.update_star_to(src, out, DAY).collect()}
    assert star_rows(model.Star.from_published(spark, out)) == after
    assert all(c[:3] == (0, 0, 0) for c in again.values())


def test_two_refreshes_cannot_both_switch(spark, tmp_path):
    base, part = str(tmp_path), releases.Part("x")
    releases.switch(spark, base, {"t": [part]}, {})
    with pytest.raises(RuntimeError, match="meanwhile"):
        releases.switch(spark, base, {"t": []}, {})
    assert releases.latest(spark, base) == {"t": [part]}


def test_publish_star_counts_keys_and_rerun(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="starmart-star-")
    counts = {r.table_name: r.row_count for r in refresh.publish_star(spark, root, out).collect()}
    assert counts["fact_actions"] == model.build_fact_actions(spark, root).count()
    assert counts["dim_client"] == model.build_dim_client(spark, root).count()
    assert counts["dim_enquiry"] == model.build_dim_enquiry(spark, root).count()
    assert counts["dim_staff"] == model.build_dim_staff(spark, root).count()
    star = model.Star.from_published(spark, out)
    assert star.fact.join(star.dim_client, "client_id", "left_anti").count() == 0
    assert star.fact.join(star.dim_enquiry, "case_id", "left_anti").count() == 0
    again = {r.table_name: r.row_count for r in refresh.publish_star(spark, root, out).collect()}
    assert again == counts
    (part,) = releases.latest(spark, out)["fact_actions"]
    assert {"_SUCCESS", "fiscal_year=2024%2F25"} <= set(os.listdir(part.path))


def test_tables_by_year_are_written_without_a_shuffle(spark, tmp_path):
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "concat('y', id % 2) AS fiscal_year")
    write_by_year(rows, str(tmp_path / "t"), "fiscal_year")
    assert [len(list((tmp_path / "t" / f"fiscal_year={y}").glob("*.parquet"))) for y in ("y0", "y1")] == [4, 4]
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400
