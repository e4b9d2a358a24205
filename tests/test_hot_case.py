"""A case that holds many actions is split over several tasks; refreshed tables can be read again."""

import os
import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starmart.operators import model, reshape, staging
from starmart.plans import enquiries, refresh, selection
from starmart.sources import releases
from starmart.sources.tables import Sources

# Every partition that is larger than most counts as skewed, and no side is small enough to broadcast.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def many_files(spark, sf001, tmp_path):
    """The source tables, with contacts in eight files."""
    for name in os.listdir(sf001):
        if name != "contacts.parquet":
            os.symlink(f"{sf001}/{name}", tmp_path / name)
    spark.read.parquet(f"{sf001}/contacts.parquet").repartition(8).write.parquet(str(tmp_path / "contacts.parquet"))
    before = {key: spark.conf.get(key, None) for key in SMALL}
    for key, value in SMALL.items():
        spark.conf.set(key, value)
    yield str(tmp_path)
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("build", [model.build_fact_actions, reshape.build_interactions])
def test_hot_case_is_split(spark, many_files, build):
    rows = build(spark, many_files)
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin\(skew=true\) \[_?case_id", plan)


@pytest.mark.parametrize("report", [enquiries.enquiries_by_fy, selection.report_selection])
def test_reports_hold_a_case_a_row_a_day(spark, many_files, report, monkeypatch):
    """They read no row per action, and a busy case has few rows left when it meets its clients."""
    monkeypatch.setattr(model, "build_fact_actions_from", None)
    assert report(spark, many_files).count()
    src = Sources(spark, many_files)
    actions, links = model._fact_sides(src)
    days = actions.groupBy("case_id").agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("action_date").alias("days"))
    hot = days.orderBy(F.desc("actions")).first()
    rows = model.activity_from(src).where(F.col("case_id") == hot.case_id)
    assert rows.count() <= (hot.days + 1) * links.where(F.col("case_id") == hot.case_id).count()
    assert hot.actions > 1000


def test_refreshed_table_is_read_back_and_rewritten(spark, sf001, tmp_path):
    path = str(tmp_path / "staged")
    first = refresh.weekly_refresh(spark, sf001, path).count()
    assert first == reshape.interaction_grain(spark, sf001).count() > 0
    assert refresh.weekly_refresh(spark, sf001, path).count() == first
    assert releases.read(spark, releases.latest(spark, path)["staged_interactions"]).count() == first


def test_unreadable_dates_are_counted(spark):
    rows = [(1, "2020-01-31", "soon", None, " "), (2, "31/02/2020", "01/02/2020", "1.2.2020", "")]
    failures = Observation("failures")
    pivot = spark.createDataFrame(rows, ["client_id", *staging.CLIENT_DATE_FIELDS])
    assert staging.parse_client_dates_from(pivot, failures).count() == 2
    assert [failures.get[c] for c in staging.CLIENT_DATE_FIELDS] == [1, 1, 1, 0]
