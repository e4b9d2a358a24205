"""Checks of the live extract before publishing: broken links, impossible dates, double entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.reshape import live_case_clients
from starmart.sources.storage import scratch_dir
from starmart.sources.tables import Sources

CHECKS = [
    ("action without case", "contacts"), ("action before opening", "contacts"), ("action entered twice", "contacts"),
    ("case without client", "cases"), ("closed before opening", "cases"), ("link without client", "case_client_link"),
]


def _content(columns: list[str]):
    """Columns as JSON of their text, which keeps nulls apart and microseconds whole."""
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))


def _failing_actions(src: Sources) -> DataFrame:
    """(action_id, check_name) of live actions, found from narrow columns only."""
    actions = src.live("contacts")
    opened = src.live("cases").select(F.col("case_id").alias("action_case_id"), F.lit(True).alias("_live"), "case_date")
    linked = actions.select("action_id", "action_case_id", "action_date").join(opened, "action_case_id", "left")
    checks = F.array(
        F.when(F.col("_live").isNull(), F.lit("action without case")),
        F.when(F.to_date("action_date") < F.to_date("case_date"), F.lit("action before opening")),
    )
    found = linked.select("action_id", F.explode(F.array_compact(checks)).alias("check_name"))
    printed = actions.select("action_id", F.sha2(_content([c for c in actions.columns if c != "action_id"]), 256).alias("_print"))
    first = printed.groupBy("_print").agg(F.min("action_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    twice = printed.join(first, "_print").where("action_id > _first").select("action_id", F.lit("action entered twice").alias("check_name"))
    return found.unionByName(twice)


def _failing_cases(src: Sources) -> DataFrame:
    cases = src.live("cases")
    served = live_case_clients(src).select("case_id").distinct()
    alone = cases.join(served, "case_id", "left_anti").select("case_id", F.lit("case without client").alias("check_name"))
    early = cases.where(F.to_date("case_closed_at") < F.to_date("case_date"))
    return alone.unionByName(early.select("case_id", F.lit("closed before opening").alias("check_name")))


def failing_rows(src: Sources) -> DataFrame:
    """(check_name, table_name, content) of every failing live row; a row can fail several checks."""
    clients = src.live("client_records").select(F.col("client_id").alias("link_client_id"))
    links = src.live("case_client_link").join(clients, "link_client_id", "left_anti").withColumn("check_name", F.lit("link without client"))
    failing = {
        "contacts": src.live("contacts").join(_failing_actions(src), "action_id"),
        "cases": src.live("cases").join(_failing_cases(src), "case_id"),
        "case_client_link": links,
    }
    return reduce(DataFrame.unionByName, [
        rows.select("check_name", F.lit(name).alias("table_name"), _content(src.table(name).columns).alias("content"))
        for name, rows in failing.items()
    ])


def audit_extract(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Rows checked and failed per check, one row for each check.

    Every failing row is set aside in a quarantine table at ``path`` (a fresh folder under the
    shared checkpoint folder unless given), as JSON with the name of its check. The source
    tables stay as they are.
    """
    src = Sources(spark, root)
    path = path or scratch_dir(spark, "quarantine")
    failing_rows(src).write.mode("overwrite").parquet(path)
    failed = spark.read.parquet(path).groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
    checked = reduce(DataFrame.unionByName, [
        src.live(name).agg(F.count(F.lit(1)).alias("rows_checked")).withColumn("table_name", F.lit(name))
        for name in dict.fromkeys(table for _, table in CHECKS)
    ])
    checks = spark.createDataFrame(CHECKS, "check_name string, table_name string")
    return checks.join(checked, "table_name").join(failed, "check_name", "left").select(
        "check_name", "table_name", "rows_checked", F.coalesce("rows_failed", F.lit(0)).cast("bigint").alias("rows_failed")
    )


# The same counts in SQL (DuckDB), for checking audit_extract.
AUDIT_EXTRACT_SQL = """
WITH a AS (SELECT * FROM contacts WHERE action_deleted_at IS NULL), c AS (SELECT * FROM cases WHERE case_deleted_at IS NULL),
l AS (SELECT * FROM case_client_link WHERE link_deleted_at IS NULL), r AS (SELECT client_id FROM client_records WHERE client_deleted_at IS NULL)
SELECT 'action without case' AS check_name, 'contacts' AS table_name, count(*) AS rows_checked,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.case_id = a.action_case_id)) AS rows_failed FROM a
UNION ALL SELECT 'action before opening', 'contacts', (SELECT count(*) FROM a), count(*)
  FROM a JOIN c ON c.case_id = a.action_case_id WHERE CAST(a.action_date AS DATE) < CAST(c.case_date AS DATE)
UNION ALL SELECT 'action entered twice', 'contacts', (SELECT count(*) FROM a), coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM a GROUP BY action_case_id, action_date, action_by, action_type, action_duration_mins, action_notes,
    action_deadline_date, action_referral_org, action_referral_date)
UNION ALL SELECT 'case without client', 'cases', count(*),
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM l JOIN r ON r.client_id = l.link_client_id WHERE l.link_case_id = c.case_id)) FROM c
UNION ALL SELECT 'closed before opening', 'cases', count(*), count(*) FILTER (WHERE CAST(case_closed_at AS DATE) < CAST(case_date AS DATE)) FROM c
UNION ALL SELECT 'link without client', 'case_client_link', count(*),
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.client_id = l.link_client_id)) FROM l
"""
