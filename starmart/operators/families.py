"""Families: clients connected through household links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.components import components
from starmart.operators.reshape import live_case_clients
from starmart.sources.tables import Sources


def family_networks(spark: SparkSession, root: str) -> DataFrame:
    """Each live client's family, its size, and the live enquiries of all its members.

    A family is everyone reachable over live household links between live clients, named by
    its smallest client id. A client without such a link is a family of one.
    """
    src = Sources(spark, root)
    clients = src.live("client_records").select("client_id")
    links = src.live("client_relationships").select(F.col("rel_client_id").alias("a"), F.col("rel_household_ref_id").alias("b"))
    for end in ("a", "b"):
        links = links.join(clients.withColumnRenamed("client_id", end), end, "left_semi")
    groups = components(links).withColumnRenamed("node", "client_id")
    members = clients.join(groups, "client_id", "left").withColumn("component", F.coalesce("component", "client_id"))
    families = members.groupBy("component").agg(
        F.min("client_id").alias("family_id"), F.count(F.lit(1)).alias("family_size")
    )
    enquiries = (
        live_case_clients(src).join(members, "client_id").select("component", "case_id").distinct()
        .groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    )
    return members.join(families, "component").join(enquiries, "component", "left").select(
        "client_id", "family_id", "family_size", F.coalesce("n", F.lit(0)).cast("bigint").alias("family_enquiries")
    )


# Families by following every household link, in SQL (DuckDB), for checking family_networks.
FAMILY_NETWORKS_SQL = """
WITH RECURSIVE c AS (SELECT client_id FROM client_records WHERE client_deleted_at IS NULL),
l AS (
  SELECT rel_client_id AS a, rel_household_ref_id AS b FROM client_relationships
  WHERE rel_deleted_at IS NULL AND rel_client_id IN (FROM c) AND rel_household_ref_id IN (FROM c)
),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r AS (SELECT client_id, client_id AS other FROM c UNION SELECT r.client_id, e.b FROM r JOIN e ON e.a = r.other),
f AS (SELECT client_id, min(other) AS family_id, count(*) AS family_size FROM r GROUP BY client_id),
k AS (
  SELECT f.family_id, count(DISTINCT l.link_case_id) AS n
  FROM f JOIN case_client_link l ON l.link_client_id = f.client_id AND l.link_deleted_at IS NULL
  JOIN cases s ON s.case_id = l.link_case_id AND s.case_deleted_at IS NULL GROUP BY 1
)
SELECT f.client_id, f.family_id, f.family_size, coalesce(k.n, 0) AS family_enquiries FROM f LEFT JOIN k ON k.family_id = f.family_id
"""
