"""What became of enquiries and where clients are: reports for funders and partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart import rules as R
from starmart.functions.dates import fy_label
from starmart.functions.text import stage_text
from starmart.operators.model import Star, enquiry_type_column
from starmart.operators.postcode import build_locations_from, enrich_postcodes, plain_postcode, suggest_postcode_corrections, with_final_postcode
from starmart.operators.reshape import live_case_clients, pivot_case_attributes_from, pivot_client_attributes_from
from starmart.sources import releases
from starmart.sources.storage import table_dir
from starmart.sources.tables import Sources

WITHHELD = "Withheld"
PLACES = ["region", "local_authority", "nationality", "gender"]


def waiting_times_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """How long new enquiries wait for their first action, per financial year and enquiry type.

    A wait is the days from opening to the first action on that day or later. ``median_days`` and
    ``p90_days`` are the days within which half and nine tenths of the answered ones had it.
    """
    src = Sources(spark, root)
    cases = src.live("cases").where("case_date IS NOT NULL").select(
        "case_id", F.to_date("case_date").alias("opened"), fy_label(F.to_date("case_date")).alias("fy_label"), enquiry_type_column("case_type").alias("enquiry_type"))
    # A busy case has many actions but few days.
    days = src.live("contacts").select(F.col("action_case_id").alias("case_id"), F.to_date("action_date").alias("day")).distinct()
    first = days.join(cases.select("case_id", "opened"), "case_id").where("day >= opened").groupBy("case_id").agg(F.min("day").alias("first"))
    waits = cases.join(first, "case_id", "left").groupBy("fy_label", "enquiry_type", F.datediff("first", "opened").alias("wait")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("fy_label", "enquiry_type")
    answered = F.when(F.col("wait").isNotNull(), F.col("n"))
    ranked = waits.withColumns({"so_far": F.sum(answered).over(group.orderBy(F.asc_nulls_last("wait"))), "all": F.sum(answered).over(group)})
    within = lambda tenths: F.min(F.when(10 * F.col("so_far") >= tenths * F.col("all"), F.col("wait")))
    return ranked.groupBy("fy_label", "enquiry_type").agg(
        F.sum("n").alias("enquiries"), F.coalesce(F.sum(answered), F.lit(0)).alias("answered"), within(5).alias("median_days"), within(9).alias("p90_days"))


def outcomes_by_project_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of closed enquiries per financial year and project, with clients helped and hours spent.

    An enquiry with two projects counts in both. Names that differ only in case are one project.
    """
    src = Sources(spark, root)
    outcome = stage_text("case_actual_outcome")
    cases = src.live("cases").where("case_closed_at IS NOT NULL").select(
        "case_id", fy_label(F.to_date("case_closed_at")).alias("fy_label"), F.when(outcome != "", outcome).otherwise(R.MISSING).alias("outcome"))
    names = F.filter(F.array(stage_text("project_tag"), stage_text("project_tag_2")), lambda x: F.coalesce(x, F.lit("")) != "")
    tags = cases.join(pivot_case_attributes_from(src), "case_id", "left").select("case_id", "fy_label", "outcome", F.explode_outer(names).alias("name"))
    key = F.coalesce(F.lower("name"), F.lit("")).alias("key")  # no project has an empty name
    spelling = tags.groupBy(key).agg(F.min("name").alias("project"))
    minutes = src.live("contacts").groupBy(F.col("action_case_id").alias("case_id")).agg(F.sum("action_duration_mins").alias("minutes"))
    rows = tags.select("case_id", "fy_label", "outcome", key).distinct()
    cells = ["fy_label", "key", "outcome"]
    counts = rows.join(minutes, "case_id", "left").groupBy(*cells).agg(F.count(F.lit(1)).alias("enquiries"), (F.sum("minutes") / 60.0).alias("hours"))
    clients = rows.join(live_case_clients(src).select("case_id", "client_id"), "case_id").select(*cells, "client_id").distinct().groupBy(*cells).agg(F.count(F.lit(1)).alias("clients"))
    year = F.sum("enquiries").over(Window.partitionBy("fy_label", "key"))
    return counts.join(clients, cells, "left").withColumn("share", F.col("enquiries") / year).join(spelling, "key").select(
        "fy_label", "project", "outcome", "enquiries", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"), "hours", "share")


def safe_groups(cells: DataFrame, least: int) -> DataFrame:
    """Counts of clients by place, nationality and gender, of which none is below `least`.

    Groups that are too small join others in up to four steps: without local authority, then also
    without nationality, gender and region. A column that was left out shows ``Withheld``.
    """
    rest, released = cells.groupBy(*PLACES).agg(F.sum("clients").alias("clients")), []
    for detail, out in enumerate([[], PLACES[1:2], PLACES[1:3], PLACES[1:], PLACES], 1):
        rest = rest.withColumns({c: F.lit(WITHHELD) for c in out})
        groups = rest.withColumn("_all", F.sum("clients").over(Window.partitionBy(*PLACES)))
        released.append(groups.where(F.col("_all") >= least).groupBy(*PLACES).agg(F.sum("clients").alias("clients")).select(F.lit(detail).alias("detail"), *PLACES, "clients"))
        rest = groups.where(F.col("_all") < least).drop("_all")
    return released[0].unionByName(released[1]).unionByName(released[2]).unionByName(released[3]).unionByName(released[4])


def publish_client_statistics(spark: SparkSession, root: str, least: int = 10, path: str | None = None) -> DataFrame:
    """Write client numbers by place, nationality and gender, so that no row describes fewer than `least` people."""
    path = path or table_dir(spark, "client_statistics", root)
    cells = Star.from_sources(spark, root).dim_client.groupBy(*PLACES).agg(F.count(F.lit(1)).alias("clients")).checkpoint()
    seen, folder = releases.latest(spark, path), releases.new_folder(path, "client_statistics")
    safe_groups(cells, least).write.parquet(folder)
    releases.switch(spark, path, {"client_statistics": [releases.Part(folder)]}, seen)
    return spark.read.parquet(folder)


def recover_client_locations(spark: SparkSession, root: str, corrections: DataFrame | None = None) -> DataFrame:
    """Where clients with a mistyped postcode live, by known corrections.

    A postcode that only differs in case, spaces and marks from a known one is that one. For
    others, `corrections` (typed_postcode, suggested_postcode) is asked, by default the
    unambiguous suggestions. Clients without a correction are left out.
    """
    src = Sources(spark, root)
    gazetteer = src.table("postcode_gazetteer")
    corrections = suggest_postcode_corrections(spark, root) if corrections is None else corrections
    invalid = build_locations_from(src).where(F.col("postcode") == R.INVALID).select(F.col("post_code_raw").alias("post_code"))
    typed = pivot_client_attributes_from(src).join(invalid, "post_code", "left_semi").select(
        "client_id", F.col("post_code").alias("post_code_raw"), plain_postcode("post_code").alias("plain")).where("plain <> ''")
    same = gazetteer.where("admin_district IS NOT NULL").groupBy(plain_postcode("postcode").alias("plain")).agg(F.min("postcode").alias("same"))
    known = corrections.groupBy(F.col("typed_postcode").alias("plain")).agg(F.min("suggested_postcode").alias("suggested"))
    corrected = typed.join(same, "plain", "left").join(known, "plain", "left").withColumn("corrected", F.coalesce("same", "suggested")).where("corrected IS NOT NULL")
    places = enrich_postcodes(with_final_postcode(corrected.select("corrected").distinct(), "corrected"), gazetteer, src.table("postcode_cache"))
    return corrected.join(places, "corrected").select("client_id", "post_code_raw", F.col("corrected").alias("postcode"), "local_authority", "ward", "region")
