"""The worklist of open enquiries, kept current while actions arrive as a stream.

Each batch of new actions is added up by case, day and deadline, and stored as one more part of
a table. Parts add up, so a batch reads no earlier actions, and the worklist of any reporting day
comes from the same table. The notes, by far the widest column, are fetched only for the latest
action of each open case.

The stream remembers the ids it has seen, so an action that is delivered again does not count
twice. A part carries the number of its batch. When a batch is repeated after a stop, its part is
already there and stays as it is.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import staff_name
from starmart.sources import releases
from starmart.sources.tables import Sources, table_path
from starmart.streaming.arrivals import contacts_files, progress_folder, read_contacts_stream

REPORTING_DAY = datetime.date(2026, 6, 30)
# Parts of the stored table that are joined into one.
MOST_PARTS = 50
DAYS = "case_id long, day date, deadline date, minutes long, latest struct<at: timestamp, order: long>, notes string"


def daily(actions: DataFrame) -> DataFrame:
    """Live, dated actions as rows of the stored table."""
    return actions.where("action_deleted_at IS NULL AND action_date IS NOT NULL AND action_case_id IS NOT NULL").select(
        F.col("action_case_id").alias("case_id"), F.to_date("action_date").alias("day"), F.to_date("action_deadline_date").alias("deadline"),
        F.col("action_duration_mins").cast("long").alias("minutes"),
        F.struct(F.col("action_date").alias("at"), (-F.col("action_id")).alias("order")).alias("latest"),  # equal times: smallest id
        F.col("action_notes").alias("notes"),
    )


def added_up(days: DataFrame) -> DataFrame:
    """One row per case, day and deadline: total minutes, and the latest action with its notes."""
    return days.groupBy("case_id", "day", "deadline").agg(
        F.sum("minutes").alias("minutes"), F.max("latest").alias("latest"), F.max_by("notes", "latest").alias("notes")
    )


def keep_days(spark: SparkSession, base: str, most_parts: int = MOST_PARTS):
    """The batch writer: it adds a part to the table under ``base`` unless that batch has one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = releases.latest(spark, base)
        parts = seen.get("days", [])
        name = f"batch-{batch_id}"
        if any(f"/{name}/" in part.path for part in parts):
            return
        rows = daily(batch)
        if len(parts) >= most_parts:
            rows, parts = rows.unionByName(releases.read(spark, parts)), []
        folder = releases.new_folder(base, name)
        added_up(rows).write.parquet(folder)
        releases.switch(spark, base, {"days": [*parts, releases.Part(folder)]}, seen)

    return write


def run_worklist_stream(
    spark: SparkSession, folder: str, base: str, file_glob: str = "*.parquet", files_per_batch: int | None = None,
    available_now: bool = True, most_parts: int = MOST_PARTS,
):
    """Start the stream over the contacts files in ``folder``; progress and table are kept under ``base``.

    With ``available_now`` the query takes in everything present and stops; otherwise it keeps
    running and the caller owns the returned query.
    """
    actions = read_contacts_stream(spark, folder, file_glob, files_per_batch).where("action_deleted_at IS NULL").dropDuplicates(["action_id"])
    writer = actions.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(keep_days(spark, base, most_parts))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def worklist(cases: DataFrame, days: DataFrame, reporting_day: datetime.date = REPORTING_DAY) -> DataFrame:
    """Open live cases with their owner, latest action, minutes, and next and missed deadline on the reporting day."""
    today = F.lit(reporting_day)
    opened = cases.where("case_deleted_at IS NULL AND case_closed_at IS NULL").select("case_id", staff_name("case_owner").alias("owner"))
    past = days.where(F.col("day") <= today)
    per_case = past.groupBy("case_id").agg(
        F.max("latest").alias("latest"), F.max("day").alias("last_action_date"), F.sum("minutes").alias("enquiry_time"),
        F.min(F.when(F.col("deadline") >= today, F.col("deadline"))).alias("next_deadline"),
        F.max(F.when(F.col("deadline") < today, F.col("deadline"))).alias("missed"),
    )
    current = opened.join(per_case, "case_id", "left")
    return current.join(past.select("case_id", "latest", "notes"), ["case_id", "latest"], "left").select(
        "case_id", "owner", "last_action_date", F.col("notes").alias("last_action_info"), "enquiry_time", "next_deadline",
        F.when(F.col("last_action_date") < F.col("missed"), F.col("missed")).alias("missed_deadline"),
    )


def stream_case_worklist(spark: SparkSession, root: str, reporting_day: datetime.date = REPORTING_DAY, work_dir: str | None = None) -> DataFrame:
    """Take in the actions that have arrived and return the stored worklist of the reporting day.

    The next call takes in only the files that came since; when a file was replaced or removed,
    it starts anew. The worklist itself is stored too: readers find it with
    ``releases.latest(spark, folder)["worklist"]``, where ``folder`` is ``<work_dir>/<run>/worklist``.
    """
    folder, names = contacts_files(spark, root)
    base = progress_folder(spark, table_path(root, "contacts"), work_dir, "case_worklist")
    run_worklist_stream(spark, folder, base, file_glob=names).awaitTermination()
    parts = releases.latest(spark, base).get("days")
    days = releases.read(spark, parts) if parts else spark.createDataFrame([], DAYS)
    shown = f"{base}/worklist"
    seen, table = releases.latest(spark, shown), releases.new_folder(shown, "worklist")
    worklist(Sources(spark, root).table("cases"), days, reporting_day).write.parquet(table)
    releases.switch(spark, shown, {"worklist": [releases.Part(table)]}, seen)
    return spark.read.parquet(table)
