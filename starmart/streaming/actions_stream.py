"""Live action counts per financial year and cleaned action type, kept current
while action rows arrive as a stream.

Structured Streaming reads new contacts files as they land. Each live action
is counted once (duplicates of an ``action_id`` are dropped by a keyed state
store), back-dated rows update their own old year (no watermark drops them),
and the complete result table is rewritten after every micro-batch. Offsets,
state and the sink write are tied to one checkpoint folder, so a restart
after a stop neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import fy_label
from starmart.functions.text import stage_text
from starmart.operators.vocabulary import with_action_type_clean
from starmart.sources.tables import Sources, table_path
from starmart.streaming.arrivals import contacts_files, progress_folder, read_contacts_stream


def typed_counts(actions: DataFrame) -> DataFrame:
    """Live actions per financial year and type as typed, for a streaming or a static contacts DataFrame."""
    live = actions.filter(F.col("action_deleted_at").isNull()).dropDuplicates(["action_id"])
    return live.groupBy(fy_label(F.col("action_date")).alias("fy_label"), stage_text("action_type").alias("typed")).agg(F.count(F.lit(1)).alias("actions"))


def clean_counts(counts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Kept counts by cleaned type. Types are cleaned on reading, so a changed list applies to all actions."""
    return with_action_type_clean(counts, "typed", "action_type", lookups).groupBy("fy_label", "action_type").agg(F.sum("actions").alias("actions"))


def run_actions_stream(
    spark: SparkSession, folder: str, output: str, checkpoint: str,
    file_glob: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True,
):
    """Start the stream; each batch rewrites ``output`` with the complete counts.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query."""
    counts = typed_counts(read_contacts_stream(spark, folder, file_glob, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_actions_by_fy_and_type(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over all contacts that have arrived and return the counts.

    The table may be one file or a folder of part files. Progress and counts are kept in
    ``work_dir``, by default a folder of the shared storage that belongs to this table, so the
    next call counts only the files that came since. When a counted file was replaced or removed,
    the whole table is counted anew.
    """
    src = Sources(spark, root)
    folder, names = contacts_files(spark, root)
    base = progress_folder(spark, table_path(root, "contacts"), work_dir, "action_counts")
    # start from an empty result, so that a stream with no rows still reads back
    empty = spark.createDataFrame([], "fy_label string, typed string, actions bigint")
    empty.write.mode("ignore").parquet(f"{base}/counts")
    query = run_actions_stream(spark, folder, f"{base}/counts", f"{base}/checkpoint", file_glob=names)
    query.awaitTermination()
    return clean_counts(spark.read.parquet(f"{base}/counts"), src.table("lookups"))
