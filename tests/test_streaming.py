"""The action-count stream: files land in batches, the query stops and
restarts from its checkpoint, and a re-delivered file repeats actions. The
final counts must equal the batch aggregation over all actions, each once."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starmart.sources.tables import Sources
from starmart.streaming.actions_stream import clean_counts, run_actions_stream, stream_actions_by_fy_and_type, typed_counts


def counts_by_fy_and_type(contacts, lookups):
    return clean_counts(typed_counts(contacts), lookups)


def as_set(df):
    return sorted(((r["fy_label"], r["action_type"], r["actions"]) for r in df.collect()), key=repr)


def test_stream_restart_counts_each_action_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    src = Sources(spark, root)
    contacts = src.table("contacts")
    lookups = src.table("lookups")
    work = tempfile.mkdtemp(prefix="starmart-stream-")
    landing, out, checkpoint = f"{work}/landing", f"{work}/counts", f"{work}/checkpoint"
    os.makedirs(landing)
    parts = [contacts.filter(F.col("action_id") % 3 == k) for k in range(3)]

    def land(df, name):
        df.coalesce(1).write.parquet(f"{work}/staging-{name}")
        for f in os.listdir(f"{work}/staging-{name}"):
            if f.endswith(".parquet"):
                os.link(f"{work}/staging-{name}/{f}", f"{landing}/{name}.parquet")

    land(parts[0], "a")
    land(parts[1], "b")
    run_actions_stream(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    first = as_set(clean_counts(spark.read.parquet(out), lookups))
    assert first == as_set(counts_by_fy_and_type(parts[0].unionByName(parts[1]), lookups))

    # restart after a stop: a new file and a re-delivered copy of an old one
    land(parts[2], "c")
    land(parts[0], "a-again")
    run_actions_stream(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    assert as_set(clean_counts(spark.read.parquet(out), lookups)) == as_set(counts_by_fy_and_type(contacts, lookups))


def test_registered_stream_reads_files_and_folders_and_resumes(spark, data_dir, tmp_path):
    """A table stored as one file and as a folder of parts gives the same counts; a second call counts nothing twice."""
    root = f"{data_dir}/sf0.001"
    expected = as_set(counts_by_fy_and_type(Sources(spark, root).table("contacts"), Sources(spark, root).table("lookups")))
    for name in ("contacts", "lookups"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for i, folder in enumerate((root, str(tmp_path))):
        for _ in range(2):
            assert as_set(stream_actions_by_fy_and_type(spark, folder, f"{tmp_path}/work{i}")) == expected


def test_replaced_file_is_counted_whole(spark, data_dir, tmp_path):
    """A newer extract under the old name replaces the counts; a part file that is added is counted too."""
    contacts, lookups = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("contacts", "lookups"))
    lookups.write.parquet(f"{tmp_path}/lookups.parquet")
    os.makedirs(f"{tmp_path}/contacts.parquet")
    halves = [contacts.filter(F.col("action_id") % 2 == k).toPandas() for k in range(2)]
    schema = pq.read_schema(f"{data_dir}/sf0.001/contacts.parquet")

    def put(rows, name):
        pq.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False), f"{tmp_path}/contacts.parquet/{name}.parquet", coerce_timestamps="us")

    for rows, name in ((halves[0], "a"), (halves[1], "a"), (halves[0], "b")):
        put(rows, name)
        expected = counts_by_fy_and_type(spark.read.parquet(f"{tmp_path}/contacts.parquet"), lookups)
        assert as_set(stream_actions_by_fy_and_type(spark, str(tmp_path))) == as_set(expected)


def test_changed_list_applies_to_counted_actions(spark, data_dir, tmp_path):
    """Switching off labels after the count gives what a fresh count gives."""
    contacts, lookups = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("contacts", "lookups"))
    contacts.write.parquet(f"{tmp_path}/contacts.parquet")
    lookups.write.parquet(f"{tmp_path}/lookups.parquet")
    before = as_set(stream_actions_by_fy_and_type(spark, str(tmp_path)))
    fewer = lookups.withColumn("is_active", F.col("is_active") & (F.col("lookup_group") != "action_type"))
    fewer = spark.createDataFrame(fewer.collect(), lookups.schema)
    fewer.write.mode("overwrite").parquet(f"{tmp_path}/lookups.parquet")
    after = as_set(stream_actions_by_fy_and_type(spark, str(tmp_path)))
    assert after == as_set(counts_by_fy_and_type(contacts, fewer)) != before
