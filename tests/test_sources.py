"""Source reads: declared schemas are enforced, and reference files are
picked by name out of a folder."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.sources.external import load_reference_table
from starmart.sources.tables import SCHEMAS, SchemaMismatch, Sources, load_sources, read_table, table_path


def test_missing_or_retyped_column_fails(spark, data_dir):
    root = tempfile.mkdtemp(prefix="starmart-drift-")
    staff = read_table(spark, os.path.join(data_dir, "sf0.001"), "staff")
    staff.drop("staff_primary_site").write.parquet(table_path(root, "staff"))
    with pytest.raises(SchemaMismatch, match="missing column staff_primary_site"):
        read_table(spark, root, "staff")
    other = tempfile.mkdtemp(prefix="starmart-drift-")
    staff.withColumn("staff_deleted_at", F.col("staff_deleted_at").cast("string")).write.parquet(
        table_path(other, "staff")
    )
    with pytest.raises(SchemaMismatch, match="staff_deleted_at is string"):
        read_table(spark, other, "staff")


def test_load_sources_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {r.table_name: (r.rows_read, r.live_rows) for r in load_sources(spark, root).collect()}
    src = Sources(spark, root)
    assert got["contacts"] == (
        src.table("contacts").count(), src.table("contacts").filter("action_deleted_at IS NULL").count()
    )
    assert got["case_ownership_history"][0] == got["case_ownership_history"][1]
    assert len(got) == 9


def test_reference_table_by_name(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="starmart-ref-")
    # a hand-kept cache export and an unrelated file in the same folder
    with open(os.path.join(folder, "postcode_lookup.csv"), "w") as f:
        f.write("final_postcode,local_authority,region,ward\nB1 1AA,Birmingham,West Midlands,Ladywood\n")
    with open(os.path.join(folder, "notes.csv"), "w") as f:
        f.write("a,b,c,d\n1,2,3,4\n")
    df = load_reference_table(spark, folder, "postcode_lookup.csv", SCHEMAS["postcode_cache"], fmt="csv")
    assert [tuple(r) for r in df.collect()] == [("B1 1AA", "Birmingham", "West Midlands", "Ladywood")]
    cache = read_table(spark, os.path.join(data_dir, "sf0.001"), "postcode_cache")
    written = tempfile.mkdtemp(prefix="starmart-ref-part-")
    cache.coalesce(1).write.mode("overwrite").parquet(written)
    part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
    os.link(os.path.join(written, part), os.path.join(folder, "cache_table.parquet"))
    back = load_reference_table(spark, folder, "cache_table.parquet", SCHEMAS["postcode_cache"])
    assert back.count() == cache.count()
