"""Contacts files as they arrive: how streams read them and where they keep their progress."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.storage import shared_dir
from starmart.sources.tables import SCHEMAS, check_schema, table_path


def read_contacts_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Contacts files landing in ``folder`` (names matching ``file_glob``) as a
    stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["contacts"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Ask the path's own file system, which may be one that only Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(hadoop_path).isDirectory()


def contacts_files(spark: SparkSession, root: str) -> tuple[str, str]:
    """The folder to stream the contacts of ``root`` from, and the file names to take there."""
    path = table_path(root, "contacts")
    check_schema("contacts", spark.read.parquet(path).schema, SCHEMAS["contacts"])
    # Streams read folders: of a table in one file, its parent with only that file.
    return (path, "*") if _is_folder(spark, path) else (root, "contacts.parquet")


def progress_folder(spark: SparkSession, path: str, base: str | None, job: str) -> str:
    """The folder with a job's progress on a table's present files, under ``base`` or the shared storage.

    The file source never rereads a path, so progress holds only while all files that it covers
    are still there with the same size and time. Otherwise a new folder starts from nothing.
    """
    base = base or f"{shared_dir(spark)}/starmart/{job}/{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    files.limit(0).withColumn("run", F.lit(0)).write.mode("ignore").parquet(f"{base}/files")
    known = spark.read.parquet(f"{base}/files")
    run = known.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    covered = known.where(F.col("run") == run)
    if not covered.join(files, files.columns, "left_anti").isEmpty():
        run += 1
    new = files.withColumn("run", F.lit(run)).join(known, known.columns, "left_anti")
    if not new.isEmpty():
        new.write.mode("append").parquet(f"{base}/files")
    return f"{base}/{run}"
