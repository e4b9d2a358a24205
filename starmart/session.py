"""Spark session settings for the engine's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution with skew-join splitting and
# partition coalescing, a fixed time zone so timestamp_ntz casts are stable, and
# a disk-backed state store for the streaming job's de-duplication state.
JOB_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, app_name: str = "starmart", conf: dict[str, str] | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Build or reuse a session with the job settings.

    ``checkpoint_dir`` is only applied when the cluster names none itself.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
