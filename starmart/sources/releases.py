"""Tables that are replaced together, without readers ever seeing half of a change.

A refresh writes its tables to new folders and then adds one small file that lists them, the next
release. Readers take the newest list and read only what it names. So until that file is there
the old tables count, afterwards all new ones do, and a refresh that stops midway changes nothing.

A table can have several parts, each with the days it answers for. An update therefore adds a
part for the new days and leaves the stored rows where they are. Folders of former releases stay
for readers that still use them; delete those that no list of the last few releases names.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Part(NamedTuple):
    """A folder with rows of a table. Of those with a day, it answers for days from `since` and before `before`."""

    path: str
    since: str | None = None
    before: str | None = None


Release = dict[str, list[Part]]


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system, which may be one that only Spark can read."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _numbers(spark: SparkSession, base: str) -> list[int]:
    at, store = _hadoop(spark, f"{base}/releases")
    names = [f.getPath().getName() for f in store.listStatus(at)] if store.exists(at) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))


def latest(spark: SparkSession, base: str) -> Release:
    """The parts of each table in the newest release; nothing if there is none."""
    numbers = _numbers(spark, base)
    if not numbers:
        return {}
    stored = spark.read.text(f"{base}/releases/{numbers[-1]:09d}.json", wholetext=True).first()[0]
    return {name: [Part(*p) for p in parts] for name, parts in json.loads(stored).items()}


def new_folder(base: str, table: str) -> str:
    """Where a refresh can write a table before it is released."""
    return f"{base.rstrip('/')}/{table}/{uuid.uuid4().hex}"


def switch(spark: SparkSession, base: str, tables: Release, seen: Release) -> None:
    """Make `tables` the newest release, in one step. `seen` is the release they were made from.

    Fails if another refresh has switched meanwhile, as its rows would be lost.
    """
    number = (_numbers(spark, base) or [0])[-1] + 1
    if latest(spark, base) != seen:
        raise RuntimeError(f"{base} was refreshed by another job meanwhile; run this one again")
    draft, store = _hadoop(spark, f"{base}/releases/.{uuid.uuid4().hex}")
    out = store.create(draft)
    out.write(bytearray(json.dumps(tables).encode()))
    out.close()
    final, _ = _hadoop(spark, f"{base}/releases/{number:09d}.json")
    if store.exists(final) or not store.rename(draft, final):
        raise RuntimeError(f"{base} was refreshed by another job meanwhile; run this one again")


def read(spark: SparkSession, parts: list[Part], day: str | None = None) -> DataFrame:
    """The rows of a released table; `day` names the column that its parts are divided by."""

    def rows(part: Part) -> DataFrame:
        df = spark.read.parquet(part.path)
        if part.since is not None:
            df = df.where(F.col(day) >= F.lit(part.since).cast("date"))
        if part.before is not None:
            df = df.where(F.col(day).isNull() | (F.col(day) < F.lit(part.before).cast("date")))
        return df

    return reduce(DataFrame.unionByName, map(rows, parts))


def until(parts: list[Part], day: str) -> list[Part]:
    """The same parts without the rows of `day` and later."""
    return [p._replace(before=min(day, p.before or day)) for p in parts if p.since is None or p.since < day]
