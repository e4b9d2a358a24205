"""Writing tables partitioned by financial year without funnelling a year
through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def write_by_year(df: DataFrame, path: str, year_col: str) -> None:
    """Overwrite ``path`` with ``df`` partitioned by ``year_col``.

    Every task writes its own rows into the folders of their years. So wide rows are not
    shuffled once more, and a large year is written by as many tasks as hold rows of it.
    """
    conf = df.sparkSession.conf
    former = conf.get(WRITERS)
    conf.set(WRITERS, "100")  # files of all years are open at once; otherwise each task would sort its rows by year first
    try:
        df.write.mode("overwrite").partitionBy(year_col).parquet(path)
    finally:
        conf.set(WRITERS, former)
