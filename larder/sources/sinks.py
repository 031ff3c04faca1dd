"""Writers for the tables and reports a run produces.

Every writer overwrites its target as a whole, so a rerun after a stop
replaces partial output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_csv(df: DataFrame, path: str) -> str:
    """Write a report table as CSV with a header row, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def stored_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as parquet, replacing earlier output, and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table as parquet, replacing earlier output.

    With ``partition_by``, columns of few values, a task keeps one file open
    for each value. Spark would otherwise sort all rows of the task first, in
    memory that grows with the table.
    """
    writer = df.write.mode("overwrite")
    if not partition_by:
        writer.parquet(path)
        return path
    with _open_files(df.sparkSession, 8):
        writer.partitionBy(*partition_by).parquet(path)
    return path


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write up to ``most`` files at once; tasks with more values sort the rows that are left."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, most)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)
