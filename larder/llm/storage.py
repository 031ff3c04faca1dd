"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import run_dir


def stored(df: DataFrame, name: str, compression: str = "snappy", **options: object) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    Cuts the lineage, so later steps neither repeat the work nor depend on the
    executors that did it. The folder stays for the cluster's own clean-up of
    its checkpoint folder. ``options`` are those of Spark's Parquet writer.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, name: str, most_rows: int = 100_000) -> DataFrame:
    """``df``, stored, for a join with a large table: broadcast up to ``most_rows`` narrow rows, else shuffled."""
    table = stored(df, name)
    return F.broadcast(table) if table.count() <= most_rows else table


def write_bytes(path: str, data: bytes) -> None:
    """Write a plain file from a task, under its name only once complete, so a lost or repeated task does no harm.

    ``path`` is a path or address of any file system that pyarrow can open.
    """
    files, place = fs.FileSystem.from_uri(path)
    unfinished = f"{place}.{uuid.uuid4().hex}"
    files.create_dir(place.rpartition("/")[0], recursive=True)
    with files.open_output_stream(unfinished) as out:
        out.write(data)
    files.move(unfinished, place)
