"""What the corpus operators share: cutting lineage and reading a text column."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.session import checkpointed, run_dir


#: Tables up to this size are sent whole to every worker when they are joined.
BROADCAST_BYTES = 32 << 20


def looked_up(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, for joins that look its rows up: sent to all workers if it is measured to be small, shuffled otherwise."""
    rows = checkpointed(df)
    size = rows.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet below the checkpoint folder, which takes much less disk than a checkpoint."""
    path = run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str) -> Column:
    """The column's UTF-8 bytes, which need no decoding in Python workers."""
    return F.col(column).cast("binary")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller Arrow batches, which bounds what a task holds in Python."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def arrow_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it, for tasks that read or write files themselves."""
    for hadoop, arrow in (("s3a://", "s3://"), ("file:///", "/")):
        if folder.startswith(hadoop):
            folder = arrow + folder.removeprefix(hadoop)
    return fs.FileSystem.from_uri(folder.removeprefix("file:"))
