"""Where jobs put the files they write when the caller gives no path.

Jobs that must write (the cleaned table, exports, staging for streams) take
explicit paths. The zero-configuration entry points place their outputs under
the session's checkpoint directory, ``spark.checkpoint.dir``, which on a
cluster is a shared, fault-tolerant folder. A local temporary folder would not
be visible to other executors, so none is ever chosen here.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint directory for one run of ``name``."""
    return f"{checkpoint_root(spark)}/churnkit/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Survives lost executors. Spark drops the files with the last reference when
    spark.cleaner.referenceTracking.cleanCheckpoints is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def published_dir(spark: SparkSession, name: str, source: str) -> str:
    """The one folder in which every run of ``name`` over ``source`` publishes."""
    return f"{checkpoint_root(spark)}/churnkit/published/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """``path`` and its file system, as Spark's own readers see them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
