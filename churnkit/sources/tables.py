"""Readers for the raw input tables.

Each table is one parquet dataset under a data directory. Readers select only
the columns a step needs, so Catalyst prunes the scan, and leave every other
decision (filters, partitioning) to the optimizer.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnkit.config import ACCOUNT_LAYOUT, CUSTOMER_LAYOUT
from churnkit.session import hadoop_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def customer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer sheet: eight data columns plus ``source_file``."""
    cols = list(CUSTOMER_LAYOUT.data_columns) + ["source_file"]
    return read_table(spark, data_dir, "customer_info").select(*cols)


def account_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw account sheet: seven data columns plus ``source_file``."""
    cols = list(ACCOUNT_LAYOUT.data_columns) + ["source_file"]
    return read_table(spark, data_dir, "account_info").select(*cols)


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def reference_customers(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The earlier customer file, used only to check key coverage; None when there is none."""
    try:
        return read_table(spark, data_dir, "reference_customers")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def data_version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a data file under ``path`` is added, removed or written again.

    The file system lists names, sizes and times of writing; no Spark job runs and no
    contents are read.
    """
    folder, files = hadoop_path(spark, path)
    if not files.exists(folder):
        return (path, None)
    digest, waiting = hashlib.sha256(), [folder]
    while waiting:
        for file in files.listStatus(waiting.pop()):
            said = file.toString()
            # Times of reading change without the data.
            digest.update(re.sub(r"access_time=\d+", "", said).encode())
            if "isDirectory=true" in said:
                waiting.append(file.getPath())
    return (path, digest.hexdigest())


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported workbooks as binary rows (path, modified_at, length, content)."""
    return read_table(spark, data_dir, "workbook_files")
