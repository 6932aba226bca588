"""Jobs over a directory of exported workbooks.

The workbooks are parsed once per run: ``workbook_rows`` turns every file
into typed sheet rows inside Spark tasks, and the rows are staged as parquet
in the run folder. Both sheets, the ingest report and the cleaning job then
read the staged rows, so no file is parsed twice and a lost executor does not
force a re-parse of files already staged.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.operators import segments
from churnkit.plans.cleaning_job import CleaningRun, run_audit, run_cleaning
from churnkit.session import checkpoint_root, published_dir, run_dir
from churnkit.sources import tables
from churnkit.sources.workbook import as_raw_sheet, sheet_table, workbook_rows

_STAGED: dict[tuple, str] = {}
_RUNS: dict[tuple, tuple[tuple, CleaningRun]] = {}
_LOCK = threading.Lock()


def _key(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    return (spark.sparkContext.applicationId, checkpoint_root(spark),
            *[tables.data_version(spark, tables.table_path(data_dir, n))
              for n in ("workbook_files", *names)])


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of both sheets of every workbook, parsed once for each state of the files."""
    key = _key(spark, data_dir)
    with _LOCK:
        path = _STAGED.get(key)
        if path is None:
            path = f"{run_dir(spark, 'workbook_rows')}/rows"
            workbook_rows(tables.workbook_files(spark, data_dir)).write.mode(
                "overwrite").parquet(path)
            _STAGED[key] = path
    return spark.read.parquet(path)


def workbook_customer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer_Info rows of every workbook, tagged with file and sheet row number."""
    return sheet_table(staged_rows(spark, data_dir), cfg.CUSTOMER_SHEET)


def workbook_account_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account_Info rows of every workbook, tagged with file and sheet row number."""
    return sheet_table(staged_rows(spark, data_dir), cfg.ACCOUNT_SHEET)


def workbook_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: write time, customer and account rows, distinct customers."""
    rows = staged_rows(spark, data_dir)
    is_c = F.col("sheet") == cfg.CUSTOMER_SHEET
    per_file = rows.groupBy("source_file").agg(
        F.count_if(is_c).cast("bigint").alias("customer_rows"),
        F.count_if(F.col("sheet") == cfg.ACCOUNT_SHEET).cast("bigint").alias("account_rows"),
        F.count_distinct(F.when(is_c, F.col("CustomerId"))).cast("bigint")
        .alias("distinct_customers"))
    listing = tables.workbook_files(spark, data_dir).select(
        F.col("path").alias("source_file"), "modified_at")
    return listing.join(per_file, "source_file", "left").select(
        "source_file", "modified_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("customer_rows", "account_rows", "distinct_customers")])


def workbook_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    """The cleaning job over all workbooks together; run once for each state of the input."""
    version = _key(spark, data_dir, "reference_customers")
    key = (*version[:2], data_dir)
    with _LOCK:
        known, run = _RUNS.get(key, (None, None))
    if known == version:
        return run
    rows = staged_rows(spark, data_dir)
    base = published_dir(spark, "workbook_clean_customers", data_dir)
    run = run_cleaning(
        spark, as_raw_sheet(sheet_table(rows, cfg.CUSTOMER_SHEET), cfg.CUSTOMER_SHEET),
        as_raw_sheet(sheet_table(rows, cfg.ACCOUNT_SHEET), cfg.ACCOUNT_SHEET),
        f"{base}/cleaned", source=data_dir, audit_path=f"{base}/cleaning_audit.json",
        reference=tables.reference_customers(spark, data_dir))
    with _LOCK:
        _RUNS[key] = (version, run)
    return run


def workbook_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table built from every exported workbook."""
    return workbook_run(spark, data_dir).cleaned(spark)


def workbook_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit record of the workbook cleaning run, counts over all files."""
    run = workbook_run(spark, data_dir)
    return run_audit(spark, run, tables.reference_customers(spark, data_dir))


def workbook_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment report over customers cleaned from the workbooks."""
    return segments.segment_summary(workbook_clean_customers(spark, data_dir),
                                    cfg.REPORT_DIMENSIONS)


# The export date in a workbook's file name, e.g. ``bank_export_2026-07-11.xlsx``.
EXPORT_DATE_IN_NAME = r"(\d{4})-(\d{2})-(\d{2})\.xlsx$"


def workbook_write_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: the export date in its name, its write time and the delay in whole days.

    A file written a day or more after the date in its name is ``late``; late
    files arrive out of name order, which the streaming cleaner must accept.
    The delay is taken from UTC midnight of the export date, so the session
    time zone does not shift it. Only the file listing is read, not the
    contents. A name without a real date gives null date, delay and flag.
    """
    files = tables.workbook_files(spark, data_dir).select("path", "modified_at")
    part = [F.regexp_extract("path", EXPORT_DATE_IN_NAME, i) for i in (1, 2, 3)]
    dated = F.regexp_extract("path", EXPORT_DATE_IN_NAME, 0) != ""
    start = F.try_make_timestamp(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
                             F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    delay = F.floor((F.unix_seconds("modified_at") - F.unix_seconds(start)) / F.lit(86400))
    return files.select(
        F.col("path").alias("source_file"),
        F.when(dated, F.try_to_date(F.concat_ws("-", *part))).alias("export_date"),
        "modified_at",
        F.when(dated, delay).cast("int").alias("days_after_export"),
        F.when(dated, delay >= 1).alias("late"))
