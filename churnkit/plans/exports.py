"""Exports of the cleaned table and the reports, each read back to show what was written.

Every export writes under a fresh folder of the session's checkpoint
directory (a shared file system on a cluster) and returns the written result
as a DataFrame: the cleaned CSV read back with its declared or inferred types,
the summary CSV's lines, or a JSON document's text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit import config as cfg
from churnkit.operators import segments
from churnkit.plans.cleaning_job import cleaned_run, cleaned_table
from churnkit.session import run_dir
from churnkit.sinks import files

INTEGER_COLUMNS = tuple(n for n, t in cfg.CLEANED_SCHEMA if t in ("int", "bigint"))
SUMMARY_PLACES = {"churn_rate": 4, "pp_difference_from_overall": 2}


def cleaned_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as a headed CSV and read it back with the declared types."""
    path = f"{run_dir(spark, 'cleaned_csv')}/cleaned"
    files.write_csv(cleaned_table(spark, data_dir), path)
    return files.read_csv_typed(spark, path, cfg.CLEANED_DDL)


def write_summary_csv(report: DataFrame, path: str) -> None:
    """Write a segment report as one headed CSV in report order, without sort_pos."""
    cols = [(c, SUMMARY_PLACES.get(c)) for c in segments.SEGMENT_COLUMNS]
    text = files.export_columns(report, cols + [("sort_pos", None)])
    ordered = text.repartition(1).sortWithinPartitions("sort_pos").drop("sort_pos")
    ordered.write.mode("overwrite").options(**files.CSV_OPTIONS).csv(path)


def summary_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment report as one CSV file and return its lines."""
    path = f"{run_dir(spark, 'segment_summary')}/summary"
    report = segments.segment_summary(cleaned_table(spark, data_dir), cfg.REPORT_DIMENSIONS)
    write_summary_csv(report, path)
    return files.csv_lines(spark, path)


def audit_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning audit as the indented JSON document the cleaning job wrote."""
    run = cleaned_run(spark, data_dir)
    return files.read_document(spark, run.audit_path)


def kpi_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the churn KPIs as one indented JSON document and return its text."""
    path = f"{run_dir(spark, 'kpis')}/kpis.json"
    record = files.single_record(segments.churn_kpis(cleaned_table(spark, data_dir)))
    files.write_document(spark, files.json_document(record), path)
    return files.read_document(spark, path)
