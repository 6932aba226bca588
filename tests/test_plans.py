"""Physical plans: built-in expressions only, and the flagship report scans once."""

from __future__ import annotations

import re

from churnkit import config as cfg
from churnkit.operators import segments
from churnkit.plans import reports, sheets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow", "MapInArrow")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_cleaning_and_reports_stay_in_the_jvm(spark, small_dir, capsys):
    for df in (reports.clean_customers(spark, small_dir),
               sheets.customer_sheet_clean(spark, small_dir),
               sheets.account_sheet_clean(spark, small_dir),
               sheets.cleaning_gates(spark, small_dir),
               reports.segment_report(spark, small_dir),
               reports.dashboard_tables(spark, small_dir),
               reports.quality_report(spark, small_dir)):
        text = plan_text(df, capsys)
        assert not [n for n in PYTHON_NODES if n in text]


def test_segment_report_scans_once_and_prunes_columns(spark, small_dir, capsys):
    cleaned = reports.clean_customers(spark, small_dir)
    text = plan_text(segments.segment_summary(cleaned, cfg.REPORT_DIMENSIONS), capsys)
    scans = [ln for ln in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", ln)]
    assert len(scans) == 1
    assert "Expand" in text
    read = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")]
    assert len(read) == 1
    for col in ("Surname", "Balance", "EstimatedSalary", "CustomerId"):
        assert f"{col}:" not in read[0]
