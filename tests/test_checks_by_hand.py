"""Checks and workbook reports on rows few enough to count by hand."""

from __future__ import annotations

from datetime import datetime, timezone

from churnkit import config as cfg
from churnkit.operators import checks
from churnkit.plans import reports, workbooks
from sheets_fixture import ACCOUNTS, CUSTOMERS, sheets
from xlsx_fixture import accounts_of, customers_of, workbook

CLEANED = "CustomerId long, Surname string, Age int, EstimatedSalary double, HasCrCard int, Exited int, Geography string, ActivityStatus string"
ROWS = [(1, "A", 30, 1.0, None, 1, "Germany", "Inactive"), (2, None, None, None, None, 0, "Germany", "Active"), (2, "B", 40, None, None, 0, "Spain", "Active"),
        (None, "C", 50, 2.0, None, None, None, "Active"), (None, "C", 50, 2.0, None, 1, "Spain", None)]


def passed(df):
    return {r.check: (r.observed, r.passed) for r in df.collect()}


def test_grain(spark):
    df = spark.createDataFrame(ROWS, CLEANED)
    assert tuple(checks.check_grain(df, 5).first()) == (5, 2, 1, False)
    assert tuple(checks.check_grain(df.limit(2), 2).first()) == (2, 2, 0, True)


def test_null_counts(spark):
    df = spark.createDataFrame(ROWS, CLEANED)
    assert passed(checks.check_null_counts(df, surname_nulls=1, age_nulls=1, salary_nulls=3)) == {
        "surname_nulls": ("1", True), "age_nulls": ("1", True), "salary_nulls": ("2", False), "card_all_null": ("0", True)}
    cards = spark.createDataFrame([(*ROWS[0][:4], 1, *ROWS[0][5:])], CLEANED)
    assert passed(checks.check_null_counts(cards))["card_all_null"] == ("1", False)


def test_metrics(spark):
    expected = checks.MetricExpectations(2, "0.5000", {("Geography", "Germany"): "0.5000", ("ActivityStatus", "Active"): "0.1000", ("Geography", "France"): "0.0000"})
    # Four outcomes, two of them churned; nobody is from France.
    assert passed(checks.check_metrics(spark.createDataFrame(ROWS, CLEANED), expected)) == {
        "churned": ("2", True), "overall_rate": ("0.5000", True), "Geography=Germany": ("0.5000", True),
        "ActivityStatus=Active": ("0.0000", False), "Geography=France": (None, False)}


def test_distinct_key_count(spark, scratch):
    for df, name in zip(sheets(spark, CUSTOMERS, ACCOUNTS), ("customer_info", "account_info")):
        df.write.parquet(f"{scratch}/in/{name}.parquet")
    assert {tuple(r) for r in reports.distinct_key_count(spark, f"{scratch}/in").collect()} == {
        (cfg.CUSTOMER_SHEET, 4, 4), (cfg.ACCOUNT_SHEET, 4, 4), ("cleaned", 4, 4)}


def test_workbook_reports(spark, scratch):
    written = datetime(2026, 3, 1, tzinfo=timezone.utc)
    books = [("a.xlsx", customers_of([1, 2, 3, 3]), accounts_of([1, 2, 3])), ("b.xlsx", customers_of([3, 4]), accounts_of([4])), ("c.xlsx", [], [])]
    spark.createDataFrame([(p, written, 1, bytearray(workbook(c, a))) for p, c, a in books],
                          "path string, modified_at timestamp, length long, content binary").write.parquet(f"{scratch}/in/workbook_files.parquet")
    found = {r.source_file: tuple(r)[2:] for r in workbooks.workbook_ingest_report(spark, f"{scratch}/in").collect()}
    assert found == {"a.xlsx": (4, 3, 3), "b.xlsx": (2, 1, 2), "c.xlsx": (0, 0, 0)}
    report = {(r.segment, r.segment_value): (r.customer_count, r.churned_count) for r in workbooks.workbook_segment_report(spark, f"{scratch}/in").collect()}
    # Customers 1 and 4 are from Germany, 2 from Spain and 3 from France; odd keys churned.
    assert [report["Geography", c] for c in ("France", "Germany", "Spain")] == [(1, 1), (2, 1), (1, 0)]
    audit = workbooks.workbook_cleaning_audit(spark, f"{scratch}/in").first().asDict(recursive=True)
    assert 6 in audit.values() or any(6 in v.values() for v in audit.values() if isinstance(v, dict))
