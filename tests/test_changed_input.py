"""The cleaned table follows its input, and the earlier customer file is optional."""

from __future__ import annotations

from churnkit.operators.reconcile import gate_violations
from churnkit.operators.cleaning import clean_customer_sheet
from churnkit.plans import reports, workbooks
from sheets_fixture import ACCOUNTS, CUSTOMERS, sheets
from xlsx_fixture import accounts_of, customers_of, workbook


def write_sheets(spark, folder, customers=CUSTOMERS, accounts=ACCOUNTS):
    for df, name in zip(sheets(spark, customers, accounts), ("customer_info", "account_info")):
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def ids(df):
    return sorted(r.CustomerId for r in df.select("CustomerId").collect())


def test_changed_sheets_are_cleaned_again(spark, scratch):
    folder = f"file:{scratch.removeprefix('file:')}/in"
    write_sheets(spark, folder)
    assert ids(reports.clean_customers(spark, folder)) == [101, 102, 103, 104]
    write_sheets(spark, folder, CUSTOMERS + [(105, "New", 700, "Spain", "Male", 44, 1, "1", "c.xlsx")],
                 ACCOUNTS + [(105, "1", 1, "Yes", 1, "Yes", 0, "c.xlsx")])
    assert ids(reports.clean_customers(spark, folder)) == [101, 102, 103, 104, 105]


def test_earlier_file_is_optional(spark, scratch):
    write_sheets(spark, f"{scratch}/in")
    assert reports.cleaning_audit(spark, f"{scratch}/in").first().reference_comparison_only is None
    coverage = reports.key_coverage(spark, f"{scratch}/in")
    assert coverage.count() == 0
    spark.createDataFrame([(101,), (101,), (999,)], "customer_id bigint").write.parquet(
        f"{scratch}/in/reference_customers.parquet")
    found = reports.key_coverage(spark, f"{scratch}/in")
    assert found.dtypes == coverage.dtypes and tuple(found.first()) == (3, 2, 1)


def test_changed_workbooks_are_parsed_again(spark, scratch):
    def write(keys):
        rows = [("a.xlsx", bytearray(workbook(customers_of(keys), accounts_of(keys))))]
        spark.createDataFrame(rows, "path string, content binary").write.mode("overwrite").parquet(
            f"{scratch}/in/workbook_files.parquet")

    write([1, 2, 3])
    assert ids(workbooks.workbook_clean_customers(spark, f"{scratch}/in")) == [1, 2, 3]
    write([1, 2, 3, 4])
    assert ids(workbooks.workbook_clean_customers(spark, f"{scratch}/in")) == [1, 2, 3, 4]


def test_gates_count_matched_pairs(spark):
    customers = [(1, "A", 600, "Spain", "Male", 30, t, "1", "a") for t in (1, 2, None)]
    customers += [(None, "B", 600, "Italy", "Male", 30, 1, "1", "a"), (2, "C", 600, "Italy", "Male", 30, 1, "1", "a")]
    accounts = [(1, b, 1, "Yes", t, "Yes", 3, "a") for b, t in (("1", 1), ("2", 1), ("3", None))]
    accounts += [(None, "1", 1, "Yes", 1, "Yes", 0, "a")]
    c, a = sheets(spark, customers, accounts)
    found = {r.gate: r.violations for r in gate_violations(c, a, clean_customer_sheet(c)).collect()}
    # Of key 1's nine pairs two agree. Null keys match nothing; key 2 lacks an account,
    # so its country doesn't count, and two expected countries are missing.
    assert found == {1: 1, 2: 1, 3: 3, 4: 7, 5: 2, 6: 9}
