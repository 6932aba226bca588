"""The cleaning job on small raw sheets: cleaned values, and each gate rejecting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.operators.reconcile import GateError, tenure_reconcile
from churnkit.plans.cleaning_job import run_cleaning
from churnkit.plans.sheets import one_to_one_join
from churnkit.sinks.files import replace_table
from sheets_fixture import ACCOUNTS, CUSTOMERS, sheets


def run(spark, scratch, customers=CUSTOMERS, accounts=ACCOUNTS):
    c, a = sheets(spark, customers, accounts)
    return run_cleaning(spark, c, a, f"{scratch}/cleaned", source="test",
                        staging=f"{scratch}/staging")


def test_cleaned_rows(spark, scratch):
    job = run(spark, scratch)
    assert job.raw_rows == {cfg.CUSTOMER_SHEET: 5, cfg.ACCOUNT_SHEET: 5}
    assert job.dedup_rows == {cfg.CUSTOMER_SHEET: 4, cfg.ACCOUNT_SHEET: 4}
    cleaned = job.cleaned(spark)
    assert tuple(cleaned.columns) == cfg.CLEANED_COLUMNS
    rows = {r.CustomerId: r.asDict() for r in cleaned.collect()}
    assert sorted(rows) == [101, 102, 103, 104]
    first = rows[101]
    assert (first["Surname"], first["Geography"], first["Gender"]) == ("Abbott", "France", "Male")
    assert first["EstimatedSalary"] == pytest.approx(94619.74)
    assert (first["AgeGroup"], first["CreditCategory"], first["BalanceGroup"]) == \
        ("18–30", "Poor", "0")
    # The card column copies the activity column on every row, so it is quarantined.
    assert all(r["HasCrCard"] is None for r in rows.values())
    assert rows[102]["EstimatedSalary"] is None
    assert (rows[102]["CreditCategory"], rows[102]["BalanceGroup"],
            rows[102]["ProductGroup"]) == ("Fair", "50K–100K", "Three+")
    assert (rows[103]["Surname"], rows[103]["Age"], rows[103]["AgeGroup"],
            rows[103]["Balance"], rows[103]["BalanceGroup"]) == (None, None, None, None, None)
    assert rows[103]["Geography"] == "France" and rows[103]["CreditCategory"] == "Excellent"
    assert (rows[104]["AgeGroup"], rows[104]["BalanceGroup"], rows[104]["ActivityStatus"]) == \
        ("60+", "100K–150K", "Inactive")
    assert rows[104]["EstimatedSalary"] == 1000.0


def test_card_column_kept_when_it_differs(spark, scratch):
    accounts = [a if a[0] != 104 else (104, "150000", 2, "Yes", 10, "NO", 0, "b.xlsx")
                for a in ACCOUNTS]
    cleaned = run(spark, scratch, accounts=accounts).cleaned(spark)
    cards = {r.CustomerId: r.HasCrCard for r in cleaned.collect()}
    assert cards == {101: 1, 102: 0, 103: 1, 104: 1}


def edited(rows, key, index, value):
    return [r[:index] + (value,) + r[index + 1:] if r[0] == key else r for r in rows]


@pytest.mark.parametrize("gate,customers,accounts", [
    (1, CUSTOMERS + [(104, "O'Neil", 301, "Spain", "Female", 61, 10, "$ 1,000", "c.xlsx")],
     ACCOUNTS),
    (2, CUSTOMERS, ACCOUNTS + [(104, "150001", 2, "no\t", 10, "NO", 0, "c.xlsx")]),
    (3, CUSTOMERS + [(105, "Extra", 700, "Spain", "Male", 44, 1, "1", "c.xlsx")], ACCOUNTS),
    (3, CUSTOMERS, ACCOUNTS + [(106, "1", 1, "Yes", 1, "Yes", 0, "c.xlsx")]),
    (4, CUSTOMERS, edited(ACCOUNTS, 104, 4, 9)),
    (5, edited(CUSTOMERS, 104, 3, "Italy"), ACCOUNTS),
    (6, CUSTOMERS, edited(ACCOUNTS, 104, 6, 2)),
])
def test_each_gate_rejects_and_writes_nothing(spark, scratch, gate, customers, accounts):
    with pytest.raises(GateError) as err:
        run(spark, scratch, customers, accounts)
    assert err.value.gate == gate
    assert not os.path.exists(f"{scratch.removeprefix('file:')}/cleaned")


def test_audit_document_keeps_key_and_entry_order(spark, scratch):
    import json

    from churnkit.sinks.files import read_document

    c, a = sheets(spark)
    run_cleaning(spark, c, a, f"{scratch}/cleaned", source="test",
                 staging=f"{scratch}/staging", audit_path=f"{scratch}/audit.json")
    text = read_document(spark, f"{scratch}/audit.json").first()[0]
    doc = json.loads(text)
    assert list(doc) == ["source", "raw_rows", "exact_duplicates_removed", "processed_rows",
                         "unique_customer_ids", "tenure_mismatches", "missing_values",
                         "geography_values", "has_credit_card", "analysis_exclusions"]
    assert list(doc["raw_rows"]) == [cfg.CUSTOMER_SHEET, cfg.ACCOUNT_SHEET]
    assert doc["exact_duplicates_removed"] == {cfg.CUSTOMER_SHEET: 1, cfg.ACCOUNT_SHEET: 1}
    nulls = list(doc["missing_values"])
    assert nulls == [col for col in cfg.CLEANED_COLUMNS if col in nulls]
    assert doc["missing_values"]["HasCrCard"] == 4
    assert doc["geography_values"] == ["France", "Germany", "Spain"]
    assert doc["analysis_exclusions"]["AgeGroup"] == "1 records lack age."
    assert text.startswith("{\n  \"source\": \"test\",") and not text.endswith("\n")


def test_runs_replace_one_published_table(spark, scratch):
    target = f"{scratch}/out"

    def published(customers, accounts, audit=f"{scratch}/audit.json"):
        c, a = sheets(spark, customers, accounts)
        return run_cleaning(spark, c, a, target, source="test", audit_path=audit)

    first = published(CUSTOMERS, ACCOUNTS)
    more = [(105, "New", 700, "Spain", "Male", 44, 1, "1", "c.xlsx")], [(105, "1", 1, "Yes", 1, "Yes", 0, "c.xlsx")]
    second = published(CUSTOMERS + more[0], ACCOUNTS + more[1])
    assert first.cleaned_path == second.cleaned_path
    folder = scratch.removeprefix("file:")
    assert [f for f in os.listdir(f"{folder}/out") if not f.startswith((".", "_"))] == ["table=current"]
    assert spark.read.parquet(second.cleaned_path).count() == 5
    audit = open(f"{folder}/audit.json").read()
    with pytest.raises(GateError):
        published(CUSTOMERS, ACCOUNTS + more[1])
    assert spark.read.parquet(second.cleaned_path).count() == 5
    assert open(f"{folder}/audit.json").read() == audit


def test_failed_write_leaves_the_published_table(spark, scratch):
    path = replace_table(spark.range(5), f"{scratch}/out")
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(100).select(F.when(F.col("id") == 77, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), f"{scratch}/out")
    assert spark.read.parquet(path).columns == ["id"]
    assert spark.read.parquet(path).count() == 5


def test_one_to_one_join_refuses_repeated_keys(spark, scratch):
    def joined(customers, accounts):
        folder = f"{scratch}/{len(customers)}-{len(accounts)}"
        for df, name in zip(sheets(spark, customers, accounts), ("customer_info", "account_info")):
            df.write.parquet(f"{folder}/{name}.parquet")
        return one_to_one_join(spark, folder)

    rows = {r.customer_id: r for r in joined(CUSTOMERS, ACCOUNTS).collect()}
    assert sorted(rows) == [101, 102, 103, 104]
    assert (rows[102].surname, rows[102].tenure, rows[102].balance, rows[102].exited) == ("Zoë-Ann", 5, "€50,000.01", 0)
    with pytest.raises(GateError, match="customer_unique_key"):
        joined([*CUSTOMERS, (104, "Other", 300, "Spain", "Female", 61, 10, "1", "c")], ACCOUNTS)
    with pytest.raises(GateError, match="account_unique_key"):
        joined(CUSTOMERS, [*ACCOUNTS, (104, "1", 2, "no", 10, "NO", 0, "c")])


def test_disagreeing_tenures_count_their_pairs(spark):
    customers = [(1, "A", 600, "Spain", "Male", 30, t, "1", "a") for t in (1, 1, 2, None)] + [(None, "B", 1, "Spain", "Male", 30, 1, "1", "a")]
    accounts = [(1, b, 1, "Yes", t, "Yes", 0, "a") for b, t in (("1", 1), ("2", 1), ("3", None))] + [(None, "1", 1, "Yes", 2, "Yes", 0, "a")]
    found = sorted((tuple(r) for r in tenure_reconcile(*sheets(spark, customers, accounts)).collect()), key=str)
    # Of key 1's twelve pairs four agree; null keys match nothing.
    assert found == sorted([(1, 1, None, 2), (1, 2, 1, 2), (1, 2, None, 1), (1, None, 1, 2), (1, None, None, 1)], key=str)
