"""One customer holding a third of all rows: copies collapse, conflicts stay bounded."""

from __future__ import annotations

import re

import pytest

from churnkit import config as cfg
from churnkit.operators import reconcile
from churnkit.operators.dedup import exact_dedup
from churnkit.operators.reconcile import GateError
from churnkit.plans.cleaning_job import prepared_accounts, prepared_customers, run_cleaning
from sheets_fixture import ACCOUNT_DDL, CUSTOMER_DDL

HOT = 90000001
GEOS = ("France", "Germany", "Spain")


def sheets(spark, hot_copies, conflicting=False, spread=True):
    customers, accounts = [], []
    for k in range(1, 2001):
        customers.append((k, f"Name{k}", 600, GEOS[k % 3], "Male", 40, k % 11, "1,000", "a"))
        accounts.append((k, "0", 1, "Yes", k % 11, "Yes", 0, "a"))
    for i in range(hot_copies):
        tenure = i % 11 if conflicting else 3
        customers.append((HOT, "Hot", 700, "Spain", "Female", 50, tenure,
                          "-€999,999", f"f{i % 12}"))
    accounts.append((HOT, "10", 2, "No", 3, "No", 1, "a"))
    c = spark.createDataFrame(customers, CUSTOMER_DDL)
    return (c.repartition(8) if spread else c), spark.createDataFrame(accounts, ACCOUNT_DDL)


def test_exact_copies_of_a_hot_customer_collapse(spark, scratch):
    customers, accounts = sheets(spark, hot_copies=1000)
    run = run_cleaning(spark, customers, accounts, f"{scratch}/cleaned", source="test",
                       staging=f"{scratch}/staging")
    assert run.raw_rows[cfg.CUSTOMER_SHEET] == 3000
    assert run.dedup_rows[cfg.CUSTOMER_SHEET] == 2001
    hot = run.cleaned(spark).where(f"CustomerId = {HOT}").collect()
    assert len(hot) == 1 and hot[0].EstimatedSalary is None


def test_conflicting_hot_copies_fail_once_and_stay_bounded(spark, scratch):
    customers, accounts = sheets(spark, hot_copies=1000, conflicting=True)
    with pytest.raises(GateError) as err:
        run_cleaning(spark, customers, accounts, f"{scratch}/cleaned", source="test",
                     staging=f"{scratch}/staging")
    assert (err.value.gate, err.value.violations) == (1, 1)
    c, a = prepared_customers(customers), prepared_accounts(accounts)
    disagreements = reconcile.tenure_reconcile(c, a).collect()
    # One row per distinct disagreeing pair: ten tenures differ from the account's 3.
    assert sorted(r.tenure_customer for r in disagreements) == [t for t in range(11) if t != 3]


def test_dedup_combines_copies_before_the_shuffle(spark, capsys):
    customers, _ = sheets(spark, hot_copies=10, spread=False)
    capsys.readouterr()
    exact_dedup(customers, cfg.CUSTOMER_LAYOUT.data_columns).explain("formatted")
    text = capsys.readouterr().out
    nodes = re.findall(r"^\(\d+\) (\w+)", text, flags=re.M)
    first_exchange = nodes.index("Exchange")
    assert "HashAggregate" in nodes[:first_exchange]
