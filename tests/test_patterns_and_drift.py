"""The pattern search against all combinations, and summaries of export files against all values."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, product

import pytest

from churnkit.operators.drift import ACCOUNT_FIELDS, CUSTOMER_FIELDS, drift, sheet_summaries
from churnkit.operators.patterns import standout_patterns
from churnkit.plans.sheets import export_drift, summarise_exports
from sheets_fixture import sheets

TRAITS = ("Geography", "Gender", "Tenure")


def plain_patterns(rows, share, gain):
    """Every pattern there is, compared with every broader one."""
    rows = [r for r in rows if r[3] is not None]
    domains = [[None, *sorted({r[k] for r in rows} - {None})] for k in range(3)]
    rate = {}
    for p in product(*domains):
        held = [r[3] for r in rows if all(v is None or r[k] == v for k, v in enumerate(p))]
        if held:
            rate[p] = len(held), sum(held), Fraction(sum(held), len(held))
    out = {}
    for p, (n, churned, own) in rate.items():
        setting = [k for k in range(3) if p[k] is not None]
        broader = [rate[tuple(p[k] if k in some else None for k in range(3))][2] for size in range(len(setting)) for some in combinations(setting, size)]
        if setting and n >= share * len(rows) and all(own - b > gain for b in broader):
            out[p] = (n, churned, float(own), float(max(broader)))
    return out


@pytest.mark.parametrize("share,gain", [("0.01", "0.05"), ("0.1", "0"), ("0", "0.1")])
def test_patterns_equal_a_full_search(spark, share, gain):
    draw = random.Random(share + gain)
    rows = [(draw.choice(("France", "Spain", None)), draw.choice(("Male", "Female")), draw.choice((1, 2, 3, None))) for _ in range(400)]
    rows = [(*r, None if draw.random() < 0.05 else int(draw.random() < 0.2 + 0.3 * (r[0] == "Spain" and r[2] == 2) + 0.1 * (r[1] == "Male"))) for r in rows]
    df = spark.createDataFrame(rows, "Geography string, Gender string, Tenure int, Exited int")
    got = standout_patterns(df, TRAITS, share, gain)
    assert got.schema["Tenure"].dataType.simpleString() == "int"
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    want = plain_patterns(rows, Fraction(share), Fraction(gain))
    assert want and found.keys() == want.keys()
    assert all(found[p] == pytest.approx(want[p]) for p in want)


def test_limits_are_exact(spark):
    # Of 20 customers 5 churn (25 %); among the 10 in Spain 3 do (30 %), exactly 5 points more.
    rows = [("Spain", int(i < 3)) for i in range(10)] + [("France", int(i < 2)) for i in range(10)]
    df = spark.createDataFrame(rows, "Geography string, Exited int")
    assert standout_patterns(df, ("Geography",), "0.5", "0.05").count() == 0
    assert standout_patterns(df, ("Geography",), "0.5", "0.0499").count() == 1
    assert standout_patterns(df.where("false"), ("Geography",)).count() == 0


def customer(key, file, score, salary="1", name="A"):
    return key, name, score, "Spain", "Male", 30, 1, salary, file


def account(key, file, balance):
    return key, balance, 1, "Yes", 1, "Yes", 0, file


def test_shift_and_median_are_within_their_bounds(spark):
    draw = random.Random(8)
    customers, key = [], 0
    for file, n, low, high in (("a", 3000, 300, 850), ("b", 1500, 300, 850), ("c", 700, 500, 900), ("d", 5, 1, 3), ("e", 1, 600, 600)):
        for _ in range(n):
            key += 1
            customers.append(customer(key, file, None if draw.random() < 0.01 else draw.randint(low, high), f"€{draw.gauss(50, 20):.2f}"))
    customers += customers[:50] + [customer(1, "f", None)]
    found = {(r.source_file, r.field): r for r in drift(sheet_summaries(*sheets(spark, customers, []))).collect()}
    assert len(found) == 6 * len(CUSTOMER_FIELDS)
    scores = {f: [r[2] for r in dict.fromkeys(customers) if r[8] == f and r[2] is not None] for f in "abcdef"}
    for file, own in scores.items():
        r = found[file, "credit_score"]
        others = [x for f, values in scores.items() if f != file for x in values]
        assert (r.value_count, r.missing_count) == (len(own), len([c for c in dict.fromkeys(customers) if c[8] == file]) - len(own))
        if not own:
            assert r.median is None and r.shift is None
            continue
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        want = max(abs(share(own, x) - share(others, x)) for x in {*own, *others})
        assert abs(r.shift - want) <= 0.005
        assert sum(v <= r.median for v in own) >= 0.495 * len(own) and sum(v >= r.median for v in own) >= 0.495 * len(own)


def test_new_files_are_compared_without_reading_old_ones(spark, scratch):
    def write(customers, accounts):
        for df, name in zip(sheets(spark, customers, accounts), ("customer_info", "account_info")):
            df.write.mode("overwrite").parquet(f"{scratch}/in/{name}.parquet")

    write([customer(i, "old", i) for i in range(100)], [account(i, "old", str(i)) for i in range(100)])
    alone = {r.field: r for r in export_drift(spark, f"{scratch}/in").collect()}
    assert len(alone) == len(CUSTOMER_FIELDS) + len(ACCOUNT_FIELDS) and all(r.shift is None for r in alone.values())
    summarise_exports(spark, f"{scratch}/in", f"{scratch}/kept")
    # The old file's rows are gone from the input; its balances were in another unit than the new ones.
    write([customer(i, "new", i) for i in range(100)], [account(i, "new", f"{1000 + i}") for i in range(100)])
    both = drift(summarise_exports(spark, f"{scratch}/in", f"{scratch}/kept", only_new=True)).collect()
    shifts = {(r.source_file, r.field): r.shift for r in both}
    assert len(shifts) == 2 * len(alone)
    assert shifts["new", "balance"] == shifts["old", "balance"] == pytest.approx(1)
    assert shifts["new", "credit_score"] == pytest.approx(0)
