"""Like-for-like rates, outreach groups and their effect, and faults by export file, each against a plain computation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from churnkit import config as cfg
from churnkit.operators.comparison import like_for_like
from churnkit.operators.outreach import STRATUM, assign_arms, outreach_effect
from churnkit.operators.rejection import FAULTS, rejection_by_file
from sheets_fixture import sheets

DOMAINS = {"Geography": ("France", "Spain", None), "Gender": ("Male", "Female"), "AgeGroup": ("18–30", "60+", None),
           "ProductGroup": ("1", "2"), "ActivityStatus": ("Active", "Inactive", None), "CreditCategory": ("Poor", "Good")}
DDL = "CustomerId long, Exited int, " + ", ".join(f"{d} string" for d in cfg.REPORT_DIMENSIONS)


def people(n, seed=1):
    draw = random.Random(seed)
    return [(i, draw.choice((0, 0, 0, 1, None)), *(draw.choice(DOMAINS[d]) for d in cfg.REPORT_DIMENSIONS)) for i in range(n)]


def test_expected_rate_is_that_of_similar_customers(spark):
    rows = [r for r in people(300) if r[1] is not None]
    want = {}
    for at, dim in enumerate(cfg.REPORT_DIMENSIONS, 2):
        alike = defaultdict(list)
        for r in rows:
            alike[r[2:at] + r[at + 1:]].append(r[1])
        for value in {r[at] for r in rows} - {None}:
            own = [r for r in rows if r[at] == value]
            expected = sum(sum(alike[r[2:at] + r[at + 1:]]) / len(alike[r[2:at] + r[at + 1:]]) for r in own) / len(own)
            rate = sum(r[1] for r in own) / len(own)
            want[dim, value] = (len(own), sum(r[1] for r in own), rate, expected, rate / expected if expected else None)
    got = {(r.segment, r.segment_value): tuple(r)[2:] for r in like_for_like(spark.createDataFrame(people(300), DDL)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_lone_segment_is_as_expected(spark):
    rows = [(1, 1, "France", "Male", "60+", "1", "Active", "Poor"), (2, 0, "Spain", "Female", "60+", "1", "Active", "Poor")]
    got = {(r.segment, r.segment_value): r.observed_to_expected for r in like_for_like(spark.createDataFrame(rows, DDL)).collect()}
    assert got["Geography", "France"] == 1 and got["Geography", "Spain"] is None


def test_arms_are_balanced_and_reproducible(spark):
    cleaned = spark.createDataFrame(people(3000), DDL)
    arms = {r.CustomerId: r for r in assign_arms(cleaned, 7).collect()}
    assert sorted(arms) == [r[0] for r in people(3000) if r[1] == 0 and r[6] == "Inactive"]
    sizes = defaultdict(Counter)
    for r in arms.values():
        sizes[tuple(r[c] for c in STRATUM)][r.arm] += 1
        sizes["all"][r.arm] += 1
    assert len(sizes) > 30
    assert all(abs(s["outreach"] - s["control"]) <= 1 for s in sizes.values())
    again = {r.CustomerId: r.arm for r in assign_arms(cleaned.repartition(7), 7).collect()}
    assert again == {k: r.arm for k, r in arms.items()}
    other = {r.CustomerId: r.arm for r in assign_arms(cleaned, 8).collect()}
    assert 0.4 < sum(other[k] == again[k] for k in other) / len(other) < 0.6
    assert assign_arms(cleaned.where("false"), 7).count() == 0


def test_outreach_effect(spark):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    day = lambda n: None if n is None else start + timedelta(days=n)
    dims = ("Spain", "Male", "60+", "1", "Inactive")
    cleaned = spark.createDataFrame([(i, 0, *dims, "Poor" if i < 4 else None) for i in range(12)], DDL)
    # Made-up assignments: (customer, arm, day assigned, day left).
    log = [(0, " Outreach", 1, None), (1, "outreach\t", 1, 9), (1, "outreach\t", 1, 9), (2, "CONTROL", 1, 5), (3, "control", 1, None),
           (4, "outreach", 1, None), (4, "control", 3, 8),   # counts in the first arm, with the later departure
           (5, "outreach", 1, None), (5, "control", 1, None),  # both arms at once
           (6, "control", 5, 2), (7, None, 1, 5), (8, "other", 1, 5), (99, "control", 1, 5), (9, "control", 1, 1)]
    rows = spark.createDataFrame([(c, a, day(t), day(left)) for c, a, t, left in log],
                                 "customer_id long, arm string, assigned_at timestamp, left_at timestamp")
    got = {(r.segment, r.segment_value): tuple(r)[2:] for r in outreach_effect(rows, cleaned).collect()}
    assert got["All", "All"] == pytest.approx((3, 3, 2 / 3, 2 / 3, 0, math.sqrt(2 * (2 / 9) / 3)))
    assert got["CreditCategory", "Poor"] == pytest.approx((2, 2, 0.5, 0.5, 0, 0.5))
    assert ("CreditCategory", None) not in got and len(got) == 7
    one_arm = outreach_effect(rows.where("customer_id = 0"), cleaned).first()
    assert tuple(one_arm)[2:] == (1, 0, 0, None, None, None)
    assert outreach_effect(rows.where("false"), cleaned).count() == 0


def test_faults_are_traced_to_every_file_of_a_customer(spark):
    customer = lambda key, name="A", country="Spain", tenure=1, file="a": (key, name, 600, country, "Male", 30, tenure, "1", file)
    account = lambda key, balance="1", tenure=1, exited=0, file="x": (key, balance, 1, "Yes", tenure, "Yes", exited, file)
    customers = [customer(1), customer(1, file="b"), customer(2), customer(2, name="B", file="b"), customer(3, file="b"),
                 customer(4, country="Italy", file="c"), customer(5, tenure=None, file="c"), customer(6, country=None, file="d"), customer(None, file="e")]
    accounts = [account(1), account(2), account(4, exited=2), account(5), account(6, tenure=1), account(7, file="y"), account(6, tenure=2, file="y")]
    got = {(r["sheet"], r.source_file): tuple(r)[2:] for r in rejection_by_file(*sheets(spark, customers, accounts)).collect()}
    assert rejection_by_file(*sheets(spark, customers, accounts)).columns[2:] == ["customers", *FAULTS, "blocked_customers"]
    c, a = cfg.CUSTOMER_SHEET, cfg.ACCOUNT_SHEET
    assert got == {(c, "a"): (2, 1, 0, 0, 0, 1), (c, "b"): (3, 1, 1, 0, 0, 2), (c, "c"): (2, 0, 0, 1, 1, 2), (c, "d"): (1, 0, 0, 1, 0, 1),
                   (c, "e"): (0, 0, 0, 0, 0, 0), (a, "x"): (5, 1, 0, 2, 1, 3), (a, "y"): (2, 1, 1, 1, 0, 2)}
