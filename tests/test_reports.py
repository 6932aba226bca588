"""Reports over a small cleaned table, checked against brute-force Python."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest

from churnkit import config as cfg
from churnkit.operators import checks, segments
from churnkit.sinks import files


def cleaned_rows():
    """Twelve made-up customers with nulls in several dimensions."""
    geos = ["France", "Germany", "Spain", None]
    genders = ["Male", "Female", None]
    ages = ["18–30", "31–40", "41–50", "51–60", "60+", None]
    credit = ["Poor", "Fair", "Good", "Excellent"]
    rows = []
    for i in range(12):
        rows.append((1000 + i, f"Name{i}", 500 + i, geos[i % 4], genders[i % 3], 20 + i, i % 10,
                     float(i * 1000), 1 + i % 4, None, i % 2, float(i), int(i % 3 == 0),
                     ages[i % 6], "0", credit[i % 4], ["Inactive", "Active"][i % 2],
                     ["1", "2", "Three+"][i % 3]))
    return rows


@pytest.fixture
def cleaned(spark):
    return spark.createDataFrame(cleaned_rows(), cfg.CLEANED_DDL)


def brute_segments(rows):
    cols = cfg.CLEANED_COLUMNS
    ys = [r[cols.index("Exited")] for r in rows]
    overall = sum(ys) / len(ys)
    out = []
    for d in cfg.REPORT_DIMENSIONS:
        groups = defaultdict(list)
        for r in rows:
            v = r[cols.index(d)]
            if v is not None:
                groups[v].append(r[cols.index("Exited")])
        for v in sorted(groups):
            g = groups[v]
            rate = float(np.round(sum(g) / len(g), 4))
            gap = float(np.round((rate - overall) * 100, 2))
            out.append((d, v, len(g), sum(g), rate, gap))
    return out


def test_segment_summary_matches_brute_force(cleaned):
    got = segments.segment_summary(cleaned, cfg.REPORT_DIMENSIONS).orderBy("sort_pos")
    rows = [(r.segment, r.segment_value, r.customer_count, r.churned_count,
             r.churn_rate, r.pp_difference_from_overall) for r in got.collect()]
    assert rows == brute_segments(cleaned_rows())


def test_kpis(cleaned):
    record = files.single_record(segments.churn_kpis(cleaned))
    assert record["customers"] == 12
    assert record["churned_customers"] == 4
    assert record["overall_churn_rate"] == round(4 / 12, 4)
    assert record["age_available_customers"] == 12
    assert record["has_credit_card_included"] is False
    doc = json.loads(files.json_document(record))
    assert doc == record


def test_dashboard_views_keep_null_members_and_order(cleaned):
    views = segments.rate_views(cleaned).collect()
    ages = [r.member for r in sorted((r for r in views if r.view == "AgeGroup"),
                                     key=lambda r: r.sort_pos)]
    assert ages[:5] == list(cfg.AGE_LABELS) and ages[5] is None
    credit = sorted((r for r in views if r.view == "CreditCategory"), key=lambda r: r.sort_pos)
    rates = [r.churn_rate for r in credit]
    assert rates == sorted(rates, reverse=True)
    for r in views:
        assert r.rate_label == f"{float(np.round(r.churn_rate * 100, 1)):.1f}%"


def test_female_filter(cleaned):
    views = segments.rate_views(cleaned, genders=["Female"]).collect()
    assert sum(r.customers for r in views if r.view == "Geography") == 4


def test_null_profile_lists_only_columns_with_nulls(cleaned):
    got = {r.column: r.nulls for r in checks.null_profile(cleaned).collect()}
    assert got == {"Geography": 3, "Gender": 4, "HasCrCard": 12, "AgeGroup": 2}


def test_no_padding_finds_padded_labels(spark):
    rows = cleaned_rows()
    rows[0] = rows[0][:1] + (" Name0",) + rows[0][2:]
    bad = checks.check_no_padding(spark.createDataFrame(rows, cfg.CLEANED_DDL)).collect()
    assert [(r.column, r.value) for r in bad] == [("Surname", " Name0")]
