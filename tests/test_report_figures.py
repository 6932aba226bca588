"""Report arithmetic against a known set of figures, and properties of the job.

The figures are one bank's published segment summary: 10,000 customers,
2,037 churned. The test builds a cleaned table with exactly these counts on
all six dimensions at once. Churned and retained rows get each dimension's
values independently, so every marginal holds. The report must then give
these rounded rates and percentage-point gaps to the last digit.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.operators import segments
from churnkit.plans.cleaning_job import run_cleaning
from churnkit.sinks import files
from churnkit.sources import tables

# segment, value, customers, churned, churn rate, gap to the overall rate in points
FIGURES = [
    ("Geography", "France", 5014, 810, 0.1615, -4.22),
    ("Geography", "Germany", 2509, 814, 0.3244, 12.07),
    ("Geography", "Spain", 2477, 413, 0.1667, -3.7),
    ("Gender", "Female", 4543, 1139, 0.2507, 4.7),
    ("Gender", "Male", 5457, 898, 0.1646, -3.91),
    ("AgeGroup", "18–30", 1968, 148, 0.0752, -12.85),
    ("AgeGroup", "31–40", 4449, 538, 0.1209, -8.28),
    ("AgeGroup", "41–50", 2319, 788, 0.3398, 13.61),
    ("AgeGroup", "51–60", 797, 448, 0.5621, 35.84),
    ("AgeGroup", "60+", 464, 115, 0.2478, 4.41),
    ("ProductGroup", "1", 5084, 1409, 0.2771, 7.34),
    ("ProductGroup", "2", 4590, 348, 0.0758, -12.79),
    ("ProductGroup", "Three+", 326, 280, 0.8589, 65.52),
    ("ActivityStatus", "Active", 5151, 735, 0.1427, -6.1),
    ("ActivityStatus", "Inactive", 4849, 1302, 0.2685, 6.48),
    ("CreditCategory", "Excellent", 1860, 373, 0.2005, -0.32),
    ("CreditCategory", "Fair", 3350, 683, 0.2039, 0.02),
    ("CreditCategory", "Good", 2397, 451, 0.1882, -1.55),
    ("CreditCategory", "Poor", 2393, 530, 0.2215, 1.78),
]
CUSTOMERS, CHURNED = 10000, 2037


def figure_rows():
    churned = [i < CHURNED for i in range(CUSTOMERS)]
    columns = {}
    for dim in cfg.REPORT_DIMENSIONS:
        on_churned, on_retained = [], []
        for seg, value, n, c, _, _ in FIGURES:
            if seg == dim:
                on_churned += [value] * c
                on_retained += [value] * (n - c)
        on_churned += [None] * (CHURNED - len(on_churned))
        on_retained += [None] * (CUSTOMERS - CHURNED - len(on_retained))
        columns[dim] = on_churned + on_retained
    rows = []
    for i in range(CUSTOMERS):
        values = {n: None for n in cfg.CLEANED_COLUMNS}
        values.update({d: columns[d][i] for d in cfg.REPORT_DIMENSIONS})
        values["CustomerId"] = 500_000 + i
        values["Exited"] = int(churned[i])
        values["Age"] = 35 if values["AgeGroup"] is not None else None
        rows.append(tuple(values[n] for n in cfg.CLEANED_COLUMNS))
    return rows


@pytest.fixture(scope="module")
def figure_table(spark):
    return spark.createDataFrame(figure_rows(), cfg.CLEANED_DDL).repartition(5)


def test_segment_report_reproduces_the_figures(figure_table):
    got = segments.segment_summary(figure_table, cfg.REPORT_DIMENSIONS).orderBy("sort_pos")
    rows = [(r.segment, r.segment_value, r.customer_count, r.churned_count, r.churn_rate,
             r.pp_difference_from_overall) for r in got.collect()]
    assert rows == FIGURES


def test_kpis_reproduce_the_figures(figure_table):
    assert files.single_record(segments.churn_kpis(figure_table)) == {
        "customers": 10000, "churned_customers": 2037, "overall_churn_rate": 0.2037,
        "age_available_customers": 9997, "has_credit_card_included": False}


def test_report_equals_stacked_single_dimensions(figure_table):
    full = segments.segment_summary(figure_table, cfg.REPORT_DIMENSIONS).drop("sort_pos")
    stacked = None
    for dim in cfg.REPORT_DIMENSIONS:
        one = segments.segment_summary(figure_table, (dim,)).drop("sort_pos")
        stacked = one if stacked is None else stacked.unionByName(one)
    assert full.exceptAll(stacked).count() == 0 and stacked.exceptAll(full).count() == 0


def test_counts_plus_nulls_equal_the_total(figure_table):
    for r in segments.segment_null_exclusions(figure_table).collect():
        assert r.included + r.excluded == CUSTOMERS


def test_cleaning_survives_repartitioning_and_added_copies(spark, small_dir, scratch):
    customers = tables.customer_sheet(spark, small_dir)
    accounts = tables.account_sheet(spark, small_dir)
    plain = run_cleaning(spark, customers, accounts, f"{scratch}/plain/cleaned",
                         source="plain", staging=f"{scratch}/plain/staging")
    # Every row once more, as if delivered again in another export file.
    again_c = customers.unionByName(customers.withColumn("source_file", F.lit("again.xlsx")))
    again_a = accounts.unionByName(accounts.withColumn("source_file", F.lit("again.xlsx")))
    noisy = run_cleaning(spark, again_c.repartition(7), again_a.repartition(3),
                         f"{scratch}/noisy/cleaned", source="noisy",
                         staging=f"{scratch}/noisy/staging")
    a, b = plain.cleaned(spark), noisy.cleaned(spark)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert noisy.dedup_rows == plain.dedup_rows
    assert noisy.raw_rows == {s: 2 * n for s, n in plain.raw_rows.items()}
