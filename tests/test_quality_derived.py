"""The quality report whose expectations come from the run's own deduplicated sheets."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnkit.operators.checks import QUALITY_CHECKS, quality_report_derived
from churnkit.plans import reports
from churnkit.plans.cleaning_job import run_cleaning
from sheets_fixture import sheets


def _run(spark, scratch):
    c, a = sheets(spark)
    return run_cleaning(spark, c, a, f"{scratch}/cleaned", source="test",
                        staging=f"{scratch}/staging")


def _report(spark, run, cleaned=None):
    cleaned = run.cleaned(spark) if cleaned is None else cleaned
    return quality_report_derived(cleaned, run.customer_dedup(spark), run.account_dedup(spark))


def test_expectations_follow_the_sheets(spark, scratch):
    run = _run(spark, scratch)
    rows = _report(spark, run).collect()
    assert [r["check"] for r in rows] == list(QUALITY_CHECKS)
    expected = {r["check"]: r["expected"] for r in rows}
    # Worked out by hand from the four made-up customers of the fixture.
    assert expected == {
        "rows": "4", "distinct_keys": "4", "no_repeated_keys": "true",
        "geography_set": "France,Germany,Spain", "gender_set": "Female,Male",
        "exited_set": "0,1", "active_set": "0,1",
        "surname_nulls": "1", "age_nulls": "1", "salary_nulls": "2",
        "card_all_null": "true", "churned": "2", "overall_rate": "0.5000",
        "germany_rate": "0.0000", "inactive_rate": "0.0000", "active_rate": "1.0000",
        "age_group_filled": "3", "product_group_set": "1,2,Three+",
        "product_group_unpadded": "true",
    }
    assert all(r["passed"] for r in rows)


def test_a_lost_customer_fails_exactly_the_checks_it_touches(spark, scratch):
    run = _run(spark, scratch)
    lossy = run.cleaned(spark).where(F.col("CustomerId") != 101)
    failed = {r["check"] for r in _report(spark, run, lossy).collect() if not r["passed"]}
    assert failed == {"rows", "distinct_keys", "churned", "overall_rate",
                      "age_group_filled", "product_group_set"}


def test_passes_on_exports_of_other_sizes(spark, small_dir):
    rows = reports.quality_report_derived(spark, small_dir).collect()
    assert len(rows) == len(QUALITY_CHECKS)
    assert all(r["passed"] for r in rows), [r.asDict() for r in rows if not r["passed"]]
    fixed = {r["check"]: r["passed"] for r in reports.quality_report(spark, small_dir).collect()}
    # The fixed figures belong to one 10,000-row export; this table is another size.
    assert not fixed["rows"]
