"""Each query against its reference SQL, run by DuckDB over the same parquet tables.

Queries over the cleaned table are compared on data the cleaning job accepts;
the sheet-level steps before the gates are compared on the odd tables too,
which hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from churnkit.plans import reference_sql as sql
from churnkit.plans import exports, reports, sheets, workbooks

# Steps before the cleaning gates: they must match on any input.
SHEET_LEVEL = {
    "customer_exact_dedup": (sheets.customer_exact_dedup, sql.DEDUPLICATED_CUSTOMERS_SQL),
    "account_exact_dedup": (sheets.account_exact_dedup, sql.DEDUPLICATED_ACCOUNTS_SQL),
    "missing_tokens_to_null": (sheets.missing_tokens_to_null, sql.CUSTOMERS_TOKENS_NULLED_SQL),
    "clean_salary": (sheets.clean_salary, sql.PARSED_SALARIES_SQL),
    "clean_balance": (sheets.clean_balance, sql.PARSED_BALANCES_SQL),
    "canonical_geography": (sheets.canonical_geography, sql.CANONICAL_COUNTRIES_SQL),
    "strip_surname": (sheets.strip_surname, sql.STRIPPED_SURNAMES_SQL),
    "title_case_gender": (sheets.title_case_gender, sql.TITLE_CASED_GENDERS_SQL),
    "yes_no_activity": (sheets.yes_no_activity, sql.ACTIVITY_FLAGS_SQL),
    "credit_band": (sheets.credit_band, sql.CREDIT_CATEGORIES_SQL),
    "product_group": (sheets.product_group, sql.PRODUCT_GROUPS_SQL),
    "balance_band": (sheets.balance_band, sql.BALANCE_GROUPS_SQL),
    "activity_label": (sheets.activity_label, sql.ACTIVITY_LABELS_SQL),
    "check_unique_key": (sheets.check_unique_key, sql.REPEATED_KEYS_SQL),
    "key_set_difference": (sheets.key_set_difference, sql.UNMATCHED_KEYS_SQL),
    "check_exited_values": (sheets.check_exited_values, sql.UNEXPECTED_OUTCOMES_SQL),
    "card_copy_flag": (sheets.card_copy_flag, sql.CARD_COPY_DECISION_SQL),
    "exact_duplicate_groups": (sheets.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS_SQL),
    "customer_sheet_clean": (sheets.customer_sheet_clean, sql.CLEANED_CUSTOMER_SHEET_SQL),
    "account_sheet_clean": (sheets.account_sheet_clean, sql.CLEANED_ACCOUNT_SHEET_SQL),
    "quarantine_card_column": (sheets.quarantine_card_column, sql.QUARANTINED_CARDS_SQL),
    "tenure_reconcile": (sheets.tenure_reconcile, sql.TENURE_DISAGREEMENTS_SQL),
    "cleaning_gates": (sheets.cleaning_gates, sql.CLEANING_GATES_SQL),
    "workbook_write_delay": (workbooks.workbook_write_delay, sql.WORKBOOK_WRITE_DELAY_SQL),
}

# Queries over the cleaned table.
CLEANED_LEVEL = {
    "one_to_one_join": (sheets.one_to_one_join, sql.RAW_JOIN_SQL),
    "row_accounting": (sheets.row_accounting, sql.ROW_ACCOUNTING_SQL),
    "clean_customers": (reports.clean_customers, sql.CLEANED_CUSTOMERS_SQL),
    "segment_report": (reports.segment_report, sql.SEGMENT_REPORT_SQL),
    "segment_rows_by_dimension": (reports.segment_rows_by_dimension,
                                  sql.CREDIT_AND_GEOGRAPHY_SEGMENTS_SQL),
    "churn_kpis": (reports.churn_kpis, sql.CHURN_KPIS_SQL),
    "overall_rate": (reports.overall_rate, sql.OVERALL_RATE_SQL),
    "derived_field_counts": (reports.derived_field_counts, sql.DERIVED_FIELD_COUNTS_SQL),
    "dashboard_tables": (reports.dashboard_tables, sql.DASHBOARD_VIEWS_SQL),
    "female_dashboard_slice": (reports.female_dashboard_slice, sql.FEMALE_DASHBOARD_VIEWS_SQL),
    "rate_by_activity_status": (reports.rate_by_activity_status,
                                sql.single_view_sql("ActivityStatus")),
    "rate_by_age_group": (reports.rate_by_age_group, sql.single_view_sql("AgeGroup")),
    "rate_by_credit_category": (reports.rate_by_credit_category,
                                sql.single_view_sql("CreditCategory")),
    "rate_by_geography": (reports.rate_by_geography, sql.single_view_sql("Geography")),
    "rate_by_product_group": (reports.rate_by_product_group,
                              sql.single_view_sql("ProductGroup")),
    "key_coverage": (reports.key_coverage, sql.KEY_COVERAGE_SQL),
    "coverage_gaps": (reports.coverage_gaps, sql.COVERAGE_GAPS_SQL),
    "distinct_key_count": (reports.distinct_key_count, sql.DISTINCT_KEY_COUNTS_SQL),
    "segment_null_exclusions": (reports.segment_null_exclusions,
                                sql.SEGMENT_NULL_EXCLUSIONS_SQL),
    "exclusion_notes": (reports.exclusion_notes, sql.EXCLUSION_NOTES_SQL),
    "gender_filter_members": (reports.gender_filter_members, sql.GENDER_FILTER_MEMBERS_SQL),
    "null_profile": (reports.null_profile, sql.NULL_PROFILE_SQL),
    "geography_summary": (reports.geography_summary, sql.GEOGRAPHY_SUMMARY_SQL),
    "balance_group_summary": (reports.balance_group_summary, sql.BALANCE_GROUP_SUMMARY_SQL),
    "geography_domain": (reports.geography_domain, sql.GEOGRAPHY_DOMAIN_SQL),
    "check_geography_domain": (reports.check_geography_domain,
                               sql.GEOGRAPHY_DOMAIN_DIFFERENCE_SQL),
    "check_no_padding": (reports.check_no_padding, sql.PADDED_LABELS_SQL),
    "percent_labels": (reports.percent_labels, sql.DASHBOARD_PERCENT_LABELS_SQL),
    "check_grain": (reports.check_grain, sql.grain_sql()),
    "check_null_counts": (reports.check_null_counts, sql.null_counts_sql()),
    "check_metrics": (reports.check_metrics, sql.metrics_sql()),
    "check_category_sets": (reports.check_category_sets, sql.CATEGORY_SETS_SQL),
    "quality_report": (reports.quality_report, sql.quality_sql()),
    "quality_report_derived": (reports.quality_report_derived, sql.quality_derived_sql()),
    "cleaned_csv_roundtrip": (exports.cleaned_csv_roundtrip, sql.CLEANED_CUSTOMERS_SQL),
    "summary_csv_export": (exports.summary_csv_export, sql.SUMMARY_CSV_LINES_SQL),
    "kpi_json_export": (exports.kpi_json_export, sql.KPI_DOCUMENT_SQL),
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS "
                        f"SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def normal(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    return value


def as_bag(rows) -> list:
    out = [tuple(normal(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def compare(spark, data_dir, fn, query_sql):
    got = fn(spark, data_dir)
    want = duck(data_dir).execute(query_sql)
    assert got.columns == [d[0] for d in want.description]
    assert as_bag(got.collect()) == as_bag(want.fetchall())


@pytest.mark.parametrize("name", sorted(SHEET_LEVEL))
def test_sheet_steps_match_sql(spark, small_dir, name):
    compare(spark, small_dir, *SHEET_LEVEL[name])


@pytest.mark.parametrize("name", sorted(SHEET_LEVEL))
def test_sheet_steps_match_sql_on_odd_rows(spark, odd_dir, name):
    compare(spark, odd_dir, *SHEET_LEVEL[name])


@pytest.mark.parametrize("name", sorted(CLEANED_LEVEL))
def test_cleaned_queries_match_sql(spark, small_dir, name):
    compare(spark, small_dir, *CLEANED_LEVEL[name])
