"""Reports over the cleaned table: audit, KPIs, segment summaries, checks, dashboards.

Each function takes ``(spark, data_dir)``. The cleaned table is produced by
the cleaning job once per session and input (``cleaning_job.cleaned_run``) and
read back from its written files, so every report below scans parquet with
column pruning and never recomputes the cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions.bands import right_closed_band
from churnkit.functions.numbers import percent_label
from churnkit.operators import audit, checks, comparison, outreach, patterns, persons, segments
from churnkit.plans.cleaning_job import cleaned_run, cleaned_table, run_audit
from churnkit.session import published_dir
from churnkit.sources import tables


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated row per customer with cleaned values and derived bands.

    Runs the cleaning job (gates, table write and audit write) if this session
    has not run it for these inputs; raises ``GateError`` on a rejected input.
    """
    return cleaned_table(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit record of the cleaning run, with coverage against the earlier file."""
    run = cleaned_run(spark, data_dir)
    return run_audit(spark, run, tables.reference_customers(spark, data_dir))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per value of the six report dimensions, gaps to the overall rate, ordered."""
    return segments.segment_summary(cleaned_table(spark, data_dir), cfg.REPORT_DIMENSIONS)


def segment_rows_by_dimension(spark: SparkSession, data_dir: str,
                              dims: Sequence[str] = ("CreditCategory", "Geography")
                              ) -> DataFrame:
    """The segment report for a caller-chosen list of dimensions, stacked in list order."""
    return segments.segment_summary(cleaned_table(spark, data_dir), dims)


def geography_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment report's rows for the Geography dimension alone."""
    return segments.segment_summary(cleaned_table(spark, data_dir), ("Geography",),
                                    with_sort_pos=False)


def balance_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per balance band, a derived field left out of the default report."""
    return segments.segment_summary(cleaned_table(spark, data_dir), ("BalanceGroup",),
                                    with_sort_pos=False)


def overall_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unrounded overall churn rate with its outcome count and churned total."""
    return segments.overall_rate(cleaned_table(spark, data_dir))


def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers, rounded rate, customers with an age, card flag."""
    return segments.churn_kpis(cleaned_table(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every cleaned column that has nulls, with its position."""
    return checks.null_profile(cleaned_table(spark, data_dir))


def geography_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct countries after cleaning and whether they are the expected three."""
    return checks.geography_domain(cleaned_table(spark, data_dir))


def exclusion_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit's notes on fields excluded from analysis."""
    return audit.exclusion_notes(cleaned_table(spark, data_dir))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and shared keys of the earlier customer file; no row without one."""
    earlier = tables.reference_customers(spark, data_dir)
    if earlier is None:
        return spark.createDataFrame(
            [], "reference_rows bigint, reference_unique_customer_ids bigint, "
                "shared_customer_ids bigint")
    return audit.key_coverage(cleaned_table(spark, data_dir), earlier)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by only one of the cleaned table and the earlier customer file; no row without one."""
    earlier = tables.reference_customers(spark, data_dir)
    if earlier is None:
        return spark.createDataFrame(
            [], "customer_id bigint, only_in string, reference_rows bigint")
    return audit.coverage_gaps(cleaned_table(spark, data_dir), earlier)


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct keys of each deduplicated sheet and of the cleaned table."""
    run = cleaned_run(spark, data_dir)
    parts = [(cfg.CUSTOMER_SHEET, run.customer_dedup(spark), cfg.KEY),
             (cfg.ACCOUNT_SHEET, run.account_dedup(spark), cfg.KEY),
             ("cleaned", run.cleaned(spark), "CustomerId")]
    out = None
    for name, df, key in parts:
        row = df.agg(F.lit(name).alias("input"),
                     F.count(F.lit(1)).cast("bigint").alias("rows"),
                     F.count_distinct(F.col(key)).cast("bigint").alias("distinct_keys"))
        out = row if out is None else out.unionByName(row)
    return out


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct age of the cleaned table and its age group."""
    return (cleaned_table(spark, data_dir).select("Age").distinct()
            .withColumn("AgeGroup", right_closed_band(F.col("Age"), cfg.AGE_EDGES,
                                                      cfg.AGE_LABELS)))


def derived_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per label of each derived field, missing labels included."""
    return segments.derived_field_counts(cleaned_table(spark, data_dir))


def segment_null_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report dimension: customers covered, customers left out for a null, values."""
    return segments.segment_null_exclusions(cleaned_table(spark, data_dir))


def check_geography_domain(spark: SparkSession, data_dir: str,
                           ignore_nulls: bool = True) -> DataFrame:
    """Countries outside the expected set, and expected countries that are missing."""
    from churnkit.operators.reconcile import geography_domain_difference

    return geography_domain_difference(cleaned_table(spark, data_dir),
                                       ignore_nulls=ignore_nulls)


def check_grain(spark: SparkSession, data_dir: str, expected_rows: int = 10000) -> DataFrame:
    """Row count, distinct keys and repeated keys against the expected customer count."""
    return checks.check_grain(cleaned_table(spark, data_dir), expected_rows)


def check_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intended missing values: surname, age and salary nulls; an all-null card column."""
    return checks.check_null_counts(cleaned_table(spark, data_dir))


def check_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn total, overall rate and named group rates against expected values."""
    return checks.check_metrics(cleaned_table(spark, data_dir))


def check_no_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned label values that start or end with white space."""
    return checks.check_no_padding(cleaned_table(spark, data_dir))


def check_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value sets of the category columns against their expected sets."""
    return checks.check_category_sets(cleaned_table(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nineteen data-quality assertions, one pass/fail row each."""
    return checks.quality_report(cleaned_table(spark, data_dir))


def quality_report_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nineteen assertions against expectations taken from the deduplicated sheets.

    Unlike ``quality_report``, whose expected figures belong to one export,
    this compares the published table with counts, nulls and rates of the
    run's own staged sheets, so it can pass on an export of any size.
    """
    run = cleaned_run(spark, data_dir)
    return checks.quality_report_derived(run.cleaned(spark), run.customer_dedup(spark),
                                         run.account_dedup(spark))


def dashboard_tables(spark: SparkSession, data_dir: str,
                     genders: Sequence[str] | None = None) -> DataFrame:
    """The five dashboard views under one gender filter (None: all rows)."""
    return segments.rate_views(cleaned_table(spark, data_dir), genders=genders)


def female_dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dashboard views with the gender filter set to Female only."""
    return dashboard_tables(spark, data_dir, genders=["Female"])


def _one_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    views = tuple(v for v in cfg.DASHBOARD_VIEWS if v[0] == view)
    return (segments.rate_views(cleaned_table(spark, data_dir), views=views)
            .drop("view"))


def rate_by_activity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: average churn by activity status."""
    return _one_view(spark, data_dir, "ActivityStatus")


def rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: average churn by age group, youngest first."""
    return _one_view(spark, data_dir, "AgeGroup")


def rate_by_credit_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: average churn by credit category, highest rate first."""
    return _one_view(spark, data_dir, "CreditCategory")


def rate_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: average churn by country."""
    return _one_view(spark, data_dir, "Geography")


def rate_by_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: average churn by product group."""
    return _one_view(spark, data_dir, "ProductGroup")


def gender_filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender filter's members: distinct non-null genders, with customers and order."""
    from pyspark.sql import Window

    g = (cleaned_table(spark, data_dir).where(F.col("Gender").isNotNull())
         .groupBy(F.col("Gender").alias("member"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))
    w = Window.orderBy(F.col("member").cast("binary"))
    return g.withColumn("sort_pos", F.row_number().over(w).cast("int"))


def percent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct churn rate shown on the dashboard with its one-decimal percent label."""
    rates = (dashboard_tables(spark, data_dir).select("churn_rate")
             .where(F.col("churn_rate").isNotNull()).distinct())
    return rates.withColumn("rate_label", percent_label(F.col("churn_rate")))


def like_for_like_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per segment beside the rate expected from customers alike in all other dimensions."""
    return comparison.like_for_like(cleaned_table(spark, data_dir))


def outreach_test_groups(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Inactive customers who stayed, drawn into an outreach and a control group of equal make-up.

    The assignment is written in one place for each input and seed, to be compared with
    outcomes later; drawing again gives the same groups.
    """
    path = f"{published_dir(spark, 'outreach_test_groups', data_dir)}/seed={seed}"
    outreach.assign_arms(cleaned_table(spark, data_dir), seed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def outreach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures prevented by outreach: the trial's two arms compared, overall and per segment."""
    return outreach.outreach_effect(tables.read_table(spark, data_dir, "outreach_log"), cleaned_table(spark, data_dir))


def churn_pattern_search(spark: SparkSession, data_dir: str, min_share: str = patterns.MIN_SHARE,
                         min_gain: str = patterns.MIN_GAIN) -> DataFrame:
    """Combinations of traits whose customers churn clearly more than every broader group."""
    return patterns.standout_patterns(cleaned_table(spark, data_dir), min_share=min_share, min_gain=min_gain)


def same_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered customer key with the lowest key that the same person holds."""
    return persons.person_keys(tables.read_table(spark, data_dir, "customer_register"))
