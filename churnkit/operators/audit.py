"""The cleaning audit record and the coverage comparison with an earlier file.

The audit is one row assembled from one-row aggregates (scalar subqueries), so
it stays a lazy plan: counts over the cleaned table come from one aggregate,
the card decision from one over the deduplicated account sheet, and the
coverage figures from a key-level semi join. The earlier customer file is
only ever counted against; it never supplies a value to the cleaned table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config as cfg


def exclusion_notes(cleaned: DataFrame) -> DataFrame:
    """The three notes on fields excluded from analysis, null counts written in."""
    agg = cleaned.agg(
        F.count_if(F.col("Age").isNull()).cast("bigint").alias("age"),
        F.count_if(F.col("EstimatedSalary").isNull()).cast("bigint").alias("salary"))
    notes = F.array(
        F.struct(F.lit("HasCrCard").alias("field"), F.lit(cfg.CARD_NOTE).alias("note")),
        F.struct(F.lit("AgeGroup").alias("field"),
                 F.concat(F.col("age").cast("string"), F.lit(" records lack age."))
                 .alias("note")),
        F.struct(F.lit("EstimatedSalary").alias("field"),
                 F.concat(F.col("salary").cast("string"),
                          F.lit(" invalid sentinel values were converted to missing."))
                 .alias("note")))
    return agg.select(F.inline(notes))


def key_coverage(cleaned: DataFrame, reference: DataFrame, key: str = "CustomerId",
                 reference_key: str = cfg.KEY) -> DataFrame:
    """Rows and distinct keys of the earlier file, and the distinct keys both hold."""
    ref_keys = reference.select(F.col(reference_key).alias("k")).where(
        F.col("k").isNotNull()).distinct()
    ours = cleaned.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    shared = ref_keys.join(ours, "k", "left_semi").agg(F.count(F.lit(1)).alias("n")).scalar()
    unique = ref_keys.agg(F.count(F.lit(1)).alias("n")).scalar()
    return reference.agg(F.count(F.lit(1)).cast("bigint").alias("reference_rows")).select(
        "reference_rows", unique.cast("bigint").alias("reference_unique_customer_ids"),
        shared.cast("bigint").alias("shared_customer_ids"))


def coverage_gaps(cleaned: DataFrame, reference: DataFrame, key: str = "CustomerId",
                  reference_key: str = cfg.KEY) -> DataFrame:
    """Distinct non-null keys held by only one side, with the earlier file's row count."""
    ref = (reference.where(F.col(reference_key).isNotNull())
           .groupBy(F.col(reference_key).alias("customer_id"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("reference_rows")))
    ours = (cleaned.select(F.col(key).alias("customer_id"))
            .where(F.col("customer_id").isNotNull()).distinct()
            .withColumn("in_cleaned", F.lit(True)))
    j = ours.join(ref, "customer_id", "full_outer")
    return j.where(F.col("in_cleaned").isNull() | F.col("reference_rows").isNull()).select(
        "customer_id",
        F.when(F.col("in_cleaned").isNull(), F.lit("reference"))
        .otherwise(F.lit("cleaned")).alias("only_in"),
        F.coalesce(F.col("reference_rows"), F.lit(0)).cast("bigint").alias("reference_rows"))


def _lit_map(d: Mapping[str, int]) -> Column:
    parts: list[Column] = []
    for k, v in d.items():
        parts += [F.lit(k), F.lit(v).cast("bigint")]
    return F.create_map(*parts)


def cleaning_audit(cleaned: DataFrame, account_dedup: DataFrame, *, source: str,
                   raw_rows: Mapping[str, int], dedup_rows: Mapping[str, int],
                   tenure_mismatches: int = 0, reference: DataFrame | None = None,
                   columns: Sequence[str] = cfg.CLEANED_COLUMNS) -> DataFrame:
    """One audit record of a passed cleaning run (see the module docstring).

    ``account_dedup`` is the deduplicated raw account sheet, from which the
    card decision is taken; ``reference`` is the optional earlier file.
    """
    from churnkit.operators.cleaning import card_copy_flag, parse_account_sheet

    removed = {s: raw_rows[s] - dedup_rows[s] for s in raw_rows}
    nulls = [F.count_if(F.col(c).isNull()).cast("bigint") for c in columns]
    kv: list[Column] = []
    for c, n in zip(columns, nulls):
        kv += [F.lit(c), n]
    geo = F.array_sort(F.collect_set(F.col("Geography")), lambda a, b: F.when(
        a.cast("binary") < b.cast("binary"), F.lit(-1)).when(
        a.cast("binary") > b.cast("binary"), F.lit(1)).otherwise(F.lit(0)))
    base = cleaned.agg(
        F.count(F.lit(1)).cast("bigint").alias("processed_rows"),
        F.map_filter(F.create_map(*kv), lambda k, v: v > 0).alias("missing_values"),
        geo.alias("geography_values"),
        F.count_if(F.col("Age").isNull()).cast("bigint").alias("_age_nulls"),
        F.count_if(F.col("EstimatedSalary").isNull()).cast("bigint").alias("_salary_nulls"))
    # Apart from the wide aggregate, which would otherwise shuffle one row per customer.
    unique = cleaned.select("CustomerId").distinct().agg(F.count("CustomerId").alias("n")).scalar()
    is_copy = card_copy_flag(parse_account_sheet(account_dedup)).select("is_copy").scalar()
    card = F.struct(
        is_copy.alias("raw_column_duplicated_activity_status"),
        F.when(is_copy, F.lit(cfg.CARD_QUARANTINE_ACTION))
        .otherwise(F.lit(cfg.CARD_KEPT_ACTION)).alias("action"))
    exclusions = F.create_map(
        F.lit("HasCrCard"), F.lit(cfg.CARD_NOTE),
        F.lit("AgeGroup"), F.concat(F.col("_age_nulls").cast("string"),
                                    F.lit(" records lack age.")),
        F.lit("EstimatedSalary"), F.concat(
            F.col("_salary_nulls").cast("string"),
            F.lit(" invalid sentinel values were converted to missing.")))
    coverage_type = ("struct<reference_rows:bigint,reference_unique_customer_ids:bigint,"
                     "shared_customer_ids:bigint,note:string>")
    if reference is None:
        coverage = F.lit(None).cast(coverage_type)
    else:
        coverage = key_coverage(cleaned, reference).select(F.struct(
            "reference_rows", "reference_unique_customer_ids", "shared_customer_ids",
            F.lit(cfg.COVERAGE_NOTE).alias("note"))).scalar()
    return base.select(
        F.lit(source).alias("source"),
        _lit_map(raw_rows).alias("raw_rows"),
        _lit_map(removed).alias("exact_duplicates_removed"),
        "processed_rows", unique.alias("unique_customer_ids"),
        F.lit(tenure_mismatches).cast("bigint").alias("tenure_mismatches"),
        "missing_values", "geography_values",
        card.alias("has_credit_card"),
        exclusions.alias("analysis_exclusions"),
        coverage.alias("reference_comparison_only"))
