"""Sheet-level jobs: token nulling, deduplication, value cleaning and the gates.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the raw
``customer_info`` / ``account_info`` tables in ``data_dir``. They expose the
steps of the cleaning job one at a time, for inspection and monitoring; the
job itself (``cleaning_job.run_cleaning``) chains the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions.bands import activity_label as activity_label_expr
from churnkit.functions.bands import product_group as product_group_expr
from churnkit.functions.bands import right_closed_band
from churnkit.functions.numbers import parse_amount
from churnkit.functions.text import (
    canonical_labels,
    strip_whitespace,
    title_case_letters,
    yes_no_flag,
)
from churnkit.operators import drift, reconcile
from churnkit.operators.cleaning import (
    card_copy_flag as card_copy_flag_op,
    clean_customer_sheet,
    parse_account_sheet,
    quarantine_card,
    salary_value,
)
from churnkit.operators.dedup import duplicate_groups, null_missing_tokens
from churnkit.operators.rejection import rejection_by_file
from churnkit.plans.cleaning_job import (
    cleaned_run,
    gates_from_dedup,
    prepared_accounts,
    prepared_customers,
)
from churnkit.session import published_dir
from churnkit.sources import tables


def missing_tokens_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer sheet with missing-value tokens in its text columns nulled."""
    raw = tables.customer_sheet(spark, data_dir)
    return null_missing_tokens(raw, cfg.CUSTOMER_LAYOUT.text_columns)


def accounts_tokens_nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account sheet with missing-value tokens in its text columns nulled."""
    raw = tables.account_sheet(spark, data_dir)
    return null_missing_tokens(raw, cfg.ACCOUNT_LAYOUT.text_columns)


def customer_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer row per distinct combination of the eight data columns."""
    return prepared_customers(tables.customer_sheet(spark, data_dir))


def account_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One account row per distinct combination of the seven data columns."""
    return prepared_accounts(tables.account_sheet(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of exactly repeated raw rows per sheet, with copies and source files."""
    c = duplicate_groups(missing_tokens_to_null(spark, data_dir),
                         cfg.CUSTOMER_LAYOUT.data_columns, cfg.CUSTOMER_SHEET)
    a = duplicate_groups(accounts_tokens_nulled(spark, data_dir),
                         cfg.ACCOUNT_LAYOUT.data_columns, cfg.ACCOUNT_SHEET)
    return c.unionByName(a)


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, deduplicated rows, duplicates removed and processed rows per sheet.

    processed_rows is the cleaned table's row count, or null when the cleaning
    job rejects its input.
    """
    try:
        run = cleaned_run(spark, data_dir)
    except reconcile.GateError:
        run = None
    if run is not None:
        raw, dedup = run.raw_rows, run.dedup_rows
        processed = run.cleaned(spark).count()
    else:
        raw = {cfg.CUSTOMER_SHEET: tables.customer_sheet(spark, data_dir).count(),
               cfg.ACCOUNT_SHEET: tables.account_sheet(spark, data_dir).count()}
        dedup = {cfg.CUSTOMER_SHEET: customer_exact_dedup(spark, data_dir).count(),
                 cfg.ACCOUNT_SHEET: account_exact_dedup(spark, data_dir).count()}
        processed = None
    rows = [(s, raw[s], dedup[s], raw[s] - dedup[s], processed)
            for s in (cfg.CUSTOMER_SHEET, cfg.ACCOUNT_SHEET)]
    return spark.createDataFrame(
        rows, "sheet string, raw_rows bigint, deduplicated_rows bigint, "
              "duplicates_removed bigint, processed_rows bigint")


def _distinct_mapped(df: DataFrame, raw: str, raw_alias: str, expr, out: str,
                     out_type: str) -> DataFrame:
    return (df.select(F.col(raw).alias(raw_alias)).distinct()
            .select(raw_alias, expr(F.col(raw_alias)).cast(out_type).alias(out)))


def clean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw salary text and its parsed value (negatives nulled)."""
    return _distinct_mapped(missing_tokens_to_null(spark, data_dir), "estimated_salary",
                            "raw_salary", salary_value, "EstimatedSalary", "double")


def clean_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw balance text and its parsed value (negatives kept)."""
    return _distinct_mapped(accounts_tokens_nulled(spark, data_dir), "balance",
                            "raw_balance", parse_amount, "Balance", "double")


def canonical_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw country label and its canonical form."""
    return _distinct_mapped(missing_tokens_to_null(spark, data_dir), "geography",
                            "raw_geography",
                            lambda c: canonical_labels(c, cfg.GEOGRAPHY_ALIASES),
                            "Geography", "string")


def strip_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw surname with outer white space removed."""
    return _distinct_mapped(missing_tokens_to_null(spark, data_dir), "surname",
                            "raw_surname", strip_whitespace, "Surname", "string")


def title_case_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw gender label, stripped and title-cased per run of letters."""
    return _distinct_mapped(missing_tokens_to_null(spark, data_dir), "gender",
                            "raw_gender", title_case_letters, "Gender", "string")


def yes_no_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw activity text and its 1/0 flag (anything else null)."""
    return _distinct_mapped(accounts_tokens_nulled(spark, data_dir), "is_active_member",
                            "raw_value", yes_no_flag, "IsActiveMember", "int")


def card_copy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the parsed card flag copies the parsed activity flag on every row."""
    return card_copy_flag_op(parse_account_sheet(account_exact_dedup(spark, data_dir)))


def quarantine_card_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """CustomerId and the card flag, nulled everywhere when it copies activity."""
    parsed = quarantine_card(parse_account_sheet(account_exact_dedup(spark, data_dir)))
    return parsed.select("CustomerId", "HasCrCard")


def customer_sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated customer sheet with text and currency columns cleaned."""
    return clean_customer_sheet(customer_exact_dedup(spark, data_dir))


def account_sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated account sheet parsed, with the card column quarantined if copied."""
    parsed = quarantine_card(parse_account_sheet(account_exact_dedup(spark, data_dir)))
    return parsed.select("CustomerId", "Balance", "NumOfProducts", "HasCrCard", "Tenure",
                         "IsActiveMember", "Exited")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys still repeated after exact deduplication, per sheet (gates 1 and 2)."""
    return reconcile.check_unique_key(customer_exact_dedup(spark, data_dir),
                                      account_exact_dedup(spark, data_dir))


def key_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found on one deduplicated sheet only (gate 3)."""
    return reconcile.key_set_difference(customer_exact_dedup(spark, data_dir),
                                        account_exact_dedup(spark, data_dir))


def tenure_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched customers whose two tenures disagree or are null (gate 4)."""
    return reconcile.tenure_reconcile(customer_exact_dedup(spark, data_dir),
                                      account_exact_dedup(spark, data_dir))


def cleaning_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six gates with their violation counts, none short-circuited."""
    return gates_from_dedup(customer_exact_dedup(spark, data_dir),
                            account_exact_dedup(spark, data_dir))


def check_exited_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null outcomes other than 0 and 1, with their row counts."""
    return reconcile.exited_violations(account_exact_dedup(spark, data_dir))


def one_to_one_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deduplicated sheets joined on the key, the account tenure dropped.

    Raises ``GateError`` when either sheet repeats a key, before joining.
    """
    customers = customer_exact_dedup(spark, data_dir)
    accounts = account_exact_dedup(spark, data_dir)
    counts = reconcile.check_unique_key(customers, accounts).groupBy("sheet").count().collect()
    failed = sorted((1 if r["sheet"] == cfg.CUSTOMER_SHEET else 2, r["count"]) for r in counts)
    if failed:
        gate, n = failed[0]
        raise reconcile.GateError(gate, reconcile.GATE_NAMES[gate - 1][1], n)
    acct_cols = [c for c in cfg.ACCOUNT_LAYOUT.data_columns if c not in (cfg.KEY, "tenure")]
    return customers.join(accounts.drop("tenure"), cfg.KEY, "inner").select(
        *cfg.CUSTOMER_LAYOUT.data_columns, *acct_cols)


def rejection_by_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet and export file, how many of its customers make the cleaning job reject the input, and why."""
    return rejection_by_file(missing_tokens_to_null(spark, data_dir), accounts_tokens_nulled(spark, data_dir))


def summarise_exports(spark: SparkSession, data_dir: str, folder: str, only_new: bool = False) -> DataFrame:
    """The value summaries of all export files, kept in ``folder``.

    With ``only_new`` files that already have a summary there are not read again; without
    it all are summarised anew.
    """
    sheets_read = [missing_tokens_to_null(spark, data_dir), accounts_tokens_nulled(spark, data_dir)]
    if only_new:
        known = spark.read.parquet(folder).select("sheet", "source_file").distinct().collect()
        names = [[r.source_file for r in known if r["sheet"] == s] for s in (cfg.CUSTOMER_SHEET, cfg.ACCOUNT_SHEET)]
        sheets_read = [df.where(~F.col("source_file").isin(seen)) for df, seen in zip(sheets_read, names)]
    drift.sheet_summaries(*sheets_read).write.mode("append" if only_new else "overwrite").parquet(folder)
    return spark.read.parquet(folder)


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each export file's values lie from the other files', per field; a changed unit or format stands out."""
    return drift.drift(summarise_exports(spark, data_dir, f"{published_dir(spark, 'export_summaries', data_dir)}/files"))


def credit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw credit score and its credit category."""
    raw = tables.read_table(spark, data_dir, "customer_info")
    return (raw.select(F.col("credit_score").alias("CreditScore")).distinct()
            .withColumn("CreditCategory", right_closed_band(
                F.col("CreditScore"), cfg.CREDIT_EDGES, cfg.CREDIT_LABELS)))


def product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw product count and its product group."""
    raw = tables.read_table(spark, data_dir, "account_info")
    return (raw.select(F.col("num_of_products").alias("NumOfProducts")).distinct()
            .withColumn("ProductGroup", product_group_expr(
                F.col("NumOfProducts"), cfg.PRODUCT_GROUP_FROM, cfg.PRODUCT_GROUP_TOP)))


def balance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parsed balance of the deduplicated accounts and its band."""
    dedup = account_exact_dedup(spark, data_dir)
    return (dedup.select(parse_amount(F.col("balance")).alias("Balance")).distinct()
            .withColumn("BalanceGroup", right_closed_band(
                F.col("Balance"), cfg.BALANCE_EDGES, cfg.BALANCE_LABELS)))


def activity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parsed activity flag of the deduplicated accounts and its label."""
    dedup = account_exact_dedup(spark, data_dir)
    return (dedup.select(yes_no_flag(F.col("is_active_member")).alias("IsActiveMember"))
            .distinct()
            .withColumn("ActivityStatus", activity_label_expr(
                F.col("IsActiveMember"), cfg.ACTIVITY_LABELS)))
