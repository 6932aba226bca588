"""Cleaning of the deduplicated sheets and derivation of the analysis fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions.bands import activity_label, product_group, right_closed_band
from churnkit.functions.numbers import parse_amount
from churnkit.functions.text import (
    canonical_labels,
    strip_whitespace,
    title_case_letters,
    yes_no_flag,
)


def salary_value(raw: Column) -> Column:
    """Salary text to a double; every negative value (the sentinels) becomes null."""
    amount = parse_amount(raw)
    return F.when(amount >= 0, amount)


def clean_customer_sheet(dedup: DataFrame) -> DataFrame:
    """Deduplicated customer rows with text and currency columns cleaned.

    Values come only from the row itself; repeated keys are kept for the gates.
    """
    return dedup.select(
        F.col("customer_id").alias("CustomerId"),
        strip_whitespace(F.col("surname")).alias("Surname"),
        F.col("credit_score").alias("CreditScore"),
        canonical_labels(F.col("geography"), cfg.GEOGRAPHY_ALIASES).alias("Geography"),
        title_case_letters(F.col("gender")).alias("Gender"),
        F.col("age").alias("Age"),
        F.col("tenure").alias("Tenure"),
        salary_value(F.col("estimated_salary")).alias("EstimatedSalary"),
    )


def parse_account_sheet(dedup: DataFrame) -> DataFrame:
    """Deduplicated account rows with balance parsed and both Yes/No flags mapped.

    ``HasCrCard`` is the parsed card flag here; ``quarantine_card`` decides
    whether it survives.
    """
    return dedup.select(
        F.col("customer_id").alias("CustomerId"),
        parse_amount(F.col("balance")).alias("Balance"),
        F.col("num_of_products").alias("NumOfProducts"),
        yes_no_flag(F.col("has_cr_card")).alias("HasCrCard"),
        F.col("tenure").alias("Tenure"),
        yes_no_flag(F.col("is_active_member")).alias("IsActiveMember"),
        F.col("exited").alias("Exited"),
    )


def card_differs(card: str = "HasCrCard", activity: str = "IsActiveMember") -> Column:
    """Whether a row's card flag differs from its activity flag; two nulls are equal."""
    return ~F.col(card).eqNullSafe(F.col(activity))


def card_copy_flag(parsed_accounts: DataFrame, card: str = "HasCrCard",
                   activity: str = "IsActiveMember") -> DataFrame:
    """One row: whether the card flag copies the activity flag on every row.

    Two nulls count as equal, a null and a number as different. The decision is
    table-wide: a single differing row keeps the card column.
    """
    differing = F.count_if(card_differs(card, activity))
    return parsed_accounts.agg(differing.cast("bigint").alias("differing_rows")).select(
        (F.col("differing_rows") == 0).alias("is_copy"), "differing_rows")


def quarantine_card(parsed_accounts: DataFrame, card: str = "HasCrCard",
                    activity: str = "IsActiveMember") -> DataFrame:
    """Null the whole card column when it copies the activity column, else keep it.

    The table-wide flag is a scalar subquery, so the decision stays lazy and is
    evaluated once, without joining a flag table to every row.
    """
    is_copy = card_copy_flag(parsed_accounts, card, activity).select("is_copy").scalar()
    return parsed_accounts.withColumn(card, F.when(~is_copy, F.col(card)).cast("int"))


def analysis_fields(df: DataFrame) -> DataFrame:
    """Append the five derived bands; a narrow projection with no shuffle."""
    return df.withColumns({
        "AgeGroup": right_closed_band(F.col("Age"), cfg.AGE_EDGES, cfg.AGE_LABELS),
        "BalanceGroup": right_closed_band(F.col("Balance"), cfg.BALANCE_EDGES,
                                          cfg.BALANCE_LABELS),
        "CreditCategory": right_closed_band(F.col("CreditScore"), cfg.CREDIT_EDGES,
                                            cfg.CREDIT_LABELS),
        "ActivityStatus": activity_label(F.col("IsActiveMember"), cfg.ACTIVITY_LABELS),
        "ProductGroup": product_group(F.col("NumOfProducts"), cfg.PRODUCT_GROUP_FROM,
                                      cfg.PRODUCT_GROUP_TOP),
    })


def join_sheets(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner equi-join of the cleaned sheets on CustomerId, account tenure dropped,
    derived fields added and the 18 columns put in order.

    Callers must have checked that neither side repeats a key (the gates do),
    so the join cannot multiply rows.
    """
    joined = customers.join(accounts.drop("Tenure"), on="CustomerId", how="inner")
    return analysis_fields(joined).select(
        *[F.col(n).cast(t).alias(n) for n, t in cfg.CLEANED_SCHEMA])
