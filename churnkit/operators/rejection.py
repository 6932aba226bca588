"""Which export files hold the customers that make the cleaning job reject its input.

A fault belongs to a customer, and a customer's rows may come from several files. Faults
are therefore found once per key, on rows deduplicated over all files, and then counted
in every file that holds the customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions.text import canonical_labels
from churnkit.operators.dedup import exact_dedup

FAULTS = ("repeated_keys", "unmatched_keys", "tenure_conflicts", "invalid_values")


def _by_key(sheet: DataFrame, data_columns: Sequence[str], invalid: Column) -> DataFrame:
    """Per customer of one sheet: different rows, the range of their tenures, and whether a value is invalid."""
    return exact_dedup(sheet, data_columns).where(F.col(cfg.KEY).isNotNull()).groupBy(cfg.KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min("tenure").alias("least"), F.max("tenure").alias("most"),
        F.bool_or(F.col("tenure").isNull()).alias("lacking"), F.bool_or(F.coalesce(invalid, F.lit(False))).alias("invalid"))


def rejection_by_file(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per sheet and ``source_file``: its customers, and how many of them have each fault.

    Both sheets come with missing-value tokens already null. ``blocked_customers``
    have at least one fault; files without any are listed too. Rows without a key
    belong to no customer and are not counted.
    """
    c = _by_key(customers, cfg.CUSTOMER_LAYOUT.data_columns,
                ~canonical_labels(F.col("geography"), cfg.GEOGRAPHY_ALIASES).isin(list(cfg.EXPECTED_GEOGRAPHY))).alias("c")
    a = _by_key(accounts, cfg.ACCOUNT_LAYOUT.data_columns, ~F.col("exited").isin(list(cfg.EXPECTED_OUTCOMES))).alias("a")
    both = F.col("c.rows").isNotNull() & F.col("a.rows").isNotNull()
    one_tenure = ((F.least("c.least", "a.least") == F.greatest("c.most", "a.most"))
                  & ~F.col("c.lacking") & ~F.col("a.lacking"))
    joined = c.join(a, cfg.KEY, "full_outer")

    def counted(sheet: DataFrame, side: str, name: str) -> DataFrame:
        faults = joined.where(F.col(f"{side}.rows").isNotNull()).select(
            cfg.KEY, (F.col(f"{side}.rows") > 1).alias("repeated_keys"), (~both).alias("unmatched_keys"),
            (both & ~F.coalesce(one_tenure, F.lit(False))).alias("tenure_conflicts"), F.col(f"{side}.invalid").alias("invalid_values"))
        # A customer pasted again and again is one row per file before anything moves.
        held = sheet.select("source_file", cfg.KEY).distinct()
        blocked = F.greatest(*FAULTS)
        return held.join(faults, cfg.KEY, "left").groupBy(F.lit(name).alias("sheet"), "source_file").agg(
            F.count(cfg.KEY).alias("customers"), *(F.count_if(f).alias(f) for f in FAULTS), F.count_if(blocked).alias("blocked_customers"))

    return counted(customers, "c", cfg.CUSTOMER_SHEET).unionByName(counted(accounts, "a", cfg.ACCOUNT_SHEET))
