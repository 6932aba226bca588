"""Compares segments with customers who are alike in everything else that is reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import config as cfg


def like_for_like(cleaned: DataFrame, dims: Sequence[str] = cfg.REPORT_DIMENSIONS, outcome: str = cfg.OUTCOME) -> DataFrame:
    """Per dimension and value: its churn rate beside the one expected from the mix of its customers.

    For each customer the expected rate is that of everybody who equals them in all
    other dimensions; ``expected_rate`` is the mean over the segment's customers. A
    segment whose ``observed_to_expected`` is above 1 churns more than its mix
    explains. Nulls are equal to each other in this comparison but are no segment.
    Customers without an outcome are left out.

    The rows are read once and reduced to counts per combination of values; all that
    follows works on those few rows.
    """
    cells = cleaned.where(F.col(outcome).isNotNull()).groupBy(*(F.col(d).cast("string").alias(d) for d in dims)).agg(
        F.count(F.lit(1)).alias("n"), F.sum(outcome).alias("churned"))
    views = F.explode(F.array(*(
        F.struct(F.lit(d).alias("segment"), F.col(d).alias("segment_value"), F.array(*(F.col(o) for o in dims if o != d)).alias("others"))
        for d in dims)))
    alike = Window.partitionBy("segment", "others")
    rows = (cells.select("n", "churned", views.alias("v")).select("n", "churned", "v.*")
            .withColumn("expected", F.col("n") * (F.sum("churned").over(alike) / F.sum("n").over(alike))))
    rates = rows.where(F.col("segment_value").isNotNull()).groupBy("segment", "segment_value").agg(
        F.sum("n").alias("customer_count"), F.sum("churned").cast("bigint").alias("churned_count"), F.sum("expected").alias("expected"))
    return rates.select(
        "segment", "segment_value", "customer_count", "churned_count",
        (F.col("churned_count") / F.col("customer_count")).alias("churn_rate"),
        (F.col("expected") / F.col("customer_count")).alias("expected_rate")).withColumn(
        "observed_to_expected", F.when(F.col("expected_rate") > 0, F.col("churn_rate") / F.col("expected_rate")))
