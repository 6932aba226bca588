"""Retention outreach as an experiment: drawing comparable groups, and measuring the effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions.text import strip_whitespace

ARMS = ("outreach", "control")
STRATUM = ("Geography", "Gender", "AgeGroup", "ProductGroup", "CreditCategory")
#: Parts into which each stratum is cut, so that no task has to sort a large one whole.
PARTS = 64


def assign_arms(cleaned: DataFrame, seed: int, strata: Sequence[str] = STRATUM) -> DataFrame:
    """Inactive customers who stayed, each drawn into ``arm`` outreach or control.

    In every stratum (customers equal in ``strata``, nulls being equal) the sizes of
    the arms differ by one at most, and so they do over all customers. The draw hangs
    on the seed and the customers' keys alone, not on the order or spread of the rows.

    Customers are numbered stratum by stratum, in random order, and take turns. The
    numbers come from counts per part of a stratum, so there is no global sort.
    """
    draw = F.xxhash64(F.lit(seed), "CustomerId")
    rows = (cleaned.where((F.col("ActivityStatus") == "Inactive") & (F.col(cfg.OUTCOME) == 0))
            .select("CustomerId", *strata).withColumn("draw", draw).withColumn("part", F.pmod("draw", F.lit(PARTS))))
    cells = rows.groupBy(*strata, "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = (Window.orderBy(F.xxhash64(F.lit(seed), *strata), *strata, "part")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    starts = cells.select(*(F.col(c).alias(f"of_{c}") for c in (*strata, "part")), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*strata, "part")]
    place = F.row_number().over(Window.partitionBy(*strata, "part").orderBy("draw", "CustomerId"))
    turn = F.pmod(F.col("start") + F.col("place") + F.xxhash64(F.lit(seed)), F.lit(2))
    return (rows.withColumn("place", place).join(starts, same)
            .select("CustomerId", *strata, F.when(turn == 0, ARMS[0]).otherwise(ARMS[1]).alias("arm")))


def assigned_customers(log: DataFrame) -> DataFrame:
    """(CustomerId, arm, left): customers of an outreach log in the arm of their first assignment.

    Rows without a readable arm don't count. Neither do customers whose first assignment
    names both arms, nor those who had left before it. Repeated rows change nothing.
    """
    arm = F.lower(strip_whitespace(F.col("arm")))
    at_once = (log.select("customer_id", arm.alias("arm"), "assigned_at", "left_at").where(F.col("arm").isin(*ARMS))
               .groupBy("customer_id", "assigned_at").agg(F.min("arm").alias("arm"), F.max("arm").alias("other"), F.min("left_at").alias("left_at")))
    first = at_once.groupBy("customer_id").agg(F.min(F.struct("assigned_at", "arm", "other")).alias("first"), F.min("left_at").alias("left_at"))
    return first.where((F.col("first.arm") == F.col("first.other"))
                       & ~F.coalesce(F.col("left_at") < F.col("first.assigned_at"), F.lit(False))).select(
        F.col("customer_id").alias("CustomerId"), "first.arm", F.col("left_at").isNotNull().alias("left"))


def outreach_effect(log: DataFrame, cleaned: DataFrame, dims: Sequence[str] = cfg.REPORT_DIMENSIONS) -> DataFrame:
    """How many more of the control arm left than of the outreach arm: overall, and per dimension and value.

    Customers count in the arm they were assigned to, contacted or not. Figures that
    would need an arm without customers are null.
    """
    views = F.explode(F.array(F.struct(F.lit("All").alias("segment"), F.lit("All").alias("segment_value")), *(
        F.struct(F.lit(d).alias("segment"), F.col(d).cast("string").alias("segment_value")) for d in dims)))
    rows = assigned_customers(log).join(cleaned.select("CustomerId", *dims), "CustomerId").select("arm", "left", views.alias("v"))
    n, left = [[F.count_if((F.col("arm") == a) & c) for a in ARMS] for c in (F.lit(True), F.col("left"))]
    rates = rows.where("v.segment_value is not null").groupBy("v.segment", "v.segment_value").agg(
        *(n[k].alias(f"{a}_customers") for k, a in enumerate(ARMS)),
        *(F.try_divide(left[k], n[k]).alias(f"{a}_left_rate") for k, a in enumerate(ARMS)))
    variances = [F.col(f"{a}_left_rate") * (1 - F.col(f"{a}_left_rate")) / F.nullif(F.col(f"{a}_customers"), F.lit(0)) for a in ARMS]
    return rates.select("*", (F.col("control_left_rate") - F.col("outreach_left_rate")).alias("prevented_rate"),
                        F.sqrt(variances[0] + variances[1]).alias("standard_error"))
