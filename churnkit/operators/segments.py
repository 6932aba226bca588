"""Churn reporting over the cleaned table: segment summaries, KPIs and counts.

The segment report aggregates every dimension in one scan with grouping sets.
Null groups are kept through the aggregation so that each grouping set covers
the whole table; the unrounded overall rate is then a window sum over one
dimension's groups, which avoids a second pass over the cleaned rows. Real
null members are told apart from grouping-set nulls with ``grouping_id()``
and dropped last. Everything after the aggregate works on one row per
dimension value, a size set by the label domains, never by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions.numbers import round_half_even

SEGMENT_COLUMNS = ("segment", "segment_value", "customer_count", "churned_count",
                   "churn_rate", "pp_difference_from_overall")


def _set_member(dims: Sequence[str]) -> tuple[Column, Column]:
    """For a grouping-sets result: the dimension name and its member as text."""
    n = len(dims)
    gid = F.grouping_id(*dims)
    name = member = None
    for i, d in enumerate(dims):
        # In the set that groups by d alone, only d's bit is 0.
        code = (1 << n) - 1 - (1 << (n - 1 - i))
        hit = gid == F.lit(code)
        name = F.when(hit, F.lit(d)) if name is None else name.when(hit, F.lit(d))
        val = F.col(d).cast("string")
        member = F.when(hit, val) if member is None else member.when(hit, val)
    return name, member


def dimension_groups(df: DataFrame, dims: Sequence[str],
                     outcome: str = cfg.OUTCOME) -> DataFrame:
    """One row per (dimension, member), null members kept, from a single scan.

    Columns: segment, segment_value, dim_pos (1-based place in ``dims``),
    customers, outcome_rows (non-null outcomes) and churned (their sum, 0 if
    none). Every dimension's groups together cover all rows of ``df``.
    """
    dims = list(dict.fromkeys(dims))
    y = F.col(outcome)
    if len(dims) == 1:
        grouped = df.groupBy(F.col(dims[0]).cast("string").alias("segment_value")).agg(
            F.count(F.lit(1)).alias("customers"), F.count(y).alias("outcome_rows"),
            F.sum(y).alias("churned"))
        grouped = grouped.withColumn("segment", F.lit(dims[0]))
    else:
        name, member = _set_member(dims)
        grouped = df.groupingSets([[d] for d in dims], *dims).agg(
            F.count(F.lit(1)).alias("customers"), F.count(y).alias("outcome_rows"),
            F.sum(y).alias("churned"), name.alias("segment"),
            member.alias("segment_value"))
    pos = F.array_position(F.array(*[F.lit(d) for d in dims]), F.col("segment"))
    return grouped.select(
        "segment", "segment_value", pos.cast("int").alias("dim_pos"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("outcome_rows").cast("bigint").alias("outcome_rows"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("bigint").alias("churned"))


def segment_summary(df: DataFrame, dims: Sequence[str] = cfg.REPORT_DIMENSIONS,
                    outcome: str = cfg.OUTCOME, with_sort_pos: bool = True) -> DataFrame:
    """Churn counts, rounded rate and gap to the overall rate per dimension value.

    Dimensions may repeat in ``dims``; each listed occurrence is reported, in
    list order (rows are stacked, repeats kept). ``customer_count`` includes
    null outcomes, ``churned_count`` sums non-null outcomes (0 if none),
    ``churn_rate`` is their mean rounded half-even to 4 places and
    ``pp_difference_from_overall`` is (rounded rate - unrounded overall rate)
    * 100 rounded to 2. Null members are left out per dimension.
    """
    groups = dimension_groups(df, dims, outcome)
    per_dim = Window.partitionBy("segment")
    overall = F.try_divide(F.sum("churned").over(per_dim).cast("double"),
                           F.sum("outcome_rows").over(per_dim).cast("double"))
    rate = round_half_even(F.try_divide(F.col("churned").cast("double"),
                                        F.col("outcome_rows").cast("double")), 4)
    scored = (groups.withColumn("overall", overall)
              .where(F.col("segment_value").isNotNull())
              .withColumn("churn_rate", rate)
              .withColumn("pp_difference_from_overall",
                          round_half_even((F.col("churn_rate") - F.col("overall")) * 100.0, 2)))
    out = scored.select(
        "segment", "segment_value", F.col("customers").alias("customer_count"),
        F.col("churned").alias("churned_count"), "churn_rate",
        "pp_difference_from_overall", "dim_pos")
    # A dimension listed twice is reported twice, in each of its places.
    places = [(i + 1, d) for i, d in enumerate(dims)]
    if len({d for _, d in places}) != len(places):
        spark = df.sparkSession
        order = spark.createDataFrame(places, "list_pos int, segment string")
        out = out.drop("dim_pos").join(F.broadcast(order), "segment").withColumnRenamed(
            "list_pos", "dim_pos")
    if not with_sort_pos:
        return out.drop("dim_pos")
    w = Window.orderBy("dim_pos", F.col("segment_value").cast("binary"))
    return (out.withColumn("sort_pos", F.row_number().over(w).cast("int"))
            .drop("dim_pos"))


def overall_rate(df: DataFrame, outcome: str = cfg.OUTCOME) -> DataFrame:
    """One row: unrounded mean of non-null outcomes, their count and their sum."""
    y = F.col(outcome)
    return df.agg(F.avg(y).alias("overall_rate"),
                  F.count(y).cast("bigint").alias("outcome_rows"),
                  F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("churned"))


def churn_kpis(df: DataFrame, outcome: str = cfg.OUTCOME, age: str = "Age",
               card_included: bool = False) -> DataFrame:
    """Headline figures: customers, churned, rounded rate, customers with an age.

    ``card_included`` states whether the card flag is a report dimension; the
    default report leaves it out.
    """
    y = F.col(outcome)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("churned_customers"),
        round_half_even(F.avg(y), 4).alias("overall_churn_rate"),
        F.count(F.col(age)).cast("bigint").alias("age_available_customers"),
        F.lit(card_included).alias("has_credit_card_included"))


def derived_field_counts(df: DataFrame, fields: Sequence[str] = (
        "AgeGroup", "BalanceGroup", "CreditCategory", "ActivityStatus",
        "ProductGroup")) -> DataFrame:
    """Customers per label of each derived field, null labels included."""
    g = dimension_groups(df, fields)
    return g.select(F.col("segment").alias("field"), F.col("segment_value").alias("label"),
                    F.col("customers"))


def segment_null_exclusions(df: DataFrame,
                            dims: Sequence[str] = cfg.REPORT_DIMENSIONS) -> DataFrame:
    """Per dimension: rows with a value (in the report), rows without, and distinct values."""
    g = dimension_groups(df, dims)
    has = F.col("segment_value").isNotNull()
    return g.groupBy("segment", "dim_pos").agg(
        F.coalesce(F.sum(F.when(has, F.col("customers"))), F.lit(0)).cast("bigint")
        .alias("included"),
        F.coalesce(F.sum(F.when(~has, F.col("customers"))), F.lit(0)).cast("bigint")
        .alias("excluded"),
        F.count_if(has).cast("bigint").alias("values")).drop("dim_pos")


def rate_views(df: DataFrame, views=cfg.DASHBOARD_VIEWS, genders: Sequence[str] | None = None,
               outcome: str = cfg.OUTCOME, gender: str = "Gender") -> DataFrame:
    """Average churn by dimension for each dashboard view, under one gender filter.

    ``genders`` None means every row (null genders included); a list keeps the
    rows whose gender is in it. Null members are their own group. sort_pos
    orders members inside a view: by a manual list, by member text, or by
    rate descending; unlisted members and null go last.
    """
    from churnkit.functions.numbers import percent_label

    if genders is not None:
        df = df.where(F.col(gender).isin(list(genders)))
    dims = [v for v, _ in views]
    g = dimension_groups(df, dims, outcome)
    rate = F.try_divide(F.col("churned").cast("double"), F.col("outcome_rows").cast("double"))
    rows = g.select(F.col("segment").alias("view"), F.col("segment_value").alias("member"),
                    "customers", rate.alias("churn_rate"))
    member_bin = F.col("member").cast("binary")
    rank = None
    for view, order in views:
        if order == "rate":
            keys = [F.col("churn_rate").desc_nulls_last(), member_bin.asc_nulls_last()]
        elif order == "member":
            keys = [member_bin.asc_nulls_last()]
        else:
            listed = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("member"))
            keys = [F.when(listed > 0, listed).asc_nulls_last(), member_bin.asc_nulls_last()]
        w = Window.partitionBy("view").orderBy(*keys)
        pos = F.when(F.col("view") == view, F.row_number().over(w))
        rank = pos if rank is None else F.coalesce(rank, pos)
    return rows.select("view", "member", "customers", "churn_rate",
                       percent_label(F.col("churn_rate")).alias("rate_label"),
                       rank.cast("int").alias("sort_pos"))
