"""Search for combinations of traits whose customers churn clearly more than every broader group.

The customers are first counted per combination of all traits; these cells are bounded by
the traits' domains, not by the number of customers. Patterns then grow level by level, one
trait at a time. A pattern that holds too few customers is not extended, since any
extension holds fewer still.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.session import checkpointed

TRAITS = ("Geography", "Gender", "AgeGroup", "BalanceGroup", "CreditCategory", "ActivityStatus", "ProductGroup", "Tenure")
MIN_SHARE, MIN_GAIN = "0.01", "0.05"


def _setting(traits: Column, values: Column, n: int) -> Column:
    """Text of those ``values`` whose bit is set in ``traits``; together with ``traits`` it names a pattern."""
    return F.array(*(F.when(traits.bitwiseAND(F.lit(1 << k)) != 0, values[k]).otherwise("") for k in range(n)))


def _frequent(cells: DataFrame, n_traits: int, least: int) -> DataFrame:
    """(traits, values, n, churned): every pattern with at least ``least`` customers, also the one that sets no trait.

    ``cells`` has values (array of text, nulls allowed), n and churned. ``traits`` has a
    bit for each trait that the pattern sets.
    """
    bits = [1 << k for k in range(n_traits)]
    known = reduce(lambda a, b: a.bitwiseOR(b), (F.when(F.col("values")[k].isNotNull(), bit).otherwise(0) for k, bit in enumerate(bits)))
    found = cells.groupBy(F.lit(0).alias("traits"), F.array(*(F.lit("") for _ in bits)).alias("values")).agg(
        F.sum("n").alias("n"), F.sum("churned").alias("churned"))
    cells = cells.select("values", "n", "churned", known.alias("known"), F.array(F.lit(0)).alias("grown"))
    pattern = Window.partitionBy("traits", "pattern")
    for _ in bits:
        # Each cell extends the patterns it belongs to by a trait after their last one.
        longer = F.flatten(F.transform("grown", lambda g: F.transform(
            F.filter(F.array(*map(F.lit, bits)), lambda b: (b > g) & (F.col("known").bitwiseAND(b) != 0)), lambda b: g.bitwiseOR(b))))
        held = cells.select("values", "n", "churned", "known", F.explode(longer).alias("traits")).withColumn(
            "pattern", _setting(F.col("traits"), F.col("values"), n_traits))
        held = checkpointed(held.withColumn("customers", F.sum("n").over(pattern)).withColumn("left", F.sum("churned").over(pattern))
                            .where(F.col("customers") >= least))
        if held.isEmpty():
            break
        found = found.union(held.groupBy("traits", "pattern").agg(F.max("customers"), F.max("left")))
        cells = held.groupBy("values", "n", "churned", "known").agg(F.collect_list("traits").alias("grown"))
    return checkpointed(found)


def standout_patterns(cleaned: DataFrame, traits: Sequence[str] = TRAITS, min_share: str = MIN_SHARE, min_gain: str = MIN_GAIN,
                      outcome: str = cfg.OUTCOME) -> DataFrame:
    """Combinations of trait values that churn by more than ``min_gain`` above every broader pattern.

    A pattern sets some traits to one value each and holds all customers who have them;
    leaving out settings gives broader patterns, the broadest being everybody. Listed are
    patterns with at least ``min_share`` of the customers. Both limits are decimal
    text and apply exactly. A trait column is null where the pattern doesn't set it;
    ``broader_rate`` is the highest rate among the broader patterns. Customers without an
    outcome are left out.
    """
    cells = checkpointed(cleaned.where(F.col(outcome).isNotNull())
                         .groupBy(F.array(*(F.col(t).cast("string") for t in traits)).alias("values"))
                         .agg(F.count(F.lit(1)).alias("n"), F.sum(outcome).alias("churned")))
    customers = cells.agg(F.sum("n")).first()[0] or 0
    found = _frequent(cells, len(traits), ceil(Fraction(min_share) * customers))

    inner = F.filter(F.sequence(F.lit(0), F.col("traits") - 1), lambda s: s.bitwiseAND(F.col("traits")) == s)
    pairs = found.where("traits > 0").withColumn("fewer", F.explode(inner))
    pairs = pairs.select("*", _setting(F.col("fewer"), F.col("values"), len(traits)).alias("of"))
    broader = found.select(F.col("traits").alias("fewer"), F.col("values").alias("of"), F.col("n").alias("more"), F.col("churned").alias("lost"))
    # Compared as whole numbers: a/n - b/m > p/q.
    n, churned, more, lost = (F.col(c).cast("decimal(18,0)") for c in ("n", "churned", "more", "lost"))
    gain = Fraction(min_gain)
    clear = (churned * more - lost * n) * gain.denominator > n * more * gain.numerator
    standing = (pairs.join(broader, ["fewer", "of"]).groupBy("traits", "values", "n", "churned")
                .agg(F.bool_and(clear).alias("clear"), F.max(F.col("lost") / F.col("more")).alias("broader_rate")).where("clear"))
    kinds = dict(cleaned.dtypes)
    return standing.select(
        *(F.when(F.col("traits").bitwiseAND(F.lit(1 << k)) != 0, F.col("values")[k]).cast(kinds[t]).alias(t) for k, t in enumerate(traits)),
        F.col("n").alias("customer_count"), F.col("churned").cast("bigint").alias("churned_count"),
        (F.col("churned") / F.col("n")).alias("churn_rate"), "broader_rate")
