"""Key and value reconciliation of the two deduplicated sheets, and the six gates.

Every check is an ordinary lazy DataFrame. The gates of the cleaning job are
evaluated together as one small table (``gate_violations``) so that a single
action answers all six; ``enforce_gates`` raises for the lowest failing one.

Scale notes: the gates count the rows of both sheets by key and tenure, then by
key, with partial aggregation on the map side, so a customer pasted millions of
times moves one row per partition. Sums of products of these counts answer the
unique-key, key-set, tenure and outcome gates without joining the sheets. No
step joins raw rows that share a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config as cfg


class GateError(ValueError):
    """The cleaning job rejected its input at a numbered gate."""

    def __init__(self, gate: int, name: str, violations: int, detail: str = ""):
        self.gate, self.name, self.violations = gate, name, violations
        msg = f"gate {gate} ({name}) failed with {violations} violation(s)"
        super().__init__(f"{msg}: {detail}" if detail else msg)


GATE_NAMES = (
    (1, "customer_unique_key"),
    (2, "account_unique_key"),
    (3, "key_sets_equal"),
    (4, "tenure_agrees"),
    (5, "geography_domain"),
    (6, "exited_binary"),
)


def key_counts(df: DataFrame, key: str = cfg.KEY) -> DataFrame:
    """Rows per key (null keys form one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def repeated_keys(df: DataFrame, sheet: str, key: str = cfg.KEY) -> DataFrame:
    """Keys occurring more than once: sheet, customer_id, rows."""
    return (key_counts(df, key).where(F.col("rows") > 1)
            .select(F.lit(sheet).alias("sheet"), F.col(key).alias("customer_id"), "rows"))


def check_unique_key(customers: DataFrame, accounts: DataFrame,
                     key: str = cfg.KEY) -> DataFrame:
    """Gates 1 and 2 as data: every key still repeated on either deduplicated sheet."""
    return repeated_keys(customers, cfg.CUSTOMER_SHEET, key).unionByName(
        repeated_keys(accounts, cfg.ACCOUNT_SHEET, key))


def _bad_outcome(column: str = "exited",
                 allowed: Sequence[int] = cfg.EXPECTED_OUTCOMES):
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(allowed))


def key_set_difference(customers: DataFrame, accounts: DataFrame,
                       key: str = cfg.KEY) -> DataFrame:
    """Gate 3 as data: keys found on one sheet only, with the sheet that lacks them.

    Keys are matched with plain equality and presence markers, so a null key
    never matches and shows up once for each sheet that holds one.
    """
    c = customers.select(F.col(key).alias("k_c")).distinct().withColumn("in_c", F.lit(True))
    a = accounts.select(F.col(key).alias("k_a")).distinct().withColumn("in_a", F.lit(True))
    j = c.join(a, F.col("k_c") == F.col("k_a"), "full_outer")
    only_c = j.where(F.col("in_a").isNull()).select(
        F.col("k_c").alias("customer_id"), F.lit(cfg.ACCOUNT_SHEET).alias("missing_from"))
    only_a = j.where(F.col("in_c").isNull()).select(
        F.col("k_a").alias("customer_id"), F.lit(cfg.CUSTOMER_SHEET).alias("missing_from"))
    return only_c.unionByName(only_a)


def tenure_reconcile(customers: DataFrame, accounts: DataFrame, key: str = cfg.KEY,
                     tenure: str = "tenure") -> DataFrame:
    """Gate 4 as data: per matched key, each way in which its two tenures disagree.

    Two nulls also disagree. A key on n customer rows and m account rows makes n·m
    matched pairs; ``pairs`` says how many of them disagree in just this way. They are
    counted, not joined: each sheet is first reduced to its rows per key and tenure, so
    a key joins as many rows as it has different tenures.
    """
    c, a = (df.groupBy(F.col(key).alias("customer_id"), F.col(tenure).cast("int").alias(name))
            .agg(F.count(F.lit(1)).alias(f"{name}_rows"))
            for df, name in ((customers, "tenure_customer"), (accounts, "tenure_account")))
    agree = F.coalesce(F.col("tenure_customer") == F.col("tenure_account"), F.lit(False))
    return c.join(a, "customer_id").where(~agree).select(
        "customer_id", "tenure_customer", "tenure_account",
        (F.col("tenure_customer_rows") * F.col("tenure_account_rows")).alias("pairs"))


def geography_domain_difference(values: DataFrame, column: str = "Geography",
                                expected: Sequence[str] = cfg.EXPECTED_GEOGRAPHY,
                                ignore_nulls: bool = True) -> DataFrame:
    """Symmetric difference of observed distinct values and the expected set.

    One row per value: ``unexpected`` if observed only, ``missing`` if expected
    only. Comparison is exact. With ``ignore_nulls=False`` a null is unexpected.
    The expected set is a literal array, so no second table is scanned.
    """
    observed = values.select(F.col(column).alias("value"))
    if ignore_nulls:
        observed = observed.where(F.col("value").isNotNull())
    observed = observed.groupBy("value").agg(F.lit(True).alias("seen"))
    wanted = F.array(*[F.lit(v) for v in expected])
    unexpected = observed.where(
        F.col("value").isNull() | ~F.array_contains(wanted, F.col("value"))).select(
        "value", F.lit("unexpected").alias("kind"))
    # The expected values are a literal list of a few rows; the observed
    # distinct values stay distributed and are anti-joined against it.
    expected_rows = observed.sparkSession.range(1).select(
        F.explode(wanted).alias("value"))
    missing = expected_rows.join(observed, "value", "left_anti").select(
        "value", F.lit("missing").alias("kind"))
    return unexpected.unionByName(missing)


def exited_violations(accounts: DataFrame, column: str = "exited",
                      allowed: Sequence[int] = cfg.EXPECTED_OUTCOMES) -> DataFrame:
    """Distinct non-null outcomes outside ``allowed`` with their row counts."""
    return (accounts.where(_bad_outcome(column, allowed))
            .groupBy(F.col(column).cast("int").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def gate_violations(customers: DataFrame, accounts: DataFrame,
                    cleaned_customers: DataFrame, key: str = cfg.KEY,
                    count_missing_countries: bool = True) -> DataFrame:
    """The six gates with their violation counts, all evaluated, as six rows.

    ``customers``/``accounts`` are the deduplicated raw sheets;
    ``cleaned_customers`` is the cleaned customer sheet (``CustomerId``,
    ``Geography``). Gates 5 and 6 are counted as the joined table would show
    them: geography of customers whose key has an account, and outcomes
    weighted by the number of customer rows they would join. With
    ``count_missing_countries=False`` gate 5 counts only unexpected countries,
    for checking new rows against a table already known to hold every
    expected country.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    c, a, bad, k, t = (F.col(x) for x in ("c", "a", "bad", "k", "t"))
    both_sheets = (
        customers.select(F.col(key).alias("k"), F.col("tenure").alias("t"), one.alias("c"),
                         none.alias("a"), none.alias("bad"))
        .unionByName(accounts.select(F.col(key).alias("k"), F.col("tenure").alias("t"),
                                     none.alias("c"), one.alias("a"),
                                     F.when(_bad_outcome(), one).otherwise(none).alias("bad"))))
    by_tenure = both_sheets.groupBy("k", "t").agg(
        F.sum("c").alias("c"), F.sum("a").alias("a"), F.sum("bad").alias("bad"))
    by_key = by_tenure.groupBy("k").agg(
        F.sum("c").alias("c"), F.sum("a").alias("a"), F.sum("bad").alias("bad"),
        F.coalesce(F.sum(F.when(t.isNotNull(), c * a)), none).alias("agreeing"))
    # Null keys never match, so each sheet's null key is one the other lacks.
    lacking = F.when(k.isNull(), F.least(c, one) + F.least(a, one)).otherwise(
        F.when((c == 0) | (a == 0), one).otherwise(none))

    def total(x: Column) -> Column:
        return F.coalesce(F.sum(x), none).cast("bigint")

    keyed = by_key.agg(
        F.count_if(c > 1).cast("bigint").alias("g1"),
        F.count_if(a > 1).cast("bigint").alias("g2"),
        total(lacking).alias("g3"),
        total(F.when(k.isNotNull(), c * a - F.col("agreeing"))).alias("g4"),
        total(F.when(k.isNotNull(), bad * c)).alias("g6"))
    found = (cleaned_customers.select("CustomerId", "Geography")
             .where(F.col("Geography").isNotNull())
             .join(accounts.select(F.col(key).alias("CustomerId")), "CustomerId", "left_semi")
             .groupBy("Geography").agg(F.count(F.lit(1)).alias("n")))
    expected = F.col("Geography").isin(list(cfg.EXPECTED_GEOGRAPHY))
    violations = F.count_if(~expected)
    if count_missing_countries:
        violations = violations + F.lit(len(cfg.EXPECTED_GEOGRAPHY)) - F.count_if(expected)
    g5 = found.agg(violations.cast("bigint").alias("g5"))
    counts = keyed.select(
        "g1", "g2", "g3", "g4", g5.scalar().alias("g5"), "g6")
    stack = F.array(*[
        F.struct(F.lit(gate).alias("gate"), F.lit(name).alias("name"),
                 F.col(f"g{gate}").alias("violations"))
        for gate, name in GATE_NAMES])
    return (counts.select(F.inline(stack))
            .withColumn("passed", F.col("violations") == 0))


def enforce_gates(gates: DataFrame) -> list[tuple[int, str, int]]:
    """Collect the six gate rows (a tiny result) and raise for the lowest failure."""
    rows = sorted((r["gate"], r["name"], r["violations"]) for r in gates.collect())
    for gate, name, n in rows:
        if n:
            raise GateError(gate, name, n)
    return rows
