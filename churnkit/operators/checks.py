"""Data-quality checks on the cleaned table, each returned as a small DataFrame.

Checks are data, not exceptions: every check is one aggregate pass (or a
grouped count) whose result lists violations or (check, observed, expected,
passed) rows. ``quality_report`` evaluates all nineteen assertions of the
project's quality suite in a single wide aggregate over the cleaned table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions.bands import product_group
from churnkit.functions.numbers import round_half_even
from churnkit.functions.text import canonical_labels
from churnkit.operators.cleaning import parse_account_sheet, salary_value

# First or last character is Unicode white space.
PADDED = f"^{cfg.WHITESPACE}|{cfg.WHITESPACE}$"

TEXT_COLUMNS = ("Surname", "Geography", "Gender", "AgeGroup", "BalanceGroup",
                "CreditCategory", "ActivityStatus", "ProductGroup")


def _count_text(c: Column) -> Column:
    return c.cast("bigint").cast("string")


def _rate_text(c: Column) -> Column:
    """A rate rounded half-even to 4 places, written with exactly 4 decimals."""
    return F.when(c.isNotNull(), F.format_string("%.4f", round_half_even(c, 4)))


def value_set_text(c: Column) -> Column:
    """Aggregate: distinct values as text, code-point sorted, comma-joined, null as 'null' last.

    The set is reduced by partial aggregation, so its size is the column's
    domain, not its row count.
    """
    vals = F.collect_set(c.cast("string"))
    ordered = F.array_sort(vals, lambda a, b: F.when(
        a.cast("binary") < b.cast("binary"), F.lit(-1)).when(
        a.cast("binary") > b.cast("binary"), F.lit(1)).otherwise(F.lit(0)))
    has_null = F.count_if(c.isNull()) > 0
    return F.concat_ws(",", ordered, F.when(has_null, F.lit("null")))


def key_figures(df: DataFrame, key: str) -> Column:
    """Scalar struct: distinct non-null keys, repeated keys (null included), repeated non-null keys.

    The only part of a report that shuffles by key; other aggregates move one row a task.
    """
    n, k = F.col("n"), F.col("k")
    return (df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count(k).alias("distinct"), F.count_if(n > 1).alias("repeated"),
                 F.count_if((n > 1) & k.isNotNull()).alias("repeated_values"))
            .select(F.struct("*").alias("s")).scalar())


def check_grain(df: DataFrame, expected_rows: int = 10000, key: str = "CustomerId") -> DataFrame:
    """Row count, distinct keys and repeated keys against an expected row count."""
    keys = key_figures(df, key)
    out = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "rows", keys["distinct"].alias("distinct_keys"),
        keys["repeated_values"].alias("repeated_keys"))
    return out.withColumn("passed", (F.col("rows") == expected_rows)
                          & (F.col("distinct_keys") == expected_rows)
                          & (F.col("repeated_keys") == 0))


def check_null_counts(df: DataFrame, surname_nulls: int = 3, age_nulls: int = 3,
                      salary_nulls: int = 3) -> DataFrame:
    """Exact null counts for surname, age and salary, and an all-null card column."""
    agg = df.agg(
        F.count_if(F.col("Surname").isNull()).alias("surname_nulls"),
        F.count_if(F.col("Age").isNull()).alias("age_nulls"),
        F.count_if(F.col("EstimatedSalary").isNull()).alias("salary_nulls"),
        F.count(F.col("HasCrCard")).alias("card_all_null"))
    expected = {"surname_nulls": surname_nulls, "age_nulls": age_nulls,
                "salary_nulls": salary_nulls, "card_all_null": 0}
    stack = F.array(*[
        F.struct(F.lit(k).alias("check"), _count_text(F.col(k)).alias("observed"),
                 F.lit(str(v)).alias("expected")) for k, v in expected.items()])
    return (agg.select(F.inline(stack))
            .withColumn("passed", F.col("observed") == F.col("expected")))


@dataclass(frozen=True)
class MetricExpectations:
    """Expected churn total and rates (as 4-decimal text) for ``check_metrics``."""

    churned: int = 2037
    overall_rate: str = "0.2037"
    group_rates: Mapping[tuple[str, str], str] = field(default_factory=lambda: {
        ("Geography", "Germany"): "0.3244",
        ("ActivityStatus", "Inactive"): "0.2685",
        ("ActivityStatus", "Active"): "0.1427",
    })


def _group_rate(dim: str, value: str, y: Column) -> Column:
    return F.avg(F.when(F.col(dim) == value, y))


def check_metrics(df: DataFrame, expected: MetricExpectations = MetricExpectations(),
                  outcome: str = cfg.OUTCOME) -> DataFrame:
    """Churn total, overall rate and named group rates against expected values."""
    y = F.col(outcome)
    checks = [("churned", _count_text(F.coalesce(F.sum(y), F.lit(0))), str(expected.churned)),
              ("overall_rate", _rate_text(F.avg(y)), expected.overall_rate)]
    for (dim, value), rate in expected.group_rates.items():
        checks.append((f"{dim}={value}", _rate_text(_group_rate(dim, value, y)), rate))
    agg = df.agg(*[obs.alias(f"c{i}") for i, (_, obs, _) in enumerate(checks)])
    stack = F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("observed"),
                 F.lit(exp).alias("expected"))
        for i, (name, _, exp) in enumerate(checks)])
    return (agg.select(F.inline(stack))
            .withColumn("passed", F.coalesce(F.col("observed") == F.col("expected"),
                                             F.lit(False))))


def check_no_padding(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Distinct values that start or end with white space, per text column, with row counts."""
    stack = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                      for c in columns])
    return (df.select(F.inline(stack))
            .where(F.col("value").rlike(PADDED))
            .groupBy("column", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


CATEGORY_SETS = (
    ("Geography", "France,Germany,Spain"),
    ("Gender", "Female,Male"),
    ("Exited", "0,1"),
    ("IsActiveMember", "0,1"),
    ("ProductGroup", "1,2,Three+"),
)


def check_category_sets(df: DataFrame, expected=CATEGORY_SETS) -> DataFrame:
    """Observed value sets (null as a member) against the expected sets."""
    agg = df.agg(*[value_set_text(F.col(c)).alias(c) for c, _ in expected])
    stack = F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("observed"),
                 F.lit(e).alias("expected")) for c, e in expected])
    return (agg.select(F.inline(stack))
            .withColumn("passed", F.col("observed") == F.col("expected")))


def null_profile(df: DataFrame, columns: Sequence[str] = cfg.CLEANED_COLUMNS) -> DataFrame:
    """Null count of every column that has one, with the column's 1-based position."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stack = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                 F.col(c).alias("nulls")) for i, c in enumerate(columns)])
    return agg.select(F.inline(stack)).where(F.col("nulls") > 0)


def geography_domain(df: DataFrame, column: str = "Geography",
                     expected: Sequence[str] = cfg.EXPECTED_GEOGRAPHY) -> DataFrame:
    """Sorted distinct non-null values, their count, and whether they equal ``expected``."""
    vals = F.array_sort(F.collect_set(F.col(column)), lambda a, b: F.when(
        a.cast("binary") < b.cast("binary"), F.lit(-1)).when(
        a.cast("binary") > b.cast("binary"), F.lit(1)).otherwise(F.lit(0)))
    exp = F.array(*[F.lit(v) for v in sorted(expected, key=lambda s: s.encode())])
    return df.agg(vals.alias("geography_values")).select(
        "geography_values", F.size("geography_values").alias("values_count"),
        (F.col("geography_values") == exp).alias("expected_match"))


@dataclass(frozen=True)
class QualityExpectations:
    """Expected values of the nineteen quality assertions."""

    rows: int = 10000
    geography: str = "France,Germany,Spain"
    gender: str = "Female,Male"
    exited: str = "0,1"
    active: str = "0,1"
    surname_nulls: int = 3
    age_nulls: int = 3
    salary_nulls: int = 3
    churned: int = 2037
    overall_rate: str = "0.2037"
    germany_rate: str = "0.3244"
    inactive_rate: str = "0.2685"
    active_rate: str = "0.1427"
    age_group_filled: int = 9997
    product_groups: str = "1,2,Three+"


def quality_report(df: DataFrame, e: QualityExpectations = QualityExpectations(),
                   key: str = "CustomerId", outcome: str = cfg.OUTCOME) -> DataFrame:
    """All nineteen assertions in one pass: check, observed (text) and passed."""
    y = F.col(outcome)
    keys = key_figures(df, key)
    by_key = {"distinct_keys": _count_text(keys["distinct"]),
              "no_repeated_keys": _flag_text(keys["repeated"] == 0)}
    padded = F.count_if(F.col("ProductGroup").rlike(PADDED))
    checks: list[tuple[str, Column, Column]] = []

    def add(name: str, observed: Column, passed_of) -> None:
        checks.append((name, observed, passed_of))

    n = F.count(F.lit(1))
    add("rows", _count_text(n), lambda o: o == str(e.rows))
    add("distinct_keys", F.lit(None), lambda o: o == str(e.rows))
    add("no_repeated_keys", F.lit(None), None)
    add("geography_set", value_set_text(F.col("Geography")), lambda o: o == e.geography)
    add("gender_set", value_set_text(F.col("Gender")), lambda o: o == e.gender)
    add("exited_set", value_set_text(y), lambda o: o == e.exited)
    add("active_set", value_set_text(F.col("IsActiveMember")), lambda o: o == e.active)
    add("surname_nulls", _count_text(F.count_if(F.col("Surname").isNull())),
        lambda o: o == str(e.surname_nulls))
    add("age_nulls", _count_text(F.count_if(F.col("Age").isNull())),
        lambda o: o == str(e.age_nulls))
    add("salary_nulls", _count_text(F.count_if(F.col("EstimatedSalary").isNull())),
        lambda o: o == str(e.salary_nulls))
    add("card_all_null", F.when(F.count(F.col("HasCrCard")) == 0, F.lit("true"))
        .otherwise(F.lit("false")), lambda o: o == "true")
    add("churned", _count_text(F.coalesce(F.sum(y), F.lit(0))),
        lambda o: o == str(e.churned))
    add("overall_rate", _rate_text(F.avg(y)), lambda o: o == e.overall_rate)
    add("germany_rate", _rate_text(_group_rate("Geography", "Germany", y)),
        lambda o: o == e.germany_rate)
    add("inactive_rate", _rate_text(_group_rate("ActivityStatus", "Inactive", y)),
        lambda o: o == e.inactive_rate)
    add("active_rate", _rate_text(_group_rate("ActivityStatus", "Active", y)),
        lambda o: o == e.active_rate)
    add("age_group_filled", _count_text(F.count(F.col("AgeGroup"))),
        lambda o: o == str(e.age_group_filled))
    add("product_group_set", value_set_text(F.col("ProductGroup")),
        lambda o: o == e.product_groups)
    add("product_group_unpadded", F.when(padded == 0, F.lit("true")).otherwise(F.lit("false")),
        lambda o: o == "true")

    agg_cols = [obs.alias(f"c{i}") for i, (name, obs, _) in enumerate(checks)
                if name not in by_key]
    agg = df.agg(*agg_cols).withColumns(
        {f"c{i}": by_key[name] for i, (name, _, _) in enumerate(checks) if name in by_key})
    rows = []
    for i, (name, _, passed_of) in enumerate(checks):
        obs = F.col(f"c{i}")
        passed = (obs == "true") if passed_of is None else passed_of(obs)
        rows.append(F.struct(F.lit(name).alias("check"), obs.alias("observed"),
                             F.coalesce(passed, F.lit(False)).alias("passed")))
    return agg.select(F.inline(F.array(*rows)))


QUALITY_CHECKS = ("rows", "distinct_keys", "no_repeated_keys", "geography_set", "gender_set",
                  "exited_set", "active_set", "surname_nulls", "age_nulls", "salary_nulls",
                  "card_all_null", "churned", "overall_rate", "germany_rate", "inactive_rate",
                  "active_rate", "age_group_filled", "product_group_set",
                  "product_group_unpadded")


def _flag_text(c: Column) -> Column:
    return F.when(c, F.lit("true")).otherwise(F.lit("false"))


def _set_text(rule: str, has_null: Column) -> Column:
    """A configured value set, with 'null' appended when the sheet holds a null."""
    return F.concat_ws(",", F.lit(rule), F.when(has_null, F.lit("null")))


def derived_expectations(customers: DataFrame, accounts: DataFrame,
                         e: QualityExpectations = QualityExpectations()) -> DataFrame:
    """Expected values of the nineteen assertions, taken from the deduplicated sheets.

    ``customers``/``accounts`` are the deduplicated raw sheets (snake_case
    columns, missing-value tokens already null). Counts, null counts, rates
    and the card decision come from the sheets, before the join, so they
    scale with the export; label sets keep the configured rules of ``e``,
    with 'null' added when the sheet holds a missing value. One aggregate per
    sheet (partial aggregation, no shuffle of rows) plus one key join for the
    Germany rate; result: (position, check, expected).
    """
    age = F.col("age")
    banded = (age >= F.lit(cfg.AGE_EDGES[0])) & (age <= F.lit(cfg.AGE_EDGES[-1]))
    c = customers.agg(
        F.count_distinct(F.col(cfg.KEY)).alias("keys"),
        F.count_if(F.col("surname").isNull()).alias("surname_nulls"),
        F.count_if(age.isNull()).alias("age_nulls"),
        F.count_if(salary_value(F.col("estimated_salary")).isNull()).alias("salary_nulls"),
        (F.count_if(F.col("geography").isNull()) > 0).alias("geo_null"),
        (F.count_if(F.col("gender").isNull()) > 0).alias("gender_null"),
        F.count_if(banded).alias("age_banded"))
    parsed = parse_account_sheet(accounts)
    y, active = F.col("Exited"), F.col("IsActiveMember")
    a_row = parsed.agg(
        F.coalesce(F.sum(y), F.lit(0)).alias("churned"),
        F.avg(y).alias("overall_rate"),
        F.avg(F.when(active == 0, y)).alias("inactive_rate"),
        F.avg(F.when(active == 1, y)).alias("active_rate"),
        (F.count_if(y.isNull()) > 0).alias("exited_null"),
        (F.count_if(active.isNull()) > 0).alias("active_null"),
        (F.count_if(~F.col("HasCrCard").eqNullSafe(active)) == 0).alias("card_copy"),
        value_set_text(product_group(F.col("NumOfProducts"), cfg.PRODUCT_GROUP_FROM,
                                     cfg.PRODUCT_GROUP_TOP)).alias("product_groups"))
    # The account aggregate is one row; as a struct-valued scalar subquery it
    # is evaluated once and read field by field, with no join between the two
    # one-row aggregates.
    a_struct = a_row.select(F.struct(*a_row.columns).alias("s")).scalar()

    def a(name: str) -> Column:
        return a_struct[name]

    germany = (customers
               .where(canonical_labels(F.col("geography"), cfg.GEOGRAPHY_ALIASES) == "Germany")
               .select(F.col(cfg.KEY).alias("CustomerId"))
               .join(parsed.select("CustomerId", "Exited"), "CustomerId")
               .agg(F.avg("Exited").alias("r")).scalar())
    expected = {
        "rows": _count_text(F.col("keys")),
        "distinct_keys": _count_text(F.col("keys")),
        "no_repeated_keys": F.lit("true"),
        "geography_set": _set_text(e.geography, F.col("geo_null")),
        "gender_set": _set_text(e.gender, F.col("gender_null")),
        "exited_set": _set_text(e.exited, a("exited_null")),
        "active_set": _set_text(e.active, a("active_null")),
        "surname_nulls": _count_text(F.col("surname_nulls")),
        "age_nulls": _count_text(F.col("age_nulls")),
        "salary_nulls": _count_text(F.col("salary_nulls")),
        "card_all_null": _flag_text(a("card_copy")),
        "churned": _count_text(a("churned")),
        "overall_rate": _rate_text(a("overall_rate")),
        "germany_rate": _rate_text(germany),
        "inactive_rate": _rate_text(a("inactive_rate")),
        "active_rate": _rate_text(a("active_rate")),
        "age_group_filled": _count_text(F.col("age_banded")),
        "product_group_set": a("product_groups"),
        "product_group_unpadded": F.lit("true"),
    }
    stack = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("check"),
                               expected[name].alias("expected"))
                      for i, name in enumerate(QUALITY_CHECKS)])
    return c.select(F.inline(stack))


def quality_report_derived(cleaned: DataFrame, customers: DataFrame, accounts: DataFrame,
                           key: str = "CustomerId", outcome: str = cfg.OUTCOME) -> DataFrame:
    """The nineteen assertions with expectations derived from the deduplicated sheets.

    Observed values are those of ``quality_report`` over the cleaned table;
    expected values come from ``derived_expectations``. A failure therefore
    means the cleaning lost, added or altered something between the sheets
    and the published table, whatever the export's size. Both sides are
    nineteen rows, so the final join is a broadcast of a bounded table.
    Columns: check, observed, expected, passed, in the report's order.
    """
    observed = quality_report(cleaned, key=key, outcome=outcome).select("check", "observed")
    expected = derived_expectations(customers, accounts)
    return (expected.join(F.broadcast(observed), "check", "left")
            .orderBy("position")
            .select("check", "observed", "expected",
                    F.coalesce(F.col("observed") == F.col("expected"),
                               F.lit(False)).alias("passed")))
