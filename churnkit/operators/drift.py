"""How far each export file's values lie from those of all other files.

Every file and field is summarised once: how many values it has, and the values at equal
steps through them in ascending order. Such summaries are small whatever the size of the file, and
those of several files together are a summary of all, so a new file is compared with old
ones without reading these again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions.numbers import parse_amount
from churnkit.operators.cleaning import salary_value

#: Steps of a summary. Shares read from it are off by one step at most, differences of two shares by two.
STEPS = 1000
#: Spark finds each step's value within this part of the file's values.
ACCURACY = 20_000

CUSTOMER_FIELDS = {"credit_score": F.col, "age": F.col, "tenure": F.col, "estimated_salary": lambda c: salary_value(F.col(c))}
ACCOUNT_FIELDS = {"balance": lambda c: parse_amount(F.col(c)), "num_of_products": F.col}


def summaries(sheet: DataFrame, name: str, data_columns: tuple[str, ...], fields: Mapping[str, Column]) -> DataFrame:
    """Per file and field: value_count, missing_count and ``steps``, the values at equal steps.

    Rows of one file that are equal in all data columns count once.
    """
    rows = sheet.select("source_file", *data_columns).distinct()
    told = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), value(f).cast("double").alias("value")) for f, value in fields.items())))
    return (rows.select("source_file", told.alias("t")).groupBy(F.lit(name).alias("sheet"), "source_file", "t.field")
            .agg(F.count("t.value").alias("value_count"), F.count_if(F.col("t.value").isNull()).alias("missing_count"),
                 F.percentile_approx("t.value", [k / STEPS for k in range(1, STEPS + 1)], ACCURACY).alias("steps")))


def sheet_summaries(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """``summaries`` of both sheets, which come with missing-value tokens already null."""
    return summaries(customers, cfg.CUSTOMER_SHEET, cfg.CUSTOMER_LAYOUT.data_columns, CUSTOMER_FIELDS).union(
        summaries(accounts, cfg.ACCOUNT_SHEET, cfg.ACCOUNT_LAYOUT.data_columns, ACCOUNT_FIELDS))


def drift(found: DataFrame) -> DataFrame:
    """Per sheet, file and field of ``found`` summaries: its median, and its shift from the other files.

    ``shift`` is the largest difference, over all numbers x, between the share of the
    file's values up to x and that share among the other files' values together: 0 if
    they are alike, 1 if they don't overlap. It is null if either side has no values.
    """
    field = ["sheet", "field"]
    points = found.where("value_count > 0").select(*field, "source_file", "value_count", F.explode("steps").alias("x")).groupBy(
        *field, "source_file", "value_count", "x").agg(F.count(F.lit(1)).alias("n"))
    points = points.withColumn("mass", F.col("value_count") * F.col("n") / STEPS)
    everywhere = points.groupBy(*field, "x").agg(F.sum("mass").alias("at"))
    ascending = Window.partitionBy(*field).orderBy("x")
    everywhere = everywhere.withColumn("up_to", F.sum("at").over(ascending))
    own = Window.partitionBy(*field, "source_file").orderBy("x")
    counts = found.groupBy(*field).agg(F.sum("value_count").alias("all_values"))
    rows = points.withColumn("own", F.sum("mass").over(own)).join(everywhere, [*field, "x"]).join(counts, field)
    others = F.nullif(F.col("all_values") - F.col("value_count"), F.lit(0))
    # The difference is largest at one of the file's own values, or just below it.
    apart = [F.abs((F.col("own") - own_less) / F.col("value_count") - (F.col("up_to") - F.col("own") - (less - own_less)) / others)
             for own_less, less in ((F.lit(0.0), F.lit(0.0)), (F.col("mass"), F.col("at")))]
    shift = rows.groupBy(*field, "source_file").agg(F.max(F.greatest(*apart)).alias("shift"))
    return found.join(shift, [*field, "source_file"], "left").select(
        "sheet", "source_file", "field", "value_count", "missing_count", F.col("steps")[STEPS // 2 - 1].alias("median"), "shift")
