"""Token nulling and exact deduplication of raw sheets.

Deduplication groups on every data column. Spark aggregates partially on the
map side before the shuffle, so a row pasted millions of times collapses to a
single row per input partition before anything moves: a hot customer cannot
overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.config import KEY, MISSING_TOKENS
from churnkit.functions.text import null_tokens


def null_missing_tokens(df: DataFrame, text_columns: Sequence[str],
                        tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens with null in the given text columns."""
    return df.withColumns({c: null_tokens(F.col(c), tokens) for c in text_columns})


def exact_dedup(df: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``data_columns`` (nulls equal); others dropped."""
    return df.select(*data_columns).dropDuplicates(list(data_columns))


def duplicate_groups(df: DataFrame, data_columns: Sequence[str], sheet: str,
                     tag_column: str = "source_file") -> DataFrame:
    """Each set of exactly repeated rows: sheet, key, copy count and sorted source tags.

    Copies are counted per group with a partial aggregate; the distinct tags of
    a group are first reduced to (group, tag) pairs so the final set per group is
    bounded by the number of source files, not by the number of copies.
    """
    cols = list(data_columns)
    per_tag = df.groupBy(*cols, tag_column).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_tag.groupBy(*cols)
        .agg(F.sum("_n").alias("copies"),
             F.sort_array(F.collect_list(tag_column)).alias("source_files"))
        .where(F.col("copies") > 1)
        .select(F.lit(sheet).alias("sheet"), F.col(KEY).alias("customer_id"),
                F.col("copies").cast("bigint").alias("copies"), "source_files")
    )

