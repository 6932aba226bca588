"""Exports for BI tools and reports: headed CSV tables and indented JSON documents.

CSV is written by Spark's CSV writer (one file per partition for the cleaned
table, one file in all for small reports) with the quoting a spreadsheet
expects: fields holding a comma, quote or line break are quoted with doubled
inner quotes, nulls are empty fields, text is never trimmed. JSON documents are
single small records (an audit, a KPI set); they are rendered with the
standard library and written as one file through the cluster file system.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from churnkit import config as cfg
from churnkit.functions.text import null_tokens
from churnkit.session import hadoop_path

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Quoted empty text reads as this, and is then told apart from an empty field (null).
_EMPTY_TEXT = "\ue000"

_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_WHOLE_NUMBER = r"^[+-]?\d+(\.0*)?$"
_INT_MAX = 2**31 - 1


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV, overwriting ``path``; one file when ``single_file``."""
    if single_file:
        df = df.repartition(1)
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def replace_table(df: DataFrame, folder: str) -> str:
    """Publish ``df`` in ``folder`` in place of what was published there; returns the table's path.

    The new rows are first written in full beside the old ones, and Spark exchanges the
    two when the last task has ended. A write that fails leaves the old table as it
    was. ``df`` must have rows: an empty one would exchange nothing.
    """
    (df.withColumn("table", F.lit("current")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("table").parquet(folder))
    return f"{folder}/table=current"


def read_csv_typed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a headed CSV with declared column types; empty fields read as null, quoted ones as empty text."""
    df = (spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_TEXT)
          .option("multiLine", "true").option("mode", "FAILFAST").schema(ddl).csv(path))
    return df.select(*[
        F.when(F.col(f"`{c}`") != _EMPTY_TEXT, F.col(f"`{c}`"))
        .when(F.col(f"`{c}`").isNotNull(), F.lit("")).alias(c) if kind == "string"
        else F.col(f"`{c}`") for c, kind in df.dtypes])


def read_csv_inferred(spark: SparkSession, path: str, *,
                      integer_columns: Iterable[str] = (),
                      long_columns: Iterable[str] = (),
                      double_columns: Iterable[str] = (),
                      text_columns: Iterable[str] = (),
                      tokens: Sequence[str] = cfg.MISSING_TOKENS) -> DataFrame:
    """Read a headed CSV, turning missing-value tokens into nulls and inferring types.

    A column whose non-null values are all whole numbers (``42`` or ``42.0``)
    becomes int, or bigint when it is listed in ``long_columns`` or exceeds
    the int range; other numeric columns become double; the rest stay text.
    Columns listed in ``integer_columns`` must be whole: a fractional value
    there raises ``ValueError``; all-null ones become int. Those in
    ``double_columns`` and ``text_columns`` get that type whatever they hold. Inference is one
    distributed aggregate, like Spark's own schema inference.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
           .option("inferSchema", "false").csv(path))
    cols = raw.columns
    clean = raw.select(*[null_tokens(F.col(f"`{c}`"), tokens).alias(c) for c in cols])
    stats = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        stats += [F.count(x).alias(f"n{i}"),
                  F.count_if(x.rlike(_WHOLE_NUMBER)).alias(f"w{i}"),
                  F.count_if(x.rlike(_PLAIN_NUMBER)).alias(f"d{i}"),
                  F.max(F.abs(x.try_cast("double"))).alias(f"m{i}")]
    s = clean.agg(*stats).first()
    integer_columns, long_columns = set(integer_columns), set(long_columns)
    double_columns, text_columns = set(double_columns), set(text_columns)
    out = []
    for i, c in enumerate(cols):
        n, whole, num, mag = s[f"n{i}"], s[f"w{i}"], s[f"d{i}"], s[f"m{i}"] or 0.0
        x = F.col(f"`{c}`")
        if c in text_columns:
            out.append(x.alias(c))
            continue
        if c in double_columns:
            out.append(x.cast("double").alias(c))
            continue
        if c in integer_columns and whole != n:
            raise ValueError(f"column {c} holds a fractional or non-numeric value")
        if n and whole == n or (c in integer_columns and n == 0):
            typ = "bigint" if c in long_columns or mag > _INT_MAX else "int"
            out.append(x.cast("double").cast(typ).alias(c))
        elif n and num == n:
            out.append(x.cast("double").alias(c))
        else:
            out.append(x.alias(c))
    return clean.select(*out)


def write_record(spark: SparkSession, folder: str, **values: pa.Scalar) -> None:
    """Write one row as the only Parquet file of ``folder``, without a Spark job; a row written there before stays.

    The file appears at once and whole.
    """
    target, fs = hadoop_path(spark, f"{folder}/record.parquet")
    if fs.globStatus(hadoop_path(spark, f"{folder}/*.parquet")[0]):
        return
    content = pa.BufferOutputStream()
    pq.write_table(pa.table({name: pa.array([v.as_py()], v.type) for name, v in values.items()}), content)
    unfinished = hadoop_path(spark, f"{folder}/_record")[0]
    out = fs.create(unfinished, True)
    try:
        out.write(bytearray(content.getvalue()))
    finally:
        out.close()
    if not fs.rename(unfinished, target):
        raise OSError(f"{unfinished} can't be moved to {target}")


def write_document(spark: SparkSession, text: str, path: str) -> None:
    """Write ``text`` as one UTF-8 file at ``path``, overwriting it."""
    p, fs = hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``document``: the whole text of the file at ``path``."""
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("document"))


def json_document(record: dict) -> str:
    """Two-space indented JSON, keys in record order, non-ASCII escaped."""
    return json.dumps(record, indent=2, ensure_ascii=True)


def single_record(df: DataFrame) -> dict:
    """The one row of a one-row report as a plain dict (maps kept in entry order)."""
    # Maps are collected as their entry arrays: a map converted straight to
    # Python passes through a hash map and loses its entry order.
    maps = {f.name for f in df.schema.fields if isinstance(f.dataType, MapType)}
    rows = df.select(*[F.map_entries(F.col(c)).alias(c) if c in maps else F.col(c)
                       for c in df.columns]).take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one report row, found {len(rows)}")
    record = rows[0].asDict(recursive=True)
    for c in maps:
        if record[c] is not None:
            record[c] = {e["key"]: e["value"] for e in record[c]}
    return record


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the single CSV file in folder ``path``: line_no (from 1) and line."""
    text = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return text.select(F.posexplode(F.split(body, "\n"))).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), F.col("col").alias("line"))


def export_columns(df: DataFrame, columns: Sequence[tuple[str, int | None]]) -> DataFrame:
    """Columns as export text: doubles in shortest decimal form at given places."""
    from churnkit.functions.numbers import decimal_text

    out = []
    for name, places in columns:
        c = F.col(name)
        out.append((decimal_text(c, places) if places is not None else c).alias(name))
    return df.select(*out)
