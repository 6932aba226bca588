"""Keeps the cleaned table right while branches send corrected workbooks.

A workbook replaces the one sent earlier under the same path, and takes back all that it
brought. Each version of a workbook is valid from its own sending to the next of its
path. The state after a sending is made of the workbooks valid then.

A micro-batch may bring many sendings. Their states are not built one by one: each row
counts in how many valid workbooks it stands, and running sums over the sendings tell per
customer when rows came and went, and so when a customer would have failed a gate. The
newest state in which nobody does, and no expected country is missing, is published. If
there is none, the table and its audit stay as they were.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit import config as cfg
from churnkit.functions.text import canonical_labels
from churnkit.plans.cleaning_job import run_cleaning
from churnkit.sources.workbook import as_raw_sheet, sheet_table, workbook_rows

SHEETS = (cfg.CUSTOMER_SHEET, cfg.ACCOUNT_SHEET)


def with_validity(sendings: DataFrame) -> DataFrame:
    """``sendings`` (sending_id, path) with ``until``, the sending that replaces each; null for the latest."""
    return sendings.withColumn("until", F.lead("sending_id").over(Window.partitionBy("path").orderBy("sending_id")))


def _changes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """When each different row appears (change 1) and disappears (-1), however many workbooks hold it."""
    held = rows.select(*columns, "sending_id", "until").distinct()
    step = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("step"))
    steps = held.select(*columns, F.inline(F.array(step("sending_id", 1), step("until", -1)))).where("at is not null")
    row = Window.partitionBy(*columns).orderBy("at")
    there = (steps.groupBy(*columns, "at").agg(F.sum("step").alias("step"))
             .withColumn("there", (F.sum("step").over(row) > 0).cast("int")))
    change = F.col("there") - F.coalesce(F.lag("there").over(row), F.lit(0))
    return there.withColumn("change", change).where("change <> 0").drop("there", "step")


def numbered_rows(files: DataFrame, number: str) -> DataFrame:
    """``workbook_rows`` of ``files`` (path, content), which keep the ``number`` of their file beside its path."""
    return workbook_rows(files.select(F.to_json(F.struct(number, "path")).alias("path"), "content"))


def numbered_sheet(rows: DataFrame, sheet: str, number: str) -> DataFrame:
    """One sheet of ``numbered_rows`` in raw layout, with ``number`` as a column."""
    return (as_raw_sheet(sheet_table(rows, sheet), sheet)
            .withColumn(number, F.get_json_object("source_file", f"$.{number}").cast("bigint"))
            .withColumn("source_file", F.get_json_object("source_file", "$.path")))


def passing_sendings(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """(at): the sendings after which the valid workbooks together pass every gate."""
    return sending_states(customers, accounts).where((F.col("at_fault") == 0) & F.col("all_countries")).select("at")


def sending_states(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each sending that changes a row: how many customers then fail a gate, and whether every expected country is there.

    Both sheets are in raw layout, with the ``sending_id`` and ``until`` of their workbook.
    """
    country = canonical_labels(F.col("geography"), cfg.GEOGRAPHY_ALIASES)
    expected = {f"in_{n}": country == value for n, value in enumerate(cfg.EXPECTED_GEOGRAPHY)}
    # The sums of a customer with one row on either sheet are the values of these rows.
    told = {
        "rows_c": (F.lit(1), F.lit(0)), "rows_a": (F.lit(0), F.lit(1)),
        "tenures": (F.col("tenure").isNotNull().cast("int"),) * 2, "difference": (F.col("tenure"), -F.col("tenure")),
        "invalid": (~country.isin(list(cfg.EXPECTED_GEOGRAPHY)), ~F.col("exited").isin(list(cfg.EXPECTED_OUTCOMES))),
        **{name: (found, F.lit(0)) for name, found in expected.items()}}
    changes = None
    for side, (sheet, layout) in enumerate(((customers, cfg.CUSTOMER_LAYOUT), (accounts, cfg.ACCOUNT_LAYOUT))):
        own = _changes(sheet, list(layout.data_columns)).select(
            cfg.KEY, "at", *((F.coalesce(value[side].cast("bigint"), F.lit(0)) * F.col("change")).alias(name) for name, value in told.items()))
        changes = own if changes is None else changes.unionByName(own)
    so_far = Window.partitionBy(cfg.KEY).orderBy("at")
    states = changes.groupBy(cfg.KEY, "at").agg(*(F.sum(c).alias(c) for c in told)).select(
        cfg.KEY, "at", *(F.sum(c).over(so_far).alias(c) for c in told))
    gone = (F.col("rows_c") == 0) & (F.col("rows_a") == 0)
    sound = ((F.col("rows_c") == 1) & (F.col("rows_a") == 1) & (F.col("tenures") == 2) & (F.col("difference") == 0)
             & (F.col("invalid") == 0) & F.col(cfg.KEY).isNotNull())
    figures = ["at_fault", *expected]
    states = states.withColumn("at_fault", (~(gone | sound)).cast("bigint"))
    before = [F.coalesce(F.lag(c).over(so_far), F.lit(0)) for c in figures]
    # One row per sending from here on.
    totals = states.select("at", *((F.col(c) - b).alias(c) for c, b in zip(figures, before))).groupBy("at").agg(*(F.sum(c).alias(c) for c in figures))
    totals = totals.select("at", *(F.sum(c).over(Window.orderBy("at")).alias(c) for c in figures))
    return totals.select("at", "at_fault", (F.least(*expected) > 0).alias("all_countries"))


class PublishResentWorkbooks:
    """``foreachBatch`` handler: keep the batch's workbooks and publish the newest state that passes the gates."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, kept = batch.sparkSession, f"{self.output_dir}/workbooks"
        # A batch that comes again after a stop replaces what it kept.
        batch.select("sending_id", "path").write.mode("overwrite").parquet(f"{kept}/sendings/batch_id={batch_id}")
        numbered_rows(batch, "sending_id").write.mode("overwrite").parquet(f"{kept}/rows/batch_id={batch_id}")

        up_to_now = F.col("batch_id") <= batch_id
        sendings = with_validity(spark.read.parquet(f"{kept}/sendings").where(up_to_now).select("sending_id", "path"))
        # Versions that were replaced before this batch began tell nothing new.
        first = batch.agg(F.min("sending_id")).first()[0]
        sendings = sendings.where(F.col("until").isNull() | (F.col("until") >= F.lit(first))).select("sending_id", "until")
        rows = spark.read.parquet(f"{kept}/rows").where(up_to_now)
        customers, accounts = (numbered_sheet(rows, s, "sending_id").join(sendings, "sending_id") for s in SHEETS)
        newest = passing_sendings(customers, accounts).where(F.col("at") >= F.lit(first)).agg(F.max("at")).first()[0]
        # A sending that changes no row leaves the state before it, which is published already or failed.
        if newest is not None:
            valid = (F.col("sending_id") <= newest) & (F.col("until").isNull() | (F.col("until") > newest))
            run_cleaning(spark, *(s.where(valid).drop("sending_id", "until") for s in (customers, accounts)), f"{self.output_dir}/cleaned",
                         source=self.output_dir, staging=f"{self.output_dir}/staging", audit_path=f"{self.output_dir}/cleaning_audit.json")


def start_resend_cleaning(workbooks: DataFrame, output_dir: str, checkpoint_location: str) -> StreamingQuery:
    """Work through all sendings that have arrived in a stream of (sending_id, path, content), and stop."""
    return (workbooks.writeStream.foreachBatch(PublishResentWorkbooks(output_dir))
            .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())


def published_resends(spark: SparkSession, output_dir: str) -> DataFrame:
    """The cleaned table published last; no rows if no state ever passed the gates."""
    try:
        return spark.read.parquet(f"{output_dir.rstrip('/')}/cleaned/table=current")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], cfg.CLEANED_DDL)
