"""Publishes a backlog of deliveries one by one, without cleaning each on its own.

A delivery is small, and the fixed cost of the Spark jobs that clean one is far above that
of its rows. So two streams read the same deliveries:

* One takes all that have arrived at once. It finds for each row the first delivery that
  brought it, and for each delivery whether the table up to it passes the gates. The rows
  that a delivery adds to the cleaned table are written to a folder of their own.
* The other takes one delivery in a micro-batch and publishes it as a version: the prepared
  folder moves into the table, and the version gets its mark and its record in the history.
  These are single rows, which are written without Spark jobs.

The result has the layout of ``churnkit.streaming.workbooks`` and is read by the same functions.
Deliveries must arrive in ascending ``delivery_id``.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.operators.cleaning import card_differs, clean_customer_sheet, join_sheets, parse_account_sheet
from churnkit.operators.reconcile import enforce_gates, gate_violations
from churnkit.session import hadoop_path
from churnkit.sinks.files import write_record
from churnkit.streaming.resends import SHEETS, numbered_rows, numbered_sheet, sending_states
from churnkit.streaming.workbooks import PublishCleanedWorkbooks, _batches, _touching, _write_batch

LAYOUTS = {cfg.CUSTOMER_SHEET: cfg.CUSTOMER_LAYOUT, cfg.ACCOUNT_SHEET: cfg.ACCOUNT_LAYOUT}
#: So many deliveries' records are held in memory while they are published.
RECORDS_AT_ONCE = 1000


class PrepareDeliveries:
    """``foreachBatch`` handler: clean all deliveries of a batch (delivery_id, path, content) together."""

    def __init__(self, output_dir: str):
        self.prepared = f"{output_dir.rstrip('/')}/prepared"

    def _first_seen(self, rows: DataFrame, sheet: str, batch_id: int) -> DataFrame:
        """The batch's different rows and the earlier ones of their keys, each with the delivery that brought it first."""
        columns = list(LAYOUTS[sheet].data_columns)
        path = f"{self.prepared}/rows/{sheet}"
        found = numbered_sheet(rows, sheet, "delivery_id").select(*columns, "delivery_id")
        earlier = _batches(rows.sparkSession, path, batch_id - 1) if batch_id else None
        if earlier is not None:
            found = found.unionByName(_touching(earlier, found.select(F.col(cfg.KEY).alias("_k")).distinct()))
        _write_batch(found.groupBy(*columns).agg(F.min("delivery_id").alias("delivery_id")), batch_id, path)
        return _batches(rows.sparkSession, path, batch_id, since=batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(numbered_rows(batch, "delivery_id"), batch_id, f"{self.prepared}/raw")
        raw = _batches(spark, f"{self.prepared}/raw", batch_id, since=batch_id)
        customers, accounts = (self._first_seen(raw, s, batch_id) for s in SHEETS)
        first = batch.agg(F.min("delivery_id")).first()[0]
        # Earlier batches passed, so every expected country is there.
        beginning = batch_id == 0
        states = sending_states(*(s.withColumnRenamed("delivery_id", "sending_id").withColumn("until", F.lit(None).cast("bigint"))
                                  for s in (customers, accounts)))
        sound = (F.col("at_fault") == 0) & (F.col("all_countries") | F.lit(not beginning))
        start, failing = states.agg(F.min("at"), F.min(F.when(~sound & (F.col("at") >= first), F.col("at")))).first()
        if beginning and (start is None or start > first):
            failing = first  # it has no rows
        passed = F.lit(True) if failing is None else F.col("delivery_id") < failing

        new_c, new_a = (s.where((F.col("delivery_id") >= first) & passed) for s in (customers, accounts))
        brought = new_c.select(F.col(cfg.KEY).alias("CustomerId"), "delivery_id")
        cleaned = (join_sheets(clean_customer_sheet(new_c), parse_account_sheet(new_a)).join(brought, "CustomerId")
                   .select(*cfg.CLEANED_COLUMNS, "delivery_id"))
        path = f"{self.prepared}/cleaned/{batch_id}"
        cleaned.hint("rebalance", "delivery_id").write.mode("overwrite").partitionBy("delivery_id").parquet(path)
        files = batch.where(passed).groupBy("delivery_id").agg(F.sort_array(F.collect_set("path")).alias("files"))
        sizes = (spark.read.schema(cleaned.schema).parquet(path).groupBy("delivery_id")
                 .agg(F.count(F.lit(1)).alias("new_rows"), F.count_if(card_differs()).alias("differing_rows")))
        _write_batch(files.join(sizes, "delivery_id", "left").select(
            "delivery_id", "files", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("new_rows", "differing_rows")), F.lit(batch_id).alias("part")),
            batch_id, f"{self.prepared}/records")
        if failing is not None:
            customers, accounts = (s.where(F.col("delivery_id") <= failing) for s in (customers, accounts))
            enforce_gates(gate_violations(customers, accounts, clean_customer_sheet(customers), count_missing_countries=beginning))


class PublishPreparedDeliveries(PublishCleanedWorkbooks):
    """``foreachBatch`` handler: publish the one prepared delivery of a batch (delivery_id)."""

    def __init__(self, output_dir: str):
        super().__init__(output_dir)
        self._records: dict[int, tuple] = {}
        self._last: tuple | None = None

    def _prepared(self, batch: DataFrame) -> tuple:
        ids = {r.delivery_id for r in batch.select("delivery_id").collect()}
        if len(ids) != 1:
            raise ValueError(f"a version takes one delivery, not {sorted(ids)}")
        wanted = ids.pop()
        if wanted not in self._records:
            found = _batches(batch.sparkSession, f"{self.output_dir}/prepared/records")
            rows = [] if found is None else found.where(F.col("delivery_id") >= wanted).orderBy("delivery_id").limit(RECORDS_AT_ONCE).collect()
            self._records = {r.delivery_id: r for r in rows}
        if wanted not in self._records:
            raise LookupError(f"delivery {wanted} isn't prepared")
        return self._records[wanted]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, record = batch.sparkSession, self._prepared(batch)
        mark = f"{self.current_path}/batch_id={batch_id}"
        marks, files = hadoop_path(spark, f"{mark}/*.parquet")
        if not files.globStatus(marks):
            source, target = (hadoop_path(spark, p)[0] for p in (
                f"{self.output_dir}/prepared/cleaned/{record.part}/delivery_id={record.delivery_id}", f"{self.cleaned_path}/batch_id={batch_id}"))
            # After a stop the folder may have moved already; a delivery of known rows has none.
            if files.exists(source) and not files.exists(target):
                files.mkdirs(target.getParent())
                if not files.rename(source, target):
                    raise OSError(f"{source} can't be moved to {target}")
            write_record(spark, f"{self.card_path}/batch_id={batch_id}", differing_rows=pa.scalar(record.differing_rows, pa.int64()))
            write_record(spark, mark, published=pa.scalar(batch_id, pa.int32()))
        written = max(f.getModificationTime() for f in files.globStatus(marks))
        self._add_record(spark, batch_id, record, datetime.fromtimestamp(written / 1000, timezone.utc))

    def _add_record(self, spark: SparkSession, batch_id: int, record: tuple, published_at: datetime) -> None:
        if self._last is None:
            earlier = _batches(spark, self.history_path, batch_id - 1)
            at, rows = (None, None) if earlier is None else earlier.agg(F.unix_micros(F.max("published_at")), F.max("row_count")).first()
            self._last = (datetime.fromtimestamp((at or 0) / 1e6, timezone.utc), rows or 0)
        # Clocks may be set back; the history never goes back.
        self._last = (max(self._last[0], published_at), self._last[1] + record.new_rows)
        write_record(spark, f"{self.history_path}/batch_id={batch_id}", published_at=pa.scalar(self._last[0], pa.timestamp("us", "UTC")),
                     files=pa.scalar(record.files, pa.list_(pa.string())), row_count=pa.scalar(self._last[1], pa.int64()))


def publish_deliveries(arrived: DataFrame, one_by_one: DataFrame, output_dir: str, checkpoint_location: str) -> None:
    """Publish every delivery that has arrived as a version of its own, and stop.

    Both streams bring the same rows (delivery_id, path, content): ``arrived`` all at once,
    ``one_by_one`` a delivery in each micro-batch. If a delivery fails a gate, those before
    it are published and the stream's error is raised.
    """
    def run(rows: DataFrame, handler, name: str) -> None:
        (rows.writeStream.foreachBatch(handler).option("checkpointLocation", f"{checkpoint_location}/{name}")
         .trigger(availableNow=True).start().awaitTermination())

    rejected = None
    try:
        run(arrived, PrepareDeliveries(output_dir), "prepare")
    except StreamingQueryException as error:
        if "GateError" not in str(error):
            raise
        rejected = error
    try:
        run(one_by_one.select("delivery_id"), PublishPreparedDeliveries(output_dir), "publish")
    except StreamingQueryException as error:
        # The rejected delivery isn't prepared, which ends the second stream.
        if rejected is None or "LookupError" not in str(error):
            raise
    if rejected is not None:
        raise rejected
