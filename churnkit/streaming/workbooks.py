"""Continuous cleaning of exported workbooks as they land in a folder.

Exports keep arriving: branches drop new ``.xlsx`` files into a landing
folder, some of them days or weeks after the date in their name. This job
keeps the cleaned customer table current with a Structured Streaming query:

* Source: Spark's ``binaryFile`` stream over the landing folder. The file
  source records which files each micro-batch took in its offset log under
  the checkpoint location, so a restart after a stop neither skips nor
  repeats a file. ``maxFileAge`` is set far beyond any export's life, so a
  file whose modification time is older than files already seen is still
  taken (the default age limit of a week would silently drop it).
* Sink: ``foreachBatch``, incremental. Each batch's workbooks are parsed on
  executors (``workbook_rows``) and staged under ``raw/batch_id=N``. The
  deduplicated sheets are append-only state under ``dedup/<sheet>/batch_id=N``:
  a batch adds only rows no earlier batch holds, found by an anti-join
  against the earlier rows of the keys it touches, so exact repeats across
  files count once.
* Gates over all data seen so far, evaluated on the touched keys only. A batch
  runs only after every earlier batch passed, so keys the batch does not touch
  still pass gates 1 to 4 and 6, and every expected country is already
  present, which leaves gate 5 with the unexpected countries of the new rows.
  The first batch is checked in full.
* Publishing, also incremental. When the gates pass, every new row belongs to
  a key that is new on both sheets: an earlier key would now repeat, or would
  already have failed the key-set gate. The batch's cleaned rows are therefore
  the join of its own new rows; they go to ``cleaned/batch_id=N`` with the
  parsed card flag, next to the batch's count of rows whose card flag differs
  from the activity flag. ``published_table`` reads the batches up to the
  ``current`` pointer and quarantines the card column when the summed count is
  zero, which is the table-wide copy decision of the batch job.

Every write overwrites the batch's own folder, also when it has no rows, so a
replayed batch replaces its rows instead of adding them twice. When a gate
fails the handler raises and the stream stops with the error. Each batch that
passed leaves a mark of its own under ``current``; the highest one counts, so the last
good table stays readable whenever a batch is cut off.

Each published batch is a version of the table. Its record in the publication history is
written after its mark, from which it takes the time of publication. A stop in between
loses nothing: the batch comes again after the restart, is found published, is left as it
is and only gets its record.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit import config as cfg
from churnkit.functions.numbers import percent_label
from churnkit.operators.cleaning import (
    card_copy_flag,
    clean_customer_sheet,
    join_sheets,
    parse_account_sheet,
)
from churnkit.operators.reconcile import enforce_gates, gate_violations
from churnkit.plans.cleaning_job import prepared_accounts, prepared_customers
from churnkit.sources.workbook import as_raw_sheet, sheet_table, workbook_rows

# The fixed row layout of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Far longer than any export lives before it lands: file age never excludes a file.
NO_AGE_LIMIT = "36500d"


def workbook_file_stream(spark: SparkSession, landing_dir: str, *,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the ``.xlsx`` files under ``landing_dir``, each file once."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.xlsx")
              .option("maxFileAge", NO_AGE_LIMIT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing only that partition."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _batches(spark: SparkSession, path: str, until: int | None = None,
             since: int | None = None) -> DataFrame | None:
    """Partitions ``since <= batch_id <= until`` of ``path`` (batch_id dropped), if any; without ``until`` all that ``path`` holds."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        # A first write that was cut off leaves a folder without data files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    if until is None:
        return df
    cond = F.col("batch_id") <= until
    if since is not None:
        cond = cond & (F.col("batch_id") >= since)
    return df.where(cond).drop("batch_id")


def _touching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose key (nulls equal) is among ``keys`` (column ``_k``)."""
    return rows.join(keys, rows[cfg.KEY].eqNullSafe(keys["_k"]), "left_semi")


class PublishCleanedWorkbooks:
    """``foreachBatch`` handler: stage, deduplicate, gate and publish one batch."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir.rstrip("/")

    @property
    def raw_path(self) -> str:
        return f"{self.output_dir}/raw"

    @property
    def cleaned_path(self) -> str:
        return f"{self.output_dir}/cleaned"

    @property
    def current_path(self) -> str:
        return f"{self.output_dir}/current"

    @property
    def card_path(self) -> str:
        return f"{self.output_dir}/card_differences"

    @property
    def history_path(self) -> str:
        return f"{self.output_dir}/history"

    def dedup_path(self, sheet: str) -> str:
        return f"{self.output_dir}/dedup/{sheet}"

    def _extend_state(self, raw: DataFrame, sheet: str, batch_id: int,
                      earlier: DataFrame | None) -> None:
        layout = cfg.CUSTOMER_LAYOUT if sheet == cfg.CUSTOMER_SHEET else cfg.ACCOUNT_LAYOUT
        prepare = prepared_customers if sheet == cfg.CUSTOMER_SHEET else prepared_accounts
        fresh = prepare(as_raw_sheet(sheet_table(raw, sheet), sheet))
        if earlier is not None:
            touched = _touching(earlier, fresh.select(F.col(cfg.KEY).alias("_k")).distinct())
            same = [fresh[c].eqNullSafe(touched[c]) for c in layout.data_columns]
            fresh = fresh.join(touched, same, "left_anti")
        _write_batch(fresh, batch_id, self.dedup_path(sheet))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if _batches(batch.sparkSession, f"{self.current_path}/batch_id={batch_id}") is None:
            self._publish(batch, batch_id)
        self._record(batch, batch_id)

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Add a published batch to the history."""
        spark = batch.sparkSession
        mark = spark.read.parquet(f"{self.current_path}/batch_id={batch_id}")
        published_at = mark.agg(F.max("_metadata.file_modification_time").alias("at"))
        earlier = _batches(spark, self.history_path, batch_id - 1)
        if earlier is not None:
            # Clocks may be set back; the history never goes back.
            published_at = published_at.union(earlier.select("published_at")).agg(F.max("at").alias("at"))
        files = batch.agg(F.sort_array(F.collect_set("path")).alias("files"))
        rows = _batches(spark, self.cleaned_path, batch_id).agg(F.count(F.lit(1)).alias("n"))
        _write_batch(files.select(published_at.scalar().alias("published_at"), "files", rows.scalar().alias("row_count")),
                     batch_id, self.history_path)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(workbook_rows(batch.select("path", "content")), batch_id, self.raw_path)
        raw = _batches(spark, self.raw_path, batch_id, since=batch_id)
        sheets = (cfg.CUSTOMER_SHEET, cfg.ACCOUNT_SHEET)
        earlier = {s: _batches(spark, self.dedup_path(s), batch_id - 1) for s in sheets}
        with ThreadPoolExecutor(max_workers=len(sheets)) as pool:
            for done in [pool.submit(self._extend_state, raw, s, batch_id, earlier[s])
                         for s in sheets]:
                done.result()
        new = {s: _batches(spark, self.dedup_path(s), batch_id, since=batch_id) for s in sheets}
        customers, accounts = new[cfg.CUSTOMER_SHEET], new[cfg.ACCOUNT_SHEET]
        # Batch 0, replayed or not, has no earlier batch that passed the gates.
        first = batch_id == 0 or any(earlier[s] is None for s in sheets)
        if not first:
            keys = (customers.select(F.col(cfg.KEY).alias("_k"))
                    .unionByName(accounts.select(F.col(cfg.KEY).alias("_k"))).distinct())
            customers = customers.unionByName(_touching(earlier[cfg.CUSTOMER_SHEET], keys))
            accounts = accounts.unionByName(_touching(earlier[cfg.ACCOUNT_SHEET], keys))
        enforce_gates(gate_violations(customers, accounts, clean_customer_sheet(customers),
                                      count_missing_countries=first))
        fresh_c, fresh_a = new[cfg.CUSTOMER_SHEET], new[cfg.ACCOUNT_SHEET]
        parsed = parse_account_sheet(fresh_a)
        _write_batch(join_sheets(clean_customer_sheet(fresh_c), parsed), batch_id,
                     self.cleaned_path)
        _write_batch(card_copy_flag(parsed).select("differing_rows"), batch_id,
                     self.card_path)
        _write_batch(spark.range(1).select(F.lit(batch_id).alias("published")), batch_id,
                     self.current_path)


def start_workbook_cleaning(files: DataFrame, output_dir: str, checkpoint_location: str, *,
                            available_now: bool = False,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from a ``workbook_file_stream`` into ``output_dir``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps running, triggering every ``processing_time``
    when given.
    """
    writer = (files.writeStream
              .foreachBatch(PublishCleanedWorkbooks(output_dir))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def published_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The cleaned table as of the last batch that passed the gates."""
    out = PublishCleanedWorkbooks(output_dir)
    marks = _batches(spark, out.current_path)
    last = marks.agg(F.max("published")).first()[0] if marks is not None else None
    if last is None:
        raise FileNotFoundError(f"nothing published under {output_dir}")
    cleaned = _batches(spark, out.cleaned_path, last)
    differing = _batches(spark, out.card_path, last).agg(
        F.coalesce(F.sum("differing_rows"), F.lit(0)).alias("n"))
    is_copy = differing.select(F.col("n") == 0).scalar()
    return cleaned.withColumn("HasCrCard", F.when(~is_copy, F.col("HasCrCard")).cast("int"))


def publication_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per published version of the table: what it took in, when it appeared and how many rows it had.

    Versions count from 1 in order of publication. ``files`` are the workbooks that the
    version took, in code-point order; ``row_count`` is that of the whole table then
    published. There are no rows before the first publication.
    """
    records = _batches(spark, PublishCleanedWorkbooks(output_dir).history_path)
    if records is None:
        return spark.createDataFrame([], "version bigint, batch_id bigint, published_at timestamp, files array<string>, row_count bigint")
    # One small row per version.
    place = F.row_number().over(Window.orderBy("batch_id"))
    return records.select(place.cast("bigint").alias("version"), F.col("batch_id").cast("bigint").alias("batch_id"),
                          "published_at", "files", "row_count")


def dashboard_history(spark: SparkSession, output_dir: str, views: Sequence[str] = tuple(v for v, _ in cfg.DASHBOARD_VIEWS)) -> DataFrame:
    """What each dashboard view showed in every published version: customers and churn rate per member.

    A customer appears with one version and stays, so each version's new customers are
    counted once and running sums give the rest; no version is computed anew. A member
    (null is one too) has a row in every version from its first customer on.
    """
    versions = publication_history(spark, output_dir).select("version", "batch_id")
    if versions.isEmpty():
        return spark.createDataFrame(
            [], "version bigint, view string, member string, customers bigint, churn_rate double, rate_label string")
    members = F.explode(F.array(*(F.struct(F.lit(v).alias("view"), F.col(v).cast("string").alias("member")) for v in views)))
    new = (spark.read.parquet(PublishCleanedWorkbooks(output_dir).cleaned_path).join(versions, "batch_id")
           .select("version", cfg.OUTCOME, members.alias("m"))
           .groupBy("m.view", "m.member", "version")
           .agg(F.count(F.lit(1)).alias("customers"), F.count(cfg.OUTCOME).alias("outcomes"), F.sum(cfg.OUTCOME).alias("churned")))
    # From here on there are a few rows per version. Each member also gets rows without new customers for all versions since its first.
    since = new.groupBy("view", "member").agg(F.min("version").alias("first")).select(
        "view", "member", F.explode(F.sequence("first", versions.agg(F.max("version")).scalar())).alias("version"),
        *(F.lit(0).cast("bigint").alias(c) for c in ("customers", "outcomes", "churned")))
    so_far = Window.partitionBy("view", "member").orderBy("version")
    rows = new.unionByName(since).groupBy("view", "member", "version").agg(
        *(F.sum(c).alias(c) for c in ("customers", "outcomes", "churned")))
    rows = rows.select("version", "view", "member", *(F.sum(c).over(so_far).alias(c) for c in ("customers", "outcomes", "churned")))
    rate = F.try_divide(F.col("churned").cast("double"), F.col("outcomes").cast("double"))
    return rows.select("version", "view", "member", "customers", rate.alias("churn_rate"), percent_label(rate).alias("rate_label"))
