"""The cleaning job: two raw sheets to one validated row per customer.

Order of work (each step a DataFrame transformation; actions only where noted):

1. Null missing-value tokens, then deduplicate each sheet on all of its data
   columns. Exact copies collapse in the map-side partial aggregate, so a
   customer pasted millions of times never lands whole on one reducer.
2. Stage the two deduplicated sheets as parquet in the run folder (one
   action each). This cuts the lineage: the gates, the join, the write and the
   audit all read the staged rows instead of rescanning and re-deduplicating
   the raw input, and a lost executor only recomputes from the staged files.
3. Evaluate all six gates in one small action and raise for the lowest
   failing one. Nothing has been written outside the run's staging folder yet,
   so a rejected input leaves earlier outputs untouched.
4. Clean both sheets, decide the card quarantine (a scalar subquery), join
   one-to-one on the key, add the bands and write the cleaned table in place of
   the one published before, which stays until the new one is complete.

``CleaningRun`` keeps the paths of one finished run; ``cleaned_run`` reuses a
run for the same inputs within a session, so reports read the written table
instead of repeating the cleaning.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.operators.cleaning import (
    clean_customer_sheet,
    join_sheets,
    parse_account_sheet,
    quarantine_card,
)
from churnkit.operators.dedup import exact_dedup, null_missing_tokens
from churnkit.operators.reconcile import enforce_gates, gate_violations
from churnkit.session import checkpoint_root, published_dir, run_dir
from churnkit.sinks.files import json_document, replace_table, single_record, write_document
from churnkit.sources import tables


@dataclass
class CleaningRun:
    """Paths and counts of one cleaning run that passed its gates."""

    source: str
    staging: str
    cleaned_path: str
    raw_rows: dict[str, int]
    dedup_rows: dict[str, int]
    gates: list[tuple[int, str, int]] = field(default_factory=list)
    audit_path: str | None = None

    def cleaned(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.cleaned_path)

    def customer_dedup(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.staging}/customer_dedup")

    def account_dedup(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.staging}/account_dedup")


def prepared_customers(raw: DataFrame) -> DataFrame:
    """Token nulling then exact deduplication of the customer sheet (lazy)."""
    layout = cfg.CUSTOMER_LAYOUT
    return exact_dedup(null_missing_tokens(raw, layout.text_columns), layout.data_columns)


def prepared_accounts(raw: DataFrame) -> DataFrame:
    """Token nulling then exact deduplication of the account sheet (lazy)."""
    layout = cfg.ACCOUNT_LAYOUT
    return exact_dedup(null_missing_tokens(raw, layout.text_columns), layout.data_columns)


def cleaned_from_dedup(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The 18-column cleaned table from the deduplicated sheets (lazy, no gates)."""
    return join_sheets(clean_customer_sheet(customers),
                       quarantine_card(parse_account_sheet(accounts)))


def gates_from_dedup(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The six gate rows over the deduplicated sheets (lazy)."""
    return gate_violations(customers, accounts, clean_customer_sheet(customers))


def run_cleaning(spark: SparkSession, customers_raw: DataFrame, accounts_raw: DataFrame,
                 output_path: str, *, source: str, staging: str | None = None,
                 audit_path: str | None = None,
                 reference: DataFrame | None = None) -> CleaningRun:
    """Run the whole cleaning job and publish the cleaned table in ``output_path``.

    ``cleaned_path`` of the result is the table's own folder inside it, the same for
    every run. Raises ``GateError`` for the lowest failing gate before anything is
    written to ``output_path``. With ``audit_path`` the audit record (coverage against
    the optional ``reference`` table included) is written there as one
    indented JSON document after the table.
    """
    staging = staging or run_dir(spark, "staging")
    # The two sheets are independent until the gates: their counts and staged
    # deduplications are submitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        counts = [pool.submit(df.count) for df in (customers_raw, accounts_raw)]
        writes = [pool.submit(prepared.write.mode("overwrite").parquet, path)
                  for prepared, path in (
                      (prepared_customers(customers_raw), f"{staging}/customer_dedup"),
                      (prepared_accounts(accounts_raw), f"{staging}/account_dedup"))]
        raw_rows = {cfg.CUSTOMER_SHEET: counts[0].result(),
                    cfg.ACCOUNT_SHEET: counts[1].result()}
        for w in writes:
            w.result()
    run = CleaningRun(source=source, staging=staging, cleaned_path="",
                      raw_rows=raw_rows, dedup_rows={}, audit_path=audit_path)
    customers, accounts = run.customer_dedup(spark), run.account_dedup(spark)
    run.dedup_rows = {cfg.CUSTOMER_SHEET: customers.count(),
                      cfg.ACCOUNT_SHEET: accounts.count()}
    run.gates = enforce_gates(gates_from_dedup(customers, accounts))
    run.cleaned_path = replace_table(cleaned_from_dedup(customers, accounts), output_path)
    if audit_path:
        record = single_record(run_audit(spark, run, reference))
        if record.get("reference_comparison_only") is None:
            record.pop("reference_comparison_only", None)
        write_document(spark, json_document(record), audit_path)
    return run


def run_audit(spark: SparkSession, run: CleaningRun,
              reference: DataFrame | None = None) -> DataFrame:
    """The audit record of a finished run (lazy, one row)."""
    from churnkit.operators.audit import cleaning_audit

    tenure = next((n for g, _, n in run.gates if g == 4), 0)
    return cleaning_audit(run.cleaned(spark), run.account_dedup(spark), source=run.source,
                          raw_rows=run.raw_rows, dedup_rows=run.dedup_rows,
                          tenure_mismatches=tenure, reference=reference)


# The last finished run of this process for each session, checkpoint folder and source, with the state of its input.
_RUNS: dict[tuple, tuple[tuple, CleaningRun]] = {}
_RUNS_LOCK = threading.Lock()


def cleaned_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    """The cleaning run over the sheets in ``data_dir``; runs again once an input file changed.

    The cleaned table and its audit stand in one place under the session's checkpoint
    directory, where every run over ``data_dir`` replaces them. A rejected input raises
    ``GateError`` every time it is asked for and leaves both as they were.
    """
    paths = [tables.table_path(data_dir, n) for n in ("customer_info", "account_info", "reference_customers")]
    key = (spark.sparkContext.applicationId, checkpoint_root(spark), data_dir)
    version = tuple(tables.data_version(spark, p) for p in paths)
    with _RUNS_LOCK:
        known, run = _RUNS.get(key, (None, None))
        if known != version:
            base = published_dir(spark, "clean_customers", data_dir)
            run = run_cleaning(
                spark, tables.customer_sheet(spark, data_dir),
                tables.account_sheet(spark, data_dir),
                f"{base}/cleaned", source=data_dir,
                audit_path=f"{base}/cleaning_audit.json",
                reference=tables.reference_customers(spark, data_dir))
            _RUNS[key] = (version, run)
        return run


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table for ``data_dir`` (written once for each state of the input)."""
    return cleaned_run(spark, data_dir).cleaned(spark)
