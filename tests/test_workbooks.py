"""Workbook parsing and the streaming cleaner on made-up workbooks."""

from __future__ import annotations

import io
import os
import re
import zipfile

import pytest

from churnkit import config as cfg
from churnkit.plans.cleaning_job import run_cleaning
from churnkit.sources.workbook import (
    WorkbookError,
    as_raw_sheet,
    parse_workbook,
    sheet_table,
    workbook_rows,
)
from churnkit.streaming.workbooks import (
    published_table,
    start_workbook_cleaning,
    workbook_file_stream,
)
from xlsx_fixture import accounts_of, customers_of, workbook

TOKENS = frozenset(cfg.MISSING_TOKENS)


def test_parse_reads_types_gaps_and_tokens():
    customers = [(1, "nan", 600, None, "Male", 40.0, 3, "€1,000"),
                 (2, "Ann", 700, "Spain", "N/A", None, 4, "-999999")]
    accounts = [(1, "0", 2, "Yes", 3, "yes", 1), (2, "€5", None, "No", 4, "no", 0)]
    out = parse_workbook(workbook(customers, accounts), "x.xlsx",
                         (cfg.CUSTOMER_SHEET, cfg.ACCOUNT_SHEET), TOKENS)
    assert out[cfg.CUSTOMER_SHEET] == [
        (2, 1, None, 600, None, "Male", 40, 3, "€1,000"),
        (3, 2, "Ann", 700, "Spain", None, None, 4, "-999999")]
    assert out[cfg.ACCOUNT_SHEET] == [(2, 1, "0", 2, "Yes", 3, "yes", 1),
                                      (3, 2, "€5", None, "No", 4, "no", 0)]


def test_parse_rejects_fractional_integer_and_bad_files():
    bad = workbook([(1, "A", 600.5, "Spain", "Male", 40, 3, "1")], [])
    with pytest.raises(WorkbookError):
        parse_workbook(bad, "bad.xlsx", (cfg.CUSTOMER_SHEET,), TOKENS)
    with pytest.raises(WorkbookError):
        parse_workbook(b"not a zip", "junk.xlsx", (cfg.CUSTOMER_SHEET,), TOKENS)


def files_frame(spark, named):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in named],
                                 "path string, content binary")


def batch_clean(spark, scratch, named):
    rows = workbook_rows(files_frame(spark, named))
    run = run_cleaning(
        spark, as_raw_sheet(sheet_table(rows, cfg.CUSTOMER_SHEET), cfg.CUSTOMER_SHEET),
        as_raw_sheet(sheet_table(rows, cfg.ACCOUNT_SHEET), cfg.ACCOUNT_SHEET),
        f"{scratch}/batch/cleaned", source="test", staging=f"{scratch}/batch/staging")
    return run.cleaned(spark)


def land(folder, name, content, mtime):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(content)
    os.utime(path, (mtime, mtime))


def run_available(spark, landing, output, checkpoint):
    q = start_workbook_cleaning(workbook_file_stream(spark, landing), output, checkpoint,
                                available_now=True)
    q.awaitTermination()
    return q


def test_stream_takes_late_files_once_and_resumes(spark, scratch):
    root = scratch.removeprefix("file:")
    landing, output, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    os.makedirs(landing)
    day = 86400
    a = workbook(customers_of(range(1, 6)), accounts_of(range(1, 6)))
    # b repeats a row of a: exact repeats across files count once.
    b = workbook(customers_of([6, 7, 1]), accounts_of([6, 7, 1]))
    # c repeats a row of a as well, across micro-batches.
    c = workbook(customers_of([8, 9, 10, 1]), accounts_of([8, 9, 10, 1]))
    land(landing, "east/a.xlsx", a, 1_700_000_000)
    land(landing, "west/b.xlsx", b, 1_700_000_000 + 30 * day)
    run_available(spark, landing, output, checkpoint)
    first = {r.CustomerId for r in published_table(spark, output).collect()}
    assert first == set(range(1, 8))
    # c was written a month before everything already seen and lands after a stop.
    land(landing, "east/c.xlsx", c, 1_700_000_000 - 30 * day)
    run_available(spark, landing, output, checkpoint)
    got = published_table(spark, output)
    want = batch_clean(spark, root, [("a", a), ("b", b), ("c", c)])
    assert got.count() == 10
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A third run with nothing new changes nothing.
    run_available(spark, landing, output, checkpoint)
    assert published_table(spark, output).exceptAll(want).count() == 0


def test_stream_stops_on_gate_failure_and_keeps_last_table(spark, scratch):
    root = scratch.removeprefix("file:")
    landing, output, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    os.makedirs(landing)
    land(landing, "a.xlsx", workbook(customers_of([1, 2, 3]), accounts_of([1, 2, 3])),
         1_700_000_000)
    run_available(spark, landing, output, checkpoint)
    # The same key with another credit score: the key repeats after deduplication.
    clash = [(1, "Other", 300, "Spain", "Male", 30, 1, "1")]
    land(landing, "b.xlsx", workbook(clash, accounts_of([1])), 1_700_000_100)
    with pytest.raises(Exception, match="customer_unique_key"):
        run_available(spark, landing, output, checkpoint)
    assert {r.CustomerId for r in published_table(spark, output).collect()} == {1, 2, 3}
    # The file is replaced by one that only repeats a known row; the stream goes on.
    land(landing, "b.xlsx", workbook(customers_of([1]), accounts_of([1])), 1_700_000_100)
    land(landing, "c.xlsx", workbook(customers_of([4]), accounts_of([4])), 1_700_000_200)
    run_available(spark, landing, output, checkpoint)
    assert {r.CustomerId for r in published_table(spark, output).collect()} == {1, 2, 3, 4}


def test_rows_without_number_are_counted():
    plain = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook(customers_of([1, 2]), accounts_of([1, 2])))) as z, \
            zipfile.ZipFile(plain, "w") as out:
        for name in z.namelist():
            out.writestr(name, re.sub(rb'<row r="\d+">', b"<row>", z.read(name)))
    rows = parse_workbook(plain.getvalue(), "a", (cfg.CUSTOMER_SHEET,), frozenset())
    assert [r[0] for r in rows[cfg.CUSTOMER_SHEET]] == [2, 3]


def stream_dirs(scratch):
    root = scratch.removeprefix("file:")
    landing = f"{root}/landing"
    os.makedirs(landing)
    return landing, f"{root}/out", f"{root}/checkpoint"


def test_card_decision_covers_every_batch(spark, scratch):
    landing, output, checkpoint = stream_dirs(scratch)
    land(landing, "a.xlsx", workbook(customers_of([1, 2, 3]), accounts_of([1, 2, 3])),
         1_700_000_000)
    run_available(spark, landing, output, checkpoint)
    assert {r.HasCrCard for r in published_table(spark, output).collect()} == {None}
    # Customer 4's card flag differs from its activity flag, so the card column is kept
    # for everyone, customers of the first batch included.
    accounts = [(4, "10", 1, "Yes", 4, "no", 0)]
    land(landing, "b.xlsx", workbook(customers_of([4]), accounts), 1_700_000_100)
    run_available(spark, landing, output, checkpoint)
    cards = {r.CustomerId: r.HasCrCard for r in published_table(spark, output).collect()}
    assert cards == {1: 1, 2: 0, 3: 1, 4: 1}


@pytest.mark.parametrize("customers,accounts,gate", [
    (customers_of([4]), [], "key_sets_equal"),
    ([(4, "X", 600, "Italy", "Male", 30, 4, "1")], accounts_of([4]), "geography_domain"),
    (customers_of([4]), [(4, "1", 1, "Yes", 9, "Yes", 0)], "tenure_agrees"),
    (customers_of([4]), [(4, "1", 1, "Yes", 4, "Yes", 2)], "exited_binary"),
])
def test_later_batch_gates(spark, scratch, customers, accounts, gate):
    landing, output, checkpoint = stream_dirs(scratch)
    land(landing, "a.xlsx", workbook(customers_of([1, 2, 3]), accounts_of([1, 2, 3])),
         1_700_000_000)
    run_available(spark, landing, output, checkpoint)
    land(landing, "b.xlsx", workbook(customers, accounts), 1_700_000_100)
    with pytest.raises(Exception, match=gate):
        run_available(spark, landing, output, checkpoint)
    assert published_table(spark, output).count() == 3


def test_write_delay_flags_late_files(spark, scratch):
    from datetime import datetime, timezone

    from churnkit.plans.workbooks import workbook_write_delay

    utc = timezone.utc
    # File listings made up for the test: one on time, one written 12 days late,
    # one just before midnight of its export day, one without a date in its name.
    listing = [("exports/r1/branch_1/bank_export_2026-03-01.xlsx",
                datetime(2026, 3, 1, 8, 0, tzinfo=utc)),
               ("exports/r1/branch_2/bank_export_2026-03-01.xlsx",
                datetime(2026, 3, 13, 9, 30, tzinfo=utc)),
               ("exports/r2/branch_3/bank_export_2026-02-28.xlsx",
                datetime(2026, 2, 28, 23, 59, tzinfo=utc)),
               ("exports/r2/branch_4/manual_upload.xlsx", datetime(2026, 3, 2, tzinfo=utc))]
    files = spark.createDataFrame(
        [(p, m, 10, bytearray(b"x")) for p, m in listing],
        "path string, modified_at timestamp, length bigint, content binary")
    files.write.parquet(f"{scratch}/data/workbook_files.parquet")
    got = {r.source_file.split("/")[2]: (r.days_after_export, r.late)
           for r in workbook_write_delay(spark, f"{scratch}/data").collect()}
    assert got == {"branch_1": (0, False), "branch_2": (12, True), "branch_3": (0, False),
                   "branch_4": (None, None)}
