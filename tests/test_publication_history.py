"""Versions of the published table, and corrected workbooks, on made-up workbooks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.operators.segments import rate_views
from churnkit.streaming import resends
from churnkit.streaming.deliveries import PublishPreparedDeliveries, publish_deliveries
from churnkit.streaming.resends import passing_sendings, published_resends, start_resend_cleaning, with_validity
from churnkit.streaming.workbooks import (
    PublishCleanedWorkbooks,
    dashboard_history,
    publication_history,
    published_table,
    start_workbook_cleaning,
)
from xlsx_fixture import accounts_of, customers_of, workbook


def land(spark, folder, rows, columns="path string, content binary"):
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(folder)


def test_history_follows_publication(spark, scratch):
    out, landing = f"{scratch}/out", f"{scratch}/landing"
    assert publication_history(spark, out).count() == 0 and dashboard_history(spark, out).count() == 0
    deliveries = [[("b", range(1, 7)), ("a", range(5, 9))], [("c", [1, 2])], [("d", [2, 9, 10, 11])]]

    def run():
        stream = spark.readStream.schema("path string, content binary").option("maxFilesPerTrigger", 1).parquet(landing)
        start_workbook_cleaning(stream, out, f"{scratch}/checkpoint", available_now=True).awaitTermination()

    expected = []
    for files in deliveries:
        land(spark, landing, [(p, bytearray(workbook(customers_of(keys), accounts_of(keys)))) for p, keys in files])
        run()
        table = rate_views(published_table(spark, out)).drop("sort_pos")
        expected += [(len(expected) and expected[-1][0] + 1 or 1, sorted(map(tuple, table.collect()), key=str))]
    history = publication_history(spark, out).orderBy("version").collect()
    assert [(r.version, r.files, r.row_count) for r in history] == [(1, ["a", "b"], 8), (2, ["c"], 8), (3, ["d"], 11)]
    assert [r.batch_id for r in history] == sorted({r.batch_id for r in history})
    assert [r.published_at for r in history] == sorted(r.published_at for r in history)
    shown = dashboard_history(spark, out).collect()
    for version, rows in expected:
        assert sorted((tuple(r)[1:] for r in shown if r.version == version), key=str) == rows
    run()
    assert publication_history(spark, out).orderBy("version").collect() == history


def test_stop_between_publishing_and_recording(spark, scratch, monkeypatch):
    out, landing = f"{scratch}/out", f"{scratch}/landing"

    def run():
        stream = spark.readStream.schema("path string, content binary").option("maxFilesPerTrigger", 1).parquet(landing)
        start_workbook_cleaning(stream, out, f"{scratch}/checkpoint", available_now=True).awaitTermination()

    def stop(self, batch, batch_id):
        raise RuntimeError("stopped here")

    land(spark, landing, [("a", bytearray(workbook(customers_of([1, 2, 3]), accounts_of([1, 2, 3]))))])
    with monkeypatch.context() as patched:
        patched.setattr(PublishCleanedWorkbooks, "_record", stop)
        with pytest.raises(Exception, match="stopped here"):
            run()
    assert published_table(spark, out).count() == 3 and publication_history(spark, out).count() == 0
    published = spark.read.parquet(f"{out}/current").select("_metadata.file_modification_time").first()[0]
    land(spark, landing, [("b", bytearray(workbook(customers_of([4]), accounts_of([4]))))])
    run()
    history = publication_history(spark, out).orderBy("version").collect()
    assert [(r.version, r.files, r.row_count) for r in history] == [(1, ["a"], 3), (2, ["b"], 4)]
    assert history[0].published_at == published


def test_backlog_is_cleaned_together_and_published_one_by_one(spark, scratch, monkeypatch):
    out, landing, columns = f"{scratch}/out", f"{scratch}/landing", "delivery_id long, path string, content binary"
    parsed, parse = [], resends.workbook_rows
    monkeypatch.setattr(resends, "workbook_rows", lambda files: (parsed.append(1), parse(files))[1])

    def deliver(*deliveries):
        for number, *files in deliveries:
            land(spark, landing, [(number, p, bytearray(workbook(customers_of(c), accounts_of(a)))) for p, c, a in files], columns)
        stream = spark.readStream.schema(columns)
        publish_deliveries(stream.parquet(landing), stream.option("maxFilesPerTrigger", 1).parquet(landing), out, f"{scratch}/checkpoint")

    def versions():
        return [(r.version, r.batch_id, r.files, r.row_count) for r in publication_history(spark, out).orderBy("version").collect()]

    deliver((1, ("b", range(1, 7), range(1, 7)), ("a", range(5, 9), range(5, 9))), (2, ("c", [1, 2], [1, 2])), (4, ("d", [2, 9], [2, 9])))
    assert versions() == [(1, 0, ["a", "b"], 8), (2, 1, ["c"], 8), (3, 2, ["d"], 9)]
    assert len(parsed) == 1
    # Delivery 6 lacks an account that 7 brings too late.
    rest = (5, ("e", [9, 10], [9, 10])), (6, ("f", [11, 12], [11])), (7, ("g", [12], [12]))
    for new in (rest, ()):
        with pytest.raises(Exception, match="GateError"):
            deliver(*new)
        assert versions()[3:] == [(4, 3, ["e"], 10)]
        assert sorted(r.CustomerId for r in published_table(spark, out).collect()) == list(range(1, 11))
    shown = dashboard_history(spark, out).where("version = 4")
    now = rate_views(published_table(spark, out)).drop("sort_pos")
    assert sorted((tuple(r)[1:] for r in shown.collect()), key=str) == sorted(map(tuple, now.collect()), key=str)


def test_publishing_a_version_writes_without_spark_jobs(spark, scratch, monkeypatch):
    columns = "delivery_id long, path string, content binary"
    for number, keys in enumerate(([1, 2, 3], [4], [4]), 1):
        land(spark, f"{scratch}/landing", [(number, f"{number}", bytearray(workbook(customers_of(keys), accounts_of(keys))))], columns)
    written, write, publish = [], DataFrameWriter.parquet, PublishPreparedDeliveries.__call__
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (written.append(1), write(*a, **k))[1])
    counts = []

    def counted(self, batch, batch_id):
        before = len(written)
        publish(self, batch, batch_id)
        # A version that comes again after a stop changes nothing.
        publish(PublishPreparedDeliveries(self.output_dir), batch, batch_id)
        counts.append(len(written) - before)

    monkeypatch.setattr(PublishPreparedDeliveries, "__call__", counted)
    stream, out = spark.readStream.schema(columns), f"{scratch}/out"
    publish_deliveries(stream.parquet(f"{scratch}/landing"), stream.option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing"), out, f"{scratch}/checkpoint")
    assert counts == [0, 0, 0]
    assert [(r.files, r.row_count) for r in publication_history(spark, out).orderBy("version").collect()] == [(["1"], 3), (["2"], 4), (["3"], 4)]
    assert published_table(spark, out).count() == 4


def test_backlog_that_begins_with_a_fault_publishes_nothing(spark, scratch):
    columns = "delivery_id long, path string, content binary"
    for number, keys in enumerate(([], [1, 2, 3]), 1):
        land(spark, f"{scratch}/landing", [(number, f"{number}", bytearray(workbook(customers_of(keys), accounts_of(keys))))], columns)
    stream = spark.readStream.schema(columns)
    with pytest.raises(Exception, match="GateError"):
        publish_deliveries(stream.parquet(f"{scratch}/landing"), stream.option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing"),
                           f"{scratch}/out", f"{scratch}/checkpoint")
    assert publication_history(spark, f"{scratch}/out").count() == 0


def plain_gates(customers, accounts):
    """Whether two lists of raw rows pass all gates."""
    customers, accounts = set(customers), set(accounts)
    keys = [r[0] for r in customers]
    tenures = {r[0]: r[4] for r in accounts}
    return (len(set(keys)) == len(keys) and len(tenures) == len(accounts) and set(keys) == set(tenures)
            and all(r[6] is not None and r[6] == tenures[r[0]] for r in customers)
            and {r[3] for r in customers} - {None} == set(cfg.EXPECTED_GEOGRAPHY) and all(r[6] in (0, 1, None) for r in accounts))


def test_passing_states_equal_checking_each(spark):
    draw = random.Random(4)
    found = set()
    for _ in range(3):
        sendings = [(i, draw.choice("pqrs")) for i in range(1, 61)]
        books = {}
        for i, path in sendings:
            keys = draw.sample(range(4 * "pqrs".index(path), 4 * "pqrs".index(path) + 5), 4)
            fault = draw.choice([None] * 9 + ["tenure", "country", "outcome", "missing", "twice"])
            c = [(k, "A", 600, (*cfg.EXPECTED_GEOGRAPHY, None)[k % 4], "Male", 30, k % 7, "1") for k in keys]
            a = [(k, "1", 1, "Yes", k % 7, "Yes", k % 2) for k in keys]
            k = keys[0]
            if fault == "tenure":
                a[0] = (k, "1", 1, "Yes", draw.choice([None, 9]), "Yes", 0)
            elif fault == "country":
                c[0] = (k, "A", 600, "Portugal", "Male", 30, k % 7, "1")
            elif fault == "outcome":
                a[0] = (k, "1", 1, "Yes", k % 7, "Yes", 5)
            elif fault == "missing":
                a.pop()
            elif fault == "twice":
                c.append((k, "B", *c[0][2:]))
            books[i] = (c, a)
        valid, want = {}, set()
        for i, path in sendings:
            before, valid[path] = books.get(valid.get(path)), i
            # States that no row changes are not looked at again.
            if plain_gates(*([r for s in valid.values() for r in books[s][side]] for side in (0, 1))):
                want.add(i)
        spans = with_validity(spark.createDataFrame(sendings, "sending_id long, path string"))
        sheets = [spark.createDataFrame([(*r, i) for i, book in books.items() for r in book[side]], ddl).join(spans, "sending_id") for side, ddl in enumerate((
            "customer_id long, surname string, credit_score int, geography string, gender string, age int, tenure int, estimated_salary string, sending_id long",
            "customer_id long, balance string, num_of_products int, has_cr_card string, tenure int, is_active_member string, exited int, sending_id long"))]
        got = {r["at"] for r in passing_sendings(*sheets).collect()}
        assert got <= want
        # A passing state not listed equals the one before it.
        assert all(i in got or i - 1 in want for i in want)
        found |= got
    assert found


def test_corrected_workbooks_take_back_what_they_replace(spark, scratch):
    out, landing = f"{scratch}/out", f"{scratch}/landing"
    columns = "sending_id long, path string, content binary"

    def send(first, *books):
        land(spark, landing, [(first + n, path, bytearray(workbook(customers_of(c), accounts_of(a)))) for n, (path, c, a) in enumerate(books)], columns)
        stream = spark.readStream.schema(columns).parquet(landing)
        start_resend_cleaning(stream, out, f"{scratch}/checkpoint").awaitTermination()
        return sorted(r.CustomerId for r in published_resends(spark, out).collect())

    assert send(1, ("a", [1, 2, 3], [1, 2])) == []
    assert published_resends(spark, out).columns == list(cfg.CLEANED_COLUMNS)
    # The correction of a mends the state; b then repeats a row of a.
    assert send(2, ("a", [1, 2, 3], [1, 2, 3]), ("b", [3, 4, 5], [3, 4, 5])) == [1, 2, 3, 4, 5]
    # a withdraws 2 and 3, but b still holds 3. The last sending fails, and the state before it is published.
    assert send(4, ("a", [1, 6], [1, 6]), ("c", [7], [])) == [1, 3, 4, 5, 6]
    assert send(6, ("b", [3, 4], [3, 4])) == [1, 3, 4, 5, 6]
    assert send(7, ("c", [8], [8])) == [1, 3, 4, 6, 8]
    assert send(8, ("c", [8], [8])) == [1, 3, 4, 6, 8]
    audit = spark.read.json(f"{out}/cleaning_audit.json", multiLine=True)
    assert audit.select(F.col(next(c for c in audit.columns if "rows" in c))).count() == 1
