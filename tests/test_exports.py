"""CSV and JSON exports read back without loss."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.sinks import files
from test_reports import cleaned_rows


def test_typed_csv_roundtrip_keeps_awkward_text(spark, scratch):
    rows = cleaned_rows()
    rows[0] = rows[0][:1] + ('O"Brien, Jr.\nthe second',) + rows[0][2:]
    rows[1] = rows[1][:1] + (" padded ",) + rows[1][2:]
    rows[2] = rows[2][:1] + (None,) + rows[2][2:]
    rows[3] = rows[3][:1] + ("",) + rows[3][2:]
    df = spark.createDataFrame(rows, cfg.CLEANED_DDL)
    files.write_csv(df, f"{scratch}/cleaned")
    back = files.read_csv_typed(spark, f"{scratch}/cleaned", cfg.CLEANED_DDL)
    assert back.columns == df.columns
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_inferred_csv_reads_decimal_integers_and_tokens(spark, scratch):
    text = ("CustomerId,Age,Balance,Label,Flag\n"
            "1,42.0,1.5,a,1\n"
            "2,,2.0,nan,0\n"
            "3,NaN,N/A,b,1\n"
            "3000000000,7.0,-1,None,0\n")
    path = f"{scratch}/inferred"
    files.write_document(spark, text, f"{path}/part-0.csv")
    df = files.read_csv_inferred(spark, path, integer_columns=("Age", "Flag"),
                                 long_columns=("CustomerId",))
    assert dict(df.dtypes) == {"CustomerId": "bigint", "Age": "int", "Balance": "double",
                               "Label": "string", "Flag": "int"}
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, 42, 1.5, "a", 1), (2, None, 2.0, None, 0), (3, None, None, "b", 1),
                   (3000000000, 7, -1.0, None, 0)]


def test_named_columns_keep_their_type(spark, scratch):
    path = f"{scratch}/named"
    files.write_document(spark, "Group,Balance\n1,10\n2,20\n", f"{path}/part-0.csv")
    df = files.read_csv_inferred(spark, path, double_columns=("Balance",), text_columns=("Group",))
    assert dict(df.dtypes) == {"Group": "string", "Balance": "double"}


def test_json_document_is_indented_and_keeps_nulls(spark, scratch):
    record = {"source": "x", "missing_values": {"Age": 3}, "note": None,
              "geography_values": ["France", "Spain"]}
    text = files.json_document(record)
    assert text.startswith("{\n  ")
    path = f"{scratch}/doc.json"
    files.write_document(spark, text, path)
    back = files.read_document(spark, path).first()[0]
    assert json.loads(back) == record


def test_summary_lines_in_report_order(spark, scratch):
    from churnkit.operators import segments
    from churnkit.plans.exports import write_summary_csv

    df = spark.createDataFrame(cleaned_rows(), cfg.CLEANED_DDL)
    report = segments.segment_summary(df, cfg.REPORT_DIMENSIONS)
    write_summary_csv(report, f"{scratch}/summary")
    lines = files.csv_lines(spark, f"{scratch}/summary").orderBy("line_no").collect()
    assert lines[0].line == ",".join(segments.SEGMENT_COLUMNS)
    expected = report.orderBy("sort_pos").select(F.col("segment")).collect()
    assert [ln.line.split(",")[0] for ln in lines[1:]] == [r.segment for r in expected]
