"""Readers of order export files and spreadsheet workbooks."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.errors import PySparkException

from tillroll.sources.exports import header_drift_report, load_order_file, read_order_csv, relative_file_names
from tillroll.sources.workbooks import read_promotion_workbooks

# Made-up export files: a byte-order mark with CRLF line ends, a file with
# reordered and oddly spelled headers plus an empty line, and missing tokens.
FILES = [
    ("a/first.csv", "﻿,Order ID,Menu ID,Quantity,Sales Date\r\n0,1,10, 2,2024-01-02\r\n1,1,11,NA,01/03/2024\r\n"),
    ("b/second.csv", ", menu id ,ORDER ID,Sales Date,Quantity \n0,20,5,2024-02-01 10:00:00,2.0\n\n1,21,,2024/02/02,1\n"),
]


def _land(folder, files):
    for name, body in files:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(body)


def test_read_order_csv(spark, scratch):
    _land(scratch, FILES + [("c d/100%+x.csv", ',"Order ID",Quantity,"Menu ID",Sales Date\n0,"7","1,5"," 3 ","2024-01-02"\n')])
    rows = sorted(tuple(r) for r in relative_file_names(read_order_csv(spark, scratch), scratch).collect())
    assert rows == [
        ("a/first.csv", 1, 1, 10, 2, "2024-01-02"),
        ("a/first.csv", 2, 1, 11, None, "01/03/2024"),
        ("b/second.csv", 1, 5, 20, 2, "2024-02-01 10:00:00"),
        ("b/second.csv", 2, None, 21, 1, "2024/02/02"),
        ("c d/100%+x.csv", 1, 7, 3, None, "2024-01-02"),
    ]


def test_large_file_is_read_in_splits(spark, scratch):
    lines = [f'{i},{i},"{i % 9}",1,2024-01-01' if i % 5 else f"\n{i},{i},{i % 9},1,2024-01-01"
             for i in range(20_000)]
    _land(scratch, [("big/order.csv", ",Order ID,Menu ID,Quantity,Sales Date\n" + "\n".join(lines))])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = load_order_file(spark, f"{scratch}/big/order.csv")
        assert spark.read.text(f"{scratch}/big/order.csv").rdd.getNumPartitions() > 10
        got = sorted((r.line_no, r.order_id, r.menu_id) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, i, i % 9) for i in range(20_000)]


def test_header_drift_report(spark):
    files = spark.createDataFrame(FILES, "file_name string, body string")
    got = {r["file_name"]: r for r in header_drift_report(files).collect()}
    first, second = got["a/first.csv"], got["b/second.csv"]
    assert (first["has_bom"], first["line_end"], first["expected_layout"], first["data_lines"]) == (True, "CRLF", True, 2)
    assert first["raw_header"] == ",Order ID,Menu ID,Quantity,Sales Date"
    assert second["columns"] == ["menu_id", "order_id", "sales_date", "quantity"]
    assert (second["has_bom"], second["line_end"], second["expected_layout"], second["data_lines"]) == (False, "LF", False, 2)


def test_missing_column_fails(spark, scratch):
    _land(scratch, [("x/c.csv", ",Order ID,Menu ID,Sales Date\n0,1,2,2024-01-01\n")])
    with pytest.raises(PySparkException, match="lacks columns quantity"):
        read_order_csv(spark, scratch).collect()


def _workbook(rows_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Other" sheetId="1" r:id="rId2"/><sheet name="Promotion" sheetId="2" r:id="rId1"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1">'
                   '<c r="A1"><v>99</v></c></row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")
    return buf.getvalue()


def test_read_promotion_workbooks(spark, scratch):
    shared = ["ID", "Promo Name", "Start Date", "End Date", "Disc Value", "Max Disc", "Spring"]
    header = '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEF")) + "</row>"
    # Row 2: shared name, serial start date (45352 is 2024-03-01), text end date.
    # Row 3: inline name, empty cap cell left out.
    body = (header
            + '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="s"><v>6</v></c><c r="C2"><v>45352</v></c>'
              '<c r="D2" t="inlineStr"><is><t>3/5/2024</t></is></c><c r="E2"><v>0.15</v></c><c r="F2"><v>25</v></c></row>'
            + '<row r="3"><c r="A3"><v>2</v></c><c r="B3" t="inlineStr"><is><t>Summer</t></is></c>'
              '<c r="C3" t="inlineStr"><is><t>2024-06-01</t></is></c><c r="D3" t="inlineStr"><is><t>2024-06-30</t></is></c>'
              '<c r="E3"><v>15</v></c></row>')
    with open(os.path.join(scratch, "book.xlsx"), "wb") as out:
        out.write(_workbook(body, shared))
    with open(os.path.join(scratch, "readme.txt"), "w") as out:
        out.write("not a workbook")
    rows = sorted(tuple(r) for r in read_promotion_workbooks(spark, scratch).collect())
    assert rows == [("book.xlsx", 1, "Spring", "2024-03-01", "3/5/2024", 0.15, 25.0),
                    ("book.xlsx", 2, "Summer", "2024-06-01", "2024-06-30", 15.0, None)]


def test_replace_table_drops_old_partitions(spark, scratch):
    from tillroll.sources.tables import read_table, replace_table

    path = f"{scratch}/t"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), path, partition_by=["p"])
        replace_table(spark.createDataFrame([(3, "b")], "v int, p string"), path, partition_by=["p"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [(3, "b")]


def test_lines_of_an_export_are_not_shuffled(spark, scratch):
    """Made-up lines; only the few rows about splits may move between tasks."""
    with open(f"{scratch}/order.csv", "w") as file:
        file.write(",Order ID,Menu ID,Quantity,Sales Date\n" + '0,"7",8, 2.0,"2024-01-01"\n1,7,"a ""b"", c",na, 2024-01-02 \n')
    rows = load_order_file(spark, f"{scratch}/order.csv")
    assert sorted(map(tuple, rows.collect())) == [(1, 7, 8, 2, "2024-01-01"), (2, 7, None, None, "2024-01-02")]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
