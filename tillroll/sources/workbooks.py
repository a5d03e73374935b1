"""Spreadsheet workbooks (Office Open XML, ``.xlsx``) read as one table.

Every file under a folder is loaded whole (``binaryFile``) and decoded on
the executors: the named sheet is found through the workbook's
relationships, cells are read from its XML with shared and inline strings,
skipped (empty) cells become NULL and, in date columns, serial day numbers
become ``YYYY-MM-DD`` text.  The header row names the columns after the
usual normalisation (trim, spaces to underscores, lower case).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_name

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

#: Day zero of spreadsheet serial dates (serial 1 is 1900-01-01, counting
#: the spreadsheet's fictitious 1900-02-29, hence the 30th).
SERIAL_EPOCH = dt.date(1899, 12, 30)

#: Column kinds a caller may ask for: text, a number, or a date kept as text
#: (serial numbers converted).
KINDS = {"text": "string", "number": "double", "date": "string"}

#: Columns of the promotion sheet and their kinds.
PROMOTION_COLUMNS = {"id": "number", "promo_name": "text", "start_date": "date", "end_date": "date",
                     "disc_value": "number", "max_disc": "number"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def sheet_rows(data: bytes, sheet: str) -> list[list[object]]:
    """Rows of the sheet named ``sheet`` as lists of cell values (str for
    strings, float for numbers, None for empty cells); [] if absent."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rel_id = None
        for s in book.iter(f"{_MAIN}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{_REL}id")
        if rel_id is None:
            return []
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        root = ET.fromstring(z.read(path))
    rows = []
    for row in root.iter(f"{_MAIN}row"):
        cells: dict[int, object] = {}
        for c in row.iter(f"{_MAIN}c"):
            kind, ref = c.get("t"), c.get("r")
            v = c.find(f"{_MAIN}v")
            if kind == "s":
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c.find(f"{_MAIN}is"))
            elif kind == "str":
                value = v.text if v is not None else None
            elif v is None or v.text is None:
                value = None
            else:
                value = float(v.text)
            cells[_column_index(ref)] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _as_kind(value: object, kind: str) -> object:
    if value is None:
        return None
    if kind == "number":
        return float(value) if not isinstance(value, str) else float(value.strip()) if value.strip() else None
    if kind == "date" and not isinstance(value, str):
        return (SERIAL_EPOCH + dt.timedelta(days=int(value))).isoformat()
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _decoder(sheet: str, columns: Mapping[str, str]):
    names = list(columns)

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for name, data in zip(frame["workbook"], frame["content"]):
                rows = sheet_rows(bytes(data), sheet)
                if not rows:
                    continue
                header = [normalize_name(str(h)) if h is not None else None for h in rows[0]]
                where = {h: i for i, h in enumerate(header) if h is not None}
                missing = [c for c in names if c not in where]
                if missing:
                    raise ValueError(f"workbook {name}: sheet {sheet!r} lacks columns {missing}")
                for r in rows[1:]:
                    if all(v is None for v in r):
                        continue
                    values = [r[where[c]] if where[c] < len(r) else None for c in names]
                    out.append([name] + [_as_kind(v, columns[c]) for v, c in zip(values, names)])
            yield pd.DataFrame(out, columns=["workbook", *names])

    return decode


def read_workbooks(spark: SparkSession, path: str, sheet: str, columns: Mapping[str, str]) -> DataFrame:
    """One row per data row of sheet ``sheet`` in every ``.xlsx`` under
    ``path``; ``columns`` maps normalised header names to a kind of
    :data:`KINDS`.  ``workbook`` is the file's path relative to ``path``."""
    unknown = {k for k in columns.values() if k not in KINDS}
    if unknown:
        raise ValueError(f"unknown column kinds {sorted(unknown)}")
    base = re.escape(path.rstrip("/").split(":", 1)[-1].lstrip("/"))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.xlsx").load(path)
             .select(F.regexp_extract("path", f"{base}/(.*)$", 1).alias("workbook"), "content"))
    schema = ", ".join(["workbook string"] + [f"{c} {KINDS[k]}" for c, k in columns.items()])
    return files.mapInPandas(_decoder(sheet, columns), schema)


def read_promotion_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The sheet ``Promotion`` of every workbook under ``path`` as one
    promotion table (id as bigint, dates as text)."""
    raw = read_workbooks(spark, path, "Promotion", PROMOTION_COLUMNS)
    return raw.select("workbook", F.col("id").cast("bigint").alias("id"), "promo_name", "start_date", "end_date",
                      "disc_value", "max_disc")
