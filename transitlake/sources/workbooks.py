"""Decoding spreadsheet workbooks (OOXML) into rows of cell text inside Spark tasks.

Workbooks are read with ``spark.read.format("binaryFile")`` and decoded in
``mapInPandas``, one workbook per row, with ``zipfile`` and ``xml.etree``:
shared and inline strings, sparse cells (missing cells become ""), booleans and
date serials (shown as dd/MM/yyyy when the cell's style is a date format).
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from transitlake.schemas import table_schema

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
SHEET_ROWS = table_schema("file_name string, row_no int, cells array<string>")
DECODED = table_schema("file_name string, row_no int, cells array<string>, error string")
# Built-in number formats that display dates.
DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
EXCEL_EPOCH = datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", NS)
    rid = first.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _is_date_format(code: str) -> bool:
    """Whether a number format shows a day or year; colours, quoted and escaped text do not count."""
    return bool(re.search(r"[dy]", re.sub(r'\[[^\]]*\]|"[^"]*"|[\\_*].', "", code.lower())))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in styles.findall("m:numFmts/m:numFmt", NS)
              if _is_date_format(f.get("formatCode", ""))}
    xfs = styles.findall("m:cellXfs/m:xf", NS)
    return {i for i, xf in enumerate(xfs)
            if int(xf.get("numFmtId", 0)) in DATE_FORMAT_IDS | custom}


def decode_first_sheet(data: bytes) -> list[list[str]]:
    """Rows of cell text of a workbook's first sheet, row 1 first."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        dates = _date_styles(zf)
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows: dict[int, dict[int, str]] = {}
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        # Rows and cells may leave out their place; they then follow the one before.
        r = int(row.get("r") or max(rows, default=0) + 1)
        cells = rows.setdefault(r, {})
        for c in row.findall("m:c", NS):
            kind, value = c.get("t"), c.find("m:v", NS)
            text = value.text if value is not None and value.text is not None else ""
            if kind == "s" and text:
                text = shared[int(text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            elif kind == "b":
                text = "TRUE" if text == "1" else "FALSE"
            elif kind is None and text and int(c.get("s", 0)) in dates:
                text = (EXCEL_EPOCH + timedelta(days=float(text))).strftime("%d/%m/%Y")
            cells[_column_index(c.get("r")) if c.get("r") else max(cells, default=-1) + 1] = text
    if not rows:
        return []
    width = max((max(c) + 1 for c in rows.values() if c), default=0)
    return [[rows.get(r, {}).get(i, "") for i in range(width)]
            for r in range(1, max(rows) + 1)]


def decode_files(files: DataFrame) -> DataFrame:
    """Decode a ``binaryFile`` DataFrame (path, content) into (file_name, row_no, cells, error).

    A file that can't be read, such as a download that broke off, gives one row with the reason
    in ``error``; it never stops the others.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1].replace("%20", " ")
                try:
                    rows = decode_first_sheet(bytes(content))
                except Exception as err:  # damage can show anywhere in the package
                    out.append((name, None, None, f"{type(err).__name__}: {err}"))
                else:
                    out += [(name, number, cells, None) for number, cells in enumerate(rows, start=1)]
            yield pd.DataFrame(out, columns=DECODED.fieldNames()).astype({"row_no": "Int32"})
    return files.select("path", "content").mapInPandas(run, DECODED)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Rows (file_name, row_no, cells) of the workbooks that can be read."""
    return decode_files(files).where("error IS NULL").select(*SHEET_ROWS.fieldNames())


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read every workbook under ``path`` and decode its first sheet."""
    return decode_workbooks(spark.read.format("binaryFile").load(path))
