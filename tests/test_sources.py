"""Live-service readers with scripted transports, and the workbook decoder."""

import io
import zipfile

import pytest

from transitlake.sources import rest, workbooks


class Scripted:
    """A made-up service for the test: replies are scripted per URL, in order."""

    def __init__(self, script, login_ok=True):
        self.script = {k: list(v) for k, v in script.items()}
        self.login_ok = login_ok

    def __call__(self, method, url, body=None):
        if method == "POST":
            return (200, "true") if self.login_ok else (200, "false")
        reply = self.script[url].pop(0)
        if reply == "reset":
            raise ConnectionError("connection reset")
        return reply


def test_retry_policy_rows():
    t = Scripted({"u/7": [(500, "e"), "reset", (200, "[]")], "u/8": [(500, "e")] * 3})
    seven = rest.fetch_with_retry(t, "u/7", "7", wait_seconds=0, login_url="login")
    assert [(r["attempt"], r["status"], r["error"]) for r in seven] == [
        (1, 500, None), (2, None, "connection reset"), (3, 200, None)]
    eight = rest.fetch_with_retry(t, "u/8", "8", wait_seconds=0, login_url="login")
    assert [r["status"] for r in eight] == [500, 500, 500]


def test_refused_login_raises():
    with pytest.raises(rest.LoginFailed):
        rest.login(Scripted({}, login_ok=False), "login")


def test_keyed_fetch_in_spark(spark):
    script = {f"u/{k}": (200, f'{{"k": {k}}}') for k in range(6)}

    def factory():
        # a made-up service: every key answers once with a small document
        def transport(method, url, body=None):
            return (200, "true") if method == "POST" else script[url]
        return transport

    keys = spark.range(6).withColumnRenamed("id", "k")
    rows = rest.keyed_fetch(keys, "k", "u/{key}", factory, partitions=3)
    got = sorted((r["key"], r["status"]) for r in rows.collect())
    assert got == [(str(k), 200) for k in range(6)]


def _workbook():
    """A tiny made-up workbook: title row, blank row, header, one data row with a date."""
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             '<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row>'
             '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3" t="inlineStr"><is><t>Linha</t>'
             '</is></c></row><row r="4"><c r="A4" s="1"><v>45292</v></c><c r="B4"><v>12</v>'
             '</c><c r="C4" t="s"><v>2</v></c></row></sheetData></worksheet>')
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>TITLE</t></si><si><t>Data</t></si><si><t>713351 - X</t></si></sst>')
    styles = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_decode_first_sheet():
    rows = workbooks.decode_first_sheet(_workbook())
    assert rows == [["TITLE", "", ""], ["", "", ""], ["Data", "", "Linha"],
                    ["01/01/2024", "12", "713351 - X"]]


def test_decode_workbooks_in_spark(spark):
    df = spark.createDataFrame([("file:/x/Consolidado%2001-Janeiro-2024.xls", _workbook())],
                               "path string, content binary")
    out = workbooks.decode_workbooks(df).orderBy("row_no").collect()
    assert [r["file_name"] for r in out] == ["Consolidado 01-Janeiro-2024.xls"] * 4
    assert out[3]["cells"] == ["01/01/2024", "12", "713351 - X"]
