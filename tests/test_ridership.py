"""Ridership sheets: binding by header name, validation and typing."""

from datetime import date, datetime, timezone

from transitlake import schemas
from transitlake.operators import ridership as ops
from tests.conftest import rows_of

D1 = datetime(2024, 2, 3, tzinfo=timezone.utc)
D2 = datetime(2024, 4, 20, tzinfo=timezone.utc)
HEAD_A = ["Data", "Grupo", "Lote", "Empresa", "Linha", "Passageiros Pagantes",
          "Passageiros Com Gratuidade", "Tot Passageiros Transportados"]
HEAD_B = ["Data", "Linha", "Empresa", "Grupo", "Lote", "Tot Passageiros Transportados",
          "Passageiros Pagantes", "Passageiros Com Gratuidade", "Observação"]
JAN = "Consolidado 01-Janeiro-2024.xls"
JUL = "Consolidado 07-Julho-2024.xls"
ROWS = [
    (JAN, D1, 1, ["TITLE"] + [""] * 7), (JAN, D1, 2, [""] * 8), (JAN, D1, 3, HEAD_A),
    (JAN, D1, 4, ["01/01/2024", "G", "L", "E", "713351 - X", "10", "5", "15"]),
    (JAN, D1, 5, ["02/01/2024", "G", "L", "E", "713351 - X", "10.0", "", "16"]),
    (JAN, D1, 6, ["   ", "", "", "", "", "", "", ""]),
    (JUL, D1, 3, HEAD_B),
    (JUL, D1, 4, ["31/04/2024", "71", "E", "G", "L" * 51, "x", "1", "2", ""]),
    (JUL, D2, 3, HEAD_B),
    (JUL, D2, 4, ["01/07/2024", "583351 - Y", "E", "G", "L", "7", "5", "2", "note"]),
]


def bound(spark):
    return ops.bind_rows(spark.createDataFrame(ROWS, schemas.RIDERSHIP_SHEET_ROWS))


def test_binding_uses_latest_download_and_names(spark):
    got = rows_of(bound(spark), ["file_name", "row_no", "linha", "passageiros_pagantes",
                                 "tot_passageiros_transportados"])
    assert got == [(JAN, 4, "713351 - X", "10", "15"), (JAN, 5, "713351 - X", "10.0", "16"),
                   (JUL, 4, "583351 - Y", "5", "7")]


def test_conform_errors_on_older_download(spark):
    rows = spark.createDataFrame([r for r in ROWS if r[1] == D1], schemas.RIDERSHIP_SHEET_ROWS)
    errs = rows_of(ops.conform_errors(ops.bind_rows(rows)), ["file_name", "column_name", "reason"])
    assert errs == [(JUL, "Data", "bad_date"), (JUL, "Lote", "too_long"),
                    (JUL, "Tot Passageiros Transportados", "bad_integer")]


def test_typed_rows(spark):
    got = rows_of(ops.accepted_rows(bound(spark)),
                  ["data", "passpag", "passgra", "passtot", "letreiro", "nome_arquivo"])
    assert got == [(date(2024, 1, 1), 10, 5, 15, "713351", "Consolidado 01-Janeiro-2024.parquet"),
                   (date(2024, 1, 2), 10, None, 16, "713351",
                    "Consolidado 01-Janeiro-2024.parquet"),
                   (date(2024, 7, 1), 5, 2, 7, "583351", "Consolidado 07-Julho-2024.parquet")]
    mism = rows_of(ops.total_mismatch(bound(spark)), ["row_no", "difference"])
    assert mism == []


def test_expected_file_names(spark):
    df = spark.range(1, 13).selectExpr("cast(id as int) m")
    from pyspark.sql import functions as F
    names = [r[0] for r in df.select(ops.expected_file_name(F.lit(2024), F.col("m"))).collect()]
    assert names[2] == "Consolidado 03-Março-2024.xls" and names[11] == (
        "Consolidado 12-Dezembro-2024.xls")
