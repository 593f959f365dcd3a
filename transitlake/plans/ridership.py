"""Ridership sheet reports and serving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import url_spaces
from transitlake.operators import ridership as ops
from transitlake.sources import read_input


def _rows(spark, data_dir):
    return read_input(spark, data_dir, "ridership_sheet_rows")


def ridership_sheet_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows of each file's latest download bound to header names, as text."""
    return ops.bind_rows(_rows(spark, data_dir)).drop("downloaded_at")


def ridership_conform_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell breaking the serving table's type or length rules."""
    return ops.conform_errors(ops.bind_rows(_rows(spark, data_dir))).drop("downloaded_at")


def ridership_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files rejected whole, with their bad rows, bad cells and reasons."""
    return ops.rejected_files(ops.conform_errors(ops.bind_rows(_rows(spark, data_dir))))


def ridership_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed serving rows of every file without a bad cell."""
    return ops.accepted_rows(ops.bind_rows(_rows(spark, data_dir))).drop("file_name", "row_no")


def ridership_monthly_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly passengers per operator, judging rows one by one."""
    return ops.monthly_by_operator(ops.bind_rows(_rows(spark, data_dir)))


def ridership_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose total differs from paying plus free passengers."""
    return ops.total_mismatch(ops.bind_rows(_rows(spark, data_dir)))


def ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per day and route sign of the latest month, with a forecast from earlier months."""
    return ops.forecast_latest_month(ops.daily_riders(ops.typed_rows(ops.bind_rows(_rows(spark, data_dir)))))


def ridership_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed file names with trusted name and download history."""
    return ops.parse_file_names(_rows(spark, data_dir))


def manifest(spark: SparkSession, year: int) -> DataFrame:
    """The files that the download site is expected to have for a year, one a month."""
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    return months.select(
        F.format_string("%04d", F.lit(year)).alias("ano"),
        F.format_string("%02d", F.col("m")).alias("mes"),
        ops.expected_file_name(F.lit(year), F.col("m")).alias("file_name"))


def ridership_expected_files(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """The twelve monthly files expected for ``year`` and which are present."""
    expected = manifest(spark, year)
    present = (_rows(spark, data_dir).select("file_name").distinct()
               .withColumn("present", F.lit(True)))
    return (expected.join(present, "file_name", "left")
            .select("ano", "mes", "file_name", url_spaces(F.col("file_name")).alias("url_name"),
                    F.coalesce("present", F.lit(False)).alias("present")))


# DuckDB statement over the landed table, stating what the report returns.
FILE_NAMES_SQL = """
SELECT file_name,
       CASE WHEN regexp_full_match(file_name, 'Consolidado (\\d{2})-([^-]+)-(\\d{4})\\.xls')
            THEN CAST(regexp_extract(file_name, '-(\\d{4})\\.xls$', 1) AS INTEGER) END AS ano,
       CASE WHEN regexp_full_match(file_name, 'Consolidado (\\d{2})-([^-]+)-(\\d{4})\\.xls')
            THEN CAST(regexp_extract(file_name, '^Consolidado (\\d{2})-', 1) AS INTEGER) END AS mes,
       CASE WHEN regexp_full_match(file_name, 'Consolidado (\\d{2})-([^-]+)-(\\d{4})\\.xls')
            THEN regexp_extract(file_name, '^Consolidado \\d{2}-([^-]+)-', 1) END AS month_name,
       regexp_replace(file_name, '\\.xls$', '.parquet') AS nome_arquivo,
       CAST(count(DISTINCT downloaded_at) AS INTEGER) AS downloads,
       max(downloaded_at) AS latest_download
FROM ridership_sheet_rows GROUP BY file_name
"""

# Sheet rows of each file's latest download bound to header names (a WITH prefix).
BIND_SQL = r"""
WITH latest AS (
  SELECT r.* FROM ridership_sheet_rows r
  JOIN (SELECT file_name, max(downloaded_at) AS downloaded_at
        FROM ridership_sheet_rows GROUP BY file_name) w USING (file_name, downloaded_at)),
headers AS (
  SELECT file_name, list_transform(cells, lambda c: trim(c)) AS header
  FROM latest WHERE row_no = 3),
data_rows AS (
  SELECT l.file_name, l.downloaded_at, l.row_no, l.cells, h.header
  FROM latest l JOIN headers h USING (file_name)
  WHERE l.row_no > 3
    AND NOT coalesce(list_bool_and(list_transform(
          l.cells, lambda c: c IS NULL OR regexp_full_match(c, '\s*'))), true)),
bound AS (
  SELECT file_name, downloaded_at, row_no,
    cells[nullif(list_position(header, 'Data'), 0)] AS data,
    cells[nullif(list_position(header, 'Grupo'), 0)] AS grupo,
    cells[nullif(list_position(header, 'Lote'), 0)] AS lote,
    cells[nullif(list_position(header, 'Empresa'), 0)] AS empresa,
    cells[nullif(list_position(header, 'Linha'), 0)] AS linha,
    cells[nullif(list_position(header, 'Passageiros Pagantes'), 0)] AS passageiros_pagantes,
    cells[nullif(list_position(header, 'Passageiros Com Gratuidade'), 0)]
      AS passageiros_com_gratuidade,
    cells[nullif(list_position(header, 'Tot Passageiros Transportados'), 0)]
      AS tot_passageiros_transportados
  FROM data_rows),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(data, '\d{2}/\d{2}/\d{4}')
         THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS data_value,
    coalesce(regexp_full_match(data, '\s*'), true) AS data_blank,
    CASE WHEN regexp_full_match(passageiros_pagantes, '\d+(\.0)?')
         THEN try_cast(regexp_extract(passageiros_pagantes, '^(\d+)', 1) AS INTEGER) END AS passpag,
    CASE WHEN regexp_full_match(passageiros_com_gratuidade, '\d+(\.0)?')
         THEN try_cast(regexp_extract(passageiros_com_gratuidade, '^(\d+)', 1) AS INTEGER)
         END AS passgra,
    CASE WHEN regexp_full_match(tot_passageiros_transportados, '\d+(\.0)?')
         THEN try_cast(regexp_extract(tot_passageiros_transportados, '^(\d+)', 1) AS INTEGER)
         END AS passtot
  FROM bound),
errors AS (
  SELECT file_name, downloaded_at, row_no, 'Data' AS column_name, data AS value,
         'bad_date' AS reason FROM typed WHERE NOT data_blank AND data_value IS NULL
  UNION ALL
  SELECT file_name, downloaded_at, row_no, 'Passageiros Pagantes', passageiros_pagantes,
         'bad_integer' FROM typed
  WHERE NOT coalesce(regexp_full_match(passageiros_pagantes, '\s*'), true) AND passpag IS NULL
  UNION ALL
  SELECT file_name, downloaded_at, row_no, 'Passageiros Com Gratuidade',
         passageiros_com_gratuidade, 'bad_integer' FROM typed
  WHERE NOT coalesce(regexp_full_match(passageiros_com_gratuidade, '\s*'), true)
    AND passgra IS NULL
  UNION ALL
  SELECT file_name, downloaded_at, row_no, 'Tot Passageiros Transportados',
         tot_passageiros_transportados, 'bad_integer' FROM typed
  WHERE NOT coalesce(regexp_full_match(tot_passageiros_transportados, '\s*'), true)
    AND passtot IS NULL
  UNION ALL
  SELECT file_name, downloaded_at, row_no, 'Lote', lote, 'too_long' FROM typed
  WHERE length(lote) > 50
  UNION ALL
  SELECT file_name, downloaded_at, row_no, 'Grupo', grupo, 'too_long' FROM typed
  WHERE length(grupo) > 100
  UNION ALL
  SELECT file_name, downloaded_at, row_no, 'Empresa', empresa, 'too_long' FROM typed
  WHERE length(empresa) > 100
  UNION ALL
  SELECT file_name, downloaded_at, row_no, 'Linha', linha, 'too_long' FROM typed
  WHERE length(linha) > 100)
"""

SHEET_BIND_SQL = BIND_SQL + """
SELECT file_name, row_no, data, grupo, lote, empresa, linha, passageiros_pagantes,
       passageiros_com_gratuidade, tot_passageiros_transportados FROM bound
"""

CONFORM_ERRORS_SQL = BIND_SQL + """
SELECT file_name, row_no, column_name, value, reason FROM errors
"""

REJECTED_FILES_SQL = BIND_SQL + """
SELECT file_name, downloaded_at, CAST(count(DISTINCT row_no) AS INTEGER) AS bad_rows,
       CAST(count(*) AS INTEGER) AS bad_cells, list_sort(list_distinct(list(reason))) AS reasons
FROM errors GROUP BY file_name, downloaded_at
"""

ROWS_SQL = BIND_SQL + r"""
SELECT CASE WHEN NOT data_blank THEN data_value END AS data, grupo, lote, empresa, linha,
       passpag, passgra, passtot, substring(linha, 1, 6) AS letreiro,
       regexp_replace(file_name, '\.xls$', '.parquet') AS nome_arquivo
FROM typed WHERE file_name NOT IN (SELECT file_name FROM errors)
"""

MONTHLY_BY_OPERATOR_SQL = BIND_SQL + """
SELECT CAST(year(data_value) AS INTEGER) AS ano, CAST(month(data_value) AS INTEGER) AS mes,
       empresa, count(DISTINCT linha) AS lines, count(DISTINCT data_value) AS days,
       count(*) AS rows, sum(passpag) AS passpag, sum(passgra) AS passgra,
       sum(passtot) AS passtot
FROM typed WHERE data_value IS NOT NULL GROUP BY ALL
"""

TOTAL_MISMATCH_SQL = BIND_SQL + """
SELECT file_name, row_no, linha, passpag, passgra, passtot,
       CAST(passtot - passpag - passgra AS INTEGER) AS difference
FROM typed
WHERE passpag IS NOT NULL AND passgra IS NOT NULL AND passtot IS NOT NULL
  AND passtot <> passpag + passgra
"""

EXPECTED_FILES_SQL = """
WITH months AS (
  SELECT m, ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
             'Setembro', 'Outubro', 'Novembro', 'Dezembro'][m] AS name
  FROM range(1, 13) t(m)),
expected AS (
  SELECT '2024' AS ano, lpad(CAST(m AS VARCHAR), 2, '0') AS mes,
         'Consolidado ' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || name || '-2024.xls'
           AS file_name
  FROM months)
SELECT ano, mes, file_name, replace(file_name, ' ', '%20') AS url_name,
       file_name IN (SELECT file_name FROM ridership_sheet_rows) AS present
FROM expected
"""
