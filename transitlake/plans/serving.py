"""Reports over the positions serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import serving as ops
from transitlake.sources import read_input


def _served(spark, data_dir):
    return read_input(spark, data_dir, "served_positions")


def served_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated in the serving table, with their number of copies."""
    return ops.duplicate_rows(_served(spark, data_dir))


def loaded_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, buses, lines, repeats and missing coordinates per loaded file."""
    return ops.file_summary(_served(spark, data_dir))


def latest_vehicle_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and on which line each bus was last seen."""
    return ops.latest_positions(_served(spark, data_dir))


def fleet_per_line_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily buses, snapshots and rows per line and direction."""
    return ops.fleet_per_line_day(_served(spark, data_dir))


def daily_active_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buses per day (within 5%), with exact row counts."""
    return ops.daily_active_vehicles_approx(_served(spark, data_dir))


def accessible_fleet_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accessible buses per line."""
    return ops.accessible_fleet_by_line(_served(spark, data_dir))


def fleet_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and peak buses per snapshot, per line and local hour of day."""
    return ops.fleet_hourly_profile(_served(spark, data_dir))


def line_service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last poll per service day at which each line had buses."""
    return ops.line_service_span(_served(spark, data_dir))


def stale_fix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows per line whose GPS fix is over ten minutes older than the poll."""
    return ops.stale_fix_share(_served(spark, data_dir))


# DuckDB statements over the landed tables, stating what the reports return.
DUPLICATE_ROWS_SQL = """
SELECT horario_referencia, letreiro_completo, codigo_linha, sentido_operacao, letreiro_destino,
       letreiro_origem, quantidade_veiculos, prefixo_veiculo, acessivel, horario_localizacao,
       latitude_veiculo, longitude_veiculo, nome_arquivo, count(*) AS copies
FROM served_positions GROUP BY ALL HAVING count(*) > 1
"""

FILE_SUMMARY_SQL = """
SELECT nome_arquivo, count(*) AS rows, count(DISTINCT prefixo_veiculo) AS vehicles,
       count(DISTINCT codigo_linha) AS lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM served_positions s
                   WHERE s.nome_arquivo = p.nome_arquivo)) AS repeated_rows,
       count(*) FILTER (WHERE latitude_veiculo IS NULL OR longitude_veiculo IS NULL)
           AS null_coordinates
FROM served_positions p GROUP BY nome_arquivo
"""

FLEET_PER_LINE_DAY_SQL = """
WITH d AS (
  SELECT *, CAST(try_strptime(regexp_extract(nome_arquivo, '(\\d{8}_\\d{4})', 1), '%Y%m%d_%H%M')
                 AS DATE) AS service_date
  FROM served_positions)
SELECT service_date, codigo_linha, sentido_operacao, count(DISTINCT prefixo_veiculo) AS vehicles,
       count(DISTINCT nome_arquivo) AS snapshots, count(*) AS rows
FROM d WHERE service_date IS NOT NULL GROUP BY ALL
"""

ACCESSIBLE_FLEET_SQL = """
SELECT codigo_linha, count(DISTINCT prefixo_veiculo) AS vehicles,
       count(DISTINCT prefixo_veiculo) FILTER (WHERE acessivel) AS accessible_vehicles,
       CASE WHEN count(DISTINCT prefixo_veiculo) > 0 THEN
         (count(DISTINCT prefixo_veiculo) FILTER (WHERE acessivel))::DOUBLE
         / count(DISTINCT prefixo_veiculo) END AS accessible_share
FROM served_positions WHERE codigo_linha IS NOT NULL GROUP BY codigo_linha
"""

LATEST_POSITION_SQL = """
SELECT prefixo_veiculo, codigo_linha, sentido_operacao, horario_localizacao, latitude_veiculo,
       longitude_veiculo, nome_arquivo
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY prefixo_veiculo
    ORDER BY horario_localizacao DESC, nome_arquivo DESC, codigo_linha ASC NULLS LAST,
             sentido_operacao ASC NULLS LAST, latitude_veiculo ASC NULLS LAST,
             longitude_veiculo ASC NULLS LAST) AS rn
  FROM served_positions
  WHERE prefixo_veiculo IS NOT NULL AND horario_localizacao IS NOT NULL)
WHERE rn = 1
"""

STALE_FIX_SQL = r"""
WITH d AS (
  SELECT codigo_linha, horario_localizacao,
         timezone('UTC', timezone('America/Sao_Paulo',
           try_strptime(regexp_extract(nome_arquivo, '(\d{8}_\d{4})', 1), '%Y%m%d_%H%M')))
           AS poll
  FROM served_positions),
delays AS (
  SELECT codigo_linha, epoch_us(poll) - epoch_us(horario_localizacao) AS delay_us
  FROM d WHERE poll IS NOT NULL AND horario_localizacao IS NOT NULL)
SELECT codigo_linha, count(*) AS rows, count(*) FILTER (WHERE delay_us > 600000000) AS stale_rows,
       (count(*) FILTER (WHERE delay_us > 600000000))::DOUBLE / count(*) AS stale_share,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY codigo_linha
"""

FLEET_HOURLY_SQL = r"""
WITH stamped AS (
  SELECT *, try_strptime(regexp_extract(nome_arquivo, '(\d{8}_\d{4})', 1), '%Y%m%d_%H%M') AS poll
  FROM served_positions),
per_snapshot AS (
  SELECT nome_arquivo, poll, codigo_linha, count(DISTINCT prefixo_veiculo) AS buses
  FROM stamped WHERE poll IS NOT NULL GROUP BY ALL)
SELECT codigo_linha, CAST(hour(poll) AS INTEGER) AS hour, count(*) AS snapshots,
       avg(buses) AS avg_buses, max(buses) AS max_buses
FROM per_snapshot GROUP BY codigo_linha, hour(poll)
"""

SERVICE_SPAN_SQL = r"""
WITH stamped AS (
  SELECT *, try_strptime(regexp_extract(nome_arquivo, '(\d{8}_\d{4})', 1), '%Y%m%d_%H%M') AS poll
  FROM served_positions WHERE prefixo_veiculo IS NOT NULL)
SELECT CAST(poll AS DATE) AS service_date, codigo_linha, min(poll) AS first_poll,
       max(poll) AS last_poll, count(DISTINCT nome_arquivo) AS snapshots
FROM stamped WHERE poll IS NOT NULL GROUP BY ALL
"""
