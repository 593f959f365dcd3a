"""Reports over landed arrival-prediction replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import predictions as ops
from transitlake.plans.jobs import land_runs
from transitlake.plans.lake import Lake
from transitlake.sources import read_input


def _assessed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.assess_replies(ops.chosen_replies(read_input(spark, data_dir, "prediction_replies")))


def predictions_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per stop and approaching vehicle, in Sao Paulo wall time."""
    return ops.flatten_replies(_assessed(spark, data_dir))


def prediction_reply_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen replies that cannot be read, with the first rule they break."""
    return ops.reply_quarantine(_assessed(spark, data_dir))


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, success, final status and error per run and line."""
    return ops.retry_outcomes(read_input(spark, data_dir, "prediction_replies"))


def prediction_run_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one consolidated file per run; report its key, included lines, stops and failures."""
    replies = read_input(spark, data_dir, "prediction_replies")
    land_runs(replies, Lake.fresh(spark, "prediction-runs").path("raw", "previsao_linha"))
    return ops.run_consolidation(replies)


def predictions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three flattened predictions in a fixed order."""
    return ops.preview(predictions_flatten(spark, data_dir))


def next_arrival_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bus board: soonest arrival per run and stop."""
    return ops.next_arrivals(predictions_flatten(spark, data_dir))


# DuckDB statement over the landed table, stating what the report returns.
RETRY_OUTCOMES_SQL = """
SELECT run_at, codigo_linha, CAST(count(*) AS INTEGER) AS attempts,
       coalesce(bool_or(status = 200), false) AS succeeded,
       arg_max_null(status, attempt) AS final_status, arg_max_null(error, attempt) AS last_error,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM prediction_replies GROUP BY run_at, codigo_linha
"""

FLATTEN_SQL = r"""
WITH chosen AS (
  SELECT r.* FROM prediction_replies r
  JOIN (SELECT arg_max(fetch_id, attempt * 1e12 + fetch_id) AS fetch_id
        FROM prediction_replies WHERE status = 200 GROUP BY run_at, codigo_linha) w
    USING (fetch_id)),
checked AS (
  SELECT run_at, codigo_linha, CASE WHEN json_valid(body) THEN body END AS body FROM chosen),
valid AS (
  SELECT run_at, codigo_linha, from_json(json_extract(body, '$.ps'), '["json"]') AS stops
  FROM checked
  WHERE coalesce(json_type(body) = 'OBJECT', false)
    AND coalesce(json_type(body, '$.ps') = 'ARRAY', false)),
kept AS (
  SELECT * FROM valid
  WHERE coalesce(list_bool_and(list_transform(stops, lambda s: coalesce(
          json_type(s) = 'OBJECT'
          AND (coalesce(json_type(s, '$.vs'), 'NULL') <> 'ARRAY'
               OR coalesce(list_bool_and(list_transform(
                    from_json(json_extract(s, '$.vs'), '["json"]'),
                    lambda v: coalesce(json_type(v) = 'OBJECT', false))), true)), false))),
          true)),
stop_rows AS (SELECT run_at, codigo_linha, unnest(stops) AS s FROM kept),
vehicle_rows AS (
  SELECT run_at, codigo_linha, s, unnest(from_json(json_extract(s, '$.vs'), '["json"]')) AS v
  FROM stop_rows WHERE json_type(s, '$.vs') = 'ARRAY')
SELECT
  codigo_linha,
  CASE WHEN json_type(s, '$.cp') IN ('BIGINT', 'UBIGINT') THEN try_cast(s ->> '$.cp' AS INTEGER) END
    AS codigo_parada,
  s ->> '$.np' AS nome_parada,
  CASE WHEN json_type(s, '$.py') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(s ->> '$.py' AS DOUBLE) END
    AS latitude_parada,
  CASE WHEN json_type(s, '$.px') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(s ->> '$.px' AS DOUBLE) END
    AS longitude_parada,
  CASE WHEN json_type(v, '$.p') IN ('BIGINT', 'UBIGINT') THEN try_cast(v ->> '$.p' AS INTEGER)
       WHEN json_type(v, '$.p') = 'VARCHAR' AND regexp_full_match(v ->> '$.p', '[0-9]+')
       THEN try_cast(v ->> '$.p' AS INTEGER) END AS prefixo_veiculo,
  CASE WHEN regexp_full_match(v ->> '$.t', '([01]\d|2[0-3]):[0-5]\d')
       THEN (v ->> '$.t') || ':00' END AS horario_chegada,
  CASE WHEN json_type(v, '$.a') = 'BOOLEAN' THEN CAST(v ->> '$.a' AS BOOLEAN) END AS acessivel,
  timezone('America/Sao_Paulo', try_cast(v ->> '$.ta' AS TIMESTAMPTZ)) AS horario_localizacao,
  CASE WHEN json_type(v, '$.py') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(v ->> '$.py' AS DOUBLE) END
    AS latitude_veiculo,
  CASE WHEN json_type(v, '$.px') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(v ->> '$.px' AS DOUBLE) END
    AS longitude_veiculo,
  'previsao_linha_consolidado_' || strftime(timezone('America/Sao_Paulo', run_at), '%Y%m%d_%H%M')
    || '.parquet' AS nome_arquivo
FROM vehicle_rows
"""

# Chosen reply per run and line with the first rule it breaks (a WITH prefix).
ASSESS_SQL = r"""
WITH chosen AS (
  SELECT r.* FROM prediction_replies r
  JOIN (SELECT arg_max(fetch_id, attempt * 1e12 + fetch_id) AS fetch_id
        FROM prediction_replies WHERE status = 200 GROUP BY run_at, codigo_linha) w
    USING (fetch_id)),
checked AS (
  SELECT run_at, codigo_linha, fetch_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM chosen),
assessed AS (
  SELECT run_at, codigo_linha, fetch_id, body,
    CASE WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(json_type(body, '$.ps'), 'NULL') <> 'ARRAY' THEN 'bad_ps'
         WHEN NOT coalesce(list_bool_and(list_transform(
                from_json(json_extract(body, '$.ps'), '["json"]'), lambda s: coalesce(
                json_type(s) = 'OBJECT'
                AND (coalesce(json_type(s, '$.vs'), 'NULL') <> 'ARRAY'
                     OR coalesce(list_bool_and(list_transform(
                          from_json(json_extract(s, '$.vs'), '["json"]'),
                          lambda v: coalesce(json_type(v) = 'OBJECT', false))), true)),
                false))), true) THEN 'bad_element'
    END AS reason
  FROM checked)
"""

QUARANTINE_SQL = ASSESS_SQL + """
SELECT run_at, codigo_linha, fetch_id, reason FROM assessed WHERE reason IS NOT NULL
"""

RUN_CONSOLIDATE_SQL = ASSESS_SQL + """
, lines AS (
  SELECT run_at, codigo_linha, coalesce(bool_or(status = 200), false) AS ok
  FROM prediction_replies GROUP BY run_at, codigo_linha),
runs AS (
  SELECT run_at, CAST(count(*) FILTER (WHERE NOT ok) AS INTEGER) AS failed
  FROM lines GROUP BY run_at),
included AS (
  SELECT run_at, codigo_linha, json_array_length(json_extract(body, '$.ps')) AS n
  FROM assessed
  WHERE (reason IS NULL OR reason = 'bad_element')
    AND json_array_length(json_extract(body, '$.ps')) > 0),
per_run AS (
  SELECT run_at, list_sort(list(codigo_linha)) AS lines, CAST(sum(n) AS INTEGER) AS stops
  FROM included GROUP BY run_at)
SELECT run_at,
  'previsao-linha/ano=' || strftime(timezone('America/Sao_Paulo', run_at), '%Y')
  || '/mes=' || strftime(timezone('America/Sao_Paulo', run_at), '%m')
  || '/dia=' || strftime(timezone('America/Sao_Paulo', run_at), '%d')
  || '/previsao_linha_consolidado_'
  || strftime(timezone('America/Sao_Paulo', run_at), '%Y%m%d_%H%M') || '.json' AS object_key,
  coalesce(lines, CAST([] AS INTEGER[])) AS lines, coalesce(stops, 0) AS stops, failed
FROM runs LEFT JOIN per_run USING (run_at)
"""

NEXT_ARRIVAL_SQL = "WITH flat AS (" + FLATTEN_SQL + """),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY nome_arquivo, codigo_parada
           ORDER BY horario_chegada, codigo_linha NULLS LAST, prefixo_veiculo NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY nome_arquivo, codigo_parada) AS arrivals
  FROM flat WHERE codigo_parada IS NOT NULL AND horario_chegada IS NOT NULL)
SELECT nome_arquivo, codigo_parada, horario_chegada, codigo_linha, prefixo_veiculo, arrivals
FROM ranked WHERE rn = 1
"""

PREVIEW_SQL = "WITH flat AS (" + FLATTEN_SQL + """)
SELECT * FROM flat
ORDER BY nome_arquivo NULLS FIRST, codigo_linha NULLS FIRST, codigo_parada NULLS FIRST,
         prefixo_veiculo NULLS FIRST, horario_chegada NULLS FIRST,
         horario_localizacao NULLS FIRST, latitude_veiculo NULLS FIRST,
         longitude_veiculo NULLS FIRST, acessivel NULLS FIRST, nome_parada NULLS FIRST,
         latitude_parada NULLS FIRST, longitude_parada NULLS FIRST
LIMIT 3
"""
