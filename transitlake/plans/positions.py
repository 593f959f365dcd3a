"""Reports over landed fleet-position snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake import schemas
from transitlake.functions import base_name
from transitlake.operators import positions as ops
from transitlake.plans.lake import Lake
from transitlake.schemas import table_schema
from transitlake.sources import read_input


def current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every raw position object, exact copies once."""
    return ops.latest_versions(read_input(spark, data_dir, "position_docs", with_row_id=True))


def positions_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed serving row per valid vehicle of each current snapshot."""
    return ops.flatten_documents(current_documents(spark, data_dir))


def position_doc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current snapshots rejected whole, with the first rule each breaks."""
    return ops.document_quarantine(current_documents(spark, data_dir))


def vehicle_element_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle elements dropped from valid snapshots, with their positions."""
    return ops.vehicle_rejects(current_documents(spark, data_dir))


def vehicle_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose reported vehicle count differs from the vehicles kept."""
    return ops.vehicle_count_mismatch(current_documents(spark, data_dir))


# Instants in landed JSON keep their microseconds and carry their offset.
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LANDED_SCHEMA = table_schema(
    "object_key string, captured_at timestamp, body string, ano string, mes string, "
    "dia string, hora string, arquivo string")


def land_snapshots(spark: SparkSession, docs: DataFrame, raw_path: str) -> DataFrame:
    """Land snapshots as JSON lines under ano/mes/dia/hora; return everything landed.

    Bodies are stored as a text field, so the document text stays exactly as
    received, explicit nulls included.  Each object is its own partition
    (``.../hora=HH/arquivo=<name>``) and only partitions present in a write are
    replaced, so a later capture of the same minute replaces that object alone.
    """
    landed = ops.landed_objects(docs).withColumn("arquivo", base_name(F.col("object_key")))
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("timestampFormat", MICROS_FORMAT)
     .partitionBy("ano", "mes", "dia", "hora", "arquivo").json(raw_path))
    back = spark.read.schema(LANDED_SCHEMA).option("timestampFormat", MICROS_FORMAT).json(raw_path)
    return back.select("object_key", "ano", "mes", "dia", "hora", "captured_at", "body")


def position_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each snapshot under its capture-time key; the later write in a minute wins."""
    lake = Lake.fresh(spark, "position-landing")
    return land_snapshots(spark, read_input(spark, data_dir, "position_docs"),
                          lake.path("raw", "veiculos-posicao"))


def raw_key_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition values, base name, local minute and file name of each raw key."""
    return ops.raw_key_partitions(read_input(spark, data_dir, "position_docs"))


def late_arrivals(spark: SparkSession, data_dir: str, lag_seconds: int = 3600) -> DataFrame:
    """Objects that became visible more than an hour (by default) after capture."""
    return ops.late_arrivals(read_input(spark, data_dir, "position_docs"), lag_seconds)


def positions_unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw position files whose name is not yet in the serving table."""
    docs = read_input(spark, data_dir, "position_docs")
    loaded = read_input(spark, data_dir, "served_positions").select("nome_arquivo").distinct()
    named = docs.select(ops.file_name_of(F.col("object_key")).alias("nome_arquivo"),
                        "arrived_at", "captured_at")
    return (named.join(loaded, "nome_arquivo", "left_anti")
            .groupBy("nome_arquivo")
            .agg(F.min("arrived_at").alias("first_arrived_at"),
                 F.count_distinct("captured_at").cast("int").alias("versions")))


def loaded_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loaded file with what its current raw snapshot yields now.

    Rows are compared as multisets: both sides are counted per distinct
    thirteen-column row (nulls equal) and any count difference marks drift.
    Both sides are dealt out by file once, which serves both counts.
    """
    current = current_documents(spark, data_dir)
    served = read_input(spark, data_dir, "served_positions")
    names = current.select(ops.file_name_of(F.col("object_key")).alias("nome_arquivo")).distinct()
    served_here = served.join(names, "nome_arquivo", "left_semi")
    raw = ops.flatten_documents(current)
    cols = schemas.POSITIONS_COLUMNS
    tagged = (served_here.select(*cols, F.lit(1).alias("s"), F.lit(0).alias("r"))
              .unionByName(raw.select(*cols, F.lit(0).alias("s"), F.lit(1).alias("r"))).repartition("nome_arquivo"))
    per_row = tagged.groupBy(*cols).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    per_file = per_row.groupBy("nome_arquivo").agg(
        F.sum("s").cast("bigint").alias("served_rows"),
        F.sum("r").cast("bigint").alias("raw_rows"),
        F.max(F.col("s") != F.col("r")).alias("differs"))
    return per_file.where(F.col("served_rows") > 0)


# DuckDB statements over the landed tables, stating what the reports return.
LATE_ARRIVALS_SQL = """
SELECT DISTINCT object_key, captured_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(captured_at)) // 1000000 AS lag_seconds
FROM position_docs
WHERE epoch_us(arrived_at) - epoch_us(captured_at) > 3600000000
"""

UNLOADED_FILES_SQL = """
SELECT regexp_replace(regexp_extract(object_key, '[^/]*$'), '\\.json$', '.parquet') AS nome_arquivo,
       min(arrived_at) AS first_arrived_at, CAST(count(DISTINCT captured_at) AS INTEGER) AS versions
FROM position_docs
WHERE regexp_replace(regexp_extract(object_key, '[^/]*$'), '\\.json$', '.parquet')
      NOT IN (SELECT nome_arquivo FROM served_positions)
GROUP BY 1
"""

# Flattened vehicles of chosen documents; {current} picks the documents and
# {versions} lists version columns carried to the output.
FLATTEN_TEMPLATE = r"""
WITH docs AS (SELECT DISTINCT * FROM position_docs),
current AS ({current}),
checked AS (
  SELECT object_key, {versions}CASE WHEN json_valid(body) THEN body END AS body FROM current),
valid AS (
  SELECT object_key, {versions}body, from_json(json_extract(body, '$.l'), '["json"]') AS lines
  FROM checked
  WHERE coalesce(json_type(body) = 'OBJECT', false)
    AND coalesce(list_contains(json_keys(CASE WHEN json_type(body) = 'OBJECT' THEN body END),
                               'hr'), false)
    AND coalesce(json_type(body, '$.l') = 'ARRAY', false)),
kept AS (
  SELECT * FROM valid
  WHERE coalesce(list_bool_and(list_transform(lines, lambda x: coalesce(
          json_type(x) = 'OBJECT'
          AND list_has_all(json_keys(x), ['c', 'cl', 'sl', 'lt0', 'lt1', 'qv', 'vs'])
          AND json_type(x, '$.vs') = 'ARRAY', false))), true)),
line_rows AS (SELECT object_key, {versions}body, unnest(lines) AS ln FROM kept),
vehicle_rows AS (
  SELECT object_key, {versions}body, ln,
         unnest(from_json(json_extract(ln, '$.vs'), '["json"]')) AS v
  FROM line_rows)
SELECT {versions}
  CASE WHEN regexp_full_match(body ->> '$.hr', '([01]\d|2[0-3]):[0-5]\d')
       THEN (body ->> '$.hr') || ':00' END AS horario_referencia,
  ln ->> '$.c' AS letreiro_completo,
  CASE WHEN json_type(ln, '$.cl') IN ('BIGINT', 'UBIGINT') THEN try_cast(ln ->> '$.cl' AS INTEGER) END
    AS codigo_linha,
  CASE WHEN json_type(ln, '$.sl') IN ('BIGINT', 'UBIGINT') THEN try_cast(ln ->> '$.sl' AS INTEGER) END
    AS sentido_operacao,
  ln ->> '$.lt0' AS letreiro_destino,
  ln ->> '$.lt1' AS letreiro_origem,
  CASE WHEN json_type(ln, '$.qv') IN ('BIGINT', 'UBIGINT') THEN try_cast(ln ->> '$.qv' AS INTEGER) END
    AS quantidade_veiculos,
  CASE WHEN json_type(v, '$.p') IN ('BIGINT', 'UBIGINT') THEN try_cast(v ->> '$.p' AS INTEGER) END
    AS prefixo_veiculo,
  CASE WHEN json_type(v, '$.a') = 'BOOLEAN' THEN CAST(v ->> '$.a' AS BOOLEAN) END AS acessivel,
  timezone('UTC', try_cast(v ->> '$.ta' AS TIMESTAMPTZ)) AS horario_localizacao,
  CASE WHEN json_type(v, '$.py') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(v ->> '$.py' AS DOUBLE) END
    AS latitude_veiculo,
  CASE WHEN json_type(v, '$.px') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(v ->> '$.px' AS DOUBLE) END
    AS longitude_veiculo,
  regexp_replace(regexp_extract(object_key, '[^/]*$'), '\.json$', '.parquet') AS nome_arquivo
FROM vehicle_rows
WHERE json_type(v) = 'OBJECT' AND list_has_all(json_keys(v), ['p', 'a', 'ta', 'py', 'px'])
"""

FLATTEN_SQL = FLATTEN_TEMPLATE.format(
    current="""
  SELECT d.* FROM docs d
  JOIN (SELECT object_key, max(captured_at) AS captured_at FROM docs GROUP BY object_key) w
    USING (object_key, captured_at)""",
    versions="")


# Current documents with the first whole-document rule each breaks (a WITH prefix).
ASSESS_SQL = r"""
WITH docs AS (SELECT DISTINCT * FROM position_docs),
current AS (
  SELECT d.* FROM docs d
  JOIN (SELECT object_key, max(captured_at) AS captured_at FROM docs GROUP BY object_key) w
    USING (object_key, captured_at)),
checked AS (
  SELECT object_key, captured_at, CASE WHEN json_valid(body) THEN body END AS body
  FROM current),
assessed AS (
  SELECT object_key, captured_at, body,
    CASE WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'bad_json'
         WHEN NOT list_contains(json_keys(body), 'hr') THEN 'missing_hr'
         WHEN NOT list_contains(json_keys(body), 'l')
              OR coalesce(json_type(body, '$.l'), 'NULL') <> 'ARRAY' THEN 'missing_l'
         WHEN NOT coalesce(list_bool_and(list_transform(
                from_json(json_extract(body, '$.l'), '["json"]'), lambda x: coalesce(
                json_type(x) = 'OBJECT'
                AND list_has_all(json_keys(x), ['c', 'cl', 'sl', 'lt0', 'lt1', 'qv', 'vs'])
                AND json_type(x, '$.vs') = 'ARRAY', false))), true) THEN 'bad_line'
    END AS reason
  FROM checked),
lines AS (
  SELECT object_key, i - 1 AS line_index, list[i] AS ln
  FROM (SELECT object_key, from_json(json_extract(body, '$.l'), '["json"]') AS list
        FROM assessed WHERE reason IS NULL) t,
       LATERAL unnest(range(1, len(list) + 1)) u(i)),
vehicles AS (
  SELECT object_key, line_index, ln, j - 1 AS vehicle_index, vs[j] AS v
  FROM (SELECT *, from_json(json_extract(ln, '$.vs'), '["json"]') AS vs FROM lines) t,
       LATERAL unnest(range(1, len(vs) + 1)) u(j))
"""

QUARANTINE_SQL = ASSESS_SQL + """
SELECT object_key, captured_at, reason FROM assessed WHERE reason IS NOT NULL
"""

VEHICLE_REJECTS_SQL = ASSESS_SQL + """
SELECT object_key, CAST(line_index AS INTEGER) AS line_index,
       CAST(vehicle_index AS INTEGER) AS vehicle_index,
       CASE WHEN json_type(ln, '$.cl') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(ln ->> '$.cl' AS INTEGER) END AS codigo_linha,
       CASE WHEN coalesce(json_type(v), 'NULL') <> 'OBJECT' THEN 'not_object'
            ELSE 'missing_key' END AS reason
FROM vehicles
WHERE coalesce(json_type(v), 'NULL') <> 'OBJECT'
   OR NOT list_has_all(json_keys(v), ['p', 'a', 'ta', 'py', 'px'])
"""

COUNT_MISMATCH_SQL = ASSESS_SQL + """
, counted AS (
  SELECT object_key, line_index,
    CASE WHEN json_type(ln, '$.cl') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(ln ->> '$.cl' AS INTEGER) END AS codigo_linha,
    CASE WHEN json_type(ln, '$.sl') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(ln ->> '$.sl' AS INTEGER) END AS sentido_operacao,
    CASE WHEN json_type(ln, '$.qv') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(ln ->> '$.qv' AS INTEGER) END AS qv,
    CAST(len(list_filter(from_json(json_extract(ln, '$.vs'), '["json"]'), lambda v:
         json_type(v) = 'OBJECT' AND list_has_all(json_keys(v), ['p', 'a', 'ta', 'py', 'px'])))
         AS INTEGER) AS kept
  FROM lines)
SELECT object_key, CAST(line_index AS INTEGER) AS line_index, codigo_linha, sentido_operacao,
       qv, kept
FROM counted WHERE qv IS NULL OR qv <> kept
"""

RAW_KEY_PARTITIONS_SQL = r"""
WITH keys AS (SELECT DISTINCT object_key FROM position_docs),
parts AS (
  SELECT object_key,
    regexp_extract(object_key, '(?:^|/)ano=([^/]*)(?:/|$)', 1) AS ano,
    regexp_extract(object_key, '(?:^|/)mes=([^/]*)(?:/|$)', 1) AS mes,
    regexp_extract(object_key, '(?:^|/)dia=([^/]*)(?:/|$)', 1) AS dia,
    regexp_extract(object_key, '(?:^|/)hora=([^/]*)(?:/|$)', 1) AS hora,
    regexp_extract(object_key, '[^/]*$') AS base_name
  FROM keys)
SELECT object_key,
  CASE WHEN regexp_full_match(ano, '\d{4}') THEN ano END AS ano,
  CASE WHEN regexp_full_match(mes, '0[1-9]|1[0-2]') THEN mes END AS mes,
  CASE WHEN regexp_full_match(dia, '0[1-9]|[12]\d|3[01]') THEN dia END AS dia,
  CASE WHEN regexp_full_match(hora, '[01]\d|2[0-3]') THEN hora END AS hora,
  base_name,
  try_strptime(nullif(regexp_extract(base_name, '(\d{8}_\d{4})', 1), ''), '%Y%m%d_%H%M')
    AS local_minute,
  regexp_replace(base_name, '\.json$', '.parquet') AS nome_arquivo
FROM parts
"""

LANDING_SQL = r"""
WITH keyed AS (
  SELECT DISTINCT timezone('America/Sao_Paulo', captured_at) AS local, captured_at, arrived_at,
         body FROM position_docs),
named AS (
  SELECT 'veiculos-posicao/ano=' || strftime(local, '%Y') || '/mes=' || strftime(local, '%m')
         || '/dia=' || strftime(local, '%d') || '/hora=' || strftime(local, '%H')
         || '/veiculos_posicao_' || strftime(local, '%Y%m%d_%H%M') || '.json' AS object_key,
         strftime(local, '%Y') AS ano, strftime(local, '%m') AS mes, strftime(local, '%d') AS dia,
         strftime(local, '%H') AS hora, captured_at, arrived_at, body
  FROM keyed),
ranked AS (
  SELECT *, max(captured_at) OVER (PARTITION BY object_key) AS top_capture FROM named),
top AS (
  SELECT *, max(arrived_at) OVER (PARTITION BY object_key) AS top_arrival
  FROM ranked WHERE captured_at = top_capture)
SELECT DISTINCT object_key, ano, mes, dia, hora, captured_at, body
FROM top WHERE arrived_at = top_arrival
"""

JOB_SQL = "WITH flat AS (" + FLATTEN_SQL + """)
SELECT * FROM flat WHERE nome_arquivo NOT IN (SELECT nome_arquivo FROM served_positions)
"""

UPSERT_SQL = "WITH flat AS (" + FLATTEN_SQL + """)
SELECT * FROM served_positions WHERE nome_arquivo NOT IN (SELECT nome_arquivo FROM flat)
UNION ALL SELECT * FROM flat
"""

DRIFT_SQL = "WITH flat AS (" + FLATTEN_SQL + r"""),
docs AS (SELECT DISTINCT * FROM position_docs),
current_names AS (
  SELECT DISTINCT regexp_replace(regexp_extract(d.object_key, '[^/]*$'), '\.json$', '.parquet')
         AS nome_arquivo
  FROM docs d),
served_here AS (
  SELECT * FROM served_positions WHERE nome_arquivo IN (SELECT nome_arquivo FROM current_names)),
tagged AS (
  SELECT *, 1 AS s, 0 AS r FROM served_here
  UNION ALL
  SELECT *, 0 AS s, 1 AS r FROM flat
  WHERE nome_arquivo IN (SELECT nome_arquivo FROM served_positions)),
per_row AS (SELECT * EXCLUDE (s, r), sum(s) AS s, sum(r) AS r FROM tagged GROUP BY ALL)
SELECT nome_arquivo, CAST(sum(s) AS BIGINT) AS served_rows, CAST(sum(r) AS BIGINT) AS raw_rows,
       bool_or(s <> r) AS differs
FROM per_row WHERE nome_arquivo IN (SELECT nome_arquivo FROM served_here)
GROUP BY nome_arquivo
"""

SERVING_STREAM_SQL = "WITH flat AS (" + FLATTEN_TEMPLATE.format(
    current="SELECT * FROM docs",
    versions="captured_at, arrived_at, object_key AS doc_key, ") + """),
ranked AS (
  SELECT *, first_value(arrived_at) OVER w AS a0, first_value(captured_at) OVER w AS c0,
         first_value(doc_key) OVER w AS k0
  FROM flat
  WINDOW w AS (PARTITION BY nome_arquivo ORDER BY arrived_at, captured_at, doc_key))
SELECT * EXCLUDE (captured_at, arrived_at, doc_key, a0, c0, k0) FROM ranked
WHERE arrived_at = a0 AND captured_at = c0 AND doc_key = k0
  AND nome_arquivo NOT IN (SELECT nome_arquivo FROM served_positions)
"""
