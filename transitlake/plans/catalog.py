"""Line, stop and route-stop catalogue reports and serving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import catalog as ops
from transitlake.sources import read_input


def _lines(spark, data_dir):
    return read_input(spark, data_dir, "line_search_replies")


def _stops(spark, data_dir):
    return read_input(spark, data_dir, "stop_search_replies")


def _routes(spark, data_dir):
    return read_input(spark, data_dir, "route_stop_replies")


def line_sweep_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line catalogue of each sweep: union of term replies, exact repeats removed."""
    return ops.line_sweep_records(_lines(spark, data_dir))


def stop_sweep_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stop catalogue of each sweep: union of letter replies, exact repeats removed."""
    return ops.stop_sweep_records(_stops(spark, data_dir))


def sweep_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue sweep and term: status, records, and sweep totals."""
    return (ops.ingest_counts(_lines(spark, data_dir), "lines")
            .unionByName(ops.ingest_counts(_stops(spark, data_dir), "stops")))


def lines_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted lines of the latest sweep: five renamed columns, de-duplicated."""
    return ops.trusted_lines(ops.latest_sweep(_lines(spark, data_dir))).drop(ops.SWEEP)


def lines_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows of the line table from the latest sweep."""
    return ops.refined_lines(ops.trusted_lines(ops.latest_sweep(_lines(spark, data_dir)))
                             ).drop(ops.SWEEP)


def stops_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows of the stop table from the latest sweep."""
    return ops.stop_rows(ops.latest_sweep(_stops(spark, data_dir))).drop(ops.SWEEP)


def route_stops_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted route stops of the latest per-line sweep, with direction and address."""
    return ops.trusted_route_stops(ops.latest_sweep(_routes(spark, data_dir))).drop(ops.SWEEP)


def route_stops_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows of the route-stops table from the latest per-line sweep."""
    return ops.refined_route_stops(route_stops_trusted(spark, data_dir))


def route_stop_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed line requests of the latest route-stop sweep, as rows."""
    return ops.fetch_failures(ops.latest_sweep(_routes(spark, data_dir)))


def route_stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per line in the route-stops table, repeats counted, and distinct stops."""
    return (route_stops_rows(spark, data_dir).groupBy("codigo_linha")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.count_distinct("codigo_parada").alias("distinct_stops")))


def lines_without_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines with no route-stop rows, and whether they were requested."""
    lines = (lines_rows(spark, data_dir).where(F.col("codigo_linha").isNotNull())
             .select("codigo_linha").distinct())
    served = route_stops_rows(spark, data_dir).select("codigo_linha").distinct()
    requested = (ops.latest_sweep(_routes(spark, data_dir)).select("codigo_linha").distinct()
                 .withColumn("requested", F.lit(True)))
    return (lines.join(served, "codigo_linha", "left_anti")
            .join(requested, "codigo_linha", "left")
            .select("codigo_linha", F.coalesce("requested", F.lit(False)).alias("requested")))


def line_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line codes held more than once by the refreshed line table."""
    return ops.code_conflicts(lines_rows(spark, data_dir), "codigo_linha", sentidos="sentido")


def stop_catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop codes held more than once, with competing names and addresses."""
    return ops.code_conflicts(stops_rows(spark, data_dir), "codigo_parada",
                              names="nome_parada", addresses="endereco_parada")


def line_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added, removed or changed between the two latest sweeps."""
    both = ops.two_latest_sweeps(_lines(spark, data_dir))
    rows = ops.refined_lines(ops.trusted_lines(both, keep=("side",))).drop(ops.SWEEP)
    return ops.catalog_changes(rows, "codigo_linha")


def stop_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops added, removed or changed between the two latest sweeps."""
    both = ops.two_latest_sweeps(_stops(spark, data_dir))
    rows = ops.stop_rows(both, keep=("side",)).drop(ops.SWEEP)
    return ops.catalog_changes(rows, "codigo_parada")


# DuckDB statement over the landed table, stating what the report returns.
ROUTE_STOP_FAILURES_SQL = """
SELECT fetch_id, codigo_linha, sentido, fetched_at, status,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_status' ELSE 'bad_body' END AS reason
FROM route_stop_replies
WHERE sweep_started_at = (SELECT max(sweep_started_at) FROM route_stop_replies)
  AND (status IS DISTINCT FROM 200
       OR NOT coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false))
"""

# Distinct records of every sweep of a reply table, compared on sorted key=value
# pairs (key order ignored); {table} is the reply table, {where} restricts sweeps.
RECORDS_TEMPLATE = r"""
WITH replies AS (SELECT * FROM {table} WHERE {where}),
arrays AS (
  SELECT reply_id, sweep_started_at, status,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
              THEN from_json(body, '["json"]') END END AS items
  FROM replies),
elements AS (
  SELECT reply_id, sweep_started_at, status, unnest(items) AS e
  FROM arrays WHERE items IS NOT NULL),
canon AS (
  SELECT *, CASE WHEN json_type(e) = 'OBJECT' THEN list_sort(list_transform(json_keys(e),
              lambda k: k || '=' || coalesce(CAST(json_extract(e, '$."' || k || '"') AS VARCHAR),
                                             'null')))
            ELSE [CAST(e AS VARCHAR)] END AS ckey
  FROM elements),
records AS (
  SELECT sweep_started_at, ckey, min(e) AS e, CAST(count(DISTINCT reply_id) AS INTEGER) AS terms
  FROM canon WHERE status = 200 GROUP BY sweep_started_at, ckey)
"""

INT = "CASE WHEN json_type(e, '$.{k}') IN ('BIGINT', 'UBIGINT') THEN try_cast(e ->> '$.{k}' AS INTEGER) END"
DBL = ("CASE WHEN json_type(e, '$.{k}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
       "THEN CAST(e ->> '$.{k}' AS DOUBLE) END")
BOOL = "CASE WHEN json_type(e, '$.{k}') = 'BOOLEAN' THEN CAST(e ->> '$.{k}' AS BOOLEAN) END"
TEXT = "e ->> '$.{k}'"
LATEST = "sweep_started_at = (SELECT max(sweep_started_at) FROM {table})"

LINE_SWEEP_RECORDS_SQL = RECORDS_TEMPLATE.format(table="line_search_replies", where="true") + f"""
SELECT sweep_started_at, {INT.format(k='cl')} AS cl, {BOOL.format(k='lc')} AS lc,
       {TEXT.format(k='lt')} AS lt, {INT.format(k='sl')} AS sl, {INT.format(k='tl')} AS tl,
       {TEXT.format(k='tp')} AS tp, {TEXT.format(k='ts')} AS ts, terms
FROM records
"""

STOP_SWEEP_RECORDS_SQL = RECORDS_TEMPLATE.format(table="stop_search_replies", where="true") + f"""
SELECT sweep_started_at, {INT.format(k='cp')} AS cp, {TEXT.format(k='np')} AS np,
       {TEXT.format(k='ed')} AS ed, {DBL.format(k='py')} AS py, {DBL.format(k='px')} AS px, terms
FROM records
"""

LINES_TRUSTED_BODY = f"""
, trusted AS (
  SELECT DISTINCT sweep_started_at, {INT.format(k='cl')} AS codigo_linha,
         {BOOL.format(k='lc')} AS circular, {TEXT.format(k='lt')} AS prim_letreiro,
         {TEXT.format(k='tl')} AS seg_letreiro, {INT.format(k='sl')} AS sentido
  FROM records),
line_rows AS (
  SELECT sweep_started_at, codigo_linha, circular, sentido,
         concat_ws(',', prim_letreiro, seg_letreiro) AS letreiro
  FROM trusted)
"""

_LATEST_LINES = (RECORDS_TEMPLATE.format(table="line_search_replies",
                                         where=LATEST.format(table="line_search_replies"))
                 + LINES_TRUSTED_BODY)

LINES_TRUSTED_SQL = _LATEST_LINES + """
SELECT codigo_linha, circular, prim_letreiro, seg_letreiro, sentido FROM trusted
"""

LINES_ROWS_SQL = _LATEST_LINES + """
SELECT codigo_linha, circular, sentido, letreiro FROM line_rows
"""

LINE_CODE_CONFLICTS_SQL = _LATEST_LINES + """
SELECT codigo_linha, CAST(count(*) AS INTEGER) AS versions,
       list_sort(list_distinct(list(sentido))) AS sentidos
FROM line_rows WHERE codigo_linha IS NOT NULL GROUP BY codigo_linha HAVING count(*) >= 2
"""

STOPS_BODY = f"""
, stop_rows AS (
  SELECT sweep_started_at, {INT.format(k='cp')} AS codigo_parada,
         {TEXT.format(k='np')} AS nome_parada, {TEXT.format(k='ed')} AS endereco_parada,
         {DBL.format(k='py')} AS latitude, {DBL.format(k='px')} AS longitude
  FROM records)
"""

_LATEST_STOPS = (RECORDS_TEMPLATE.format(table="stop_search_replies",
                                         where=LATEST.format(table="stop_search_replies"))
                 + STOPS_BODY)

STOPS_ROWS_SQL = _LATEST_STOPS + """
SELECT codigo_parada, nome_parada, endereco_parada, latitude, longitude FROM stop_rows
"""

STOP_CONFLICTS_SQL = _LATEST_STOPS + """
SELECT codigo_parada, CAST(count(*) AS INTEGER) AS versions,
       list_sort(list_distinct(list(nome_parada))) AS names,
       list_sort(list_distinct(list(endereco_parada))) AS addresses
FROM stop_rows WHERE codigo_parada IS NOT NULL GROUP BY codigo_parada HAVING count(*) >= 2
"""

TWO_LATEST = """sweep_started_at IN (
  SELECT sweep_started_at FROM (SELECT DISTINCT sweep_started_at FROM {table})
  ORDER BY sweep_started_at DESC LIMIT 2)
  AND (SELECT count(DISTINCT sweep_started_at) FROM {table}) >= 2"""

CHANGES_TAIL = """
, sides AS (
  SELECT *, CASE WHEN sweep_started_at = (SELECT max(sweep_started_at) FROM replies)
                 THEN 'latest' ELSE 'previous' END AS side
  FROM {rows}),
per_row AS (
  SELECT {cols}, count(*) FILTER (WHERE side = 'previous') AS p,
         count(*) FILTER (WHERE side = 'latest') AS l
  FROM sides GROUP BY {cols}),
per_key AS (
  SELECT {key}, CAST(sum(p) AS INTEGER) AS previous_rows, CAST(sum(l) AS INTEGER) AS latest_rows,
         bool_or((p > 0) <> (l > 0)) AS differs
  FROM per_row GROUP BY {key})
SELECT {key}, CASE WHEN previous_rows = 0 THEN 'added' WHEN latest_rows = 0 THEN 'removed'
                   ELSE 'changed' END AS change, previous_rows, latest_rows
FROM per_key WHERE differs
"""

LINE_CHANGES_SQL = (RECORDS_TEMPLATE.format(table="line_search_replies",
                                            where=TWO_LATEST.format(table="line_search_replies"))
                    + LINES_TRUSTED_BODY
                    + CHANGES_TAIL.format(rows="line_rows", key="codigo_linha",
                                          cols="codigo_linha, circular, sentido, letreiro"))

STOP_CHANGES_SQL = (RECORDS_TEMPLATE.format(table="stop_search_replies",
                                            where=TWO_LATEST.format(table="stop_search_replies"))
                    + STOPS_BODY
                    + CHANGES_TAIL.format(rows="stop_rows", key="codigo_parada",
                                          cols="codigo_parada, nome_parada, endereco_parada, "
                                               "latitude, longitude"))

_INGEST = RECORDS_TEMPLATE + """
, per_term AS (
  SELECT '{catalog}' AS catalog, r.sweep_started_at, r.term, r.status,
         CAST(len(a.items) AS INTEGER) AS records
  FROM replies r JOIN arrays a USING (reply_id)),
totals AS (
  SELECT sweep_started_at, CAST(sum(records) AS INTEGER) AS sweep_records
  FROM per_term GROUP BY sweep_started_at),
distinct_records AS (
  SELECT sweep_started_at, CAST(count(DISTINCT ckey) AS INTEGER) AS sweep_distinct
  FROM canon GROUP BY sweep_started_at)
SELECT catalog, sweep_started_at, term, status, records, sweep_records,
       coalesce(sweep_distinct, 0) AS sweep_distinct
FROM per_term LEFT JOIN totals USING (sweep_started_at)
     LEFT JOIN distinct_records USING (sweep_started_at)
"""

SWEEP_INGEST_COUNTS_SQL = (
    "SELECT * FROM (" + _INGEST.format(table="line_search_replies", where="true", catalog="lines")
    + ") UNION ALL SELECT * FROM ("
    + _INGEST.format(table="stop_search_replies", where="true", catalog="stops") + ")")

ROUTE_STOPS_BODY = r"""
WITH latest AS (
  SELECT * FROM route_stop_replies
  WHERE sweep_started_at = (SELECT max(sweep_started_at) FROM route_stop_replies)),
arrays AS (
  SELECT codigo_linha, sentido, status,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
              THEN from_json(body, '["json"]') END END AS items
  FROM latest),
elements AS (
  SELECT codigo_linha, sentido, status, unnest(items) AS e
  FROM arrays WHERE items IS NOT NULL)
""" + f""", route_rows AS (
  SELECT codigo_linha, sentido, {INT.format(k='cp')} AS codigo_parada,
         {TEXT.format(k='np')} AS nome_parada, {TEXT.format(k='ed')} AS endereco,
         {DBL.format(k='py')} AS latitude, {DBL.format(k='px')} AS longitude
  FROM elements
  WHERE status = 200 AND json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'cp'))
"""

ROUTE_STOPS_TRUSTED_SQL = ROUTE_STOPS_BODY + """
SELECT codigo_linha, sentido, codigo_parada, nome_parada, endereco, latitude, longitude
FROM route_rows
"""

ROUTE_STOPS_ROWS_SQL = ROUTE_STOPS_BODY + """
SELECT codigo_linha, codigo_parada, nome_parada, latitude, longitude FROM route_rows
"""

ROUTE_STOP_COUNTS_SQL = ROUTE_STOPS_BODY + """
SELECT codigo_linha, count(*) AS stops, count(DISTINCT codigo_parada) AS distinct_stops
FROM route_rows GROUP BY codigo_linha
"""

LINES_WITHOUT_ROUTE_STOPS_SQL = ("WITH lines_now AS (" + LINES_ROWS_SQL + "), routes_now AS ("
                                 + ROUTE_STOPS_ROWS_SQL + r"""),
requested AS (
  SELECT DISTINCT codigo_linha FROM route_stop_replies
  WHERE sweep_started_at = (SELECT max(sweep_started_at) FROM route_stop_replies))
SELECT DISTINCT codigo_linha, codigo_linha IN (SELECT codigo_linha FROM requested) AS requested
FROM lines_now
WHERE codigo_linha IS NOT NULL
  AND codigo_linha NOT IN (SELECT codigo_linha FROM routes_now WHERE codigo_linha IS NOT NULL)
""")
