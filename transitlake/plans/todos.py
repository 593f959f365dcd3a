"""To-do titles numbered across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import todos as ops
from transitlake.sources import read_input


def todos_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's completed titles under consecutive ids, as a fresh table gets them."""
    return ops.number_titles(ops.completed_titles(read_input(spark, data_dir, "todo_replies")))


# DuckDB statement over the landed table, stating what the numbering returns.
TODOS_SQL = r"""
WITH runs AS (
  SELECT reply_id, fetched_at,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
              THEN from_json(body, '["json"]') END END AS items
  FROM todo_replies WHERE status = 200),
elements AS (
  SELECT reply_id, fetched_at, i, items[i] AS e
  FROM runs, LATERAL unnest(range(1, len(items) + 1)) u(i) WHERE items IS NOT NULL),
kept AS (
  SELECT *, e ->> '$.title' AS title FROM elements
  WHERE coalesce(json_type(e) = 'OBJECT', false)
    AND CASE json_type(e, '$.completed')
          WHEN 'BOOLEAN' THEN CAST(e ->> '$.completed' AS BOOLEAN)
          WHEN 'BIGINT' THEN CAST(e ->> '$.completed' AS DOUBLE) <> 0
          WHEN 'UBIGINT' THEN CAST(e ->> '$.completed' AS DOUBLE) <> 0
          WHEN 'DOUBLE' THEN CAST(e ->> '$.completed' AS DOUBLE) <> 0
          WHEN 'VARCHAR' THEN length(e ->> '$.completed') > 0
          WHEN 'ARRAY' THEN json_array_length(json_extract(e, '$.completed')) > 0
          WHEN 'OBJECT' THEN len(json_keys(json_extract(e, '$.completed'))) > 0
          ELSE false END)
SELECT CAST(row_number() OVER (ORDER BY fetched_at, reply_id, i) AS BIGINT) AS id, title
FROM kept
"""
