"""Reports on how the service and its polling run, over the whole positions serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from transitlake.functions import stamp_in_name
from transitlake.functions.timefmt import LOCAL_ZONE
from transitlake.operators import movement, network, timetable
from transitlake.operators import ridership as rid
from transitlake.plans.catalog import route_stops_rows
from transitlake.sources import read_input
from transitlake.sources.workbooks import decode_workbooks

POLL_MINUTES = 2


def _positions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Rows of both parts of the positions serving table."""
    parts = [read_input(spark, data_dir, t).select(*columns) for t in ("served_positions", "day_positions")]
    return parts[0].union(parts[1])


def find_outages(polls: DataFrame) -> DataFrame:
    """Gaps between successive values of ``poll``, a wall time, of more than the poll interval.

    Polls are put in order within each day.  Only one row per day is ordered as a whole, to
    find the last poll before a day's first.
    """
    daily = polls.distinct().withColumn("day", F.to_date("poll"))
    days = daily.groupBy("day").agg(F.max("poll").alias("last"))
    days = days.select(F.col("day").alias("of_day"), F.lag("last").over(W.orderBy("day")).alias("before"))
    pairs = daily.join(days, F.col("day") == F.col("of_day")).select(
        F.coalesce(F.lag("poll").over(W.partitionBy("day").orderBy("poll")), "before").alias("last_poll"),
        F.col("poll").alias("next_poll"))
    minutes = F.timestamp_diff("MINUTE", F.col("last_poll"), F.col("next_poll"))
    return pairs.where(minutes > POLL_MINUTES).select(
        "last_poll", "next_poll", F.floor((minutes - 1) / POLL_MINUTES).cast("bigint").alias("missing_polls"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of the two-minute polling schedule for which no file was loaded."""
    polls = _positions(spark, data_dir, "nome_arquivo").distinct().select(
        stamp_in_name(F.col("nome_arquivo")).alias("poll"))
    return find_outages(polls.where(F.col("poll").isNotNull()))


def line_headways(positions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Mean time between buses that set out on each line and direction, per local hour.

    A bus sets out where its line code differs from that of its fix before.
    """
    fixes = positions.select("prefixo_veiculo", "horario_localizacao", "codigo_linha").dropna().distinct()
    before = F.lag("codigo_linha").over(
        W.partitionBy("prefixo_veiculo").orderBy("horario_localizacao", "codigo_linha"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("horario_localizacao"))
    departures = fixes.withColumn("before", before).where(F.col("before") != F.col("codigo_linha")).select(
        F.col("codigo_linha").cast("bigint").alias("codigo_linha"), local.alias("at"))
    last = F.lag("at").over(W.partitionBy("codigo_linha", F.to_date("at")).orderBy("at"))
    gap = F.timestamp_diff("MICROSECOND", last, F.col("at")) / 1_000_000
    return (departures.select("codigo_linha", F.hour("at").alias("hora"), gap.alias("gap"))
            .groupBy("codigo_linha", "hora")
            .agg(F.count("*").alias("departures"), F.count("gap").alias("gaps"), F.avg("gap").alias("headway_seconds")))


def line_headway_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average gap between successive buses setting out, per line, direction and hour of the day."""
    return line_headways(_positions(spark, data_dir, "prefixo_veiculo", "horario_localizacao", "codigo_linha"))


def line_speed_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed of the buses on each line and direction, per hour of the day."""
    return movement.line_speeds(_positions(spark, data_dir, "prefixo_veiculo", "codigo_linha", "horario_localizacao",
                                           *movement.PLACE))


def stop_arrival_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far predicted arrivals are from observed ones, per stop."""
    return movement.arrival_accuracy(read_input(spark, data_dir, "day_predictions"), read_input(spark, data_dir, "day_positions"))


def observed_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each bus passed each stop, and how long after the bus before it."""
    return timetable.observed_timetable(read_input(spark, data_dir, "day_predictions"),
                                        read_input(spark, data_dir, "day_positions"))


def arrival_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later predictions, corrected by how earlier ones turned out, beside the observed arrivals."""
    return timetable.corrected_predictions(read_input(spark, data_dir, "day_predictions"),
                                           read_input(spark, data_dir, "day_positions"))


def rides_from_hub(spark: SparkSession, data_dir: str, origin: int | None = None) -> DataFrame:
    """The fewest rides to every stop from ``origin``, by default the stop with most lines."""
    return network.rides_from(route_stops_rows(spark, data_dir), origin)


def riders_per_bus(passengers: DataFrame, served: DataFrame) -> DataFrame:
    """Passengers per bus for each day and route sign that both tables hold.

    ``passengers`` has ``data``, ``linha`` and ``passtot``.
    """
    riders = (passengers.groupBy("data", F.substring("linha", 1, 6).alias("letreiro"))
              .agg(F.sum("passtot").cast("bigint").alias("passengers")))
    buses = (served.select(F.to_date(stamp_in_name(F.col("nome_arquivo"))).alias("data"),
                           F.replace("letreiro_completo", F.lit("-"), F.lit("")).alias("letreiro"), "prefixo_veiculo")
             .groupBy("data", "letreiro").agg(F.count_distinct("prefixo_veiculo").alias("vehicles")))
    each = F.when(F.col("vehicles") > 0, F.col("passengers") / F.col("vehicles"))
    return riders.join(buses, ["data", "letreiro"]).select(
        "data", "letreiro", "passengers", "vehicles", each.cast("double").alias("riders_per_vehicle"))


def riders_per_bus_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers carried per bus on the road, for each day and route sign."""
    typed = rid.typed_rows(rid.bind_rows(read_input(spark, data_dir, "ridership_sheet_rows")))
    return riders_per_bus(typed.where(F.col("data").isNotNull()), read_input(spark, data_dir, "served_positions"))


def workbook_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell text of the first sheet of each ridership workbook, from its header row on."""
    files = read_input(spark, data_dir, "ridership_workbooks").where("status = 200")
    return decode_workbooks(files.select(F.col("file_name").alias("path"), F.col("bytes").alias("content"))).where("row_no > 2")


# DuckDB statements over the same tables, stating what two of the reports return.
POSITIONS_SQL = """
WITH positions AS (
  SELECT prefixo_veiculo, horario_localizacao, codigo_linha, nome_arquivo FROM served_positions
  UNION ALL SELECT prefixo_veiculo, horario_localizacao, codigo_linha, nome_arquivo FROM day_positions),
"""
OUTAGES_SQL = POSITIONS_SQL + r"""
polls AS (
  SELECT DISTINCT try_strptime(regexp_extract(nome_arquivo, '(^|\D)(\d{8}_\d{4})(\D|$)', 2), '%Y%m%d_%H%M') AS poll
  FROM positions),
pairs AS (SELECT lag(poll) OVER (ORDER BY poll) AS last_poll, poll AS next_poll FROM polls WHERE poll IS NOT NULL)
SELECT last_poll, next_poll, (date_diff('minute', last_poll, next_poll) - 1) // 2 AS missing_polls
FROM pairs WHERE next_poll > last_poll + INTERVAL 2 MINUTE
"""
HEADWAY_SQL = POSITIONS_SQL + """
fixes AS (
  SELECT DISTINCT prefixo_veiculo, horario_localizacao, codigo_linha FROM positions
  WHERE prefixo_veiculo IS NOT NULL AND horario_localizacao IS NOT NULL AND codigo_linha IS NOT NULL),
turns AS (
  SELECT codigo_linha, timezone('America/Sao_Paulo', timezone('UTC', horario_localizacao)) AS moment,
         lag(codigo_linha) OVER (PARTITION BY prefixo_veiculo ORDER BY horario_localizacao, codigo_linha) AS before
  FROM fixes),
gaps AS (
  SELECT codigo_linha, CAST(hour(moment) AS INTEGER) AS hora, date_diff('microsecond', lag(moment) OVER (
           PARTITION BY codigo_linha, CAST(moment AS DATE) ORDER BY moment), moment) / 1000000 AS gap
  FROM turns WHERE before <> codigo_linha)
SELECT codigo_linha, hora, count(*) AS departures, count(gap) AS gaps, avg(gap) AS headway_seconds
FROM gaps GROUP BY codigo_linha, hora
"""

KM = "12742 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"

SPEED_SQL = f"""
WITH fixes AS (
  SELECT prefixo_veiculo AS bus, horario_localizacao AS seen, min((codigo_linha, latitude_veiculo, longitude_veiculo)) AS f
  FROM (SELECT prefixo_veiculo, codigo_linha::BIGINT AS codigo_linha, horario_localizacao, latitude_veiculo, longitude_veiculo FROM served_positions
        UNION ALL SELECT prefixo_veiculo, codigo_linha, horario_localizacao, latitude_veiculo, longitude_veiculo FROM day_positions)
  WHERE prefixo_veiculo IS NOT NULL AND codigo_linha IS NOT NULL AND horario_localizacao IS NOT NULL
    AND latitude_veiculo IS NOT NULL AND longitude_veiculo IS NOT NULL
  GROUP BY ALL),
b AS (SELECT bus, seen, f[1] AS line, f[2] AS lat, f[3] AS lon, row_number() OVER (PARTITION BY bus ORDER BY seen) AS n FROM fixes),
legs AS (
  SELECT a.line, a.seen, epoch(b.seen - a.seen) / 3600 AS hours, {KM.format(a="a", b="b")} AS km
  FROM b JOIN b AS a ON a.bus = b.bus AND a.n = b.n - 1 AND a.line = b.line WHERE b.seen - a.seen <= INTERVAL 10 MINUTE)
SELECT line AS codigo_linha, hour((seen AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')::INT AS hora, count(*) AS legs,
       sum(km) AS km, sum(km) / sum(hours) AS speed_kmh
FROM legs WHERE km <= 120 * hours GROUP BY ALL
"""

ARRIVAL_SQL = rf"""
WITH runs AS (
  SELECT row_number() OVER () AS id, *, latitude_parada AS lat, longitude_parada AS lon,
         try_strptime(regexp_extract(nome_arquivo, '(\d{{8}}_\d{{4}})', 1), '%Y%m%d_%H%M') AS run
  FROM (SELECT DISTINCT * FROM day_predictions)
  WHERE codigo_linha IS NOT NULL AND codigo_parada IS NOT NULL AND latitude_parada IS NOT NULL
    AND longitude_parada IS NOT NULL AND prefixo_veiculo IS NOT NULL AND horario_chegada IS NOT NULL),
p AS (
  SELECT *, run::DATE + try_cast(horario_chegada AS TIME) AS t, CASE WHEN t >= run THEN t ELSE t + INTERVAL 1 DAY END AS local_at,
         (local_at AT TIME ZONE 'America/Sao_Paulo') AT TIME ZONE 'UTC' AS due, (run AT TIME ZONE 'America/Sao_Paulo') AT TIME ZONE 'UTC' AS since
  FROM runs WHERE run IS NOT NULL AND t IS NOT NULL),
v AS (SELECT *, latitude_veiculo AS lat, longitude_veiculo AS lon FROM day_positions),
near AS (
  SELECT id, min(({KM.format(a="p", b="v")}, v.horario_localizacao)) AS best FROM p JOIN v
    ON v.prefixo_veiculo = p.prefixo_veiculo AND v.codigo_linha = p.codigo_linha AND v.horario_localizacao >= since
   AND v.horario_localizacao BETWEEN due - INTERVAL 20 MINUTE AND due + INTERVAL 20 MINUTE
  WHERE v.lat IS NOT NULL AND v.lon IS NOT NULL GROUP BY id),
errors AS (SELECT codigo_parada, CASE WHEN best[1] <= 0.5 THEN epoch(best[2]) - epoch(due) END AS e FROM p LEFT JOIN near USING (id))
SELECT codigo_parada, count(*) AS predictions, count(e) AS observed, avg(e) AS mean_error_seconds, avg(abs(e)) AS mean_abs_error_seconds
FROM errors GROUP BY codigo_parada
"""

STOP_TIMES_SQL = f"""
WITH stops AS (
  SELECT codigo_linha, codigo_parada, p[1] AS lat, p[2] AS lon FROM (
    SELECT codigo_linha, codigo_parada, min((latitude_parada, longitude_parada)) AS p FROM day_predictions
    WHERE codigo_linha IS NOT NULL AND codigo_parada IS NOT NULL AND latitude_parada IS NOT NULL AND longitude_parada IS NOT NULL
    GROUP BY ALL)),
fixes AS (
  SELECT DISTINCT codigo_linha, prefixo_veiculo, horario_localizacao AS seen, latitude_veiculo AS lat, longitude_veiculo AS lon
  FROM day_positions WHERE latitude_veiculo IS NOT NULL AND longitude_veiculo IS NOT NULL AND prefixo_veiculo IS NOT NULL
    AND codigo_linha IS NOT NULL AND horario_localizacao IS NOT NULL),
near AS (
  SELECT s.codigo_linha, codigo_parada, prefixo_veiculo, seen, 1000 * {KM.format(a="s", b="f")} AS m
  FROM stops s JOIN fixes f USING (codigo_linha) WHERE m <= 500),
marked AS (
  SELECT *, coalesce(seen - lag(seen) OVER bus > INTERVAL 10 MINUTE, true) AS new FROM near
  WINDOW bus AS (PARTITION BY codigo_linha, codigo_parada, prefixo_veiculo ORDER BY seen)),
numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY codigo_linha, codigo_parada, prefixo_veiculo ORDER BY seen) AS visit FROM marked),
visits AS (
  SELECT codigo_linha, codigo_parada, prefixo_veiculo, min((m, seen)) AS best FROM numbered
  GROUP BY codigo_linha, codigo_parada, prefixo_veiculo, visit)
SELECT codigo_linha, codigo_parada, prefixo_veiculo, best[2] AS passed_at, best[1] AS distance_m,
       epoch(best[2] - lag(best[2]) OVER (PARTITION BY codigo_linha, codigo_parada ORDER BY best[2], prefixo_veiculo)) AS gap_seconds
FROM visits
"""
