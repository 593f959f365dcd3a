"""End-to-end jobs: every layer in order, from landed input to serving table.

Each ``run_*`` function takes DataFrames and a :class:`Lake`, so it can run on
any storage and be scheduled per poll; the ``(spark, data_dir)`` wrappers run
it once over the landed tables in a fresh lake and return what the serving
table gained (append-once jobs) or now holds (full-refresh jobs).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.schemas import table_schema
from transitlake.functions import instant_to_wall
from transitlake.functions.timefmt import LOCAL_ZONE
from transitlake.operators import catalog as cat
from transitlake.operators import positions as pos
from transitlake.operators import predictions as pred
from transitlake.operators import ridership as rid
from transitlake.operators import todos as tod
from transitlake.operators.history import extend_history
from transitlake.operators.versions import written_ids
from transitlake.plans.lake import Lake, RunLog, ServingTable, land_csv, read_csv, write_overwrite
from transitlake.sources import read_input
from transitlake.sources.tables import ROW_ID

Transform = Callable[[DataFrame], DataFrame]

POSITIONS_LOG = table_schema("object_key string, captured_at timestamp, reason string")
PREDICTIONS_LOG = table_schema("run_at timestamp, nome_arquivo string")
HOUR_PARTITIONS = ("ano", "mes", "dia", "hora")
DAY_PARTITIONS = ("ano", "mes", "dia")


def local_parts(ts_col: str, parts: tuple[str, ...], zone: str = LOCAL_ZONE) -> list:
    """Zero-padded local partition columns (ano, mes, dia, hora) of an instant column."""
    local = instant_to_wall(F.col(ts_col), zone)
    fmt = {"ano": "yyyy", "mes": "MM", "dia": "dd", "hora": "HH"}
    return [F.date_format(local, fmt[p]).alias(p) for p in parts]


def write_run(rows: DataFrame, path: str, partitions: tuple[str, ...] = ()) -> DataFrame:
    """Write one run's rows of a layer in place of an earlier try; return them as written.

    Rows are first gathered by partition, so each gets few files; a large one is split.
    """
    if partitions:
        rows = rows.hint("rebalance", *partitions)
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_run(layers: dict[str, DataFrame | str], rows: DataFrame, partitions: tuple[str, ...],
             run: str, table: ServingTable, refine: Transform | None) -> DataFrame:
    """Take one run's rows through the trusted, refined and serving layers."""
    trusted = write_run(rows, f"{layers['trusted']}/{run}", partitions)
    refined = write_run(refine(trusted) if refine else trusted, f"{layers['refined']}/{run}", partitions)
    return table.append_once(refined.select(*table.schema.fieldNames()), load=run.replace("=", "-"))


def with_partitions(schema: StructType, partitions: tuple[str, ...]) -> StructType:
    """The schema plus string partition columns, as a partitioned dataset reads back."""
    out = StructType(list(schema.fields))
    for p in partitions:
        out = out.add(p, "string")
    return out


# --- positions --------------------------------------------------------------

def _new_documents(docs: DataFrame, log: RunLog, table: ServingTable) -> DataFrame:
    """Latest versions of files that are neither loaded nor dealt with in this version.

    Everything is decided on keys and times.  Only the bodies of the chosen rows are read.
    """
    if ROW_ID not in docs.columns:
        docs = pos.latest_versions(docs).withColumn(ROW_ID, F.col("object_key"))
    latest = docs.groupBy("object_key").agg(
        F.max(F.struct("captured_at", ROW_ID)).alias("latest")).select("object_key", "latest.*")
    known = log.entries().groupBy("object_key").agg(F.max("captured_at").alias("known"))
    fresh = (latest.join(known, "object_key", "left")
             .where(F.col("known").isNull() | (F.col("captured_at") > F.col("known")))
             .withColumn("nome_arquivo", pos.file_name_of(F.col("object_key"))))
    table.ensure()
    loaded = table.loaded(fresh, load=log.run.replace("=", "-"))
    wanted = written_ids(fresh.join(loaded, "nome_arquivo", "left_anti").select(ROW_ID), "new-documents")
    return docs.join(wanted, ROW_ID, "left_semi").drop(ROW_ID)


def run_positions_job(spark: SparkSession, docs: DataFrame, lake: Lake,
                      prior_served: DataFrame | None = None,
                      refine: Transform | None = None) -> DataFrame:
    """Validate, flatten and load new position snapshots; return the appended rows.

    Each layer gets the run's rows in a folder of its own, by local ano/mes/dia/hora.  A run
    that stopped is repeated in the same folders.  A file is loaded once, whole or not at all;
    one that was rejected or empty gets another chance when a newer capture arrives.
    """
    log = RunLog(spark, lake.path("trusted", "positions_log"), POSITIONS_LOG)
    table = ServingTable(spark, lake.path("serving", "positions"), schemas.SERVED_POSITIONS,
                         prior=prior_served)
    # Parsed once for the quarantine, the rows and the log; recomputed if lost.
    assessed = pos.assess_documents(_new_documents(docs, log, table)).persist(StorageLevel.MEMORY_AND_DISK)
    write_run(assessed.where(F.col("reason").isNotNull()).select(*POSITIONS_LOG.fieldNames()),
              f"{lake.path('quarantine', 'positions')}/{log.run}")
    rows = pos.rows_from_assessed(assessed, lineage=True).select(
        *schemas.POSITIONS_COLUMNS, *local_parts("captured_at", HOUR_PARTITIONS))
    layers = {layer: lake.path(layer, "positions") for layer in ("trusted", "refined")}
    appended = load_run(layers, rows, HOUR_PARTITIONS, log.run, table, refine)
    log.finish(assessed)
    assessed.unpersist()
    return appended


def positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new position snapshots on top of the existing serving table, once per file."""
    docs = read_input(spark, data_dir, "position_docs", with_row_id=True)
    return run_positions_job(spark, docs, Lake.fresh(spark, "positions-job"),
                             prior_served=read_input(spark, data_dir, "served_positions"))


def replace_files(served: DataFrame, rows: DataFrame, key: str = "nome_arquivo") -> DataFrame:
    """Served rows with every file that has new rows replaced by those rows.

    A file yielding no new rows keeps its served rows; applying it twice
    gives the same table.
    """
    cols = served.columns
    new_keys = rows.select(key).distinct()
    return served.join(new_keys, key, "left_anti").select(*cols).unionByName(rows.select(*cols))


def positions_upsert_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table after replacing each re-flattened file's rows."""
    raw = read_input(spark, data_dir, "position_docs", with_row_id=True)
    return replace_files(read_input(spark, data_dir, "served_positions"),
                         pos.flatten_documents(pos.latest_versions(raw)))


# --- predictions ------------------------------------------------------------

def land_runs(replies: DataFrame, path: str) -> None:
    """Land the chosen replies of each run as one consolidated file, in place of an earlier try.

    A file has one JSON line per requested line and lies under its run's local ano/mes/dia.
    """
    landed = pred.chosen_replies(replies).select(
        "run_at", "codigo_linha", "fetch_id", "body", *local_parts("run_at", DAY_PARTITIONS),
        pred.run_file_name(F.col("run_at"), extension=".json").alias("arquivo"))
    (landed.repartition("arquivo").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DAY_PARTITIONS, "arquivo").json(path))


def run_predictions_job(spark: SparkSession, replies: DataFrame, lake: Lake,
                        refine: Transform | None = None) -> DataFrame:
    """Record attempts, consolidate new runs, flatten in local time, load each run file once."""
    log = RunLog(spark, lake.path("trusted", "predictions_log"), PREDICTIONS_LOG)
    table = ServingTable(spark, lake.path("serving", "predictions"), schemas.PREDICTIONS)
    runs = replies.select("run_at").distinct().join(log.entries().select("run_at"), "run_at", "left_anti")
    new = replies.join(written_ids(runs, "new-runs"), "run_at", "left_semi")

    attempts = write_run(new.select(*schemas.PREDICTION_REPLIES.fieldNames()),
                         f"{lake.path('raw', 'prediction_attempts')}/{log.run}")
    write_run(pred.retry_outcomes(attempts).where(~F.col("succeeded")),
              f"{lake.path('reports', 'prediction_failed_lines')}/{log.run}")
    land_runs(attempts, lake.path("raw", "previsao_linha"))
    assessed = pred.assess_replies(pred.chosen_replies(attempts)).persist(StorageLevel.MEMORY_AND_DISK)
    write_run(pred.reply_quarantine(assessed), f"{lake.path('quarantine', 'predictions')}/{log.run}")
    rows = pred.flatten_replies(assessed, carry=("run_at",)).select(
        *schemas.PREDICTIONS_COLUMNS, *local_parts("run_at", DAY_PARTITIONS))
    layers = {layer: lake.path(layer, "predictions") for layer in ("trusted", "refined")}
    appended = load_run(layers, rows, DAY_PARTITIONS, log.run, table, refine)
    log.finish(attempts.select("run_at", pred.run_file_name(F.col("run_at")).alias("nome_arquivo")).distinct())
    assessed.unpersist()
    return appended


def predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate, flatten and load every run's predictions into an empty serving table."""
    return run_predictions_job(spark, read_input(spark, data_dir, "prediction_replies"),
                               Lake.fresh(spark, "predictions-job"))


# --- catalogues (full refresh) ------------------------------------------------

LINES_RAW = table_schema(
    "cl int, lc boolean, lt string, sl int, tl string, tp string, ts string")
STOPS_RAW = table_schema("cp int, np string, ed string, py double, px double")
ROUTE_STOPS_RAW = table_schema(
    "codigo_linha int, sentido int, codigo_parada int, nome_parada string, endereco string, "
    "latitude double, longitude double")


def _landed(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Replace the raw CSV with this sweep's records and read it back.

    A sweep without records lands nothing, leaves the last file as it is and has no rows.
    """
    if df.isEmpty():
        return df.sparkSession.createDataFrame([], schema)
    land_csv(df, path)
    return read_csv(df.sparkSession, path, schema)


def run_lines_job(spark: SparkSession, replies: DataFrame, lake: Lake) -> DataFrame:
    """Latest digit sweep -> raw CSV -> trusted -> refined -> full refresh of the line table."""
    records = cat.distinct_records(cat.latest_sweep(replies))
    landed = _landed(records.select(*(cat.line_fields() | cat.line_sign_parts()).values()),
                     lake.path("raw", "lines"), LINES_RAW)
    trusted = landed.select(F.col("cl").alias("codigo_linha"), F.col("lc").alias("circular"),
                            F.col("lt").alias("prim_letreiro"), F.col("tl").alias("seg_letreiro"),
                            F.col("sl").alias("sentido")).distinct()
    write_overwrite(trusted, lake.path("trusted", "lines"))
    refined = cat.refined_lines(spark.read.parquet(lake.path("trusted", "lines")))
    write_overwrite(refined, lake.path("refined", "lines"))
    table = ServingTable(spark, lake.path("serving", "lines"), schemas.LINES)
    refreshed = spark.read.schema(schemas.LINES).parquet(lake.path("refined", "lines"))
    return table.replace_all(refreshed)


def lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the line table from the latest digit sweep."""
    return run_lines_job(spark, read_input(spark, data_dir, "line_search_replies"),
                         Lake.fresh(spark, "lines-job"))


LINE_HISTORY = table_schema(
    "codigo_linha int, circular boolean, prim_letreiro string, seg_letreiro string, sentido int, "
    "valid_from timestamp, valid_to timestamp, seen_at timestamp")


def run_line_history_job(spark: SparkSession, replies: DataFrame, lake: Lake) -> DataFrame:
    """Carry the stored history of the line catalogue on over new sweeps; return it in full.

    The history before this run stays readable until the new one is complete, and sweeps that it
    holds already change nothing.
    """
    table = ServingTable(spark, lake.path("serving", "line_history"), LINE_HISTORY)
    table.ensure()
    return table.replace_all(extend_history(table.current(), replies))


def line_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every line, with the period in which it was in the catalogue."""
    history = run_line_history_job(spark, read_input(spark, data_dir, "line_search_replies"),
                                   Lake.fresh(spark, "line-history"))
    return cat.refined_lines(history.drop("seen_at")).select(
        "codigo_linha", "circular", "sentido", "letreiro", "valid_from", "valid_to")


def run_stops_job(spark: SparkSession, replies: DataFrame, lake: Lake) -> DataFrame:
    """Latest letter sweep -> raw CSV -> trusted -> refined -> full refresh of the stop table."""
    records = cat.distinct_records(cat.latest_sweep(replies))
    landed = _landed(records.select(*cat.stop_fields().values()), lake.path("raw", "stops"), STOPS_RAW)
    trusted = landed.select(F.col("cp").alias("codigo_parada"), F.col("np").alias("nome_parada"),
                            F.col("ed").alias("endereco_parada"), F.col("py").alias("latitude"),
                            F.col("px").alias("longitude"))
    write_overwrite(trusted, lake.path("trusted", "stops"))
    write_overwrite(spark.read.parquet(lake.path("trusted", "stops")),
                    lake.path("refined", "stops"))
    table = ServingTable(spark, lake.path("serving", "stops"), schemas.STOPS)
    refreshed = spark.read.schema(schemas.STOPS).parquet(lake.path("refined", "stops"))
    return table.replace_all(refreshed)


def stops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stop table from the latest letter sweep."""
    return run_stops_job(spark, read_input(spark, data_dir, "stop_search_replies"),
                         Lake.fresh(spark, "stops-job"))


def run_route_stops_job(spark: SparkSession, requests: DataFrame, lake: Lake) -> DataFrame:
    """Latest per-line sweep -> failures, quarantine, raw CSV, trusted, refined, full refresh."""
    latest = cat.latest_sweep(requests)
    write_overwrite(cat.fetch_failures(latest), lake.path("reports", "route_stop_failures"))
    write_overwrite(cat.route_stop_quarantine(latest), lake.path("quarantine", "route_stops"))
    landed = _landed(cat.trusted_route_stops(latest).drop(cat.SWEEP), lake.path("raw", "route_stops"),
                     ROUTE_STOPS_RAW)
    write_overwrite(landed, lake.path("trusted", "route_stops"))
    refined = cat.refined_route_stops(spark.read.parquet(lake.path("trusted", "route_stops")))
    write_overwrite(refined, lake.path("refined", "route_stops"))
    table = ServingTable(spark, lake.path("serving", "route_stops"), schemas.ROUTE_STOPS)
    return table.replace_all(
        spark.read.schema(schemas.ROUTE_STOPS).parquet(lake.path("refined", "route_stops")))


def route_stops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the route-stops table from the latest per-line sweep."""
    return run_route_stops_job(spark, read_input(spark, data_dir, "route_stop_replies"),
                               Lake.fresh(spark, "route-stops-job"))


# --- ridership ----------------------------------------------------------------

RIDERSHIP_RAW = table_schema(
    "file_name string, row_no int, data string, grupo string, lote string, empresa string, "
    "linha string, passageiros_pagantes string, passageiros_com_gratuidade string, "
    "tot_passageiros_transportados string")
MONTH_PARTITIONS = ("ano", "mes")


def run_ridership_job(spark: SparkSession, sheet_rows: DataFrame, lake: Lake) -> DataFrame:
    """Bind, land per month, validate whole files, type, and load each file once."""
    bound = rid.bind_rows(sheet_rows)
    name = F.col("file_name")
    month_parts = [F.regexp_extract(name, rid.FILE_NAME_PATTERN, 3).alias("ano"),
                   F.regexp_extract(name, rid.FILE_NAME_PATTERN, 1).alias("mes")]
    raw_path = lake.path("raw", "ridership")
    land_csv(bound.select(*RIDERSHIP_RAW.fieldNames(), *month_parts), raw_path, MONTH_PARTITIONS)
    landed = read_csv(spark, raw_path, RIDERSHIP_RAW)
    write_overwrite(rid.conform_errors(landed), lake.path("quarantine", "ridership_cells"))
    accepted = rid.accepted_rows(landed).select(
        *schemas.RIDERSHIP.fieldNames(),
        F.regexp_extract("nome_arquivo", r"-(\d{4})\.parquet\z", 1).alias("ano"),
        F.regexp_extract("nome_arquivo", r"^Consolidado (\d{2})-", 1).alias("mes"))
    write_overwrite(accepted, lake.path("trusted", "ridership"), MONTH_PARTITIONS)
    trusted_schema = with_partitions(schemas.RIDERSHIP, MONTH_PARTITIONS)
    write_overwrite(spark.read.schema(trusted_schema).parquet(lake.path("trusted", "ridership")),
                    lake.path("refined", "ridership"), MONTH_PARTITIONS)
    refined = spark.read.schema(trusted_schema).parquet(lake.path("refined", "ridership"))
    table = ServingTable(spark, lake.path("serving", "ridership"), schemas.RIDERSHIP)
    return table.append_once(refined)


def ridership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid monthly ridership file once into an empty serving table."""
    return run_ridership_job(spark, read_input(spark, data_dir, "ridership_sheet_rows"),
                             Lake.fresh(spark, "ridership-job"))


# --- todos ----------------------------------------------------------------------

def run_todos_job(spark: SparkSession, replies: DataFrame, lake: Lake) -> DataFrame:
    """Append the completed titles of all runs, ids continuing; each run is a load of its own."""
    table = ServingTable(spark, lake.path("serving", "todos"), schemas.TODOS)
    table.ensure()
    start = table.read().agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = tod.number_titles(tod.completed_titles(replies), int(start), keep=("reply_id",))
    load = F.concat(F.lit(f"from-{start + 1}-reply-"), F.col("reply_id"))
    (numbered.select(*schemas.TODOS.fieldNames(), load.alias(ServingTable.LOAD))
     .write.mode("append").partitionBy(ServingTable.LOAD).parquet(table.path))
    return table.read()


def todos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append completed to-do titles run by run under consecutive ids."""
    return run_todos_job(spark, read_input(spark, data_dir, "todo_replies"),
                         Lake.fresh(spark, "todos-job"))
