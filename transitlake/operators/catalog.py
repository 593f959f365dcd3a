"""Line, stop and route-stop catalogues from term sweeps and per-line requests.

A sweep searches the catalogue once per digit (lines) or letter (stops); the
replies overlap, so records are de-duplicated on their canonical JSON text
(key order ignored, string values exact).  Every function keeps the
``sweep_started_at`` column so one call can handle many sweeps at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import (as_boolean, as_double, as_int, as_plain_text, as_text,
                                   json_elements, json_field, route_sign_concat, with_json)

SWEEP = "sweep_started_at"


def latest_sweep(replies: DataFrame) -> DataFrame:
    """Rows of the sweep with the greatest start time.

    The maximum is a single-row aggregate, so broadcasting it is bounded by
    construction.
    """
    latest = replies.agg(F.max(SWEEP).alias(SWEEP))
    return replies.join(F.broadcast(latest), SWEEP, "left_semi")


def two_latest_sweeps(replies: DataFrame) -> DataFrame:
    """Rows of the two latest sweeps with ``side`` 'latest' or 'previous'.

    The top two start times are found with a distributed top-k; the result is
    empty when fewer than two sweeps exist.
    """
    top = replies.select(SWEEP).distinct().orderBy(F.col(SWEEP).desc()).limit(2)
    bounds = top.agg(F.max(SWEEP).alias("latest"), F.min(SWEEP).alias("previous"),
                     F.count(F.lit(1)).alias("n")).where(F.col("n") == 2)
    joined = replies.join(F.broadcast(bounds),
                          (F.col(SWEEP) == F.col("latest")) | (F.col(SWEEP) == F.col("previous")))
    side = F.when(F.col(SWEEP) == F.col("latest"), "latest").otherwise("previous")
    return joined.withColumn("side", side).drop("latest", "previous", "n")


def reply_elements(replies: DataFrame, only_ok: bool = True) -> DataFrame:
    """Elements of every reply whose body is a JSON array, as text with object keys sorted."""
    src = replies.where(F.col("status") == 200) if only_ok else replies
    elements = F.transform(json_elements(F.col("_doc")), lambda e: F.to_json(e))
    return (with_json(src, "_doc").withColumn("_arr", elements)
            .select(*[c for c in replies.columns if c != "body"],
                    F.posexplode("_arr").alias("position", "record")))


def _fields(record: str, **kinds) -> dict[str, Column]:
    """Fields of a record, each read by its type; mistyped and missing ones are null."""
    value = F.try_parse_json(F.col(record))
    return {name: read(json_field(value, name)).alias(name) for name, read in kinds.items()}


def line_fields(record: str = "record") -> dict[str, Column]:
    """Typed fields of a line record."""
    return _fields(record, cl=as_int, lc=as_boolean, lt=as_text, sl=as_int, tl=as_int, tp=as_text, ts=as_text)


def line_sign_parts(record: str = "record") -> dict[str, Column]:
    """The two parts of a line's sign as text, numbers in plain decimal."""
    return _fields(record, lt=as_plain_text, tl=as_plain_text)


def stop_fields(record: str = "record") -> dict[str, Column]:
    """Typed fields of a stop record."""
    return _fields(record, cp=as_int, np=as_text, ed=as_text, py=as_double, px=as_double)


def distinct_records(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sweep and distinct record, with how many replies held it.

    Records are equal when equal in every field, key order ignored; the count
    is combinable, so a record repeated under every term is reduced map-side.
    """
    elements = reply_elements(replies)
    return (elements.groupBy(SWEEP, *keep, "record")
            .agg(F.count_distinct("reply_id").cast("int").alias("terms")))


def line_sweep_records(replies: DataFrame) -> DataFrame:
    """Distinct line records per sweep with their typed fields."""
    return distinct_records(replies).select(SWEEP, *line_fields().values(), "terms")


def stop_sweep_records(replies: DataFrame) -> DataFrame:
    """Distinct stop records per sweep with their typed fields."""
    return distinct_records(replies).select(SWEEP, *stop_fields().values(), "terms")


def line_versions(replies: DataFrame) -> DataFrame:
    """Distinct lines per sweep, out of records that are objects; columns as in ``trusted_lines``."""
    return _lines_of(distinct_records(replies).where(F.col("record").startswith("{")), ())


def _lines_of(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    rec, text = line_fields(), line_sign_parts()
    return (records.select(
        SWEEP, *keep,
        rec["cl"].alias("codigo_linha"), rec["lc"].alias("circular"),
        text["lt"].alias("prim_letreiro"), text["tl"].alias("seg_letreiro"),
        rec["sl"].alias("sentido"))
        .distinct())


def trusted_lines(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (codigo_linha, circular, prim_letreiro, seg_letreiro, sentido) per sweep.

    The sign parts are their JSON text: strings unquoted, numbers as written.
    """
    return _lines_of(distinct_records(replies, keep), keep)


def refined_lines(trusted: DataFrame) -> DataFrame:
    """Serving rows: sign parts joined by a comma, then dropped."""
    extra = [c for c in trusted.columns
             if c not in ("codigo_linha", "circular", "prim_letreiro", "seg_letreiro", "sentido")]
    return trusted.select(
        *extra, "codigo_linha", "circular", "sentido",
        route_sign_concat(F.col("prim_letreiro"), F.col("seg_letreiro")).alias("letreiro"))


def stop_rows(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serving rows of the stops table: one per distinct record of each sweep."""
    rec = stop_fields()
    return distinct_records(replies, keep).select(
        SWEEP, *keep,
        rec["cp"].alias("codigo_parada"), rec["np"].alias("nome_parada"),
        rec["ed"].alias("endereco_parada"), rec["py"].alias("latitude"),
        rec["px"].alias("longitude"))


def route_stop_elements(requests: DataFrame) -> DataFrame:
    """Elements of successful per-line replies, flagged when they lack a stop code."""
    elements = reply_elements(requests)
    has_cp = json_field(F.try_parse_json("record"), "cp").isNotNull()
    return elements.withColumn("has_cp", has_cp)


def trusted_route_stops(requests: DataFrame) -> DataFrame:
    """One row per stop element with a stop code; repeats kept, order not kept."""
    rec = stop_fields()
    return (route_stop_elements(requests).where("has_cp").select(
        SWEEP, "codigo_linha", "sentido",
        rec["cp"].alias("codigo_parada"), rec["np"].alias("nome_parada"),
        rec["ed"].alias("endereco"), rec["py"].alias("latitude"), rec["px"].alias("longitude")))


def refined_route_stops(trusted: DataFrame) -> DataFrame:
    """Serving rows: direction and address dropped, no de-duplication."""
    return trusted.drop("sentido", "endereco")


def route_stop_quarantine(requests: DataFrame) -> DataFrame:
    """Elements of successful replies that lack a stop code."""
    return (route_stop_elements(requests).where(~F.col("has_cp"))
            .select("fetch_id", "codigo_linha", "sentido", "position", "record"))


def fetch_failures(requests: DataFrame) -> DataFrame:
    """Requests that failed, as rows: bad HTTP status or a body that is not an array."""
    is_array = json_elements(F.col("_doc")).isNotNull()
    reason = (F.when(F.coalesce(F.col("status") != 200, F.lit(True)), "http_status")
              .when(~is_array, "bad_body"))
    return (with_json(requests, "_doc").withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("fetch_id", "codigo_linha", "sentido", "fetched_at", "status", "reason"))


def ingest_counts(replies: DataFrame, catalog: str) -> DataFrame:
    """Per sweep and term: status, records returned, and the sweep's totals."""
    arr = json_elements(F.col("_doc"))
    per_term = with_json(replies, "_doc").select(F.lit(catalog).alias("catalog"), SWEEP, "term", "status",
                              F.coalesce(F.size(arr), F.lit(-1)).alias("records"))
    per_term = per_term.withColumn(
        "records", F.when(F.col("records") >= 0, F.col("records")).cast("int"))
    totals = per_term.groupBy(SWEEP).agg(F.sum("records").cast("int").alias("sweep_records"))
    distinct = (reply_elements(replies, only_ok=False).groupBy(SWEEP)
                .agg(F.count_distinct("record").cast("int").alias("sweep_distinct")))
    return (per_term.join(totals, SWEEP, "left").join(distinct, SWEEP, "left")
            .select("catalog", SWEEP, "term", "status", "records", "sweep_records",
                    F.coalesce("sweep_distinct", F.lit(0)).alias("sweep_distinct")))


def catalog_changes(rows: DataFrame, key: str) -> DataFrame:
    """Keys whose set of rows differs between the 'previous' and 'latest' side.

    Rows are counted per side for every distinct row (nulls equal), so the
    comparison is two combinable aggregations rather than a per-key collect.
    """
    cols = [c for c in rows.columns if c != "side"]
    counted = (rows.groupBy(*cols)
               .agg(F.sum(F.when(F.col("side") == "previous", 1).otherwise(0)).alias("p"),
                    F.sum(F.when(F.col("side") == "latest", 1).otherwise(0)).alias("l")))
    per_key = counted.groupBy(key).agg(
        F.sum("p").cast("int").alias("previous_rows"),
        F.sum("l").cast("int").alias("latest_rows"),
        F.max((F.col("p") > 0) != (F.col("l") > 0)).alias("differs"))
    change = (F.when(F.col("previous_rows") == 0, "added")
              .when(F.col("latest_rows") == 0, "removed").otherwise("changed"))
    return (per_key.where("differs")
            .select(key, change.alias("change"), "previous_rows", "latest_rows"))


def code_conflicts(rows: DataFrame, key: str, **arrays: str) -> DataFrame:
    """Keys held by two or more rows, with sorted distinct values of other columns."""
    aggs = [F.count(F.lit(1)).cast("int").alias("versions")]
    aggs += [F.array_sort(F.collect_set(src)).alias(name) for name, src in arrays.items()]
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
            .where(F.col("versions") >= 2))
