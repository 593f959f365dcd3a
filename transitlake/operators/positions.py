"""Fleet-position snapshots: choose current versions, validate, flatten.

A snapshot document is ``{"hr": "HH:mm", "l": [line, ...]}`` where each line
holds its vehicles in ``vs``.  The whole document is rejected when it is not a
JSON object, lacks ``hr`` or ``l``, or has a malformed line; inside a kept
document a vehicle is dropped when it is not an object or lacks one of
``p, a, ta, py, px`` (a key present with null is kept).

Everything is expressed with built-in JSON and higher-order functions, so a
document is processed inside one task with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake import schemas
from transitlake.functions import (as_boolean, as_double, as_int, as_text, base_name, computed_once, has_keys,
                                   hhmm_to_hhmmss, instant_to_wall, is_object, json_elements,
                                   json_field, parse_instant, parse_stamp, replace_extension,
                                   with_json)
from transitlake.functions.timefmt import LOCAL_ZONE, STAMP
from transitlake.operators.versions import drop_superseded

DOC_REASONS = ("bad_json", "missing_hr", "missing_l", "bad_line")


def latest_versions(docs: DataFrame, key: str = "object_key",
                    version: str = "captured_at", row_id: str = "source_row") -> DataFrame:
    """Keep, per key, the row of its latest version; exact copies once.

    When ``docs`` names its rows (``row_id``), the few superseded rows are found on small
    columns and the bodies do not move.  Without row names, the latest version is found on
    the key columns and copies are removed with a ``distinct``, so bodies move once.
    """
    if row_id in docs.columns:
        return drop_superseded(docs, [key], [version], row_id).drop(row_id)
    latest = docs.groupBy(key).agg(F.max(version).alias(version))
    return docs.join(latest, [key, version], "left_semi").distinct()


def file_name_of(object_key: Column) -> Column:
    """Serving file name of a raw object key: base name with .json -> .parquet."""
    return replace_extension(base_name(object_key), ".json", ".parquet")


def _vehicle(value: Column) -> Column:
    """Typed fields of a vehicle and the reason why it is dropped (null when kept)."""
    reason = (F.when(has_keys(value, schemas.POSITION_VEHICLE_KEYS), F.lit(None))
              .when(is_object(value), "missing_key").otherwise("not_object"))
    return F.struct(
        reason.alias("reason"), as_int(json_field(value, "p")).alias("p"),
        as_boolean(json_field(value, "a")).alias("a"), as_text(json_field(value, "ta")).alias("ta"),
        as_double(json_field(value, "py")).alias("py"), as_double(json_field(value, "px")).alias("px"))


def _line(value: Column) -> Column:
    """Typed fields of a line and its vehicles; ``vs`` is null for a malformed line."""
    vehicles = F.transform(json_elements(json_field(value, "vs")), _vehicle)
    return F.struct(
        *[as_text(json_field(value, k)).alias(k) for k in ("c", "lt0", "lt1")],
        *[as_int(json_field(value, k)).alias(k) for k in ("cl", "sl", "qv")],
        F.when(has_keys(value, schemas.POSITION_LINE_KEYS), vehicles).alias("vs"))


def assess_documents(docs: DataFrame) -> DataFrame:
    """Add ``hr``, ``lines`` (typed lines with their vehicles) and ``reason`` (null when valid).

    reason is the first rule broken: bad_json, missing_hr, missing_l, bad_line.
    """
    doc = F.col("_doc")
    hr = json_field(doc, "hr")
    out = computed_once(with_json(docs, "_doc"), as_text(hr).alias("hr"), hr.isNotNull().alias("_timed"),
                        (hr.isNotNull() | is_object(doc)).alias("_object"),
                        F.transform(json_elements(json_field(doc, "l")), _line).alias("lines")).drop("_doc")
    reason = (F.when(~F.col("_object"), "bad_json").when(~F.col("_timed"), "missing_hr")
              .when(F.col("lines").isNull(), "missing_l")
              .when(F.exists("lines", lambda line: line["vs"].isNull()), "bad_line"))
    return out.withColumn("reason", reason).drop("_object", "_timed")


LINE_FIELDS = ("c", "cl", "sl", "lt0", "lt1", "qv")


def vehicle_elements(assessed: DataFrame) -> DataFrame:
    """One row per vehicle element of every valid document, with positions and reason.

    The line's scalar fields are projected out before its vehicles are
    exploded, so each vehicle row carries a few scalars rather than a copy of
    its line's whole vehicle array.
    """
    valid = assessed.where(F.col("reason").isNull()).select(
        "object_key", "captured_at", "arrived_at", "lines",
        hhmm_to_hhmmss(F.col("hr")).alias("horario_referencia"),
        file_name_of(F.col("object_key")).alias("nome_arquivo"))
    keep = ["object_key", "captured_at", "arrived_at", "horario_referencia", "nome_arquivo"]
    lines = valid.select(*keep, F.posexplode("lines").alias("line_index", "line"))
    lines = lines.select(*keep, "line_index", *[F.col("line")[c].alias(c) for c in LINE_FIELDS],
                         F.col("line.vs").alias("vs"))
    vehicles = lines.select(*keep, "line_index", *LINE_FIELDS,
                            F.posexplode("vs").alias("vehicle_index", "vehicle"))
    return vehicles.withColumn("vehicle_reason", F.col("vehicle.reason"))


def _serving_columns(zone: str) -> list:
    v = F.col("vehicle")
    return [
        F.col("horario_referencia"),
        F.col("c").alias("letreiro_completo"),
        F.col("cl").alias("codigo_linha"),
        F.col("sl").alias("sentido_operacao"),
        F.col("lt0").alias("letreiro_destino"),
        F.col("lt1").alias("letreiro_origem"),
        F.col("qv").alias("quantidade_veiculos"),
        v["p"].alias("prefixo_veiculo"),
        v["a"].alias("acessivel"),
        instant_to_wall(parse_instant(v["ta"]), zone).alias("horario_localizacao"),
        v["py"].alias("latitude_veiculo"),
        v["px"].alias("longitude_veiculo"),
        F.col("nome_arquivo"),
    ]


def rows_from_assessed(assessed: DataFrame, zone: str = "UTC",
                       lineage: bool = False) -> DataFrame:
    """Typed serving rows of already assessed documents (see :func:`assess_documents`)."""
    vehicles = vehicle_elements(assessed).where(F.col("vehicle_reason").isNull())
    keep = ["object_key", "captured_at", "arrived_at"] if lineage else []
    return vehicles.select(*keep, *_serving_columns(zone))


def flatten_documents(docs: DataFrame, zone: str = "UTC") -> DataFrame:
    """One typed positions row per kept vehicle; repeats stay, qv is not recounted.

    ``horario_localizacao`` is the wall time of ``ta`` in ``zone`` (UTC by
    default, as the serving table stores it).
    """
    return rows_from_assessed(assess_documents(docs), zone)


def flatten_with_lineage(docs: DataFrame, zone: str = "UTC") -> DataFrame:
    """Like :func:`flatten_documents` but keeps the document's key and versions.

    Incremental jobs need ``object_key``, ``captured_at`` and ``arrived_at`` on
    each row to decide which version of a file its rows belong to.
    """
    return rows_from_assessed(assess_documents(docs), zone, lineage=True)


def document_quarantine(docs: DataFrame) -> DataFrame:
    """Rejected documents with the first rule they break."""
    return (assess_documents(docs).where(F.col("reason").isNotNull())
            .select("object_key", "captured_at", "reason"))


def vehicle_rejects(docs: DataFrame) -> DataFrame:
    """Vehicle elements dropped from otherwise valid documents."""
    return (vehicle_elements(assess_documents(docs))
            .where(F.col("vehicle_reason").isNotNull())
            .select("object_key",
                    F.col("line_index").cast("int"), F.col("vehicle_index").cast("int"),
                    F.col("cl").alias("codigo_linha"),
                    F.col("vehicle_reason").alias("reason")))


def vehicle_count_mismatch(docs: DataFrame) -> DataFrame:
    """Lines whose reported count ``qv`` is null or differs from the vehicles kept.

    The kept count is computed inside the line's own array, so no explode or
    shuffle is needed.
    """
    valid = assess_documents(docs).where(F.col("reason").isNull())
    lines = valid.select("object_key", F.posexplode("lines").alias("line_index", "line"))
    kept = F.size(F.filter("line.vs", lambda e: e["reason"].isNull()))
    out = lines.select(
        "object_key", F.col("line_index").cast("int"),
        F.col("line.cl").alias("codigo_linha"),
        F.col("line.sl").alias("sentido_operacao"),
        F.col("line.qv").alias("qv"),
        kept.alias("kept"))
    return out.where(F.col("qv").isNull() | (F.col("qv") != F.col("kept")))


def landing_partitions(captured_at: Column, zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """Zero-padded ano, mes, dia, hora and the minute stamp of a capture instant."""
    local = instant_to_wall(captured_at, zone)
    return {
        "ano": F.date_format(local, "yyyy"),
        "mes": F.date_format(local, "MM"),
        "dia": F.date_format(local, "dd"),
        "hora": F.date_format(local, "HH"),
        "stamp": F.date_format(local, "yyyyMMdd_HHmm"),
    }


def landing_key(captured_at: Column, zone: str = LOCAL_ZONE) -> Column:
    """Raw object key a snapshot captured at ``captured_at`` is landed under."""
    p = landing_partitions(captured_at, zone)
    return F.concat(F.lit("veiculos-posicao/ano="), p["ano"], F.lit("/mes="), p["mes"],
                    F.lit("/dia="), p["dia"], F.lit("/hora="), p["hora"],
                    F.lit("/veiculos_posicao_"), p["stamp"], F.lit(".json"))


def landed_objects(docs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """What the landing area holds: per derived key the latest capture wins.

    Ties on ``captured_at`` go to the latest ``arrived_at``; exact copies once.
    """
    p = landing_partitions(F.col("captured_at"), zone)
    keyed = docs.select(
        landing_key(F.col("captured_at"), zone).alias("landing_key"),
        p["ano"].alias("ano"), p["mes"].alias("mes"), p["dia"].alias("dia"),
        p["hora"].alias("hora"), "captured_at", "arrived_at", "body")
    winner = (keyed.groupBy("landing_key")
              .agg(F.max(F.struct("captured_at", "arrived_at")).alias("w"))
              .select("landing_key", F.col("w.captured_at").alias("captured_at"),
                      F.col("w.arrived_at").alias("arrived_at")))
    chosen = keyed.join(winner, ["landing_key", "captured_at", "arrived_at"], "left_semi")
    return (chosen.select(F.col("landing_key").alias("object_key"), "ano", "mes", "dia",
                          "hora", "captured_at", "body")
            .distinct())


def _partition_value(key: Column, name: str, pattern: str) -> Column:
    raw = F.regexp_extract(key, f"(?:^|/){name}=([^/]*)(?:/|\\z)", 1)
    return F.when(raw.rlike(pattern), raw)


def raw_key_partitions(keys: DataFrame) -> DataFrame:
    """Parse raw object keys into partition values, base name and local minute.

    A partition value must be the zero-padded field itself: a repeated prefix
    such as ``ano=ano=2024`` or a shifted value gives null, never a guess.
    """
    key = F.col("object_key")
    base = base_name(key)
    stamp = F.regexp_extract(base, STAMP, 1)
    return keys.select("object_key").distinct().select(
        "object_key",
        _partition_value(key, "ano", r"^\d{4}\z").alias("ano"),
        _partition_value(key, "mes", r"^(0[1-9]|1[0-2])\z").alias("mes"),
        _partition_value(key, "dia", r"^(0[1-9]|[12]\d|3[01])\z").alias("dia"),
        _partition_value(key, "hora", r"^([01]\d|2[0-3])\z").alias("hora"),
        base.alias("base_name"),
        parse_stamp(stamp).alias("local_minute"),
        file_name_of(key).alias("nome_arquivo"),
    )


def late_arrivals(docs: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Objects that became visible more than ``lag_seconds`` after capture."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("captured_at")
    return (docs.select("object_key", "captured_at", "arrived_at").distinct()
            .where(delay_micros > F.lit(lag_seconds * 1_000_000))
            .withColumn("lag_seconds", F.floor(delay_micros / 1_000_000).cast("bigint")))
