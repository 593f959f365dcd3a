"""Analytics over the positions serving table.

All of these are single-pass aggregations whose partial (map-side) step
absorbs hot keys, such as the trunk line that holds a tenth of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake import schemas
from transitlake.functions import stamp_in_name
from transitlake.functions.timefmt import LOCAL_ZONE

COLUMNS = schemas.POSITIONS_COLUMNS


def duplicate_rows(served: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies."""
    return (served.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def file_summary(served: DataFrame) -> DataFrame:
    """Per loaded file: rows, buses, lines, repeated rows and missing coordinates."""
    distinct_rows = served.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    null_coord = F.col("latitude_veiculo").isNull() | F.col("longitude_veiculo").isNull()
    return (distinct_rows.groupBy("nome_arquivo")
            .agg(F.sum("n").alias("rows"),
                 F.count_distinct("prefixo_veiculo").alias("vehicles"),
                 F.count_distinct("codigo_linha").alias("lines"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.sum(F.when(null_coord, F.col("n")).otherwise(0)).alias("null_coordinates"))
            .select("nome_arquivo", *[F.col(c).cast("bigint") for c in
                                      ("rows", "vehicles", "lines", "repeated_rows",
                                       "null_coordinates")]))


def latest_positions(served: DataFrame) -> DataFrame:
    """Last sighting of each bus.

    Greatest fix time wins; ties go to the greatest file name, then the
    smallest line, direction, latitude and longitude with nulls last.  The
    latest time per bus is a hash aggregate over two fixed-width columns; only
    rows at that time go on to the struct tie-break, so the sort-based step
    sees a small fraction of the table.
    """
    def smallest_first(c: str):
        return F.struct(F.col(c).isNotNull().alias("present"),
                        (-F.col(c).cast("double")).alias("neg"))
    rows = served.where(F.col("prefixo_veiculo").isNotNull()
                        & F.col("horario_localizacao").isNotNull())
    latest = rows.groupBy("prefixo_veiculo").agg(
        F.max("horario_localizacao").alias("horario_localizacao"))
    at_latest = rows.join(latest, ["prefixo_veiculo", "horario_localizacao"], "left_semi")
    key = F.struct(
        F.col("nome_arquivo").alias("f"),
        smallest_first("codigo_linha").alias("l"), smallest_first("sentido_operacao").alias("s"),
        smallest_first("latitude_veiculo").alias("y"),
        smallest_first("longitude_veiculo").alias("x"),
        F.struct("codigo_linha", "sentido_operacao", "latitude_veiculo",
                 "longitude_veiculo").alias("row"))
    return (at_latest.groupBy("prefixo_veiculo", "horario_localizacao")
            .agg(F.max(key).alias("best"))
            .select("prefixo_veiculo",
                    F.col("best.row.codigo_linha").alias("codigo_linha"),
                    F.col("best.row.sentido_operacao").alias("sentido_operacao"),
                    "horario_localizacao",
                    F.col("best.row.latitude_veiculo").alias("latitude_veiculo"),
                    F.col("best.row.longitude_veiculo").alias("longitude_veiculo"),
                    F.col("best.f").alias("nome_arquivo")))


def file_stamps(served: DataFrame) -> DataFrame:
    """One row per loaded file with a valid stamp: its local poll minute (``poll``).

    The stamp is parsed once per file rather than once per row; the table has
    one row per file, so AQE can broadcast it back onto the rows.
    """
    names = served.select("nome_arquivo").distinct()
    return (names.withColumn("poll", stamp_in_name(F.col("nome_arquivo")))
            .where(F.col("poll").isNotNull()))


def with_service_date(served: DataFrame) -> DataFrame:
    """Add the local service date from the file name's stamp; drop unstamped rows."""
    return (served.withColumn("service_date", F.to_date(stamp_in_name(F.col("nome_arquivo"))))
            .where(F.col("service_date").isNotNull()))


def fleet_per_line_day(served: DataFrame) -> DataFrame:
    """Daily distinct buses, snapshots and rows per line and direction."""
    return (with_service_date(served)
            .groupBy("service_date", "codigo_linha", "sentido_operacao")
            .agg(F.count_distinct("prefixo_veiculo").alias("vehicles"),
                 F.count_distinct("nome_arquivo").alias("snapshots"),
                 F.count(F.lit(1)).alias("rows")))


def daily_active_vehicles_approx(served: DataFrame, sketch_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct buses per day, with the exact row count.

    ``sketch_size`` is the logarithm of the number of buckets; 14 keeps the usual error
    below one percent in a few kilobytes a day, whatever the fleet size.
    """
    return (with_service_date(served).groupBy("service_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("prefixo_veiculo", sketch_size)).cast("double")
                 .alias("vehicles_approx"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count("prefixo_veiculo").alias("_buses"))
            .where(F.col("_buses") > 0).drop("_buses"))


def accessible_fleet_by_line(served: DataFrame) -> DataFrame:
    """Share of distinct buses per line with at least one accessible sighting."""
    rows = served.where(F.col("codigo_linha").isNotNull())
    out = rows.groupBy("codigo_linha").agg(
        F.count_distinct("prefixo_veiculo").alias("vehicles"),
        F.count_distinct(F.when(F.col("acessivel"), F.col("prefixo_veiculo")))
        .alias("accessible_vehicles"))
    share = F.when(F.col("vehicles") > 0, F.col("accessible_vehicles") / F.col("vehicles"))
    return out.withColumn("accessible_share", share.cast("double"))


def stale_fix_share(served: DataFrame, threshold_seconds: int = 600,
                    zone: str = LOCAL_ZONE) -> DataFrame:
    """Per line, the share of rows whose fix is over ``threshold_seconds`` older than the poll.

    The poll instant is the file name's local stamp expressed as UTC wall
    time, the same clock as ``horario_localizacao``.
    """
    poll = F.convert_timezone(F.lit(zone), F.lit("UTC"), stamp_in_name(F.col("nome_arquivo")))
    delay_us = F.expr("timestampdiff(MICROSECOND, horario_localizacao, _poll)")
    rows = (served.where(F.col("horario_localizacao").isNotNull())
            .withColumn("_poll", poll).where(F.col("_poll").isNotNull())
            .withColumn("_delay", delay_us))
    return (rows.groupBy("codigo_linha")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("_delay") > threshold_seconds * 1_000_000, 1)
                       .otherwise(0)).cast("bigint").alias("stale_rows"),
                 F.max("_delay").alias("_max"))
            .select("codigo_linha", "rows", "stale_rows",
                    (F.col("stale_rows") / F.col("rows")).cast("double").alias("stale_share"),
                    F.floor(F.col("_max") / 1_000_000).cast("bigint").alias("max_delay_seconds")))


def fleet_hourly_profile(served: DataFrame) -> DataFrame:
    """Buses per snapshot for every line and local hour of the poll.

    First the distinct buses of each (snapshot, line) are counted, then those
    counts are averaged per line and hour; both steps are combinable
    aggregations, so a busy trunk line is reduced map-side.
    """
    per_snapshot = (served.groupBy("nome_arquivo", "codigo_linha")
                    .agg(F.count_distinct("prefixo_veiculo").alias("buses"))
                    .join(file_stamps(served), "nome_arquivo"))
    return (per_snapshot.groupBy("codigo_linha", F.hour("poll").alias("hour"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.avg("buses").alias("avg_buses"),
                 F.max("buses").alias("max_buses")))


def line_service_span(served: DataFrame) -> DataFrame:
    """First and last local poll of each service day at which a line had buses."""
    per_file = (served.where(F.col("prefixo_veiculo").isNotNull())
                .select("nome_arquivo", "codigo_linha").distinct()
                .join(file_stamps(served), "nome_arquivo"))
    return (per_file.groupBy(F.to_date("poll").alias("service_date"), "codigo_linha")
            .agg(F.min("poll").alias("first_poll"), F.max("poll").alias("last_poll"),
                 F.count_distinct("nome_arquivo").alias("snapshots")))
