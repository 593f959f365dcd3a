"""How buses move: speeds, and predicted against observed arrivals.

Fixes of a bus are only compared within stretches of time, so neither a bus with very many
fixes nor a long history puts all of its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from transitlake.functions import distance_km, stamp_in_name, wall_seconds
from transitlake.functions.timefmt import LOCAL_ZONE

#: Successive fixes further apart than this are no leg of one journey.
MOST_GAP_SECONDS = 600
MOST_KMH = 120
STRETCH_SECONDS = 6 * 3600
#: A bus counts as having arrived if it came this near to the stop.
AT_STOP_KM = 0.5
#: An arrival is looked for this long before and after it was predicted.
AROUND_SECONDS = 1200

PLACE = ["latitude_veiculo", "longitude_veiculo"]


def known_fixes(positions: DataFrame) -> DataFrame:
    """Distinct fixes that tell bus, line, time (``at``, seconds of UTC wall time) and place."""
    return (positions.select(F.col("prefixo_veiculo").cast("bigint").alias("prefixo_veiculo"),
                             F.col("codigo_linha").cast("bigint").alias("codigo_linha"), "horario_localizacao", *PLACE)
            .dropna().distinct().withColumn("at", wall_seconds(F.col("horario_localizacao"))))


def line_speeds(positions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Speed per line and local hour, from the legs between successive fixes of each bus.

    Of several fixes of a bus at one time the least counts, by line, latitude and longitude.  Legs
    stay on one line, take at most ten minutes and are no faster than 120 km/h.  Returns
    ``codigo_linha``, ``hora``, ``legs``, ``km`` and ``speed_kmh``.
    """
    fix = F.min(F.struct("codigo_linha", *PLACE)).alias("fix")
    fixes = known_fixes(positions).groupBy("prefixo_veiculo", "horario_localizacao", "at").agg(fix)
    # The last fixes of a stretch are also the first of the next one, where only the legs that
    # begin in them are left out.
    own = F.floor(F.col("at") / STRETCH_SECONDS)
    after = F.floor((F.col("at") + MOST_GAP_SECONDS) / STRETCH_SECONDS)
    spread = fixes.withColumn("own", own).withColumn("stretch", F.explode(F.array_distinct(F.array("own", after))))
    before = W.partitionBy("prefixo_veiculo", "stretch").orderBy("at")
    legs = spread.select("*", F.lag(F.struct("at", "horario_localizacao", "fix")).over(before).alias("from")).where(
        (F.col("own") == F.col("stretch")) & (F.col("from.fix.codigo_linha") == F.col("fix.codigo_linha"))
        & (F.col("at") - F.col("from.at") <= MOST_GAP_SECONDS))
    a, b = "from.fix.", "fix."
    start = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("from.horario_localizacao"))
    measured = legs.select(
        F.col("fix.codigo_linha").alias("codigo_linha"), F.hour(start).alias("hora"),
        distance_km(*[F.col(side + c) for side in (a, b) for c in PLACE]).alias("km"),
        ((F.col("at") - F.col("from.at")) / 3600).alias("hours")).where(F.col("km") <= MOST_KMH * F.col("hours"))
    return measured.groupBy("codigo_linha", "hora").agg(
        F.count("*").alias("legs"), F.sum("km").alias("km"), (F.sum("km") / F.sum("hours")).alias("speed_kmh"))


PREDICTION = ["codigo_linha", "codigo_parada", "latitude_parada", "longitude_parada", "prefixo_veiculo"]


def predicted_arrivals(predictions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct complete predictions with the local wall time of their run and of the arrival.

    Adds ``run`` and ``predicted_at``: the first time at or after the run at which the clock shows
    ``horario_chegada``.  ``run_s`` and ``predicted_s`` are the same in seconds of UTC wall time.
    """
    time = F.col("horario_chegada")
    valid = F.when(time.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"), time)
    runs = predictions.dropna(subset=[*PREDICTION, "horario_chegada"]).distinct().withColumn(
        "run", stamp_in_name(F.col("nome_arquivo")))
    same_day = F.concat(F.date_format("run", "yyyy-MM-dd"), F.lit("T"), valid).try_cast("timestamp_ntz")
    next_day = same_day + F.make_dt_interval(days=F.lit(1))
    timed = runs.withColumn("predicted_at", F.when(same_day >= F.col("run"), same_day).otherwise(next_day)).where(
        F.col("predicted_at").isNotNull())

    def utc(name: str) -> F.Column:
        return wall_seconds(F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(name)))

    return timed.select("*", utc("run").alias("run_s"), utc("predicted_at").alias("predicted_s"))


def observed_arrivals(predicted: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``observed_s`` to ``predicted_arrivals``: when the bus came nearest to the stop, if near enough.

    Only fixes of the bus on that line within twenty minutes of the prediction, and not before its
    run, are compared.  Equal predictions are looked up once.
    """
    key = [*PREDICTION, "run_s", "predicted_s"]
    sought = predicted.select(*key).distinct()
    # Every window of twice the length of a slot touches three slots.
    slot = F.floor((F.col("predicted_s") - AROUND_SECONDS) / AROUND_SECONDS)
    slots = sought.withColumn("slot", F.explode(F.array(slot, slot + 1, slot + 2)))
    fixes = known_fixes(positions).select(
        F.col("prefixo_veiculo").alias("bus"), F.col("codigo_linha").alias("line"), "at", *PLACE,
        F.floor(F.col("at") / AROUND_SECONDS).alias("at_slot"))
    # The rows are few bytes each but meet many others, so they are not gathered in few tasks.
    tasks = int(predicted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = slots.repartition(tasks, "prefixo_veiculo", "codigo_linha", "slot")
    fixes = fixes.repartition(tasks, "bus", "line", "at_slot")
    near = slots.join(fixes, (F.col("prefixo_veiculo") == F.col("bus")) & (F.col("codigo_linha") == F.col("line"))
                      & (F.col("slot") == F.col("at_slot"))).where(
        (F.col("at") >= F.col("run_s")) & (F.abs(F.col("at") - F.col("predicted_s")) <= AROUND_SECONDS))
    km = distance_km(F.col("latitude_parada"), F.col("longitude_parada"), *[F.col(c) for c in PLACE])
    # Most fixes are made between stops.  Without them, little is left to sort for the nearest.
    at_stop = near.select(*key, "at", km.alias("km")).where(F.col("km") <= AT_STOP_KM)
    nearest = at_stop.groupBy(*key).agg(F.min(F.struct("km", "at")).alias("nearest"))
    seen = nearest.select(*key, F.col("nearest.at").alias("observed_s"))
    return predicted.join(seen, key, "left")


def arrival_accuracy(predictions: DataFrame, positions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per stop: predictions, how many arrivals were observed, and the mean error in seconds."""
    both = observed_arrivals(predicted_arrivals(predictions, zone), positions)
    error = F.col("observed_s") - F.col("predicted_s")
    return both.groupBy("codigo_parada").agg(
        F.count("*").alias("predictions"), F.count("observed_s").alias("observed"),
        F.avg(error).alias("mean_error_seconds"), F.avg(F.abs(error)).alias("mean_abs_error_seconds"))
