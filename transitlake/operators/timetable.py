"""The timetable that buses keep, and predictions corrected by how earlier ones turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from transitlake.functions import distance_km, wall_seconds
from transitlake.functions.timefmt import LOCAL_ZONE
from transitlake.operators.movement import (AROUND_SECONDS, AT_STOP_KM, PLACE, known_fixes, observed_arrivals,
                                            predicted_arrivals)

#: Fixes of a bus at a stop that are further apart belong to two visits.
VISIT_GAP_SECONDS = 600
#: Height of a band of latitude in degrees; it is no less than the distance that counts as at a stop.
BAND = 0.0045
STOP = ["codigo_linha", "codigo_parada"]


def stop_places(predictions: DataFrame) -> DataFrame:
    """Each stop of each line with one place: of several, the southernmost, then the westernmost."""
    where = ["latitude_parada", "longitude_parada"]
    return (predictions.select(*STOP, *where).dropna().groupBy(*STOP)
            .agg(F.min(F.struct(*where)).alias("place")).select(*STOP, "place.*"))


def stop_visits(predictions: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per visit of a bus to a stop of its line, with the time and distance of its nearest fix."""
    # A fix within reach of a stop lies in the stop's band of latitude or in one beside it.
    band = F.floor(F.col("latitude_parada") / BAND)
    stops = stop_places(predictions).withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    fixes = known_fixes(positions).withColumn("band", F.floor(F.col("latitude_veiculo") / BAND))
    km = distance_km(F.col("latitude_parada"), F.col("longitude_parada"), *[F.col(c) for c in PLACE])
    near = (fixes.join(stops, ["codigo_linha", "band"]).withColumn("km", km).where(F.col("km") <= AT_STOP_KM)
            .select(*STOP, "prefixo_veiculo", "at", "horario_localizacao", "km"))
    bus = W.partitionBy(*STOP, "prefixo_veiculo").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(bus) > VISIT_GAP_SECONDS, F.lit(True))
    counted = near.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(bus))
    return (counted.groupBy(*STOP, "prefixo_veiculo", "visit")
            .agg(F.min(F.struct("km", "horario_localizacao")).alias("nearest"))
            .select(*STOP, "prefixo_veiculo", F.col("nearest.horario_localizacao").alias("passed_at"),
                    (F.col("nearest.km") * 1000).alias("distance_m")))


def observed_timetable(predictions: DataFrame, positions: DataFrame) -> DataFrame:
    """``stop_visits`` with ``gap_seconds`` since the bus before on that line at that stop.

    Visits are put in order within each day.  Only one row per stop and day is ordered over all
    days, to find the last bus before a day's first.
    """
    visits = stop_visits(predictions, positions).withColumn("day", F.to_date("passed_at"))
    days = visits.groupBy(*STOP, "day").agg(F.max("passed_at").alias("last")).withColumn(
        "day_before", F.lag("last").over(W.partitionBy(*STOP).orderBy("day"))).drop("last")
    before = F.lag("passed_at").over(W.partitionBy(*STOP, "day").orderBy("passed_at", "prefixo_veiculo"))
    gap = wall_seconds(F.col("passed_at")) - wall_seconds(F.coalesce(before, F.col("day_before")))
    return visits.join(days, [*STOP, "day"]).select(
        *STOP, "prefixo_veiculo", "passed_at", "distance_m", gap.alias("gap_seconds"))


def _notice() -> F.Column:
    """Class of how far ahead an arrival was predicted; classes grow wider with the notice."""
    return F.floor(2 * F.sqrt((F.col("predicted_s") - F.col("run_s")) / 60))


def typical_errors(observed: DataFrame) -> DataFrame:
    """Median error in seconds (``error_s``) for each class of notice, from ``observed_arrivals``."""
    error = F.col("observed_s") - F.col("predicted_s")
    return (observed.where(F.col("observed_s").isNotNull()).groupBy(_notice().alias("notice"))
            .agg(F.percentile_approx(error, 0.5, F.lit(1000)).alias("error_s")))


def corrected_predictions(predictions: DataFrame, positions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Correct the predictions of the later half of all runs by the errors of the earlier half.

    How far predictions are off depends above all on how long before the arrival they are made.
    Errors are learnt from runs and positions before the first corrected run, and only from
    predictions whose arrival could have been seen by then.  A notice longer than any seen before
    takes the error of the longest one.  Returns the predictions with ``predicted_at``,
    ``corrected_at`` (never before the run) and ``observed_at``, all in local wall time.
    """
    predicted = predicted_arrivals(predictions, zone)
    runs = predicted.select("run", "run_s").distinct()
    halves = runs.select("run_s", F.ntile(2).over(W.orderBy("run")).alias("half"))
    cut = halves.where("half = 2").agg(F.min("run_s")).first()[0]
    if cut is None:
        cut = float("inf")
    earlier = predicted.where((F.col("run_s") < cut) & (F.col("predicted_s") + AROUND_SECONDS < cut))
    before = positions.where(wall_seconds(F.col("horario_localizacao")) < cut)
    # Notice is under a day, so there are a few dozen classes at most.
    notice, error = _notice(), F.lit(0.0)
    for row in typical_errors(observed_arrivals(earlier, before)).orderBy("notice").collect():
        error = F.when(notice >= row.notice, F.lit(row.error_s)).otherwise(error)
    later = observed_arrivals(predicted.where(F.col("run_s") >= cut), positions)
    corrected_s = F.greatest(F.col("run_s"), F.col("predicted_s") + error)

    def local(seconds: F.Column) -> F.Column:
        since = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01").cast("timestamp_ntz") + since)

    return later.select("nome_arquivo", *STOP, "prefixo_veiculo", "predicted_at", local(corrected_s).alias("corrected_at"),
                        local(F.col("observed_s")).alias("observed_at"))
