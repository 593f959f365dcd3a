"""How the lines connect the stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import fresh_work_dir


def rides_from(route_stops: DataFrame, origin: int | None = None) -> DataFrame:
    """The fewest rides from ``origin`` to every stop; null if no number of rides leads there.

    A ride leads from any stop of a line to any other one of it.  Without an origin, the stop with
    most lines is taken, and of several the one with the smallest code.  Each round rides all
    lines that call at the stops of the round before, and keeps stops that were not reached yet, so
    the work is that of the network once, over as many rounds as the furthest stop takes rides.
    Returns ``codigo_parada``, ``lines`` and ``rides``.
    """
    spark = route_stops.sparkSession
    root = fresh_work_dir(spark, "rides")
    route_stops.select("codigo_linha", "codigo_parada").dropna().distinct().write.parquet(f"{root}/calls")
    calls = spark.read.parquet(f"{root}/calls")
    stops = calls.groupBy("codigo_parada").agg(F.count("*").alias("lines"))
    if origin is None:
        busiest = stops.orderBy(F.desc("lines"), "codigo_parada").first()
        origin = busiest and busiest.codigo_parada
    start = calls.where(F.col("codigo_parada") == F.lit(origin)).select("codigo_parada").distinct()
    start.write.parquet(f"{root}/reached/rides=0")
    reached, rides = spark.read.parquet(f"{root}/reached"), 0
    while not (last := reached.where(F.col("rides") == rides)).isEmpty():
        lines = calls.join(last, "codigo_parada").select("codigo_linha").distinct()
        new = (calls.join(lines, "codigo_linha").select("codigo_parada").distinct()
               .join(reached, "codigo_parada", "left_anti"))
        rides += 1
        new.write.parquet(f"{root}/reached/rides={rides}")
        reached = spark.read.parquet(f"{root}/reached")
    return stops.join(reached, "codigo_parada", "left").select("codigo_parada", "lines", F.col("rides").cast("int"))
