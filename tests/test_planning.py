"""Forecasts, corrected predictions and rides between stops, on held-out days and by brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from transitlake.functions import stamp_in_name
from transitlake.operators import network, timetable
from transitlake.operators import ridership as rid
from transitlake.plans import operations, ridership
from transitlake.sources import read_input


def fewest_rides(calls, origin):
    rides, last = {origin: 0}, {origin}
    while last:
        lines = {line for line, stop in calls if stop in last}
        last = {stop for line, stop in calls if line in lines} - rides.keys()
        rides |= dict.fromkeys(last, max(rides.values()) + 1)
    return rides


def test_rides_equal_brute_force(spark):
    rng = random.Random(3)
    calls = {(rng.randrange(25), rng.randrange(60)) for _ in range(70)} | {(99, 900), (99, 901)}
    # A chain of lines, so that some stops take many rides.
    calls |= {(100 + k, 1000 + k + side) for k in range(6) for side in (0, 1)} | {(100, 5)}
    rows = [*calls, *list(calls)[:9], (None, 5), (3, None)]
    got = network.rides_from(spark.createDataFrame(rows, "codigo_linha int, codigo_parada int"))
    stops = {stop for _, stop in calls}
    lines = {stop: sum(s == stop for _, s in calls) for stop in stops}
    hub = min(stops, key=lambda stop: (-lines[stop], stop))
    want = fewest_rides(calls, hub)
    assert {r.codigo_parada: (r.lines, r.rides) for r in got.collect()} == {
        stop: (lines[stop], want.get(stop)) for stop in stops}


def test_rides_of_odd_networks(spark):
    calls = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "codigo_linha int, codigo_parada int")
    assert rows_of(network.rides_from(calls, 12)) == [(10, 1, None), (11, 1, None), (12, 1, 0)]
    assert {r.rides for r in network.rides_from(calls, 77).collect()} == {None}
    assert network.rides_from(calls.limit(0)).count() == 0


def test_rides_of_the_whole_network(spark, small_dir):
    got = operations.rides_from_hub(spark, small_dir).collect()
    assert got and sum(r.rides == 0 for r in got) == 1


def mean_error(df, value, truth):
    return df.agg(F.avg(F.abs(F.col(value) - F.col(truth)))).first()[0]


def test_forecast_beats_the_mean_of_each_sign(spark, small_dir):
    got = ridership.ridership_forecast(spark, small_dir)
    typed = rid.typed_rows(rid.bind_rows(read_input(spark, small_dir, "ridership_sheet_rows")))
    start = got.agg(F.min("data")).first()[0].replace(day=1)
    means = rid.daily_riders(typed).where(F.col("data") < start).groupBy("letreiro").agg(F.avg("passengers").alias("mean"))
    naive = got.join(means, "letreiro")
    assert naive.count() == got.count() > 0
    assert mean_error(got, "forecast", "passengers") <= 0.5 * mean_error(naive, "mean", "passengers")


def test_forecast_of_signs_with_few_days(spark):
    day = dt.date(2024, 2, 5)
    rows = [(day, "100010 - A", 10), (day + dt.timedelta(1), "100010 - A", 30), (day + dt.timedelta(1), "100010 - B", 10),
            (day + dt.timedelta(28), "100010 - A", 5), (day + dt.timedelta(30), "100010 - A", 7),
            (day + dt.timedelta(28), "new", 3), (day + dt.timedelta(28), None, 3), (day + dt.timedelta(31), "100010", None)]
    daily = rid.daily_riders(spark.createDataFrame(rows, "data date, linha string, passtot int"))
    assert rows_of(rid.forecast_latest_month(daily)) == [
        (dt.date(2024, 3, 4), "100010", 5, 10.0), (dt.date(2024, 3, 6), "100010", 7, 25.0)]
    assert rid.forecast_latest_month(daily.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_corrected_arrivals_are_nearer(spark, data_root, scale):
    got = operations.arrival_correction(spark, f"{data_root}/{scale}").withColumn(
        "run", stamp_in_name(F.col("nome_arquivo"))).persist()
    assert got.where("corrected_at is null or corrected_at < run").isEmpty()

    def error(name):
        return got.agg(F.avg(F.abs(F.timestamp_diff("SECOND", F.col(name), F.col("observed_at"))))).first()[0]

    assert error("corrected_at") <= 0.95 * error("predicted_at")
    got.unpersist()


def test_corrections_know_nothing_of_later_positions(spark, small_dir):
    predictions, positions = (read_input(spark, small_dir, t) for t in ("day_predictions", "day_positions"))
    first = timetable.corrected_predictions(predictions, positions).persist()
    start = first.agg(F.min(F.regexp_extract("nome_arquivo", r"(\d{8}_\d{4})", 1))).first()[0]
    cut = dt.datetime.strptime(start, "%Y%m%d_%H%M") + dt.timedelta(hours=3)  # local time to UTC
    columns = [c for c in first.columns if c != "observed_at"]
    without = timetable.corrected_predictions(predictions, positions.where(F.col("horario_localizacao") < F.lit(cut)))
    assert rows_of(without, columns) == rows_of(first, columns)
    assert without.where("observed_at is not null").isEmpty()
