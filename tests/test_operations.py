"""Outages, headways and riders per bus on a few made-up rows."""

import datetime as dt

from transitlake.plans import operations


def at(day, hour, minute):
    return dt.datetime(2024, 12, day, hour, minute)


def test_outages_within_and_across_days(spark):
    polls = [(at(2, 23, 58),), (at(3, 0, 0),), (at(3, 0, 0),), (at(3, 0, 5),), (at(5, 1, 0),), (at(5, 1, 2),)]
    got = operations.find_outages(spark.createDataFrame(polls, "poll timestamp_ntz")).collect()
    assert sorted(tuple(r) for r in got) == [(at(3, 0, 0), at(3, 0, 5), 2), (at(3, 0, 5), at(5, 1, 0), 1467)]


def test_headway_between_departures(spark):
    rows = [(1, at(2, 12, 0), 7), (1, at(2, 12, 10), 8), (2, at(2, 12, 0), 7), (2, at(2, 12, 16), 8), (2, at(2, 12, 16), 8),
            (3, at(2, 12, 0), 8), (4, None, 8), (1, at(2, 13, 0), 7)]
    got = operations.line_headways(spark.createDataFrame(
        rows, "prefixo_veiculo int, horario_localizacao timestamp_ntz, codigo_linha int")).collect()
    assert sorted(tuple(r) for r in got) == [(7, 10, 1, 0, None), (8, 9, 2, 1, 360.0)]


def test_riders_per_bus(spark):
    day = dt.date(2024, 10, 1)
    riders = spark.createDataFrame(
        [(day, "123410 - A", 30), (day, "123410 - B", None), (day, "999910 - C", 5)], "data date, linha string, passtot int")
    served = spark.createDataFrame(
        [("p_20241001_0800.parquet", "1234-10", 1), ("p_20241001_0802.parquet", "1234-10", 2),
         ("p_20241001_0802.parquet", "1234-10", 2), ("p.parquet", "9999-10", 2)],
        "nome_arquivo string, letreiro_completo string, prefixo_veiculo int")
    assert [tuple(r) for r in operations.riders_per_bus(riders, served).collect()] == [(day, "123410", 30, 2, 15.0)]
