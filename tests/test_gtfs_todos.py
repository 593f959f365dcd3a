"""GTFS feed cleaning and to-do numbering."""

import json
from datetime import datetime, timezone

from transitlake import schemas
from transitlake.operators import gtfs, todos
from tests.conftest import rows_of

HEADER = '"agency_id","agency_name","agency_url","agency_timezone","agency_lang"'
AGENCY_ROW = '"1","Consórcio ""Faneta"", Lote 2\nÔnibus","http://x.org","America/Sao_Paulo","pt"'
AGENCY = ("﻿<<<<<<< HEAD\r\n" + HEADER + "\r\n" + AGENCY_ROW + "\r\n" + HEADER + "\r\n"
          + "=======\n" + HEADER + "\n" + AGENCY_ROW + "\n" + '"2","B","u","z","pt"\n'
          + ">>>>>>> abc123\n")
FARES = ('<<<<<<< HEAD\n"fare_id","price","currency_type","payment_method","transfers",'
         '"transfer_duration"\n"Café","7.610000","BRL","0","","3600"\n=======\n'
         '"fare_id","price","currency_type","payment_method","transfers","transfer_duration"\n'
         '"Café","7.610000","BRL","0","","3600"\n>>>>>>> abc\n')


def test_agency_cleaned(spark):
    files = spark.createDataFrame([("agency.txt", AGENCY)], schemas.GTFS_FILES)
    got = rows_of(gtfs.agency(gtfs.feed_records(files)), ["agency_id", "agency_name"])
    assert got == [("1", 'Consórcio "Faneta", Lote 2\nÔnibus'), ("2", "B")]


def test_fares_typed_and_decomposed_ids_distinct(spark):
    files = spark.createDataFrame([("fare_attributes.txt", FARES)], schemas.GTFS_FILES)
    out = gtfs.fares(gtfs.feed_records(files)).collect()
    assert len(out) == 2
    assert {str(r["price"]) for r in out} == {"7.610000"}
    assert all(r["transfers"] is None and r["transfer_duration"] == 3600 for r in out)
    assert gtfs.key_conflicts(gtfs.feed_records(files)).count() == 0


def test_todo_ids_continue_across_runs(spark):
    t1 = datetime(2024, 11, 2, tzinfo=timezone.utc)
    t2 = datetime(2024, 11, 3, tzinfo=timezone.utc)
    first = [{"id": 1, "title": "a", "completed": True}, {"id": 2, "title": "b", "completed": 0},
             {"id": 3, "title": "c", "completed": "no"}, {"id": 4, "title": "d"},
             {"id": 5, "title": "e", "completed": []}, {"id": 6, "completed": {"x": 1}}]
    second = first + [{"id": 7, "title": "f", "completed": 2.5}]
    replies = spark.createDataFrame(
        [(2, "u", t2, 200, json.dumps(second)), (1, "u", t1, 200, json.dumps(first)),
         (3, "u", t2, 500, None), (4, "u", t2, 200, "{}")], schemas.TODO_REPLIES)
    got = rows_of(todos.number_titles(todos.completed_titles(replies)))
    assert got == [(1, "a"), (2, "c"), (3, None), (4, "a"), (5, "c"), (6, None), (7, "f")]
