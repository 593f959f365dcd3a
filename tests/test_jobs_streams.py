"""Jobs rerun without adding rows; streams end where the batch queries end."""

import pytest

from transitlake.operators import positions as pos
from transitlake.plans import catalog, jobs, positions, predictions
from transitlake.plans.lake import Lake
from transitlake.sources import read_input
from transitlake.streaming import predictions as prstream
from tests.conftest import same_rows


def test_positions_job_appends_once(spark, small_dir):
    docs = read_input(spark, small_dir, "position_docs")
    served = read_input(spark, small_dir, "served_positions")
    lake = Lake.fresh(spark, "test-positions")
    first = jobs.run_positions_job(spark, docs, lake, prior_served=served)
    expected = positions.positions_flatten(spark, small_dir).join(
        served.select("nome_arquivo").distinct(), "nome_arquivo", "left_anti")
    assert same_rows(first, expected)
    again = jobs.run_positions_job(spark, docs, lake, prior_served=served)
    assert again.count() == 0


def test_predictions_job_appends_once(spark, small_dir):
    replies = read_input(spark, small_dir, "prediction_replies")
    lake = Lake.fresh(spark, "test-predictions")
    first = jobs.run_predictions_job(spark, replies, lake)
    assert same_rows(first, predictions.predictions_flatten(spark, small_dir))
    assert jobs.run_predictions_job(spark, replies, lake).count() == 0


def test_full_refresh_jobs_match_rows(spark, small_dir):
    assert same_rows(jobs.lines_job(spark, small_dir), catalog.lines_rows(spark, small_dir))
    assert same_rows(jobs.stops_job(spark, small_dir), catalog.stops_rows(spark, small_dir))
    assert same_rows(jobs.route_stops_job(spark, small_dir),
                     catalog.route_stops_rows(spark, small_dir))


def test_upsert_is_idempotent(spark, small_dir):
    served = read_input(spark, small_dir, "served_positions")
    new = pos.flatten_documents(pos.latest_versions(read_input(spark, small_dir, "position_docs")))
    once = jobs.replace_files(served, new)
    twice = jobs.replace_files(once, new)
    assert same_rows(once, twice)


def test_predictions_stream_equals_batch(spark, small_dir):
    out = prstream.predictions_stream(spark, small_dir, waves=3)
    assert same_rows(out, predictions.predictions_flatten(spark, small_dir))


def test_landing_round_trip_keeps_text_and_instants(spark, small_dir):
    from transitlake.operators import positions as pops
    docs = read_input(spark, small_dir, "position_docs")
    landed = positions.position_landing(spark, small_dir)
    assert same_rows(landed, pops.landed_objects(docs))


def test_gtfs_job_writes_table(spark, small_dir):
    from transitlake.operators import gtfs as gops
    from transitlake.plans import gtfs
    files = read_input(spark, small_dir, "gtfs_files")
    direct = gops.calendar(gops.feed_records(files.where("file_name = 'calendar.txt'")))
    assert same_rows(gtfs.gtfs_calendar_job(spark, small_dir), direct)


def test_incremental_landing_replaces_only_the_same_minute(spark):
    from datetime import datetime, timezone
    from transitlake import schemas
    t1 = datetime(2024, 11, 5, 2, 10, 5, tzinfo=timezone.utc)
    t2 = datetime(2024, 11, 5, 2, 12, 5, tzinfo=timezone.utc)
    t3 = datetime(2024, 11, 5, 2, 12, 40, tzinfo=timezone.utc)
    lake = Lake.fresh(spark, "test-landing")
    raw = lake.path("raw", "veiculos-posicao")
    first = spark.createDataFrame([("k", t1, t1, "a"), ("k", t2, t2, "b")], schemas.POSITION_DOCS)
    positions.land_snapshots(spark, first, raw)
    later = spark.createDataFrame([("k", t3, t3, "c")], schemas.POSITION_DOCS)
    landed = {r["object_key"][-9:-5]: r["body"]
              for r in positions.land_snapshots(spark, later, raw).collect()}
    assert landed == {"2310": "a", "2312": "c"}


def test_month_landing_replaces_only_that_month(spark):
    from transitlake.plans.lake import land_csv
    from transitlake.schemas import table_schema
    schema = table_schema("v string, ano string, mes string")
    lake = Lake.fresh(spark, "test-months")
    raw = lake.path("raw", "ridership")
    land_csv(spark.createDataFrame([("a", "2024", "01"), ("b", "2024", "02")], schema), raw,
             ("ano", "mes"))
    land_csv(spark.createDataFrame([("c", "2024", "02")], schema), raw, ("ano", "mes"))
    back = spark.read.option("header", True).csv(raw)
    assert sorted((r["v"], r["mes"]) for r in back.collect()) == [("a", 1), ("c", 2)]
