"""Values of the wrong type, odd feed fields and interrupted jobs, on made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.functions import instant_to_wall, parse_instant, stamp_in_name
from transitlake.operators import catalog, gtfs, positions, ridership, serving
from transitlake.plans import jdbc, jobs, lake
from transitlake.plans.lake import Lake
from transitlake.sources import rest, workbooks

T0 = dt.datetime(2024, 11, 1, 12, 0, tzinfo=dt.timezone.utc)
VEHICLE = {"p": 1, "a": True, "ta": "2024-11-01T12:00:00Z", "py": -23.5, "px": -46.6}


def snapshot(minute, body, captured=0):
    at = T0 + dt.timedelta(minutes=minute, seconds=captured)
    return (f"x/veiculos_posicao_20241101_09{minute:02d}.json", at, at, body)


def body(*vehicles, **line):
    fields = {"c": "1-10", "cl": 5, "sl": 1, "lt0": "A", "lt1": "B", "qv": 1, "vs": list(vehicles)} | line
    return json.dumps({"hr": "09:00", "l": [fields]})


def docs(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.POSITION_DOCS)


def test_mistyped_fields_are_null(spark):
    odd = VEHICLE | {"p": "7", "a": 1, "ta": "12:30", "py": "NaN", "px": "1.5"}
    row = positions.flatten_documents(docs(spark, snapshot(0, body(odd, c=10, lt0={"x": 1}, qv=1.5)))).first()
    assert (row.letreiro_completo, row.letreiro_destino, row.letreiro_origem, row.quantidade_veiculos) == (
        None, None, "B", None)
    assert (row.prefixo_veiculo, row.acessivel, row.horario_localizacao, row.latitude_veiculo,
            row.longitude_veiculo) == (None,) * 5


def test_trailing_text_and_text_elements_are_rejected(spark):
    rows = docs(spark, snapshot(0, body(VEHICLE) + " xyz"), snapshot(1, body(json.dumps(VEHICLE), VEHICLE)))
    assert [r.reason for r in positions.document_quarantine(rows).collect()] == ["bad_json"]
    assert [r.reason for r in positions.vehicle_rejects(rows).collect()] == ["not_object"]


def test_different_plain_elements_stay_apart(spark):
    rows = spark.createDataFrame([(1, T0, T0, "a", 200, '["a", "b", 1, "a", {"cp": 1, "np": 2}]')],
                                 schemas.STOP_SEARCH_REPLIES)
    assert catalog.stop_sweep_records(rows).count() == 4
    assert catalog.ingest_counts(rows, "stops").first().sweep_distinct == 4


def test_instants_need_date_time_and_zone(spark):
    texts = ["2024-11-01T02:59:15Z", "2024-11-01T02:59:15.5+03:00", "2024-11-01", "12:30", "2024-11-01T02:59:15", "x"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [True, True, False, False, False, False]
    names = ["a_20241101_0005.parquet", "a_20241101_00005.parquet", "a_120241101_0005.parquet", "a_20241301_0005.parquet"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(stamp_in_name(F.col("n"))).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 11, 1, 0, 5), None, None, None]


def test_wall_time_does_not_depend_on_clock_changes_of_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.timestamp_seconds(F.col("id") * 3600 + 1730611800)
        got = [r[0] for r in spark.range(2).orderBy("id").select(instant_to_wall(at, "UTC")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30)]


def test_feed_fields_keep_their_place_and_length(spark):
    long = "y" * 100_000
    text = f'a,b,c\n,"{long}",\nx,,"q""r"\n'
    got = gtfs.feed_records(spark.createDataFrame([("agency.txt", text)], schemas.GTFS_FILES)).collect()
    assert sorted(r.fields for r in got) == [["", long, ""], ["x", "", 'q"r']]


def test_bodies_do_not_move_to_choose_versions(spark):
    rows = docs(spark, snapshot(0, "old"), snapshot(0, "new", 9), snapshot(1, "one")).withColumn(
        "source_row", F.monotonically_increasing_id())
    current = positions.latest_versions(rows)
    assert sorted(r.body for r in current.collect()) == ["new", "one"]
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rejected_file_loads_when_corrected(spark):
    store = Lake.fresh(spark, "corrected")
    assert jobs.run_positions_job(spark, docs(spark, snapshot(0, "{")), store).count() == 0
    both = docs(spark, snapshot(0, "{"), snapshot(0, body(VEHICLE), 9))
    assert jobs.run_positions_job(spark, both, store).count() == 1
    assert jobs.run_positions_job(spark, both, store).count() == 0


@pytest.mark.parametrize("writes", range(1, 5))
def test_stopped_positions_run_can_be_repeated(spark, monkeypatch, writes):
    store, left = Lake.fresh(spark, "stopped"), [writes]
    wanted = docs(spark, snapshot(0, body(VEHICLE)), snapshot(1, body(VEHICLE, VEHICLE)))

    def stopping(write):
        def run(*args, **options):
            if not left[0]:
                raise RuntimeError("stopped for the test")
            left[0] -= 1
            return write(*args, **options)
        return run

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_run", stopping(jobs.write_run))
        patch.setattr(lake.ServingTable, "append_once", stopping(lake.ServingTable.append_once))
        patch.setattr(lake.RunLog, "finish", stopping(lake.RunLog.finish))
        with pytest.raises(RuntimeError):
            jobs.run_positions_job(spark, wanted, store)
    assert jobs.run_positions_job(spark, wanted, store).count() == 3
    for layer in ("trusted", "refined", "serving"):
        assert spark.read.parquet(store.path(layer, "positions")).count() == 3


def test_one_landed_file_per_prediction_run(spark):
    reply = json.dumps({"hr": "09:00", "ps": [{"cp": 1, "np": "S", "py": 1, "px": 2, "vs": [VEHICLE | {"t": "09:10"}]}]})
    rows = [(10 * r + k, T0 + dt.timedelta(minutes=2 * r), k, 1, T0, 200, None, reply) for r in range(20) for k in (1, 2)]
    store = Lake.fresh(spark, "runs")
    replies = spark.createDataFrame(rows, schemas.PREDICTION_REPLIES)
    assert jobs.run_predictions_job(spark, replies, store).count() == 40
    landed = spark.read.json(store.path("raw", "previsao_linha"))
    assert len(landed.inputFiles()) == 20 and landed.count() == 40
    assert jobs.run_predictions_job(spark, replies, store).count() == 0


def test_empty_sweep_and_empty_text(spark):
    def sweep(hour, records):
        at = T0 + dt.timedelta(hours=hour)
        return spark.createDataFrame([(hour, at, at, "a", 200, json.dumps(records))], schemas.STOP_SEARCH_REPLIES)

    store = Lake.fresh(spark, "stops")
    assert jobs.run_stops_job(spark, sweep(0, []), store).count() == 0
    stop = {"cp": 1, "np": "", "ed": None, "py": 1.5, "px": 2}
    assert [tuple(r) for r in jobs.run_stops_job(spark, sweep(1, [stop]), store).collect()] == [(1, "", None, 1.5, 2.0)]
    assert jobs.run_stops_job(spark, sweep(2, []), store).count() == 0


def test_stale_share_counts_fixes_older_than_the_poll(spark):
    fix = dt.datetime(2024, 11, 1, 12, 0)
    rows = [(5, fix, "p_20241101_0905.parquet"), (5, fix, "p_20241101_0915.parquet"), (5, None, "p_20241101_0915.parquet"),
            (5, fix, "unstamped")]
    got = serving.stale_fix_share(spark.createDataFrame(
        rows, "codigo_linha int, horario_localizacao timestamp_ntz, nome_arquivo string")).collect()
    assert [tuple(r) for r in got] == [(5, 2, 1, 0.5, 900)]


def test_database_types_and_number_formats():
    assert StructType.fromDDL(jdbc.POSITIONS_DDL).names == schemas.POSITIONS_COLUMNS
    assert StructType.fromDDL(jdbc.RIDERSHIP_DDL).names == schemas.RIDERSHIP.fieldNames()
    dates = {c: workbooks._is_date_format(c) for c in ("dd/mm/yyyy", "#,##0;[Red]-#,##0", '0 "days"', "mmm-yy", "0.00")}
    assert dates == {"dd/mm/yyyy": True, "#,##0;[Red]-#,##0": False, '0 "days"': False, "mmm-yy": True, "0.00": False}


def test_failed_login_uses_up_an_attempt(spark):
    """Scripted replies made up for the test: the second login breaks, the third works."""
    script = iter([(401, b""), ConnectionError("gone"), (200, b"true"), (200, b"\xff\x00")])

    def transport(method, url, body=None):
        reply = next(script)
        if isinstance(reply, Exception):
            raise reply
        return reply

    rows = rest.fetch_with_retry(transport, "u", "k", wait_seconds=0, login_url="login")
    assert [(r["status"], r["error"]) for r in rows] == [(401, None), (None, "gone"), (200, None)]
    manifest = spark.createDataFrame([("f",)], "url string")
    got = rest.manifest_fetch(manifest, "url", lambda: lambda *a, **k: (200, b"\xff\x00")).first()
    assert bytes(got.body) == b"\xff\x00"


def test_line_breaks_behind_values_are_not_ignored(spark):
    odd = json.dumps({"hr": "09:00\n", "l": [{"c": "1-10", "cl": 5, "sl": 1, "lt0": "A", "lt1": "B", "qv": 1,
                                              "vs": [VEHICLE | {"ta": VEHICLE["ta"] + "\n"}]}]})
    row = positions.flatten_documents(docs(spark, snapshot(0, odd))).first()
    assert (row.horario_referencia, row.horario_localizacao) == (None, None)
    cells = spark.createDataFrame([("f", 4, "01/02/2024\n", "123\n"), ("f", 5, "01/02/2024", "123.0")],
                                  "file_name string, row_no int, data string, passageiros_pagantes string")
    blank = {c: F.lit(None).cast("string") for c in ridership.SHEET_COLUMNS.values() if c not in cells.columns}
    errors = ridership.conform_errors(cells.withColumns(blank)).collect()
    assert sorted((r.row_no, r.reason) for r in errors) == [(4, "bad_date"), (4, "bad_integer")]


def test_the_last_of_repeated_keys_counts(spark):
    twice = body(VEHICLE).replace('"cl": 5', '"cl": 4, "cl": 5')
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert positions.flatten_documents(docs(spark, snapshot(0, twice))).first().codigo_linha == 5
    lines = spark.createDataFrame([(1, T0, T0, "1", 200, '[{"cl": 1, "cl": 2, "lt": "A"}]')], schemas.LINE_SEARCH_REPLIES)
    assert catalog.line_sweep_records(lines).first().cl == 2


def test_numbers_in_signs_are_plain_decimals(spark):
    texts = ["1e10", "1e3", "1.5e-7", "12", "0.10", "-2E2"]
    record = "[" + ", ".join(f'{{"cl": {k}, "lt": {t}}}' for k, t in enumerate(texts)) + "]"
    rows = spark.createDataFrame([(1, T0, T0, "1", 200, record)], schemas.LINE_SEARCH_REPLIES)
    got = {r.codigo_linha: r.prim_letreiro for r in catalog.trusted_lines(rows).collect()}
    assert [got[k] for k in range(6)] == ["10000000000", "1000", "0.00000015", "12", "0.1", "-200"]


def test_documents_are_parsed_once(spark):
    for frame in (positions.flatten_documents(docs(spark)), positions.document_quarantine(docs(spark))):
        assert frame._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1
