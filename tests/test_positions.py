"""Position snapshots: validation, flattening and per-vehicle drops on crafted rows."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from transitlake import schemas
from transitlake.operators import positions as ops
from tests.conftest import rows_of, sort_rows

T0 = datetime(2024, 11, 5, 2, 10, tzinfo=timezone.utc)
T1 = datetime(2024, 11, 5, 2, 10, 30, tzinfo=timezone.utc)


def key(stamp):
    return f"veiculos-posicao/ano=2024/mes=11/dia=04/hora=23/veiculos_posicao_{stamp}.json"


def vehicle(p, px=-46.5, **extra):
    v = {"p": p, "a": True, "ta": "2024-11-05T02:09:40Z", "py": -23.5, "px": px}
    v.update(extra)
    return v


def line(cl, vs, **drop):
    rec = {"c": "1001-10", "cl": cl, "sl": 1, "lt0": "NORTE", "lt1": "SUL", "qv": 2, "vs": vs}
    for k in drop:
        rec.pop(k)
    return rec


GOOD = json.dumps({"hr": "23:10", "l": [line(7, [vehicle(1), vehicle(2)])]})
DOCS = [
    (key("20241104_2310"), T0, T0, GOOD),
    (key("20241104_2310"), T0, T0, GOOD),  # exact copy counts once
    (key("20241104_2311"), T0, T0, json.dumps({"hr": "23:11", "l": [line(8, [
        vehicle(3), {"p": 4, "a": True, "ta": "x", "py": 1.0}, 5,
        vehicle(6, px=None), vehicle(6, px=None), vehicle(7, extra=1)])]})),
    (key("20241104_2312"), T0, T0, GOOD[:40]),  # cut short
    (key("20241104_2313"), T0, T0, ""),
    (key("20241104_2314"), T0, T0, json.dumps({"l": []})),
    (key("20241104_2315"), T0, T0, json.dumps({"hr": None, "l": []})),
    (key("20241104_2316"), T0, T0, json.dumps({"hr": "23:16", "l": None})),
    (key("20241104_2317"), T0, T0, json.dumps({"hr": "23:17", "l": [line(9, [], qv=1)]})),
    (key("20241104_2318"), T0, T0, json.dumps({"hr": "23:18", "l": [line(9, None)]})),
    (key("20241104_2319"), T0, T0, json.dumps({"hr": "23:19", "l": [line(9, [vehicle(8)]), 3]})),
    # an older version is replaced by the later capture of the same key
    (key("20241104_2320"), T0, T0, json.dumps({"hr": "23:20", "l": [line(1, [vehicle(9)])]})),
    (key("20241104_2320"), T1, T1, json.dumps({"hr": "23:20", "l": [line(2, [vehicle(10)])]})),
]


def docs_df(spark):
    return spark.createDataFrame(DOCS, schemas.POSITION_DOCS)


def test_quarantine_reasons(spark):
    current = ops.latest_versions(docs_df(spark))
    got = {r["object_key"][-9:-5]: r["reason"] for r in ops.document_quarantine(current).collect()}
    assert got == {"2312": "bad_json", "2313": "bad_json", "2314": "missing_hr",
                   "2316": "missing_l", "2317": "bad_line", "2318": "bad_line",
                   "2319": "bad_line"}


def test_flatten_keeps_valid_vehicles_and_repeats(spark):
    current = ops.latest_versions(docs_df(spark))
    out = ops.flatten_documents(current)
    got = rows_of(out, ["nome_arquivo", "prefixo_veiculo", "longitude_veiculo"])
    assert got == sort_rows([
        ("veiculos_posicao_20241104_2310.parquet", 1, -46.5),
        ("veiculos_posicao_20241104_2310.parquet", 2, -46.5),
        ("veiculos_posicao_20241104_2311.parquet", 3, -46.5),
        ("veiculos_posicao_20241104_2311.parquet", 6, None),
        ("veiculos_posicao_20241104_2311.parquet", 6, None),
        ("veiculos_posicao_20241104_2311.parquet", 7, -46.5),
        ("veiculos_posicao_20241104_2320.parquet", 10, -46.5),
    ])
    first = out.where(F.col("prefixo_veiculo") == 1).first()
    assert first["horario_referencia"] == "23:10:00"
    assert first["horario_localizacao"] == datetime(2024, 11, 5, 2, 9, 40)
    assert first["quantidade_veiculos"] == 2


def test_vehicle_rejects_and_count_mismatch(spark):
    current = ops.latest_versions(docs_df(spark))
    rejects = rows_of(ops.vehicle_rejects(current),
                      ["line_index", "vehicle_index", "codigo_linha", "reason"])
    assert rejects == [(0, 1, 8, "missing_key"), (0, 2, 8, "not_object")]
    mism = rows_of(ops.vehicle_count_mismatch(current), ["codigo_linha", "qv", "kept"])
    assert mism == [(2, 2, 1), (8, 2, 4)]


def test_flatten_plan_has_no_python_and_no_exchange(spark):
    plan = ops.flatten_documents(docs_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_landing_key_and_partitions(spark):
    df = spark.createDataFrame([("k", T0, T0, "{}"), ("k2", T0, T1, "{}")], schemas.POSITION_DOCS)
    out = ops.landed_objects(df).collect()
    assert len(out) == 1
    assert out[0]["object_key"] == key("20241104_2310")
    parts = (out[0]["ano"], out[0]["mes"], out[0]["dia"], out[0]["hora"])
    assert parts == ("2024", "11", "04", "23")


def test_raw_key_partitions_rejects_repeated_prefixes(spark):
    df = spark.createDataFrame(
        [(key("20241104_2310"), T0, T0, ""),
         ("veiculos-posicao/ano=ano=2024/mes=mes=11/dia=04/x_20241399_0000.json", T0, T0, "")],
        schemas.POSITION_DOCS)
    got = {r["object_key"]: r for r in ops.raw_key_partitions(df).collect()}
    good = got[key("20241104_2310")]
    assert (good["ano"], good["mes"], good["dia"], good["hora"]) == ("2024", "11", "04", "23")
    assert good["local_minute"] == datetime(2024, 11, 4, 23, 10)
    bad = got["veiculos-posicao/ano=ano=2024/mes=mes=11/dia=04/x_20241399_0000.json"]
    assert (bad["ano"], bad["mes"], bad["dia"], bad["hora"], bad["local_minute"]) == (
        None, None, "04", None, None)


def test_late_arrivals(spark):
    late = datetime(2024, 11, 5, 4, 10, 0, 500000, tzinfo=timezone.utc)
    df = spark.createDataFrame([("a", T0, late, ""), ("a", T0, late, ""), ("b", T0, T1, "")],
                               schemas.POSITION_DOCS)
    out = ops.late_arrivals(df).collect()
    assert [(r["object_key"], r["lag_seconds"]) for r in out] == [("a", 7200)]


def test_row_identity_path_matches_distinct_path(spark, small_dir):
    from transitlake.sources import read_input
    with_id = ops.latest_versions(read_input(spark, small_dir, "position_docs", with_row_id=True))
    without = ops.latest_versions(read_input(spark, small_dir, "position_docs"))
    assert rows_of(with_id) == rows_of(without)
