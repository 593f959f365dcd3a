"""Flattening compared with a plain-Python reading of the same landed tables."""

import json
import os
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from transitlake.plans import positions, predictions
from tests.conftest import rows_of, sort_rows

LINE_KEYS = {"c", "cl", "sl", "lt0", "lt1", "qv", "vs"}
VEHICLE_KEYS = {"p", "a", "ta", "py", "px"}
SAO_PAULO_OFFSET = timedelta(hours=-3)  # no daylight saving in 2024


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def _float(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _bool(v):
    return v if isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def _hhmm(v):
    return v + ":00" if isinstance(v, str) and re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d", v) else None


def _instant(v, offset=timedelta(0)):
    if not isinstance(v, str):
        return None
    try:
        t = datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        return None
    return (t.astimezone(timezone.utc) + offset).replace(tzinfo=None)


def _folder(data_root, scale):
    path = os.path.join(data_root, scale)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root), scale)


def expected_positions(folder):
    docs = pq.read_table(f"{folder}/position_docs.parquet").to_pylist()
    latest = {}
    for d in docs:
        k = d["object_key"]
        if k not in latest or d["captured_at"] > latest[k]["captured_at"]:
            latest[k] = d
    out = []
    for k, d in latest.items():
        doc = _loads(d["body"])
        if not isinstance(doc, dict) or "hr" not in doc or not isinstance(doc.get("l"), list):
            continue
        lines = doc["l"]
        if any(not isinstance(ln, dict) or not LINE_KEYS <= set(ln) or
               not isinstance(ln["vs"], list) for ln in lines):
            continue
        name = k.rsplit("/", 1)[-1]
        name = name[:-5] + ".parquet" if name.endswith(".json") else name
        for ln in lines:
            for v in ln["vs"]:
                if not isinstance(v, dict) or not VEHICLE_KEYS <= set(v):
                    continue
                out.append((_hhmm(doc["hr"]), _str(ln["c"]), _int(ln["cl"]), _int(ln["sl"]),
                            _str(ln["lt0"]), _str(ln["lt1"]), _int(ln["qv"]), _int(v["p"]),
                            _bool(v["a"]), _instant(v["ta"]), _float(v["py"]),
                            _float(v["px"]), name))
    return sort_rows(out)


def _prefix(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return _int(v)
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return _int(int(v))
    return None


def expected_predictions(folder):
    replies = pq.read_table(f"{folder}/prediction_replies.parquet").to_pylist()
    chosen = {}
    for r in replies:
        if r["status"] != 200:
            continue
        k = (r["run_at"], r["codigo_linha"])
        if k not in chosen or (r["attempt"], r["fetch_id"]) > (chosen[k]["attempt"],
                                                               chosen[k]["fetch_id"]):
            chosen[k] = r
    out = []
    for (run_at, line), r in chosen.items():
        doc = _loads(r["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("ps"), list):
            continue
        stops = doc["ps"]
        if any(not isinstance(s, dict) or (isinstance(s.get("vs"), list) and
                                           any(not isinstance(v, dict) for v in s["vs"]))
               for s in stops):
            continue
        local_run = run_at.astimezone(timezone.utc).replace(tzinfo=None) + SAO_PAULO_OFFSET
        name = f"previsao_linha_consolidado_{local_run:%Y%m%d_%H%M}.parquet"
        for s in stops:
            if not isinstance(s.get("vs"), list):
                continue
            for v in s["vs"]:
                out.append((line, _int(s.get("cp")), _str(s.get("np")), _float(s.get("py")),
                            _float(s.get("px")), _prefix(v.get("p")), _hhmm(v.get("t")),
                            _bool(v.get("a")), _instant(v.get("ta"), SAO_PAULO_OFFSET),
                            _float(v.get("py")), _float(v.get("px")), name))
    return sort_rows(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_positions_flatten_matches_python(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = rows_of(positions.positions_flatten(spark, folder))
    assert got == expected_positions(folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_predictions_flatten_matches_python(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = rows_of(predictions.predictions_flatten(spark, folder))
    assert got == expected_predictions(folder)


def test_wall_times_do_not_depend_on_session_zone(spark, data_root):
    folder = _folder(data_root, "sf0.001")
    results = []
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((rows_of(positions.positions_flatten(spark, folder)),
                            rows_of(predictions.predictions_flatten(spark, folder))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
