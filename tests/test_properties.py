"""Property tests: flattening equals a plain-Python reading of random documents."""

import json
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from transitlake import schemas
from transitlake.operators import positions as ops
from tests.conftest import rows_of, sort_rows
from tests.test_brute_force import (LINE_KEYS, VEHICLE_KEYS, _bool, _float, _hhmm, _instant,
                                    _int, _str)

T0 = datetime(2024, 11, 5, 2, 10, tzinfo=timezone.utc)

scalars = st.one_of(st.none(), st.booleans(), st.integers(-3, 3),
                    st.integers(2**31 - 2, 2**31 + 2), st.sampled_from([1.5, -23.5, 0.0]),
                    st.text("abc ", max_size=3))
times = st.sampled_from(["2024-11-05T02:09:40Z", "2024-11-05T02:09:40.5Z", "garbage", "", None])
hours = st.sampled_from(["23:10", "7:05", "24:00", None, 5])


@st.composite
def vehicle(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from([None, 5, [1], "x"]))
    full = {"p": draw(st.one_of(st.integers(0, 99999), scalars)), "a": draw(scalars),
            "ta": draw(times), "py": draw(scalars), "px": draw(scalars)}
    keys = draw(st.sets(st.sampled_from(sorted(VEHICLE_KEYS)))) | (
        set(VEHICLE_KEYS) if draw(st.booleans()) else set())
    return {k: full[k] for k in sorted(keys)}


@st.composite
def line(draw):
    if draw(st.integers(0, 19)) == 0:
        return draw(st.sampled_from([None, 3]))
    full = {"c": draw(st.one_of(st.text("AB-1", max_size=4), st.integers(0, 9), st.none())),
            "cl": draw(st.one_of(st.integers(0, 50000), scalars)),
            "sl": draw(st.sampled_from([1, 2, None, "1"])), "lt0": "N", "lt1": "S",
            "qv": draw(st.one_of(st.integers(0, 5), scalars)),
            "vs": draw(st.one_of(st.lists(vehicle(), max_size=4), st.none()))}
    keys = set(LINE_KEYS) if draw(st.integers(0, 4)) else draw(
        st.sets(st.sampled_from(sorted(LINE_KEYS))))
    return {k: full[k] for k in sorted(keys)}


@st.composite
def document(draw):
    choice = draw(st.integers(0, 9))
    if choice == 0:
        return draw(st.sampled_from(["", "{", "[1]", '{"hr": "23:10", "l": [']))
    doc = {}
    if draw(st.integers(0, 5)):
        doc["hr"] = draw(hours)
    if draw(st.integers(0, 5)):
        doc["l"] = draw(st.one_of(st.lists(line(), max_size=3), st.none()))
    return json.dumps(doc)


def python_rows(bodies):
    out = []
    for i, body in enumerate(bodies):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or "hr" not in doc or not isinstance(doc.get("l"), list):
            continue
        if any(not isinstance(ln, dict) or not LINE_KEYS <= set(ln) or
               not isinstance(ln["vs"], list) for ln in doc["l"]):
            continue
        for ln in doc["l"]:
            for v in ln["vs"]:
                if isinstance(v, dict) and VEHICLE_KEYS <= set(v):
                    out.append((_hhmm(doc["hr"]), _str(ln["c"]), _int(ln["cl"]), _int(ln["sl"]),
                                _int(ln["qv"]), _int(v["p"]), _bool(v["a"]), _instant(v["ta"]),
                                _float(v["py"]), _float(v["px"]), f"f{i}.parquet"))
    return sort_rows(out)


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(document(), min_size=1, max_size=4))
def test_flatten_equals_valid_leaves(spark, bodies):
    rows = [(f"p/f{i}.json", T0, T0, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, schemas.POSITION_DOCS)
    cols = ["horario_referencia", "letreiro_completo", "codigo_linha", "sentido_operacao",
            "quantidade_veiculos", "prefixo_veiculo", "acessivel", "horario_localizacao",
            "latitude_veiculo", "longitude_veiculo", "nome_arquivo"]
    assert rows_of(ops.flatten_documents(df), cols) == python_rows(bodies)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.sampled_from([0, 1, 2])),
                min_size=1, max_size=6))
def test_latest_versions_is_idempotent(spark, picks):
    rows = [(k, T0.replace(second=s), T0, f"{k}-{s}") for k, s in picks]
    df = spark.createDataFrame(rows, schemas.POSITION_DOCS)
    once = ops.latest_versions(df)
    assert rows_of(ops.latest_versions(once)) == rows_of(once)
    assert once.count() == len({k for k, _ in picks})


@st.composite
def prediction_vehicle(draw):
    if draw(st.integers(0, 14)) == 0:
        return draw(st.sampled_from([None, 7]))
    full = {"p": draw(st.one_of(st.integers(0, 99999), st.sampled_from(["123", "12a", ""]),
                                scalars)),
            "t": draw(hours), "a": draw(scalars), "ta": draw(times), "py": draw(scalars),
            "px": draw(scalars)}
    keys = draw(st.sets(st.sampled_from(sorted(full))))
    return {k: full[k] for k in sorted(keys)}


@st.composite
def prediction_reply(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", "{", '{"ps": null}', "[]"]))
    stops = []
    for _ in range(draw(st.integers(0, 3))):
        if draw(st.integers(0, 19)) == 0:
            stops.append(5)
            continue
        stop = {"cp": draw(st.one_of(st.integers(0, 999), scalars)), "np": "A",
                "py": draw(scalars), "px": draw(scalars)}
        vs = draw(st.one_of(st.lists(prediction_vehicle(), max_size=3), st.none(),
                            st.just("x")))
        if draw(st.booleans()) or vs is not None:
            stop["vs"] = vs
        stops.append(stop)
    return json.dumps({"hr": "23:10", "ps": stops})


def python_prediction_rows(bodies):
    from tests.test_brute_force import SAO_PAULO_OFFSET, _prefix
    out = []
    for i, body in enumerate(bodies):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("ps"), list):
            continue
        stops = doc["ps"]
        if any(not isinstance(s, dict) or (isinstance(s.get("vs"), list) and
                                           any(not isinstance(v, dict) for v in s["vs"]))
               for s in stops):
            continue
        for s in stops:
            if not isinstance(s.get("vs"), list):
                continue
            for v in s["vs"]:
                out.append((i, _int(s.get("cp")), _float(s.get("py")), _prefix(v.get("p")),
                            _hhmm(v.get("t")), _bool(v.get("a")),
                            _instant(v.get("ta"), SAO_PAULO_OFFSET), _float(v.get("px"))))
    return sort_rows(out)


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\nÔé1')), max_size=6)


def _csv_line(fields):
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)


@settings(max_examples=30, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(field_text, field_text, field_text), min_size=1, max_size=5),
       st.booleans(), st.booleans())
def test_feed_records_round_trip(spark, records, bom, crlf_side):
    from transitlake.operators import gtfs
    header = ("agency_id", "agency_name", "agency_url")
    eol = "\r\n" if crlf_side else "\n"
    ours = eol.join([_csv_line(header)]
                    + [_csv_line(tuple(f.replace("\n", eol) for f in r)) for r in records]
                    + [_csv_line(header)]) + eol
    theirs = "\n".join([_csv_line(header)] + [_csv_line(r) for r in records]) + "\n"
    body = (("﻿" if bom else "") + "<<<<<<< HEAD" + eol + ours + "=======\n" + theirs
            + ">>>>>>> 1234abcd\n")
    files = spark.createDataFrame([("agency.txt", body)], schemas.GTFS_FILES)
    got = sorted(tuple(r["fields"]) for r in gtfs.feed_records(files).collect())
    expected = sorted({tuple(r) for r in records if tuple(r) != header})
    if crlf_side:
        # a line break inside a quoted field keeps that side's line end, so the two
        # sides differ exactly where a field holds a line break
        expected = sorted(set(expected) | {tuple(f.replace("\n", "\r\n") for f in r)
                                           for r in records if tuple(r) != header})
    assert got == expected
