"""Serving-table analytics checked against plain Python over crafted rows."""

from collections import Counter, defaultdict
from datetime import datetime

from transitlake import schemas
from transitlake.operators import serving as ops
from tests.conftest import rows_of, sort_rows

F1 = "veiculos_posicao_20241101_0000.parquet"
F2 = "veiculos_posicao_20241101_0020.parquet"
T = datetime(2024, 11, 1, 3, 0)


def row(bus, line, ts=T, name=F1, acc=True, lat=-23.5, lon=-46.6):
    return ("00:00:00", "X", line, 1, "A", "B", 2, bus, acc, ts, lat, lon, name)


ROWS = [row(1, 10), row(1, 10), row(2, 10, acc=False), row(3, None, lat=None),
        row(1, 11, ts=datetime(2024, 11, 1, 3, 10), name=F2),
        row(2, 10, ts=datetime(2024, 11, 1, 2, 0), name="bad_name.parquet"),
        row(None, 10)]


def served(spark):
    return spark.createDataFrame(ROWS, schemas.SERVED_POSITIONS)


def test_duplicates_and_summary(spark):
    dup = ops.duplicate_rows(served(spark)).collect()
    assert [(r["prefixo_veiculo"], r["copies"]) for r in dup] == [(1, 2)]
    summary = {r["nome_arquivo"]: r for r in ops.file_summary(served(spark)).collect()}
    s = summary[F1]
    assert (s["rows"], s["vehicles"], s["lines"], s["repeated_rows"], s["null_coordinates"]) == (
        5, 3, 1, 1, 1)


def test_latest_position_matches_python(spark):
    best = {}
    for r in ROWS:
        if r[7] is None or r[9] is None:
            continue
        k = (r[9], r[12])
        if r[7] not in best or k > best[r[7]][0]:
            best[r[7]] = (k, r)
    got = {r["prefixo_veiculo"]: r["nome_arquivo"]
           for r in ops.latest_positions(served(spark)).collect()}
    assert got == {bus: v[1][12] for bus, v in best.items()}


def test_fleet_and_accessibility(spark):
    fleet = rows_of(ops.fleet_per_line_day(served(spark)),
                    ["codigo_linha", "vehicles", "snapshots", "rows"])
    assert fleet == sort_rows([(10, 2, 1, 4), (11, 1, 1, 1), (None, 1, 1, 1)])
    acc = {r["codigo_linha"]: r["accessible_share"]
           for r in ops.accessible_fleet_by_line(served(spark)).collect()}
    buses = defaultdict(set)
    accessible = defaultdict(set)
    for r in ROWS:
        if r[2] is not None and r[7] is not None:
            buses[r[2]].add(r[7])
            if r[8]:
                accessible[r[2]].add(r[7])
    assert acc == {k: len(accessible[k]) / len(v) for k, v in buses.items()}


def test_stale_fix_share(spark):
    out = {r["codigo_linha"]: r for r in ops.stale_fix_share(served(spark)).collect()}
    # the poll at 00:00 local is 03:00 UTC; the 00:20 poll is 03:20 UTC, ten minutes after its fix
    assert out[10]["rows"] == 4 and out[10]["stale_rows"] == 0
    assert out[11]["max_delay_seconds"] == 600 and out[11]["stale_rows"] == 0
    counts = Counter(r[2] for r in ROWS if r[12] != "bad_name.parquet")
    assert {k: v["rows"] for k, v in out.items()} == dict(counts)


def test_approx_distinct_within_five_percent(spark):
    rows = [row(b, 1) for b in range(5000)]
    out = ops.daily_active_vehicles_approx(
        spark.createDataFrame(rows, schemas.SERVED_POSITIONS)).collect()
    assert abs(out[0]["vehicles_approx"] - 5000) / 5000 <= 0.05
    assert out[0]["rows"] == 5000


def test_latest_position_tie_breaks(spark):
    t = datetime(2024, 11, 1, 3, 5)
    rows = [row(9, 5, ts=t, name=F1), row(9, 4, ts=t, name=F1), row(9, None, ts=t, name=F1),
            row(9, 1, ts=t, name="a.parquet"), row(9, 3, ts=datetime(2024, 11, 1, 3, 0))]
    out = ops.latest_positions(spark.createDataFrame(rows, schemas.SERVED_POSITIONS)).collect()
    assert [(r["codigo_linha"], r["nome_arquivo"], r["horario_localizacao"]) for r in out] == [
        (4, F1, t)]
