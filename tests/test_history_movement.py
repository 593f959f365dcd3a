"""Line histories against a walk through the sweeps, and legs and arrivals on made-up rows."""

import datetime as dt
import json
import random

from tests.conftest import rows_of
from transitlake import schemas
from transitlake.operators import movement
from transitlake.plans import jobs
from transitlake.plans.lake import Lake


def week(k):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=k)


def walk(sweeps):
    """Plain reading of the rule: (line, from, to) for each unbroken stay."""
    known, stays = {}, []
    for k, (complete, lines) in enumerate(sweeps):
        now = set(lines) | (set() if complete else set(known))
        stays += [(line, since, k) for line, since in known.items() if line not in now]
        known = {line: known.get(line, k) for line in now}
    return sorted(((line, since, to) for line, since, to in stays + [(*x, None) for x in known.items()]),
                  key=lambda r: (r[0], r[1]))


def test_histories_equal_a_walk_through_the_sweeps(spark):
    rng = random.Random(5)
    sweeps = [(rng.random() < 0.5, [n for n in range(12) if rng.random() < 0.5]) for _ in range(9)]
    rows = []
    for k, (complete, lines) in enumerate(sweeps):
        for term in range(10 if complete else 9):
            body = json.dumps([{"cl": n, "lc": None, "lt": "A", "tl": 10} for n in lines] + ["no object"])
            rows.append((100 * k + term, week(k), week(k), str(term), 200, body))
        rows.append((100 * k + 50, week(k), week(k), "9" if complete else "x", 200, "{}"))
    replies = spark.createDataFrame(rows, schemas.LINE_SEARCH_REPLIES)
    for steps in ([9], [2, 3, 3, 7, 9]):
        lake = Lake.fresh(spark, "test-history")
        for upto in steps:
            history = jobs.run_line_history_job(spark, replies.where(replies.reply_id < 100 * upto), lake)
        got = [(r.codigo_linha, r.valid_from, r.valid_to) for r in history.collect()]

        def number(at):
            return None if at is None else round((at.astimezone(dt.timezone.utc) - week(0)).days / 7)

        assert sorted((line, number(a), number(b)) for line, a, b in got) == walk(sweeps)


def test_legs_cross_stretches_and_leave_out_jumps(spark):
    def fix(hour, minute, bus, line, lat, lon=0.0):
        return (bus, line, dt.datetime(2024, 12, 2, hour, minute), lat, lon)

    rows = [fix(5, 58, 1, 7, 0.0), fix(6, 1, 1, 7, 0.01), fix(6, 1, 1, 7, 0.01), fix(6, 1, 1, 9, 5.0), fix(6, 12, 1, 7, 0.02),
            fix(6, 13, 1, 7, 1.0), fix(6, 14, 1, 8, 1.0), fix(6, 20, 1, 8, 1.0), fix(6, 21, None, 8, 1.0)]
    frame = spark.createDataFrame(rows, "prefixo_veiculo int, codigo_linha int, horario_localizacao timestamp_ntz, "
                                        "latitude_veiculo double, longitude_veiculo double")
    assert rows_of(movement.line_speeds(frame), ["codigo_linha", "hora", "legs"]) == [(7, 2, 1), (8, 3, 1)]
    moved = {r.codigo_linha: (round(r.km, 3), round(r.speed_kmh, 2)) for r in movement.line_speeds(frame).collect()}
    assert moved == {7: (1.112, 22.24), 8: (0.0, 0.0)}


def test_nearest_fix_is_sought_in_many_tasks_among_those_at_the_stop(spark, capsys):
    predictions = spark.createDataFrame(
        [(7, stop, 0.0, 0.01 * stop, 1, "05:10:00", "run_20241202_0500.parquet") for stop in (1, 2, 90)],
        "codigo_linha bigint, codigo_parada bigint, latitude_parada double, longitude_parada double, "
        "prefixo_veiculo bigint, horario_chegada string, nome_arquivo string")
    # The bus passes stop 1 at 5:08 and stop 2 at 5:12, local time, and never comes near stop 90.
    fixes = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 12, 2, 8, minute), 0.0, 0.0025 * (minute - 4)) for minute in range(4, 20)],
        "prefixo_veiculo int, codigo_linha int, horario_localizacao timestamp_ntz, "
        "latitude_veiculo double, longitude_veiculo double")
    seen = movement.observed_arrivals(movement.predicted_arrivals(predictions), fixes)
    error = seen.selectExpr("codigo_parada", "cast(observed_s - predicted_s as int) as error")
    assert rows_of(error) == [(1, -120), (2, 120), (90, None)]
    capsys.readouterr()
    seen.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") >= 2
