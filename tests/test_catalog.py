"""Catalogue sweeps: exact-record de-duplication, projections and changes."""

import json
from datetime import datetime, timezone

from transitlake import schemas
from transitlake.operators import catalog as ops
from tests.conftest import rows_of, sort_rows

SWEEP_ONE = datetime(2024, 11, 4, 6, 0, tzinfo=timezone.utc)
SWEEP_TWO = datetime(2024, 11, 11, 6, 0, tzinfo=timezone.utc)


def rec(cl, sl=1, ts="VL. TIMI", lt="3240", tl=31):
    return {"cl": cl, "lc": False, "lt": lt, "sl": sl, "tl": tl, "tp": "JD. SOJA", "ts": ts}


def body(*records, reorder=False):
    if reorder:
        return json.dumps([dict(reversed(list(r.items()))) for r in records])
    return json.dumps(list(records))


REPLIES = [
    (1, SWEEP_ONE, SWEEP_ONE, "0", 200, body(rec(1), rec(2))),
    (2, SWEEP_ONE, SWEEP_ONE, "1", 200, body(rec(1), reorder=True)),
    (3, SWEEP_ONE, SWEEP_ONE, "2", 503, None),
    (4, SWEEP_TWO, SWEEP_TWO, "0", 200, body(rec(1), rec(1, ts="VL. TIMI "), rec(3, sl=2))),
    (5, SWEEP_TWO, SWEEP_TWO, "1", 200, body(rec(3, sl=1), rec(4, lt=None, tl=None))),
    (6, SWEEP_TWO, SWEEP_TWO, "2", 200, '{"not": "an array"}'),
]


def replies(spark):
    return spark.createDataFrame(REPLIES, schemas.LINE_SEARCH_REPLIES)


def test_sweep_records_ignore_key_order_but_keep_whitespace(spark):
    out = rows_of(ops.line_sweep_records(replies(spark)), ["sweep_started_at", "cl", "ts", "terms"])
    s1 = SWEEP_ONE.replace(tzinfo=None)
    s2 = SWEEP_TWO.replace(tzinfo=None)
    assert out == sort_rows([(s1, 1, "VL. TIMI", 2), (s1, 2, "VL. TIMI", 1),
                          (s2, 1, "VL. TIMI", 1), (s2, 1, "VL. TIMI ", 1),
                          (s2, 3, "VL. TIMI", 1), (s2, 3, "VL. TIMI", 1),
                          (s2, 4, "VL. TIMI", 1)])


def test_lines_rows_from_latest_sweep(spark):
    rows = ops.refined_lines(ops.trusted_lines(ops.latest_sweep(replies(spark))))
    got = rows_of(rows, ["codigo_linha", "sentido", "letreiro"])
    assert got == [(1, 1, "3240,31"), (3, 1, "3240,31"), (3, 2, "3240,31"), (4, 1, "")]


def test_changes_between_two_latest_sweeps(spark):
    both = ops.two_latest_sweeps(replies(spark))
    rows = ops.refined_lines(ops.trusted_lines(both, keep=("side",))).drop(ops.SWEEP)
    got = rows_of(ops.catalog_changes(rows, "codigo_linha"))
    assert got == [(2, "removed", 1, 0), (3, "added", 0, 2), (4, "added", 0, 1)]


def test_changes_empty_with_one_sweep(spark):
    one = replies(spark).where("reply_id < 4")
    both = ops.two_latest_sweeps(one)
    assert both.count() == 0


def test_ingest_counts(spark):
    got = {(r["term"], str(r["sweep_started_at"])): r
           for r in ops.ingest_counts(replies(spark), "lines").collect()}
    first = got[("0", str(SWEEP_ONE.replace(tzinfo=None)))]
    assert (first["records"], first["sweep_records"], first["sweep_distinct"]) == (2, 3, 2)
    assert got[("2", str(SWEEP_ONE.replace(tzinfo=None)))]["records"] is None


def test_route_stops_and_failures(spark):
    stop = {"cp": 5, "np": "A", "ed": "x", "py": 1.0, "px": 2.0}
    listed_twice = json.dumps([stop, stop, {"np": "no code"}])
    reqs = [(1, SWEEP_ONE, SWEEP_ONE, 7, 1, 200, listed_twice),
            (2, SWEEP_ONE, SWEEP_ONE, 8, 2, 500, None),
            (3, SWEEP_ONE, SWEEP_ONE, 9, 1, 200, "[]"),
            (4, SWEEP_ONE, SWEEP_ONE, 10, 1, 200, "oops")]
    df = spark.createDataFrame(reqs, schemas.ROUTE_STOP_REPLIES)
    trusted = rows_of(ops.trusted_route_stops(df), ["codigo_linha", "codigo_parada"])
    assert trusted == [(7, 5), (7, 5)]
    assert ops.route_stop_quarantine(df).count() == 1
    fails = rows_of(ops.fetch_failures(df), ["fetch_id", "reason"])
    assert fails == [(2, "http_status"), (4, "bad_body")]
