"""Rewriting for infilling, against a plain version on characters."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from texts import documents, empty, sentence

from transitlake.llm import infilling


def plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, change, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or change % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(st.sampled_from("aZé😀 \n1"), max_size=60), st.integers(1, 7))
@settings(max_examples=300, deadline=None)
def test_cuts_lie_between_units(text, block):
    kept, infilling.BLOCK = infilling.BLOCK, block
    try:
        data = np.frombuffer(text.encode(), np.uint8)
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        marks = np.zeros(len(data), bool)
        marks[[len("".join(units[:k]).encode()) for k in range(len(units))]] = True
        counts = infilling.BlockCounts(marks, (data & 0xC0) != 0x80)
        for k in range(len(units) + 1):
            before = "".join(units[:k])
            assert counts.cut(k) == (len(before.encode()), len(before))
    finally:
        infilling.BLOCK = kept


def test_every_text_is_rewritten_and_comes_back(spark):
    odd = ["a" * 5000 + "é", "<P>a", "<", "<S", "P><", "x <M> y", "😀" * 3000 + " end", None, "", "\x00a"]
    rows = [(r.doc_id, r.text) for r in documents(spark).collect()]
    rows += [(100 + k, t) for k, t in enumerate(odd)] + [(200 + k, sentence(k, 30)) for k in range(200)]
    rows += [(200, sentence(0, 30)), (None, "no id at all"), (-5, "below zero")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash"))
    got = infilling.infill(docs).withColumn("back", infilling.original_text(F.col("form"), F.col("output"))).collect()
    named = [r for r in got if r.doc_id is not None]
    assert sorted(map(repr, (tuple(r)[:-1] for r in named))) == sorted(
        repr((i, *plainly(i, t))) for i, t in rows if i is not None)
    assert sorted((r.doc_id or 0, r.back) for r in got) == sorted((i or 0, t or "") for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.infill(empty(spark)).count() == 0
