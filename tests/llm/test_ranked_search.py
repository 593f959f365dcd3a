"""Ranked search against scores worked out word by word."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from texts import documents, empty, sentence

from transitlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(docs, items, top):
    texts = [(i, Counter(terms_of(t))) for i, t in docs]
    count = sum(bool(c) for _, c in texts)
    total = sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in texts:
            m = 75 + 25 * sum(c.values()) * count // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if t in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        found += [(item, k + 1, None if i == math.inf else i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=lambda r: (r[0], r[1]))


def check(spark, docs, items, top=20):
    got = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("score", F.lit("clash")),
        spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("clash")), top)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[1])) == plainly(docs, items, top)


def test_lists_equal_plain_scores(spark, monkeypatch):
    rng = random.Random(3)
    docs = [(r.doc_id, r.text) for r in documents(spark).collect()]
    docs += [(100 + k, sentence(k, rng.choice([3, 20, 200])) + f" rare{k % 50} word{k % 7}") for k in range(600)]
    docs += [(1000 + k, "same text for many rare7 copies") for k in range(300)] + [(None, "rare7 without an id"), (1000, "rare7")]
    items = [(k, sentence(1000 + k, 12) + f" rare{k} RARE{k + 1}") for k in range(30)]
    items += [(40, None), (41, ""), (42, "nothing matches this"), (43, "rare7 rare7 copies"), (44, "--- é"), (45, docs[0][1])]
    check(spark, docs, items)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 100)
    check(spark, docs, items, top=3)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two"), (2, None)], "item_id long, text string")
    assert ranked_search.search(empty(spark), items).count() == 0
    assert ranked_search.search(documents(spark), items.limit(0)).count() == 0
    assert ranked_search.search(documents(spark), items.filter("item_id = 2")).count() == 0
