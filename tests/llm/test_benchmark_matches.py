"""Benchmark passages against brute force, also in texts that repeat themselves."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from transitlake.llm import decontamination, url_filter, words
from transitlake.llm.decontamination import WINDOW


def stretches(text, item):
    """Stretches (start, length, longest match) of a text's words that lie in matches of an item."""
    least = min(WINDOW, len(item))
    spans = []
    for start in range(len(text)):
        for at in range(len(item)):
            if start and at and text[start - 1] == item[at - 1]:
                continue
            length = 0
            while start + length < len(text) and at + length < len(item) and text[start + length] == item[at + length]:
                length += 1
            if length >= max(least, 1):
                spans.append((start, start + length, length))
    joined = []
    for start, end, length in sorted(spans):
        if joined and start < joined[-1][1]:
            first, last, longest = joined[-1]
            joined[-1] = (first, max(last, end), max(longest, length))
        else:
            joined.append((start, end, length))
    return {(start, end - start, longest) for start, end, longest in joined}


def matches(texts, items):
    tests = decontamination.index_suffixes(pa.array(items, pa.string()))
    (_, _, data, bounds), = words.text_slices(pa.array(texts, pa.string()), 1 << 30)
    got = decontamination._shard_matches(words.split_words(data, bounds, words.ALPHANUMERIC), tests)
    return sorted(zip(*[got[c].tolist() for c in ("row", "item", "start", "length", "longest")]))


@pytest.mark.parametrize("at_once", [1_000_000, 40, 0])
def test_matches_equal_brute_force(monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", at_once)
    rng = random.Random(7)
    items = [[rng.choice("ab") for _ in range(rng.choice([3, 10, 14, 40]))] for _ in range(8)] + [["a"] * 25, [], ["c"]]
    texts = [[rng.choice("aab") for _ in range(rng.randrange(60))] for _ in range(25)]
    texts += [["a"] * 70, items[3] + ["c"] + items[4], ["a"] * 9, ["a"] * 9, []]
    want = sorted((row, k, *found) for row, text in enumerate(texts) for k, item in enumerate(items) if item
                  for found in stretches(text, item))
    assert matches([" ".join(t) for t in texts], [" ".join(i) for i in items]) == want


def test_one_repeated_word_takes_little_memory():
    tracemalloc.start()
    got = matches(["word " * 100_000], ["word " * 3_000, "word " * 200])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got == [(0, 0, 0, 100_000, 3_000), (0, 1, 0, 100_000, 200)]
    assert peak < 200e6


def test_url_columns_keep_their_names(spark):
    rows = [(1, "http://a.example/x", "own", True), (2, "http://b.example/", None, False), (3, None, "own", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, URL_KEY string, on_list boolean")
    got = url_filter.judge_urls(pages, [], url_filter.F.col("host") == "a.example").collect()
    assert {r.page_id: (r.URL_KEY, r.on_list, r.verdict) for r in got} == {
        1: ("own", True, "block"), 2: (None, False, "allow"), 3: ("own", None, "allow")}
