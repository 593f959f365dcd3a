"""Similarity groups, components and benchmark passages against brute force."""

import hashlib
import re

import pytest
from texts import documents, empty, sentence

from transitlake.llm import decontamination, ngram_join
from transitlake.llm.components import connected_components


def plain_groups(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


def varied(n):
    """Copies of one text with one to many words replaced, so that some link only through others."""
    base = sentence(5, 150).split(" ")
    rows = []
    for i in range(n):
        words = list(base)
        for k in range(i % 9):
            words[(i * 31 + k * 17) % 150] = f"new{i}x{k}"
        rows.append((100 + i, " ".join(words), "en", "a", None))
    return rows


@pytest.mark.parametrize("more", [[], varied(40)])
def test_groups_equal_brute_force(spark, more):
    docs = documents(spark).union(documents(spark, more))
    got = {tuple(r) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == plain_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_one_of_each_group_stays(spark):
    docs = documents(spark)
    kept = ngram_join.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 5, 6, 7, 8, 10, 11, 12}
    assert ngram_join.near_duplicates(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    got = {tuple(r) for r in connected_components(links).collect()}
    assert got == {(i, 1) for i in range(1, 41)} | {(50, 50), (51, 50)}


def test_benchmark_passages(spark):
    item, short = sentence(9, 25), "Rare, SHORT item"
    words = item.split(" ")
    docs = documents(spark, [
        (1, "x y " + " ".join(words[3:18]) + " z", None, None, None),
        (2, " ".join(words[:9]), None, None, None), (3, "a rare short—ITEM", None, None, None),
        (4, "a rare; short item. " + item.upper(), None, None, None), (5, None, None, None, None)])
    items = spark.createDataFrame([(7, item), (10, short), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items, r.contaminated, r.longest_match) for i, r in got.items()} == {
        1: (18, 15, 1, True, 15), 2: (9, 0, 0, False, 0), 3: (3, 0, 0, False, 0), 4: (29, 28, 2, True, 25),
        5: (0, 0, 0, False, 0)}
    assert got[4].items_sha256 == hashlib.sha256(b"10,7").hexdigest()
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {2, 3, 5}
    assert decontamination.contamination(docs, items.limit(0)).filter("contaminated").count() == 0


def test_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 60)
    items = spark.createDataFrame([(i, sentence(i, 12)) for i in range(6)], "item_id long, text string")
    docs = documents(spark, [(i, sentence(i, 12) + " end", None, None, None) for i in range(9)])
    assert {r.doc_id for r in decontamination.contamination(docs, items).filter("contaminated").collect()} == set(range(6))
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {6, 7, 8}
