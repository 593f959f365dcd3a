"""Quality rules, source mixing, URL verdicts and language scores on small tables."""

import math

import pytest
from pyspark.sql import functions as F
from texts import documents, empty, peak_memory, sentence

from transitlake.llm import language_model, mixing, quality, url_filter
from transitlake.llm.ngram_trie import DEQUANTISED, EliasFano, NgramTrie, quantise
from transitlake.llm.url_filter import Rule

import numpy as np


def test_quality_outliers_go_and_usual_texts_stay(spark):
    rows = [(i, sentence(i, 80 + i), "en", "ab"[i % 2], None) for i in range(60)]
    rows += [(100, " ".join(w + "#$%" for w in sentence(7, 90).split(" ")), "en", "a", None),
             (101, "same words again " * 40, "en", "a", None), (102, None, None, None, None), (103, "", "en", "a", None)]
    docs = documents(spark, rows)
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(docs).collect()}
    assert {i: v for i, v in judged.items() if i >= 100} == {
        100: (False, False), 101: (True, False), 102: (True, False), 103: (True, False)}
    assert all(judged[i] == (False, True) for i in range(60))
    clashing = ["kept", "t_lang", "word_length_most", "limits"]
    kept = quality.keep_good(docs.select("*", *[F.lit("own").alias(c) for c in clashing]))
    assert kept.columns == [*docs.columns, *clashing] and kept.select("kept").distinct().collect()[0][0] == "own"
    assert kept.count() == 60 and quality.judge(empty(spark)).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, sentence(i, 20 + i % 7), None, ["a", "b", "c", None][min(3, i // 150)], None) for i in range(480)]
    docs = documents(spark, rows + [(999, None, None, "d", None)])
    got = mixing.mixed_words(docs).collect()
    source = {r[0]: r[3] for r in rows} | {999: "d"}
    sizes = {s: sum(r.size for r in got if source[r.doc_id] == s) for s in ("a", "b", "c", "d", None)}
    # d has no words, so a, b, c and the missing name share by 3, 1, 2 and 1; the last one fills up.
    budget = 1.5 * sum(sizes.values())
    full = 2 * sizes[None]
    share = {"a": 3, "b": 1, "c": 2}
    want = {s: (budget - full) * n / 6 for s, n in share.items()} | {None: full, "d": 0}
    if want["a"] > 2 * sizes["a"]:
        rest = budget - full - 2 * sizes["a"]
        want |= {"a": 2 * sizes["a"], "b": rest / 3, "c": rest * 2 / 3}
    for s in want:
        own = [r for r in got if source[r.doc_id] == s]
        assert own[0].target == pytest.approx(want[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.taken for r in own) - want[s]) <= 40
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {
        r.doc_id: r.taken // r.size for r in got if r.taken}
    assert mixing.mixed_words(empty(spark)).count() == 0 == mixing.mix(empty(spark)).count()


def test_cascade_is_exact_for_all_hosts(spark):
    rows = [(i, f"http://H{i}.example.com/a/{i}?q#f") for i in range(3000)] + [
        (-1, None), (-2, "no scheme"), (-3, "x://sub.allowed.org/en/1"), (-4, "x://allowed.org.evil/en/"), (-5, "x://")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("old"))
    rules = [Rule("org", "/", True), Rule("allowed.org", "/en/1", False)]
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, F.col("host").rlike("^h[0-9]*7[.]")).collect()}
    assert all((got[i].host, got[i].path) == (f"h{i}.example.com", f"/a/{i}") for i in range(3000))
    assert all((got[i].verdict == "block") == (i % 10 == 7) for i in range(3000))
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (-1, -2, -3, -4, -5)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("sub.allowed.org", "/en/1", "allowed.org/en/1", "block"),
        ("allowed.org.evil", "/en/", None, "allow"), ("", "", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules, F.lit(True)).count() == 0


def test_trie_finds_exactly_its_pairs():
    rng = np.random.default_rng(3)
    pairs = np.unique(rng.integers(0, 60, (500, 2)), axis=0)
    context, successor = pairs[:, 0].astype(np.uint64) << np.uint64(55), pairs[:, 1].astype(np.uint32)
    probability = rng.random(len(pairs))
    trie = NgramTrie.build(context, successor, probability)
    every = np.array([(a, b) for a in range(62) for b in range(62)])
    codes = trie.find(every[:, 0].astype(np.uint64) << np.uint64(55), every[:, 1].astype(np.uint32))
    known = {tuple(p): c for p, c in zip(pairs.tolist(), quantise(probability).tolist())}
    assert codes.tolist() == [known.get(tuple(p), 0) for p in every.tolist()]
    assert np.abs(np.log10(DEQUANTISED[quantise(probability)] / probability)).max() < 0.02
    values = np.sort(rng.integers(0, 2**63, 200).astype(np.uint64))
    assert (EliasFano.encode(values).decode() == values).all()


def test_model_beats_single_words_on_held_out_texts(spark, monkeypatch):
    phrases = [sentence(i, 6) for i in range(12)]
    rows = [(i, " ".join(phrases[(i * 7 + k * (1 + i % 5)) % 12] for k in range(12)), None, None, None) for i in range(200)]
    docs = documents(spark, rows + [(500, None, None, None, None), (501, "unseen", None, None, None)])
    whole = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    held = [r for r in whole.values() if r.held_out and r.doc_id < 200]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) * 0.7
    assert (whole[500].n_tokens, whole[501].n_tokens) == (1, 2)
    assert all(math.isfinite(r.score) and r.score < 0 for r in whole.values())
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2000)
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 3000)
    for r in language_model.score_texts(docs).collect():
        assert r.score == pytest.approx(whole[r.doc_id].score) and r.n_known == whole[r.doc_id].n_known
    assert language_model.score_texts(empty(spark)).count() == 0


def test_pairs_of_a_chunk_take_little_memory():
    random = np.random.default_rng(1)
    words = np.unique(np.append(random.integers(0, 1 << 63, 50_000).astype(np.uint64), language_model._END))
    ids = random.integers(0, len(words), 1_000_000).astype(np.uint32)
    sizes = np.full(1000, 1000)
    assert peak_memory(lambda: language_model._pairs(ids, sizes, words)) < 45_000_000
    context, successor, pair = language_model._pairs(ids, sizes, words)
    assert (successor[pair] == ids).all() and (context[pair][1:1000] == ids[:999]).all()
    assert (words[context[pair][::1000]] == language_model._END).all()
