"""Benchmark passages in training texts, found with suffix arrays of the texts.

Each worker builds a suffix array for every shard of documents that it reads: the places
at which words of the benchmark begin, sorted by the words that follow.  Every suffix of
every benchmark item is then looked up by binary search.  Hits that continue each other
are joined, which gives the longest verbatim matches and where they lie.  Matches of an item
that overlap are given as one stretch, so a text that repeats itself has few of them.

A suffix whose first words do not occur in the benchmark can match nothing and stays out
of the array, so an array is far smaller than its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm import words as w
from transitlake.llm.columns import map_batches, ranges, use_small_batches, written

#: So many consecutive words of an item make a match; a shorter item has to match whole.
WINDOW = 10
#: Benchmark characters that workers hold at once; a larger benchmark is searched in blocks.
BLOCK_CHARS = 4_000_000

#: Hits of benchmark suffixes that are held at once; one item that has more is followed word by word.
HITS_AT_ONCE = 1_000_000

_KEY = f"S{4 * WINDOW}"


@dataclass
class TestSuffixes:
    """Suffixes of benchmark items, each cut to the words that have to match."""

    vocabulary: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @property
    def shortest(self) -> int:
        return int(self.length.min()) if len(self.length) else WINDOW


def _keys(ids: np.ndarray, at: np.ndarray, length: np.ndarray, fill: int) -> np.ndarray:
    """Sort keys: ``length`` word ids from each place on, padded with ``fill`` to the window."""
    padded = np.concatenate([ids, np.zeros(WINDOW, np.uint32)])
    table = padded[at[:, None] + np.arange(WINDOW)]
    table[np.arange(WINDOW) >= length[:, None]] = fill
    return np.ascontiguousarray(table.astype(">u4")).view(_KEY).ravel()


def index_suffixes(texts: pa.Array) -> TestSuffixes:
    """Collect the suffixes of a block of benchmark texts."""
    parts = []
    for first, _, data, bounds in w.text_slices(texts, BLOCK_CHARS * 4):
        found = w.split_words(data, bounds, w.ALPHANUMERIC)
        parts.append((found.row + first, found.hash))
    row = np.concatenate([np.zeros(0, np.int64), *[p[0] for p in parts]])
    value = np.concatenate([np.zeros(0, np.uint64), *[p[1] for p in parts]])
    vocabulary, ids = np.unique(value, return_inverse=True)
    ids = (ids + 1).astype(np.uint32)
    start = np.searchsorted(row, row)
    count = np.searchsorted(row, row, "right") - start
    place = np.arange(len(row)) - start
    length = np.minimum(count, WINDOW)
    at = np.flatnonzero(place + length <= count)
    return TestSuffixes(vocabulary, _keys(ids, at, length[at], 0), _keys(ids, at, length[at], 0xFFFFFFFF),
                        length[at], row[at], place[at])


def _joined_hits(found: w.Words, tests: TestSuffixes, test: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Verbatim matches from hits of test suffixes: columns item, first word, end and length."""
    # Hits on one diagonal that follow each other are parts of one match.
    shift = place - tests.place[test]
    order = np.lexsort((place, shift, tests.item[test]))
    place, shift, test = place[order], shift[order], test[order]
    item = tests.item[test]
    begins = np.ones(len(test), bool)
    begins[1:] = ((item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
                  | (found.row[place[1:]] != found.row[place[:-1]]))
    head = np.flatnonzero(begins)
    tail = np.append(head[1:], len(test)) - 1
    end = place[tail] + tests.length[test[tail]]
    return np.stack([item[head], place[head], end, end - place[head]])


def _followed_hits(found: w.Words, tests: TestSuffixes, hits: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """As ``_joined_hits`` for one item with very many hits, in memory for one number per word.

    Takes the item's suffixes in order, each with its places.  Gives every word at which a hit
    begins, with the length of the longest match up to there.
    """
    same_row = np.append(False, found.row[1:] == found.row[:-1])
    run, longest, last = np.zeros(len(found.row), np.int64), np.zeros(len(found.row), np.int64), -2
    for test, place in hits:
        follows = same_row[place] & (tests.place[test] == last + 1)
        length = np.where(follows, run[place - 1], 0) + 1
        run = np.zeros(len(run), np.int64)
        run[place], last = length, tests.place[test]
        longest[place] = np.maximum(longest[place], length - 1 + tests.length[test])
    start = np.flatnonzero(longest)
    first = hits[0][0]
    return np.stack([np.full(len(start), tests.item[first]), start, start + tests.length[first], longest[start]])


def _shard_matches(found: w.Words, tests: TestSuffixes) -> dict[str, np.ndarray]:
    """Stretches of one shard that lie in matches of an item.

    Gives row, item, first word and number of words, and the length of the longest match.
    """
    n = len(found.hash)
    nothing = {k: np.zeros(0, np.int64) for k in ("row", "item", "start", "length", "longest")}
    if not n or not len(tests.length):
        return nothing
    at = np.minimum(np.searchsorted(tests.vocabulary, found.hash), len(tests.vocabulary) - 1)
    known = tests.vocabulary[at] == found.hash
    ids = np.where(known, at + 1, 0).astype(np.uint32)
    # Words of the benchmark that follow each other from here on, within the row.
    stop = np.append(~known, True)
    stops = np.flatnonzero(stop)
    reach = stops[np.searchsorted(stops, np.arange(n))] - np.arange(n)
    firsts = found.firsts()
    reach = np.minimum(reach, firsts[found.row + 1] - np.arange(n))
    suffix = np.flatnonzero(reach >= tests.shortest)
    keys = _keys(ids, suffix, np.minimum(reach[suffix], WINDOW), 0)
    order = np.argsort(keys, kind="stable")
    suffix, keys = suffix[order], keys[order]

    low = np.searchsorted(keys, tests.low, "left")
    count = np.searchsorted(keys, tests.high, "right") - low
    hit = np.flatnonzero(count)
    if not len(hit):
        return nothing
    # Whole items are taken together, as many as have few enough hits.
    ends = np.append(np.flatnonzero(np.diff(tests.item[hit])) + 1, len(hit))
    upto = np.cumsum(count[hit])[ends - 1]
    parts, done, begin = [], 0, 0
    while done < len(ends):
        before = upto[done - 1] if done else 0
        last = max(int(np.searchsorted(upto, before + HITS_AT_ONCE, "right")), done + 1)
        own = hit[begin:ends[last - 1]]
        if upto[last - 1] - before > HITS_AT_ONCE:
            parts.append(_followed_hits(found, tests, [(t, suffix[low[t]:low[t] + count[t]]) for t in own]))
        else:
            parts.append(_joined_hits(found, tests, np.repeat(own, count[own]), suffix[ranges(low[own], count[own])]))
        done, begin = last, ends[last - 1]
    item, start, end, longest = np.concatenate(parts, axis=1)
    order = np.lexsort((start, item))
    item, start, end, longest = item[order], start[order], end[order], longest[order]
    offset = item * (n + 1)
    furthest = np.maximum.accumulate(end + offset)
    head = np.flatnonzero(np.append(True, start[1:] + offset[1:] >= furthest[:-1]))
    tail = np.append(head[1:], len(item)) - 1
    row = found.row[start[head]]
    return {"row": row, "item": item[head], "start": start[head] - firsts[row],
            "length": furthest[tail] - offset[tail] - start[head], "longest": np.maximum.reduceat(longest, head)}


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The benchmark's rows (item_id as text, text) in blocks of limited size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_CHARS))
    for k in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()


def verbatim_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Longest passages that training texts share with benchmark items.

    Returns for each document one row with ``doc_id`` and ``n_words``, and one more for each
    stretch that lies in matches of an item: ``item_id``, ``start`` (the first word's number in the
    text), ``length`` and ``longest``, the length of the longest verbatim match in it.
    Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in
    lower case.  Null and blank texts have no words; items without words match nothing.
    """
    use_small_batches(docs)
    result = None
    for k, block in enumerate(_blocks(benchmark)):
        column = block["text"].combine_chunks()
        shared = docs.sparkSession.sparkContext.broadcast((index_suffixes(column), block["item_id"].to_pylist()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, first=k == 0) -> Iterator[pa.RecordBatch]:
            tests, names = shared.value
            labels = pa.array(names, pa.string())
            for batch in batches:
                ids = batch.column("doc_id")
                for low, end, data, bounds in w.text_slices(batch.column("text")):
                    found = w.split_words(data, bounds, w.ALPHANUMERIC)
                    got = _shard_matches(found, tests)
                    own = ids.slice(low, end - low)
                    n = len(own) if first else 0
                    m = len(got["row"])
                    yield pa.RecordBatch.from_arrays([
                        pa.concat_arrays([own.slice(0, n), own.take(pa.array(got["row"]))]),
                        pa.concat_arrays([pa.array(found.per_row()[:n].astype(np.int64)), pa.nulls(m, pa.int64())]),
                        pa.concat_arrays([pa.nulls(n, pa.string()), labels.take(pa.array(got["item"]))]),
                        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(got["start"].astype(np.int64))]),
                        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(got["length"].astype(np.int64))]),
                        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(got["longest"].astype(np.int64))]),
                    ], ["doc_id", "n_words", "item_id", "start", "length", "longest"])

        part = map_batches(
            docs.select("doc_id", "text"),
            run, "doc_id long, n_words long, item_id string, start long, length long, longest long")
        result = part if result is None else result.union(part)
    return result


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies in passages of the benchmark.

    One row per ``doc_id``: ``n_words``, ``n_hit`` (words inside a match), ``n_items`` and
    ``items_sha256`` (number and digest of the items matched, sorted as text and joined by
    commas), ``contaminated`` and ``longest_match`` in words.  Without a match the digest is
    that of an empty text.  Items without an id count towards hits only.  Rows that share a
    ``doc_id`` are taken for copies of one text.
    """
    matches = verbatim_matches(docs, benchmark)
    spans = F.collect_set(F.when(F.col("length").isNotNull(), F.struct("start", "length")))
    grouped = matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), spans.alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.coalesce(F.max("longest"), F.lit(0)).alias("longest_match"))
    # Count each word once: take the spans by start and add what lies beyond the last end.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda t, x: F.struct(
            F.greatest(t["end"], x["start"] + x["length"]).alias("end"),
            (t["hit"] + F.greatest(F.lit(0).cast("long"), x["start"] + x["length"]
                                   - F.greatest(t["end"], x["start"]))).alias("hit")),
        lambda t: t["hit"])
    return grouped.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "longest_match")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with their own columns.

    Texts are judged where they are read, so no row moves to another worker.
    """
    use_small_batches(docs)
    kept = docs
    for k, block in enumerate(_blocks(benchmark)):
        shared = docs.sparkSession.sparkContext.broadcast(index_suffixes(block["text"].combine_chunks()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for low, _, data, bounds in w.text_slices(
                        batch.column(batch.schema.get_field_index("text"))):
                    got = _shard_matches(w.split_words(data, bounds, w.ALPHANUMERIC), shared.value)
                    clean[low + got["row"]] = False
                yield batch.filter(pa.array(clean))

        kept = map_batches(written(kept, "uncontaminated") if k else kept, run, docs.schema)
    return kept
