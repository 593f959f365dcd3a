"""Near-duplicate texts by the Jaccard similarity of their n-gram sets.

The overlap of all pairs of documents is the product of the sparse document by n-gram
matrix with its transpose.  Three steps keep that product small without losing a link:

* Texts with equal n-gram sets form one class, and one row of the matrix.
* Size bounds.  Put all n-grams into one order.  The first n-gram that two sets share leaves
  only what lies behind it to overlap, so it has to stand near the front of both.  The order
  puts widely shared n-grams last, so passages that many texts quote cost nothing.
* Blocks.  The remaining pairs are multiplied in blocks of limited size.  First each class
  meets only one of those that share an n-gram with it: the one where it stands foremost,
  which in a group of copies is the original.  What that links becomes a component, and only
  pairs between different components are multiplied after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from transitlake.llm import words as w
from transitlake.llm.columns import free_memory, likely_in, map_batches, written
from transitlake.llm.components import connected_components

WORDS = 5
#: Linked from this share of common n-grams on, in percent.
PERCENT = 75
#: An n-gram found so often in one stretch of this many n-grams counts as widely shared.
STRETCH, SHARED = 2_000_000, 3
#: So many of the most shared n-grams are put last; this changes the cost, not the links.
ORDERED = 1_000_000
#: A block holds pairs whose sets have so many n-grams together, or a single pair.
BLOCK_NGRAMS = 1_000_000

#: A table of two numbers a row is sent to all workers up to this length, about 32 MB.
BROADCAST_ROWS = 2_000_000

_ROW_BITS = np.uint64(14)


def _distinct(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield for slices of texts (first row, set sizes, n-gram hashes sorted within each row)."""
    for first, end, data, bounds in w.text_slices(texts):
        for low in range(0, end - first, 1 << int(_ROW_BITS)):
            part = bounds[low:low + (1 << int(_ROW_BITS)) + 1]
            rows, value = w.shingle_hashes(
                w.split_words(data[part[0]:part[-1]], part - part[0]), WORDS)
            key = (rows.astype(np.uint64) << (np.uint64(64) - _ROW_BITS)) | (value >> _ROW_BITS)
            order = np.argsort(key)
            rows, value = rows[order], value[order]
            new = np.ones(len(rows), bool)
            new[1:] = (value[1:] != value[:-1]) | (rows[1:] != rows[:-1])
            yield first + low, np.bincount(rows[new], minlength=len(part) - 1), value[new]


def _digests(sizes: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set, equal for equal sets only, but for one in 10**19 pairs."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(value), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return w.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


def _signatures(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, size, digest) for each text, and rows (ngram, texts) for shared n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def shared() -> pa.RecordBatch:
            value, texts = np.unique(np.concatenate(held), return_counts=True)
            often = texts >= SHARED
            n = int(often.sum())
            return pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                 pa.array(value[often].view(np.int64)), pa.array(texts[often])], names)

        names = ["doc_id", "size", "digest", "ngram", "texts"]
        for batch in batches:
            ids = batch.column("doc_id")
            for first, sizes, value in _distinct(batch.column("text")):
                n = len(sizes)
                digest = _digests(sizes, value).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, n), pa.array(sizes.astype(np.int64)),
                     pa.array(digest, mask=sizes == 0), pa.nulls(n, pa.int64()),
                     pa.nulls(n, pa.int64())], names)
                held.append(value)
                count += len(value)
                if count >= STRETCH:
                    yield shared()
                    held, count = [], 0
        if held:
            yield shared()

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, size long, digest long, ngram long, texts long")


def _postings(docs: DataFrame, common: np.ndarray, wide: bool) -> DataFrame:
    """Rows (ngram, class, spot) for the first quarter of each set in the common order.

    ``spot`` holds the place of the n-gram in the set's order and, in its low half, the size.

    ``common`` lists widely shared n-grams, the most shared last.  ``wide`` chooses between
    these and all others.
    """
    order = np.argsort(common)
    table = docs.sparkSession.sparkContext.broadcast((common[order], order.astype(np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = table.value
        seen: set[int] = set()
        for batch in batches:
            if len(seen) > STRETCH:
                seen = set()
            for _, sizes, value in _distinct(batch.column("text")):
                digest = _digests(sizes, value)
                fresh = np.array([s > 0 and not (d in seen or seen.add(d))
                                  for s, d in zip(sizes.tolist(), digest.tolist())], bool)
                row = np.repeat(np.arange(len(sizes)), sizes)
                keep = fresh[row]
                row, value = row[keep], value[keep]
                last = np.zeros(len(row), np.uint64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, value), len(known) - 1)
                    found = known[at] == value
                    last[found] = rank[at[found]] + np.uint64(1)
                    resort = np.argsort((row.astype(np.uint64) << np.uint64(32)) | last, kind="stable")
                    value, last = value[resort], last[resort]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                reach = sizes - -(-PERCENT * sizes // 100) + 1
                front = (place < reach[row]) & ((last > 0) == wide)
                row = row[front]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[front].view(np.int64)), pa.array(digest[row].view(np.int64)),
                     pa.array((place[front] << 32) + sizes[row])], ["ngram", "class", "spot"])

    return map_batches(docs.select("text"), run, "ngram long, class long, spot long")


def _with_leader(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Keep n-grams that several classes share, and add the class where each stands foremost."""
    foremost = F.min(F.struct("spot", "class"))
    least, most = F.min("class"), F.max("class")
    each = W.partitionBy("ngram")
    rare = _postings(docs, common, wide=False).select(
        "*", foremost.over(each).alias("lead"), least.over(each).alias("least"), most.over(each).alias("most"))
    # A widely shared n-gram may have very many rows, so its rows are joined, not windowed.
    often = written(_postings(docs, common, wide=True).distinct(), "ngram-shared")

    def size(spot: str) -> F.Column:
        return F.col(spot).bitwiseAND(F.lit(0xFFFFFFFF))

    # Short texts that hold the same passage would stand in front of all others, so each class
    # meets one of similar size, in two overlapping divisions of the sizes.
    both = rare
    for shift in (0.0, 0.5):
        sized = often.withColumn("scale", F.floor(F.log(size("spot")) / F.log(F.lit(100 / PERCENT)) + shift))
        heads = sized.groupBy("ngram", "scale").agg(foremost.alias("lead"))
        ends = often.groupBy("ngram").agg(least.alias("least"), most.alias("most"))
        both = both.unionByName(sized.join(heads, ["ngram", "scale"]).join(ends, "ngram").drop("scale"))
    both = both.filter("least < most").distinct()

    return both.select("ngram", "class", size("spot").alias("size"), F.shiftright("spot", 32).alias("place"),
                       F.col("lead.class").alias("lead"), size("lead.spot").alias("lead_size"))


def _sent_if_few(numbers: DataFrame) -> DataFrame:
    """A written table of two numbers a row, for a join in which the other side need not move while this is short."""
    return F.broadcast(numbers) if numbers.count() <= BROADCAST_ROWS else numbers


def _required() -> F.Column:
    """The overlap, times 100 + PERCENT, that sets of ``a_size`` and ``b_size`` need."""
    return PERCENT * (F.col("a_size") + F.col("b_size"))


def _promising(met: DataFrame, one: DataFrame, two: DataFrame) -> DataFrame:
    """Add up the n-grams that pairs share near their fronts, and drop hopeless pairs.

    ``one`` and ``two`` list the n-grams near the front of each set, with their places.  All else
    that two sets share lies behind the last of these n-grams in both, and behind the first
    quarter of at least one.
    """
    shared = (_sent_if_few(met).join(one.select(F.col("a_class").alias("a"), "ngram", "a_place", "a_size"), "a")
              .join(two.select(F.col("b_class").alias("b"), "ngram", "b_place", "b_size"), ["b", "ngram"]))
    last = F.least(F.col("a_size") - F.max("a_place"), F.col("b_size") - F.max("b_place")) - 1
    quarter = F.ceil(F.greatest("a_size", "b_size") * PERCENT / 100) - 1
    return (shared.groupBy("a", "b", "a_size", "b_size").agg((F.count("*") + F.least(last, quarter)).alias("most"))
            .filter((100 + PERCENT) * F.col("most") >= _required()).select("a", "b"))


def _sets(docs: DataFrame) -> DataFrame:
    """Rows (class, grams) with the n-gram set of each text as packed 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sizes, value in _distinct(batch.column("text")):
                ends = np.concatenate([[0], np.cumsum(sizes)]) * 8
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(value)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_digests(sizes, value).view(np.int64)), packed.cast(pa.binary())],
                    ["class", "grams"])

    return map_batches(docs.select("text"), run, "class long, grams binary")


def _block_product(pairs: pa.Table, rows: pa.Table) -> pa.Table:
    """Overlaps of the pairs of one block; returns those that are similar enough."""
    empty = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    if not len(pairs) or not len(rows):
        return empty
    names = rows["class"].to_numpy()
    order = np.argsort(names)
    grams = [np.frombuffer(g.as_buffer(), np.uint64) for g in rows["grams"]]
    grams = [grams[i] for i in order]
    names = names[order]
    sizes = np.array([len(g) for g in grams])
    columns, entry = np.unique(np.concatenate(grams), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    a = np.searchsorted(names, pairs["a"].to_numpy())
    b = np.searchsorted(names, pairs["b"].to_numpy())
    order = np.argsort(b, kind="stable")
    a, b = a[order], b[order]
    linked = np.zeros(len(a), bool)
    marked = np.zeros(len(columns), bool)
    heads = np.flatnonzero(np.r_[True, b[1:] != b[:-1]])
    for low, high in zip(heads, np.r_[heads[1:], len(b)]):
        # The product of the block's rows with one column vector, the set of b.
        own = entry[bounds[b[low]]:bounds[b[low] + 1]]
        marked[own] = True
        for i in range(low, high):
            common = np.count_nonzero(marked[entry[bounds[a[i]]:bounds[a[i] + 1]]])
            linked[i] = 100 * common >= PERCENT * (sizes[a[i]] + sizes[b[i]] - common)
        marked[own] = False
    found = pa.table({"a": names[a[linked]], "b": names[b[linked]]})
    del grams, columns, entry, marked
    free_memory()
    return found


def _similar(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough, multiplied in blocks."""
    sizes = classes.select(F.col("digest").alias("of"), "size")
    weighed = pairs
    for side in ("a", "b"):
        weighed = weighed.join(sizes.withColumnsRenamed({"of": side, "size": f"{side}_grams"}), side)
    pairs = written(weighed.select("a", "b", (F.col("a_grams") + F.col("b_grams")).alias("grams")), "ngram-pairs")
    blocks = max(1, -(-(pairs.agg(F.sum("grams")).first()[0] or 0) // BLOCK_NGRAMS))
    involved = written(pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
                       .join(classes, "digest").select(F.col("first_id").alias("doc_id")), "ngram-involved")
    # The few other texts that this lets through find no block below.
    sets = _sets(likely_in(docs.select("doc_id", "text"), "likely", "doc_id", involved).filter("likely"))
    # Pairs with the same b share a block, unless b has so many that they need several.
    parts = pairs.groupBy("b").agg(F.ceil(F.sum("grams") / BLOCK_NGRAMS).alias("parts"))
    part = F.pmod(F.xxhash64("a"), F.col("parts"))
    placed = written(pairs.join(parts, "b").select(
        "a", "b", F.pmod(F.xxhash64("b", part), F.lit(blocks)).alias("block")), "ngram-blocks")
    members = written(placed.select(F.col("block").alias("in_block"), F.col("a").alias("class"))
                      .union(placed.select("block", "b")).distinct(), "ngram-members")
    needed = sets.join(_sent_if_few(members), "class")
    return written(placed.groupBy("block").cogroup(needed.groupBy("in_block"))
                   .applyInArrow(_block_product, "a long, b long"), "ngram-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are linked by n-gram similarity, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    anything but ASCII white space, with A-Z in lower case.  A text's set holds its
    distinct five-word n-grams; a shorter text with words is one n-gram.  Two texts are
    linked if they share at least 75 percent of the union of their sets.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (the set's size) and
    ``component_id``, the least ``doc_id`` in reach.  A null, empty or blank text has an
    empty set and is alone.  A null ``doc_id`` stays null and does not name a component.
    An empty table gives an empty result.
    """
    both = written(_signatures(docs), "ngram-signatures")
    signatures = both.filter(F.col("size").isNotNull()).select("doc_id", "size", "digest")
    shared = both.filter(F.col("ngram").isNotNull()).groupBy("ngram").agg(F.sum("texts").alias("texts"))
    common = shared.orderBy(F.desc("texts"), "ngram").limit(ORDERED).select("ngram").toArrow()
    common = common["ngram"].to_numpy().view(np.uint64)[::-1]
    classes = written(signatures.filter(F.col("digest").isNotNull())
                      .groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("size").alias("size")), "ngram-classes")

    postings = written(_with_leader(docs, common), "ngram-postings")
    # Of the classes that lead its n-grams, each class meets the most frequent one of fitting size.
    led = (postings.filter((F.col("class") != F.col("lead"))
                           & (100 * F.least("size", "lead_size") >= PERCENT * F.greatest("size", "lead_size")))
           .groupBy("class", "lead").agg(F.count("*").alias("times")).groupBy(F.col("class").alias("a"))
           .agg(F.max(F.struct("times", "lead")).alias("most")).select("a", F.col("most.lead").alias("b")))
    links = _similar(led, docs, classes)

    components = _sent_if_few(written(connected_components(links), "ngram-components"))
    placed = (postings.select("ngram", "class", "size", "place")
              .join(components, F.col("class") == F.col("node"), "left").select(
                  "ngram", "class", "size", "place", F.coalesce("component", "class").alias("component")))
    several = placed.groupBy("ngram").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("ngram")
    apart = written(placed.join(several, "ngram").distinct(), "ngram-apart")
    one = apart.select("ngram", *[F.col(c).alias(f"a_{c}") for c in ("class", "size", "place", "component")])
    two = apart.select("ngram", *[F.col(c).alias(f"b_{c}") for c in ("class", "size", "place", "component")])
    # The first n-gram that two sets share has their whole overlap from there on, in both.  So it
    # stands nearer to the front than the n-grams that only one of them has would allow otherwise,
    # and most copies that are just too different meet nowhere.
    behind = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    near_enough = (100 + PERCENT) * behind >= _required()
    rest = one.join(two, "ngram").filter(
        (F.col("a_class") > F.col("b_class")) & (F.col("a_component") != F.col("b_component")) & near_enough
    ).select(F.col("a_class").alias("a"), F.col("b_class").alias("b")).distinct()
    links = links.union(_similar(_promising(written(rest, "ngram-met"), one, two), docs, classes))

    first_a = classes.select(F.col("digest").alias("a"), F.col("first_id").alias("id_a"))
    first_b = classes.select(F.col("digest").alias("b"), F.col("first_id").alias("id_b"))
    final = connected_components(links.join(first_a, "a").join(first_b, "b").select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    named = classes.join(final, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    return signatures.join(named, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are alone or have the least ``doc_id`` of their group.

    Rows without a ``doc_id`` stay.
    """
    copies = near_duplicates(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
