"""Find the documents that rank highest for each of a set of short texts, without an index.

A document is a vector of impacts, one for each term, and an item a vector of term weights.  The
score is their product.  Vectors are stored in the order of their length (the Euclidean norm),
so that each batch a worker reads is a bucket of similar norms:

* By the Cauchy-Schwarz inequality no score exceeds the product of both norms.  If that is less
  than an item needs to enter its list, the item skips the bucket; vectors too short for every
  item are not even read from the files.
* Inside a bucket an item first meets its most telling terms.  What the other terms can add is
  bounded by their greatest impacts in the bucket and again by the norms.  Documents that cannot
  reach the list even so are dropped, mostly without a look at frequent words.
* The others are scored exactly, in integers.

The longest vectors are searched first, over the whole cluster.  The lists they give set the
score that documents of all other buckets have to reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, types as T
from pyspark.sql import functions as F

from transitlake.llm import words as w
from transitlake.llm.columns import batch_columns, ranges, written

#: Length of the lists.
TOP = 20
#: Items are searched in blocks that hold at most so many terms, or a single item.
BLOCK_TERMS = 200_000
#: Share of the vectors, the longest ones, that is searched first.
LONGEST = 0.1
#: Stands for a missing ``doc_id`` while rows are ordered.
_NO_ID = (1 << 63) - 1
_MARKS = 1 << 20


@dataclass
class Items:
    """A block of items.  ``terms`` are numbers in ``vocabulary``, the sorted hashes of all terms."""

    ids: list
    vocabulary: np.ndarray
    firsts: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray

    def norms(self, weights: np.ndarray) -> np.ndarray:
        """Norm of each item's weights."""
        squares = np.append(0.0, np.cumsum(self.of_terms(weights).astype(np.float64) ** 2))
        return np.sqrt(np.diff(squares[self.firsts]))

    def of_terms(self, weights: np.ndarray) -> np.ndarray:
        """What an occurrence of each item's term counts in its score, repeats included."""
        return weights[self.terms] * self.repeats


def _terms(column: pa.Array) -> Iterator[tuple[int, w.Words]]:
    for first, _, data, bounds in w.text_slices(column):
        yield first, w.split_words(data, bounds, w.ALPHANUMERIC)


def _block(ids: list, hashes: list[np.ndarray]) -> Items:
    vocabulary, terms = np.unique(np.concatenate(hashes), return_inverse=True)
    owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    pairs, repeats = np.unique(owner * max(len(vocabulary), 1) + terms, return_counts=True)
    owner, terms = np.divmod(pairs, max(len(vocabulary), 1))
    return Items(ids, vocabulary, np.searchsorted(owner, np.arange(len(hashes) + 1)), terms, repeats)


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of bounded size, read one after the other."""
    ids, hashes, held = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = [x.hash for _, x in _terms(pa.array([row.text], pa.string()))]
        if held and held + len(words[0]) > BLOCK_TERMS:
            yield _block(ids, hashes)
            ids, hashes, held = [], [], 0
        ids.append(row.item_id)
        hashes += words
        held += len(words[0])
    if ids:
        yield _block(ids, hashes)


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and its ``terms`` of the vocabulary with ``counts``."""
    size = max(len(vocabulary), 1)
    marks = np.zeros(_MARKS, bool)
    marks[vocabulary % np.uint64(_MARKS)] = True

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        totals, found, counts, sizes = [], [], [], []
        for _, words in _terms(batch.column("text")):
            totals.append(words.per_row())
            near = np.flatnonzero(marks[words.hash % np.uint64(_MARKS)])
            place = np.searchsorted(vocabulary, words.hash[near])
            place[place == len(vocabulary)] = 0
            held = vocabulary[place] == words.hash[near] if len(vocabulary) else np.zeros(0, bool)
            pairs, count = np.unique(words.row[near[held]] * size + place[held], return_counts=True)
            found.append(pairs % size)
            counts.append(count)
            sizes.append(np.bincount(pairs // size, minlength=words.rows))
        bounds = pa.array(np.append(0, np.cumsum(np.concatenate([np.zeros(0, int), *sizes]))), pa.int32())
        return {"n": np.concatenate([np.zeros(0, np.int64), *totals]).astype(np.int64)} | {
            name: pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, int), *x]), pa.int32()))
            for name, x in (("terms", found), ("counts", counts))}

    numbers = T.ArrayType(T.IntegerType())
    return batch_columns(docs.select(F.col("doc_id").cast("long"), "text"), compute,
                         {"n": T.LongType(), "terms": numbers, "counts": numbers}, drop=("text",))


def _lists(batch: pa.RecordBatch, *names: str) -> tuple[np.ndarray, ...]:
    """Bounds of the rows' lists in their joined values, and the values of each column."""
    columns = [batch.column(n) for n in names]
    return (np.append(0, np.cumsum(columns[0].value_lengths().to_numpy(zero_copy_only=False))),
            *(c.flatten().to_numpy() for c in columns))


def _document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            seen += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], ["term", "df"])

    sums = vectors.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    found = np.zeros(size, np.int64)
    for term, df in sums.collect():
        found[term] = df
    return found


def _impacts(vectors: DataFrame, documents: int, terms: int) -> DataFrame:
    """Replace ``n`` and ``counts`` by the ``impacts`` of the terms, and add their ``norm``."""

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        bounds, count = _lists(batch, "counts")
        n = batch.column("n").to_numpy()
        length = 100 - 25 + 25 * n * documents // terms
        count = count.astype(np.int64)
        impact = 1_000_000_000 * count // (1000 * count + 12 * np.repeat(length, np.diff(bounds)))
        squares = np.append(0.0, np.cumsum(impact.astype(np.float64) ** 2))
        return {"impacts": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(impact, pa.int32())),
                "norm": np.sqrt(np.diff(squares[bounds]))}

    return batch_columns(vectors, compute, {"impacts": T.ArrayType(T.IntegerType()), "norm": T.DoubleType()},
                         drop=("n", "counts"))


class _Bucket:
    """Vectors of similar norm, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, size: int):
        self.names = batch.column("doc_id").to_numpy()
        self.bounds, self.terms, self.impacts = _lists(batch, "terms", "impacts")
        self.impacts = self.impacts.astype(np.int64)
        self.longest = float(batch.column("norm").to_numpy().max())
        order = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.names)), np.diff(self.bounds))[order]
        self.by_term = self.impacts[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(size + 1))
        self.most = np.zeros(size, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.by_term, self.starts[held])

    def best(self, terms: np.ndarray, weights: np.ndarray, table: np.ndarray, least: int,
             top: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and documents that may be among the ``top`` and score ``least`` or more.

        ``table`` has a zero for each term of the vocabulary, and has so again afterwards.
        """
        reach = weights * self.most[terms]
        order = np.argsort(-reach, kind="stable")
        terms, weights, reach = terms[order], weights[order], reach[order]

        def behind(x: np.ndarray) -> np.ndarray:
            return np.append(np.cumsum(x[::-1])[::-1], 0)

        # One is added for what the root of a sum of squares may be rounded by.
        others = np.minimum(behind(reach), np.sqrt(behind(weights.astype(np.float64) ** 2)) * self.longest + 1)
        telling = int(np.argmax(others < least))
        if not telling:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = self.starts[terms[:telling] + 1] - self.starts[terms[:telling]]
        at = ranges(self.starts[terms[:telling]], sizes)
        known = np.bincount(self.rows[at], self.by_term[at] * np.repeat(weights[:telling], sizes).astype(np.float64),
                            minlength=len(self.names))
        if len(known) > top:
            # What is known of a score is also a lower bound of it.
            least = max(least, np.partition(known, -top)[-top])
        rows = np.flatnonzero(known * (1 + 1e-9) + others[telling] >= least)
        if not len(rows):
            return rows, rows
        table[terms] = weights
        sizes = np.diff(self.bounds)[rows]
        at = ranges(self.bounds[rows], sizes)
        sums = np.append(0, np.cumsum(self.impacts[at] * table[self.terms[at]]))
        table[terms] = 0
        ends = np.cumsum(sizes)
        scores = sums[ends] - sums[ends - sizes]
        return scores, self.names[rows]


def _search(vectors: DataFrame, items: Items, weights: np.ndarray, least: np.ndarray, top: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of the best vectors of each task."""
    item_norms, item_weights = items.norms(weights), items.of_terms(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = least.copy()
        table = np.zeros(len(weights), np.int64)
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = _Bucket(batch, len(weights))
            for k in np.flatnonzero(item_norms * bucket.longest * (1 + 1e-9) >= limit).tolist():
                own = slice(items.firsts[k], items.firsts[k + 1])
                scores, names = bucket.best(items.terms[own], item_weights[own], table, int(limit[k]), top)
                if k in best:
                    scores, names = np.append(best[k][0], scores), np.append(best[k][1], names)
                keep = np.flatnonzero(scores >= limit[k])
                keep = keep[np.lexsort([names[keep], -scores[keep]])[:top]]
                if len(keep):
                    best[k] = scores[keep], names[keep]
                if len(keep) == top:
                    limit[k] = scores[keep[-1]]
        if best:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(list(best), [len(x[0]) for x in best.values()]), pa.int32()),
                 *(pa.array(np.concatenate([x[j] for x in best.values()]), pa.int64()) for j in (1, 0))],
                ["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item int, doc_id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = W.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    spark, size = docs.sparkSession, len(items.vocabulary)
    vectors = written(term_counts(docs, items.vocabulary), "search-terms")
    documents, terms = vectors.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = _document_frequencies(vectors, size)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequencies + 1))).astype(np.int64)
    # Equal vectors are many where documents are copied; the second key spreads them.
    matching = vectors.filter(F.size("terms") > 0).withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    ordered = written(_impacts(matching, documents, max(terms, 1))
                      .repartitionByRange(F.desc("norm"), F.xxhash64("doc_id"))
                      .sortWithinPartitions(F.desc("norm")), "search-vectors")
    bound = (ordered.approxQuantile("norm", [1 - LONGEST], 0.01) or [0.0])[0]
    least = np.ones(len(items.ids), np.int64)
    first = written(_ranked(_search(ordered.filter(F.col("norm") >= bound), items, weights, least, top), top), "search-first")
    for item, score in first.filter(F.col("rank") == top).select("item", "score").collect():
        least[item] = score
    norms = items.norms(weights)
    needed = (least[norms > 0] / norms[norms > 0]).min(initial=np.inf) * (1 - 1e-9)
    others = ordered.filter((F.col("norm") < bound) & (F.col("norm") >= float(needed)))
    ranked = _ranked(first.drop("rank").unionByName(_search(others, items, weights, least, top)), top)
    names = spark.createDataFrame(pa.table({"number": pa.array(range(len(items.ids)), pa.int32()),
                                            "item_id": pa.array(items.ids, pa.int64())}))
    return ranked.join(F.broadcast(names), F.col("item") == F.col("number")).select(
        "item_id", F.col("rank").cast("int").alias("rank"),
        F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) with the highest scores for each of ``items``.

    Terms are runs of ASCII letters and digits and of anything beyond ASCII, with A-Z in lower
    case.  A term weighs more the fewer documents hold it, and counts the more the oftener it
    occurs in a document, with less and less effect, and the shorter the document is.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal scores rank by ``doc_id``,
    a missing one last.  Documents that share no term with an item are never listed, so an item
    may have fewer rows, or none, as those without text have.  Rows of either table that share
    an id are documents or items of their own.
    """
    parts = [_search_block(docs, block, top) for block in item_blocks(items)]
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
