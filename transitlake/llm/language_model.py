"""Score texts with a bigram language model whose trie is spread over the cluster.

The model of a large corpus fits no single worker, and every text needs all of it.  Texts are
therefore gathered into chunks, and the model is cut into shards by hash:

1. Each chunk numbers its distinct words and keeps its texts as numbers.
2. It asks each shard for the words and word pairs that it holds, once for each distinct one,
   and adds how often they occur in its training texts.
3. Each shard adds up the counts, builds its part of the trie and looks up every question.
4. Each chunk gets the answers back and adds up the scores of its texts.

A context that is very frequent has its successors in all shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm import words as w
from transitlake.llm.columns import free_memory, map_batches, written
from transitlake.llm.ngram_trie import DEQUANTISED, NgramTrie
from transitlake.llm.token_blocks import pack_ids, unpack_ids

#: One in so many documents is held out of training.
HOLD_OUT = 10
#: Added to the count of every word, known or not.
PRIOR = 0.1
#: Weight of the single-word probability in that of a pair, in occurrences of the context.
BACKING = 20.0
CHUNK_TOKENS = 2_000_000
SHARD_TOKENS = 3_000_000
#: Contexts with more than this share of all tokens are split over the shards.
FREQUENT = 1e-4

#: The end of a text is a token, and also the context of the first word.
_END = np.uint64(0x5BF0A8B1457695CD)

CHUNKS = ("chunk string, doc_ids array<long>, doc_tokens array<long>, held_out array<boolean>, "
          "words binary, counts binary, starts binary, ids binary, train_tokens long, tokens long")
REQUESTS = ("shard int, chunk string, words binary, counts binary, contexts binary, sizes binary, "
            "successors binary, pair_counts binary")
ANSWERS = "chunk string, shard int, totals binary, codes binary, vocabulary long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def _batch(schema: str, *columns: list) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(),
             "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<boolean>": pa.list_(pa.bool_())}
    fields = [f.strip().split(" ") for f in schema.split(",")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _numbers(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, kind)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, and the number of each value among them.

    ``np.unique`` does the same in twice the memory.
    """
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    numbers = np.empty(len(values), np.uint32)
    numbers[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return values[new], numbers


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts in chunks of limited size, as numbers of the chunk's distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        held: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        total = 0

        def packed() -> pa.RecordBatch:
            counts = np.concatenate(sizes)
            out = np.array([zlib.crc32(b"" if n is None else str(n).encode()) % HOLD_OUT == 0 for n in names])
            hashes = np.concatenate(held)
            held.clear()
            distinct, ids = _numbered(hashes)
            train = np.bincount(ids[~np.repeat(out, counts)], minlength=len(distinct))
            blocks, starts = pack_ids(ids)
            return _batch(CHUNKS, [f"{task}-{made}"], [names], [counts], [out], [distinct.tobytes()],
                          [train.astype(np.uint32).tobytes()], [starts.tobytes()], [blocks],
                          [int(train.sum())], [len(ids)])

        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for low, end, data, bounds in w.text_slices(batch.column("text")):
                found = w.split_words(data, bounds)
                held.append(np.insert(found.hash, found.firsts()[1:], _END))
                sizes.append(found.per_row() + 1)
                names += ids[low:end]
                total += len(held[-1])
                if total >= CHUNK_TOKENS:
                    yield packed()
                    made, names, held, sizes, total = made + 1, [], [], [], 0
        if names:
            yield packed()

    return map_batches(docs.select("doc_id", "text"), run, CHUNKS)


def _frequent(chunks: DataFrame, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Words above the share ``FREQUENT`` of the training tokens, sorted, with their counts."""

    def counted(chosen: np.ndarray | None) -> dict[int, int]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    words, counts = _numbers(row["words"], np.uint64), _numbers(row["counts"], np.uint32)
                    use = counts > FREQUENT * row["train_tokens"] if chosen is None else np.isin(words, chosen)
                    yield _batch("word long, count long", words[use].view(np.int64), counts[use].astype(np.int64))

        found = (map_batches(chunks.select("words", "counts", "train_tokens"), run, "word long, count long")
                 .groupBy("word").agg(F.sum("count").alias("count"))
                 .filter(F.col("count") > (FREQUENT * tokens if chosen is None else 0)).toArrow())
        return found["word"].to_numpy().view(np.uint64), found["count"].to_numpy()

    # A word above the share in all texts is above it in some chunk, where it is noticed.
    noticed, _ = counted(None)
    words, counts = counted(noticed)
    order = np.argsort(words)
    return words[order], counts[order]


def _pairs(ids: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a chunk as word numbers (context, successor), and the pair of each token."""
    keys = np.roll(ids, 1).astype(np.uint64)
    keys[np.cumsum(sizes) - sizes] = np.searchsorted(words, _END)
    keys <<= np.uint64(32)
    keys |= ids
    keys, pair = _numbered(keys)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), pair


def _shards(words: np.ndarray, context: np.ndarray, successor: np.ndarray, frequent: np.ndarray,
            shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each word and of each pair."""
    own = w.mix(words)
    of_pair = own[context]
    split = np.isin(words, frequent)[context]
    of_pair[split] = w.mix(of_pair[split] ^ words[successor[split]])
    return ((own % np.uint64(shards)).astype(np.uint16 if shards < 65536 else np.uint32),
            (of_pair % np.uint64(shards)).astype(np.uint16 if shards < 65536 else np.uint32))


def _requests(chunks: DataFrame, frequent: np.ndarray, shards: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = _numbers(row["words"], np.uint64), _numbers(row["counts"], np.uint32)
                sizes = np.array(row["doc_tokens"], np.int64)
                ids = unpack_ids(row["ids"], _numbers(row["starts"], np.int64), row["tokens"])
                context, successor, pair = _pairs(ids, sizes, words)
                train = ~np.repeat(np.array(row["held_out"], bool), sizes)
                pair_counts = np.bincount(pair[train], minlength=len(context)).astype(np.uint32)
                of_word, of_pair = _shards(words, context, successor, frequent, shards)
                word_order, pair_order = np.argsort(of_word, kind="stable"), np.argsort(of_pair, kind="stable")
                word_ends = np.searchsorted(of_word[word_order], np.arange(shards + 1))
                pair_ends = np.searchsorted(of_pair[pair_order], np.arange(shards + 1))
                short = (words >> np.uint64(32)).astype(np.uint32)
                for k in range(shards):
                    mine = word_order[word_ends[k]:word_ends[k + 1]]
                    pairs = pair_order[pair_ends[k]:pair_ends[k + 1]]
                    heads = np.flatnonzero(np.diff(context[pairs], prepend=-1))
                    yield _batch(REQUESTS, [k], [row["chunk"]], [words[mine].tobytes()], [counts[mine].tobytes()],
                                 [words[context[pairs[heads]]].tobytes()],
                                 [np.diff(heads, append=len(pairs)).astype(np.uint32).tobytes()],
                                 [short[successor[pairs]].tobytes()], [pair_counts[pairs].tobytes()])

    return map_batches(chunks.select(
        "chunk", "doc_tokens", "held_out", "words", "counts", "starts", "ids", "tokens"), run, REQUESTS)


def _added(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``keys``, sorted by the first and then the others, with their total counts."""
    order = np.lexsort(keys[::-1])
    keys, counts = [k[order] for k in keys], counts[order]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    heads = np.flatnonzero(new)
    return [k[heads] for k in keys], np.add.reduceat(counts, heads) if len(heads) else counts


def _answer(requests: pa.Table, frequent: np.ndarray, frequent_counts: np.ndarray) -> pa.Table:
    """Build one shard of the model from all requests and answer them."""

    def column(name: str, kind: type) -> list[np.ndarray]:
        return [_numbers(x, kind) for x in requests[name].to_pylist()]

    words, counts = column("words", np.uint64), column("counts", np.uint32)
    (known,), totals = _added([np.concatenate(words)], np.concatenate(counts).astype(np.int64))
    contexts = [np.repeat(c, n) for c, n in zip(column("contexts", np.uint64), column("sizes", np.uint32))]
    successors = column("successors", np.uint32)
    (context, successor), seen = _added([np.concatenate(contexts), np.concatenate(successors)],
                                        np.concatenate(column("pair_counts", np.uint32)).astype(np.int64))
    context, successor, seen = context[seen > 0], successor[seen > 0], seen[seen > 0]
    # A context occurs as often as the word itself, which this shard or the list of frequent words knows.
    everyone = np.concatenate([known, frequent])
    order = np.argsort(everyone, kind="stable")
    occurs = np.concatenate([totals, frequent_counts])[order][np.searchsorted(everyone[order], context)]
    trie = NgramTrie.build(context, successor, seen / (occurs + BACKING))
    codes = trie.find(np.concatenate(contexts), np.concatenate(successors))
    ends = np.cumsum([len(s) for s in successors])
    return pa.Table.from_batches([_batch(
        ANSWERS, requests["chunk"].to_pylist(), requests["shard"].to_pylist(),
        [totals[np.searchsorted(known, x)].tobytes() for x in words],
        [c.tobytes() for c in np.split(codes, ends[:-1])],
        [int((totals > 0).sum())] + [0] * (len(words) - 1))])


def _score(chunk: pa.Table, answers: pa.Table, frequent: np.ndarray, shards: int, tokens: int,
           vocabulary: int) -> pa.Table:
    """Add up the scores of a chunk's texts."""
    row = chunk.to_pylist()[0]
    words, sizes = _numbers(row["words"], np.uint64), np.array(row["doc_tokens"], np.int64)
    ids = unpack_ids(row["ids"], _numbers(row["starts"], np.int64), row["tokens"])
    context, successor, pair = _pairs(ids, sizes, words)
    of_word, of_pair = _shards(words, context, successor, frequent, shards)
    ordered = answers.sort_by("shard")
    totals, codes = np.zeros(len(words), np.int64), np.zeros(len(context), np.uint8)
    totals[np.argsort(of_word, kind="stable")] = np.concatenate(
        [_numbers(x, np.int64) for x in ordered["totals"].to_pylist()])
    codes[np.argsort(of_pair, kind="stable")] = np.concatenate(
        [_numbers(x, np.uint8) for x in ordered["codes"].to_pylist()])
    single = (totals + PRIOR) / (tokens + PRIOR * (vocabulary + 1))
    after = DEQUANTISED[codes] + BACKING / (totals[context] + BACKING) * single[successor]
    doc = np.repeat(np.arange(len(sizes)), sizes)

    def summed(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values, len(sizes))

    return pa.Table.from_batches([_batch(
        SCORES, row["doc_ids"], row["held_out"], sizes, summed(totals[ids] > 0).astype(np.int64),
        summed(np.log10(single)[ids]), summed(np.log10(after)[pair]))])


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on most documents and score all of them.

    ``docs`` needs ``doc_id`` and ``text``.  Tokens are words between ASCII white space, with A-Z
    in lower case, and one end for each text; a null text has only that.  Documents are held out
    by the CRC-32 of their id as text, of an empty text for a null id.

    Returns one row per row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (log10 probability by single words) and
    ``score`` (by the model).  The probability of a word after another is that of the pair,
    backed by that of the word with a weight of ``BACKING`` occurrences; those of all words,
    unknown ones together, add up to one but for rounding.  If nothing is left for training,
    every token is unknown.
    """
    def answer(requests: pa.Table) -> pa.Table:
        found = _answer(requests, frequent, counts)
        free_memory()
        return found

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        scores = _score(chunk, found, frequent, shards, train, vocabulary)
        free_memory()
        return scores

    chunks = written(_chunks(docs), "model-chunks")
    train, every = chunks.agg(F.coalesce(F.sum("train_tokens"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    shards = max(1, -(-every // SHARD_TOKENS))
    frequent, counts = _frequent(chunks, train)
    answers = written(
        _requests(chunks, frequent, shards).groupBy("shard").applyInArrow(answer, ANSWERS), "model-answers")
    vocabulary = answers.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    texts = chunks.select("chunk", "doc_ids", "doc_tokens", "held_out", "words", "starts", "ids", "tokens")
    scored = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train).cast("long").alias("train_tokens"),
                         "base_score", "score")
