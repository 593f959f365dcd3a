"""Pack token ids of documents into training sequences by harmonic classes.

A sequence holds ``capacity`` tokens.  A piece belongs to class ``k`` if ``k`` of its length fit
into a sequence and ``k + 1`` don't, and a sequence of class ``k`` takes any ``k`` pieces of the
class.  Which pieces meet needs no search and no knowledge of other workers: each packs the
documents it reads, and no row moves.

Left as they are, documents would leave much of a sequence empty, as lengths of just over half
a sequence do.  Documents may be cut, so a length is first taken apart into pieces that nearly
fill their share of a sequence.  ``best_cuts`` weighs the padding saved against the number of cuts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm import columns
from transitlake.llm.tokens import text_encoder

CAPACITY = 2048
#: A cut has to save more padding than this, in tokens.
CUT_COST = 16
#: Characters of the texts that are packed at once.
TEXT_CHARS = 1_000_000

SEQUENCES = ("sequence_id long, n_tokens int, token_ids binary, pieces array<struct<"
             "doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>")
#: Sequence numbers of one task; those of the next task follow.
_PER_TASK = 1 << 36


@functools.cache
def best_cuts(capacity: int = CAPACITY, cut_cost: int = CUT_COST) -> np.ndarray:
    """For each length up to ``capacity``, the length of the first piece to cut from it.

    A piece of length ``n`` costs ``cut_cost`` and what its share of a sequence, one ``k``-th of
    the capacity, is longer than ``n``.  The table gives the cheapest way for every length.
    """
    def padding(n: np.ndarray | int) -> np.ndarray | float:
        return capacity / (capacity // n) - n

    shares = np.unique(capacity // np.arange(2, capacity + 1))
    spare = padding(shares)
    cost, first = np.zeros(capacity + 1), np.arange(capacity + 1)
    for n in range(1, capacity + 1):
        cost[n] = cut_cost + padding(n)
        smaller = int(np.searchsorted(shares, n))
        if smaller:
            cut = cut_cost + spare[:smaller] + cost[n - shares[:smaller]]
            if cut.min() < cost[n]:
                cost[n], first[n] = cut.min(), shares[cut.argmin()]
    return first


def cut_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each length into pieces: number of the length, start and length of each piece."""
    whole, rest = np.divmod(lengths, capacity)
    owner = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    owners, starts, sizes = [owner], [start], [np.full(len(owner), capacity)]
    first, at, left = best_cuts(capacity), whole * capacity, np.flatnonzero(rest)
    while len(left):
        size = first[rest[left]]
        owners.append(left)
        starts.append(at[left])
        sizes.append(size)
        at[left] += size
        rest[left] -= size
        left = left[rest[left] > 0]
    return np.concatenate(owners), np.concatenate(starts), np.concatenate(sizes)


def _unpadded(total: int, capacity: int) -> list[int]:
    """Lengths of sequences that hold ``total`` tokens without padding: whole ones, then powers of two."""
    tail = total % capacity
    return [capacity] * (total // capacity) + [1 << k for k in reversed(range(tail.bit_length())) if tail >> k & 1]


class _Packer:
    """Pieces that wait for others of their class, and the sequences made so far."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        #: Columns: document, null document, start, length, tokens of the document.
        self.held = np.zeros((0, 5), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _sequences(self, pieces: np.ndarray, places: np.ndarray, ids: np.ndarray,
                   sequence: np.ndarray) -> pa.RecordBatch:
        """Pieces in the order of their sequence, which are numbered from 0, as rows."""
        length = pieces[:, 3]
        ends = np.cumsum(length)
        firsts = np.flatnonzero(np.diff(sequence, prepend=-1))
        begins = (ends - length)[firsts]
        bounds = np.append(begins, ends[-1])
        tokens = ids[columns.ranges(places, length)].astype("<u4")
        offset = ends - length - begins[sequence]
        documents = pa.array(pieces[:, 0], pa.int64(), mask=pieces[:, 1].astype(bool))
        structs = pa.StructArray.from_arrays(
            [documents, *(pa.array(x) for x in (pieces[:, 2], length, offset, pieces[:, 4]))],
            ["doc_id", "start", "length", "offset", "doc_tokens"])
        numbers = self.next_id + np.arange(len(firsts))
        self.next_id += len(firsts)
        blobs = pa.Array.from_buffers(pa.binary(), len(firsts), [
            None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(tokens)])
        lists = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(pieces)), pa.int32()), structs)
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(np.diff(bounds), pa.int32()), blobs, lists],
            ["sequence_id", "n_tokens", "token_ids", "pieces"])

    def add(self, names: np.ndarray, missing: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take documents whose ids lie one behind the other; yields the sequences that are full."""
        owner, start, length = cut_lengths(counts, self.capacity)
        places = len(self.ids) + (np.cumsum(counts) - counts)[owner] + start
        new = np.stack([names[owner], missing[owner], start, length, counts[owner]], axis=1)
        pieces = np.concatenate([self.held, new])
        places = np.concatenate([np.cumsum(self.held[:, 3]) - self.held[:, 3], places])
        ids = np.concatenate([self.ids, ids])
        kind = self.capacity // pieces[:, 3]
        order = np.argsort(kind, kind="stable")
        pieces, places, kind = pieces[order], places[order], kind[order]
        firsts = np.flatnonzero(np.diff(kind, prepend=0))
        sizes = np.diff(np.append(firsts, len(kind)))
        rank = np.arange(len(kind)) - np.repeat(firsts, sizes)
        bins = sizes // kind[firsts]
        full = rank < np.repeat(bins * kind[firsts], sizes)
        sequence = np.repeat(np.cumsum(bins) - bins, sizes) + rank // kind
        if full.any():
            yield self._sequences(pieces[full], places[full], ids, sequence[full])
        self.held = pieces[~full]
        self.ids = ids[columns.ranges(places[~full], self.held[:, 3])]

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Join the pieces that are left and cut them where a sequence ends."""
        if not len(self.held):
            return
        begins = np.cumsum(self.held[:, 3]) - self.held[:, 3]
        sizes = np.array(_unpadded(len(self.ids), self.capacity))
        edges = np.cumsum(sizes) - sizes
        places = np.union1d(begins, edges)
        owner = np.searchsorted(begins, places, "right") - 1
        pieces = self.held[owner]
        pieces[:, 2] += places - begins[owner]
        pieces[:, 3] = np.diff(np.append(places, len(self.ids)))
        yield self._sequences(pieces, places, self.ids, np.searchsorted(edges, places, "right") - 1)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  ``end_id`` is appended to
    every document, so null and empty texts are documents of one token.  Rows that share a
    ``doc_id``, or have none, are packed as documents of their own.

    Returns one row per sequence: ``sequence_id`` (unique, with gaps), ``n_tokens``, ``token_ids``
    (little-endian, 4 bytes each) and ``pieces``, which names the document of each stretch, its
    place there (``start``) and here (``offset``).  Sequences shorter than ``capacity`` are to be
    padded.  Those in which a task puts what it has left at its end are full or have a power of two of tokens.
    """
    columns.use_small_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        packer = _Packer(capacity, TaskContext.get().partitionId() * _PER_TASK)
        for batch in batches:
            texts, names = batch.column("text"), batch.column("doc_id")
            missing = np.asarray(names.is_null())
            names = np.asarray(names.fill_null(0))
            for rows, counts, ids in encoder.encode_parts(texts, TEXT_CHARS):
                ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
                yield from packer.add(names[rows], missing[rows], counts + 1, ids)
        yield from packer.rest()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SEQUENCES)
