"""A two-level n-gram trie in few bits: Elias-Fano sequences and quantised probabilities."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np

#: Quantised probabilities reach down to ten to the power of minus this.
RANGE = 9.0


def quantise(probability: np.ndarray) -> np.ndarray:
    """Eight-bit codes of probabilities on a logarithmic scale; zero has code 0."""
    with np.errstate(divide="ignore"):
        scaled = np.round((np.log10(probability) + RANGE) * 254 / RANGE)
    return np.where(probability > 0, np.clip(scaled, 0, 254) + 1, 0).astype(np.uint8)


#: The probability that each code stands for.
DEQUANTISED = np.concatenate([[0.0], 10 ** (np.arange(255) * RANGE / 254 - RANGE)])


@dataclass
class EliasFano:
    """A non-decreasing sequence: low bits as they are, high bits as gaps in unary."""

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        span = int(values[-1]) + 1 if n else 1
        width = max(0, (span // max(n, 1)).bit_length() - 1)
        flags = np.zeros((n, width), np.uint8)
        for k in range(width):
            flags[:, k] = (values >> np.uint64(k)) & np.uint64(1)
        high = (values >> np.uint64(width)).astype(np.int64)
        bits = np.zeros(int(high[-1]) + n + 1 if n else 0, np.uint8)
        bits[high + np.arange(n)] = 1
        return cls(n, width, np.packbits(flags.ravel()), np.packbits(bits))

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high))[:self.count] - np.arange(self.count)
        flags = np.unpackbits(self.low, count=self.count * self.width).reshape(self.count, self.width)
        value = high.astype(np.uint64) << np.uint64(self.width)
        for k in range(self.width):
            value |= flags[:, k].astype(np.uint64) << np.uint64(k)
        return value


def mapped(values: np.ndarray) -> np.ndarray:
    """Put an array into an unnamed temporary file and map it, so that memory can be freed."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


@dataclass
class NgramTrie:
    """Words that follow each context.

    The first level holds the contexts and where their successors begin.  The second holds
    the successors, sorted within each context, and the code of each one's probability.
    """

    contexts: EliasFano
    pointers: EliasFano
    successors: np.ndarray
    codes: np.ndarray

    @classmethod
    def build(cls, contexts: np.ndarray, successors: np.ndarray, probability: np.ndarray) -> NgramTrie:
        """Build from distinct pairs sorted by context, then by successor."""
        heads = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]]) if len(contexts) else np.zeros(0, np.int64)
        return cls(EliasFano.encode(contexts[heads]), EliasFano.encode(np.append(heads, len(contexts))),
                   mapped(successors), mapped(quantise(probability)))

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Codes of pairs; 0 for those that the trie lacks."""
        if not self.contexts.count:
            return np.zeros(len(contexts), np.uint8)
        known, bounds = self.contexts.decode(), self.pointers.decode().astype(np.int64)
        at = np.minimum(np.searchsorted(known, contexts), len(known) - 1)
        low, end = bounds[at], bounds[at + 1]
        high = np.where(known[at] == contexts, end, low)
        end = high.copy()
        # Binary search among the successors of each context, for all pairs at once.
        open_pairs = np.flatnonzero(low < high)
        while len(open_pairs):
            middle = (low[open_pairs] + high[open_pairs]) // 2
            below = self.successors[middle] < successors[open_pairs]
            low[open_pairs[below]] = middle[below] + 1
            high[open_pairs[~below]] = middle[~below]
            open_pairs = open_pairs[low[open_pairs] < high[open_pairs]]
        inside = low < end
        found = np.zeros(len(contexts), np.uint8)
        place = low[inside]
        found[inside] = np.where(self.successors[place] == successors[inside], self.codes[place], 0)
        return found
