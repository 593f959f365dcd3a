"""Exact tokenisation that encodes each distinct piece of text once.

Byte-level tokenizers cut a text before they merge bytes, and never merge across a cut.
A single space always starts a new piece, so a text may be taken apart at its spaces and
the pieces looked up.  Where a space touches other white space, the cuts depend on the
whole run, and the library encodes the whole text.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitlake.llm.columns import ranges

#: Bytes of pieces that a worker remembers; later ones are encoded anew when they return.
REMEMBERED = 40_000_000
#: What a piece takes besides its characters: its ids and its place in a hash table.
_PIECE_BYTES = 80
#: New words that are encoded as one text.
WORDS_AT_ONCE = 100
#: Characters that the library encodes at once; it takes some hundred bytes for a token meanwhile.
CHARS_AT_ONCE = 200_000
#: Characters whose pieces are looked up at once.  Each time all remembered pieces are gone through.
TEXT_CHARS = 4_000_000
#: Pieces whose ids are looked up at once: each id takes some dozen bytes meanwhile.
PIECES_AT_ONCE = 100_000


def row_parts(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Rows in stretches that each end with the row that brings them to a total size of ``most``."""
    ends, low = np.cumsum(sizes), 0
    while low < len(ends):
        high = int(np.searchsorted(ends, ends[low] - sizes[low] + most)) + 1
        yield slice(low, min(high, len(ends)))
        low = high


class _Pieces:
    """The pieces seen so far, with the token ids of each."""

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], after_space: bool):
        self.encode, self.after_space = encode, after_space
        #: Of the first pieces, which are remembered.
        self.known, self.held = pa.array([], pa.large_string()), 0
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)
        self.odd = np.zeros(0, bool)

    def numbers(self, pieces: pa.Array) -> np.ndarray:
        """Number of each piece, good until the next call."""
        count = len(self.known)
        self.lengths, self.odd = self.lengths[:count], self.odd[:count]
        self.ids = self.ids[:self.lengths.sum()]
        # Distinct values are numbered as they first occur, so known pieces keep their numbers.
        found = pa.concat_arrays([self.known, pieces]).dictionary_encode()
        fresh = found.dictionary.slice(count)
        if len(fresh):
            odd = np.zeros(len(fresh), bool)
            if self.after_space:
                odd = pc.or_(pc.equal(fresh, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(fresh, 0, 1))
                             ).to_numpy(zero_copy_only=False)
            # Texts with odd pieces are encoded as a whole, so these need no ids of their own.
            lengths = np.zeros(len(fresh), np.int64)
            lengths[~odd], ids = self.encode(fresh.filter(pa.array(~odd)))
            self.ids = np.concatenate([self.ids, ids])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.odd = np.concatenate([self.odd, odd])
            sizes = self.held + np.cumsum(pc.binary_length(fresh).to_numpy() + _PIECE_BYTES)
            kept = int(np.searchsorted(sizes, REMEMBERED, "right"))
            if kept:
                self.known, self.held = pa.concat_arrays([self.known, fresh.slice(0, kept)]), int(sizes[kept - 1])
        return found.indices.to_numpy()[count:]


class TextEncoder:
    """Token ids of texts as the tokenizers library gives them for a tokenizer file.

    No begin, end or other special tokens are added, nothing is cut short or padded, and
    special strings inside texts are handled as the library does by default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        cutter = config.get("pre_tokenizer") or {}
        self.splits_at_spaces = (
            config.get("normalizer") is None and cutter.get("type") == "ByteLevel"
            and cutter.get("use_regex", True) and not cutter.get("add_prefix_space", True)
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in config["added_tokens"]))
        # Byte-level tokens write a space as this letter.
        spaced = [i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]
        self.begins_word = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.begins_word[spaced] = True
        self.first, self.later = _Pieces(self._encode_apart, False), _Pieces(self._encode_words, True)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_apart(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and all ids one behind the other."""
        lengths, ids = [], [np.zeros(0, np.uint32)]
        for rows in row_parts(pc.utf8_length(texts).to_numpy(), CHARS_AT_ONCE):
            got = self._encode(texts[rows].to_pylist())
            lengths += [len(x) for x in got]
            ids.append(np.fromiter(itertools.chain.from_iterable(got), np.uint32))
        return np.array(lengths, np.int64), np.concatenate(ids)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that follow a single space; none may be empty or begin with white space.

        Many words are encoded as one text, which takes less time than one by one.  Each begins
        at the only one of its tokens that begins with a space.
        """
        edges = pa.array(np.append(np.arange(0, len(words), WORDS_AT_ONCE), len(words)), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(edges, words), pa.scalar(" ", words.type))
        _, ids = self._encode_apart(_after_space(texts))
        starts = np.flatnonzero(self.begins_word[ids])
        if len(starts) != len(words):  # a vocabulary without a token for the space
            return self._encode_apart(_after_space(words))
        return np.diff(starts, append=len(ids)), ids

    def encode(self, texts: pa.Array | list[str | None], with_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and all ids one behind the other (or none).

        A null text counts as empty.  Many texts at once take less time.
        """
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list)
                             else texts.cast(pa.large_string()), "")
        if not self.splits_at_spaces:
            counts, ids = self._encode_apart(texts)
            return counts, ids if with_ids else np.zeros(0, np.uint32)
        found = [self._encode_pieces(texts[rows], with_ids)
                 for rows in row_parts(pc.utf8_length(texts).to_numpy(), TEXT_CHARS)]
        return (np.concatenate([np.zeros(0, np.int64), *(counts for counts, _ in found)]),
                np.concatenate([np.zeros(0, np.uint32), *(ids for _, ids in found)]))

    def _encode_pieces(self, texts: pa.Array, with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts that may be taken apart at their spaces."""
        split = pc.split_pattern(texts, " ")
        pieces, edges = split.flatten(), split.offsets.to_numpy()
        is_head = np.zeros(len(pieces), bool)
        is_head[edges[:-1]] = True
        numbers = np.zeros(len(pieces), np.int64)
        numbers[is_head] = self.first.numbers(pieces.filter(pa.array(is_head)))
        numbers[~is_head] = self.later.numbers(pieces.filter(pa.array(~is_head))) + len(self.first.lengths)
        lengths, odd = (np.concatenate([getattr(p, name) for p in (self.first, self.later)]) for name in ("lengths", "odd"))
        sums = np.concatenate([[0], np.cumsum(lengths[numbers])])
        counts = np.diff(sums[edges])
        whole = np.unique(np.searchsorted(edges, np.flatnonzero(odd[numbers]), "right") - 1)
        whole_counts, whole_ids = self._encode_apart(texts.take(pa.array(whole)))
        ids = np.zeros(0, np.uint32)
        if with_ids:
            ids = _gather(np.concatenate([self.first.ids, self.later.ids]), lengths, numbers)
        if with_ids and len(whole):
            per_text = np.split(ids, sums[edges[1:-1]])
            for i, found in zip(whole.tolist(), np.split(whole_ids, np.cumsum(whole_counts)[:-1])):
                per_text[i] = found
            ids = np.concatenate(per_text)
        counts[whole] = whole_counts
        return counts, ids

    def encode_parts(self, texts: pa.Array, chars: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """The same for stretches of rows that each end with the text that brings them to so many characters."""
        counts, ids = self.encode(texts)
        ends = np.concatenate([[0], np.cumsum(counts)])
        for rows in row_parts(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(), chars):
            yield rows, counts[rows], ids[ends[rows.start]:ends[rows.stop]]


def _after_space(texts: pa.Array) -> pa.Array:
    """The texts with a space in front."""
    return pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))


def _gather(ids: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The ids of numbered pieces, one behind the other."""
    starts, parts = np.cumsum(lengths) - lengths, [np.zeros(0, np.uint32)]
    for low in range(0, len(numbers), PIECES_AT_ONCE):
        part = numbers[low:low + PIECES_AT_ONCE]
        parts.append(ids[ranges(starts[part], lengths[part])])
    return np.concatenate(parts)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, kept for the life of the worker."""
    return TextEncoder(path)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
