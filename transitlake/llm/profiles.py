"""Counts that describe the quality of a text, taken over whole texts in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from transitlake.llm import words as w

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE = np.ones(256, bool)
_LINE[ord("\n")] = False


def _sums(flags: np.ndarray) -> np.ndarray:
    """Running totals with a leading zero, so that two of them give a range's total."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _repeats(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its (row, value) occur more than once, and does it occur earlier?"""
    key = w.mix(value ^ w.mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def profile(texts: pa.Array) -> dict[str, np.ndarray]:
    """The five counts of ``COUNT_COLUMNS`` for each text; a null or empty text has zeros.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines with
    a word that equal an earlier line of the same text.  ``n_repeat_words`` counts words
    inside three-word windows that occur at least twice in the text.
    """
    parts: dict[str, list[np.ndarray]] = {c: [np.zeros(0, np.int64)] for c in COUNT_COLUMNS}
    for _, _, data, bounds in w.text_slices(texts):
        found = w.split_words(data, bounds, lower=False)
        n = found.rows
        points = _sums((data & 0xC0) != 0x80)
        symbols = _sums(_SYMBOL[data])
        lines = w.split_words(data, bounds, _LINE, lower=False)
        worded = _sums(w.SPACED[data])
        _, later = _repeats(lines.row, lines.hash)
        later &= worded[lines.end] > worded[lines.start]
        row, value = w.shingle_hashes(found, 3)
        # A text of one or two words has a single window, which cannot repeat.
        first = found.firsts()[:-1][row]
        rank = np.arange(len(row)) - np.searchsorted(row, row) if len(row) else row
        long_enough = found.per_row()[row] >= 3
        twice, _ = _repeats(row, value)
        at = (first + rank)[twice & long_enough]
        covered = np.zeros(len(found.row) + 3, bool)
        for k in range(3):
            covered[at + k] = True
        repeated = found.row[covered[:len(found.row)]]
        parts["n_words"].append(found.per_row())
        parts["word_chars"].append(np.bincount(
            found.row, points[found.end] - points[found.start], n).astype(np.int64))
        parts["n_symbols"].append(symbols[bounds[1:]] - symbols[bounds[:-1]])
        parts["n_dup_lines"].append(np.bincount(lines.row[later], minlength=n))
        parts["n_repeat_words"].append(np.bincount(repeated, minlength=n))
    return {c: np.concatenate(v).astype(np.int64) for c, v in parts.items()}
