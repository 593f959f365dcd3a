"""Rewrite documents so that a language model learns to fill in their middle.

A text is cut twice between units and its parts change places: the middle comes last, so a
model that reads from left to right has seen both sides of the gap before it.  A unit is a run
of ASCII letters or any other single character, so no English word is torn apart.

Cuts are places in a count of units, and texts are bytes.  Each text is divided into blocks of
``BLOCK`` bytes, and a Fenwick tree holds how many units and characters begin in them.  One walk
down the tree finds the block of a cut and the number of characters before it, and only that
block is then looked at.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, types as T
from pyspark.sql import functions as F

from transitlake.llm import words as w
from transitlake.llm.columns import batch_columns

BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that are rewritten, and of those that show the suffix before the prefix.
REWRITTEN = 90
SUFFIX_FIRST = 20
SEED = 1

_LETTERS = np.zeros(256, bool)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1] = True


class BlockCounts:
    """Units and characters of one text, by blocks, under a Fenwick tree.

    ``units`` and ``characters`` mark the bytes at which one begins.  Node ``i`` of the tree
    holds the sums of as many blocks up to block ``i`` as the lowest bit of ``i`` says.
    """

    def __init__(self, units: np.ndarray, characters: np.ndarray):
        self.units, self.characters = units, characters
        starts = np.arange(0, len(units), BLOCK)
        self.tree = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            for column, marks in enumerate((units, characters)):
                self.tree[1:, column] = np.add.reduceat(marks.view(np.uint8), starts, dtype=np.int64)
        step = 1
        while 2 * step < len(self.tree):
            upper = self.tree[2 * step::2 * step]
            upper += self.tree[step::2 * step][:len(upper)]
            step *= 2

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters that lie before the cut behind so many units."""
        block = characters = 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step, 0] <= units:
                block += step
                units -= int(self.tree[block, 0])
                characters += int(self.tree[block, 1])
            step //= 2
        start = block * BLOCK
        if start >= len(self.units):
            return len(self.units), characters
        place = start + int(np.flatnonzero(self.units[start:start + BLOCK])[units])
        return place, characters + int(np.count_nonzero(self.characters[start:place]))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def infill(docs: DataFrame, rewritten: int = REWRITTEN, suffix_first: int = SUFFIX_FIRST,
           seed: int = SEED) -> DataFrame:
    """Rewrite ``docs`` (``doc_id``, ``text``; other columns are left out) for infilling.

    Returns one row per row: ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``, the new text.  Form ``psm`` puts the prefix first, ``spm``
    the suffix.  Texts that stay as they are have form ``plain`` and no part lengths: empty and
    null ones, those that contain one of the three marks, and a share drawn at random.  Draws
    follow from ``seed`` and ``doc_id``, so rows that share an id are cut by the same numbers.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        ids, done = batch.column("doc_id").to_pylist(), []
        for first, _, data, bounds in w.text_slices(batch.column("text")):
            letters, characters = _LETTERS[data], (data & 0xC0) != 0x80
            units = characters.copy()
            units[1:] &= ~(letters[1:] & letters[:-1])
            units[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
            for k, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                text = data[low:high].tobytes()
                counts = BlockCounts(units[low:high], characters[low:high])
                n = int(np.count_nonzero(counts.units))
                one, two, change, order = _draws(seed, ids[first + k])
                if not text or any(m in text for m in marks) or change % 100 >= rewritten:
                    done.append((n, "plain", None, None, text))
                    continue
                cuts = sorted((one % (n + 1), two % (n + 1)))
                (a, before), (b, until) = (counts.cut(c) for c in cuts)
                prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
                form = "spm" if order % 100 < suffix_first else "psm"
                sides = suffix + prefix if form == "spm" else prefix + suffix
                done.append((n, form, before, until - before, sides + middle))
        n, form, prefix_chars, middle_chars, output = zip(*done) if done else [()] * 5
        return {"n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(prefix_chars, pa.int64()),
                "middle_chars": pa.array(middle_chars, pa.int64()), "output": pa.array(output, pa.string())}

    long = T.LongType()
    return batch_columns(docs.select("doc_id", "text"), compute, {
        "n": long, "form": T.StringType(), "prefix_chars": long, "middle_chars": long,
        "output": T.StringType()}, drop=("text",))


def original_text(form: Column, output: Column) -> Column:
    """The text that ``infill`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
