"""URL rules and exact block lists held in cascades of Bloom filters.

A Bloom filter answers "listed" for some keys that are not.  If all keys that will ever be
asked are known, these errors can be listed in a second filter, its errors in a third, and
so on until none is left.  The cascade then answers exactly for every key of that universe,
takes a few bits for each listed key, and needs no join.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from pyspark.sql import functions as F

from transitlake.llm.columns import batch_columns, free_name, written
from transitlake.llm.words import mix

#: Workers hold one cascade at a time; longer lists are split into several by hash.
KEYS_PER_CASCADE = 20_000_000


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(rows: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of ``url``; both are empty without ``://``."""
    begin = F.instr("url", "://")
    rest = F.when(begin > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return rows.withColumns({
        "host": F.translate(host, upper, upper.lower()),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def fitting_rule(rules: list[Rule], value: str) -> F.Column:
    """``name`` or ``allow`` of the longest rule that fits ``host`` and ``path``, else null."""
    found = None
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        result = F.lit(getattr(rule, value))
        found = F.when(fits, result) if found is None else found.when(fits, result)
    return found if found is not None else F.lit(None)


@dataclass
class Cascade:
    """Bit arrays and numbers of hashes of the levels; the first one holds the listed keys."""

    levels: list[tuple[np.ndarray, int]]

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys with these two hashes are listed."""
        result = np.zeros(len(first), bool)
        asked = np.arange(len(first))
        for depth, (bits, hashes) in enumerate(self.levels):
            inside = _inside(bits, hashes, depth, first[asked], second[asked])
            # Who stops here was right one level up.
            result[asked[~inside]] = depth % 2 == 1
            asked = asked[inside]
        result[asked] = len(self.levels) % 2 == 1
        return result


def _places(size: int, hashes: int, depth: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    start = mix(first + np.uint64(depth))
    step = mix(second ^ np.uint64(depth)) | np.uint64(1)
    return (start[:, None] + step[:, None] * np.arange(hashes, dtype=np.uint64)) % np.uint64(size)


def _inside(bits: np.ndarray, hashes: int, depth: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    at = _places(8 * len(bits), hashes, depth, first, second)
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("first", "second"))


def _level(keys: DataFrame, count: int, others: int, depth: int) -> tuple[np.ndarray, int]:
    """A Bloom filter of ``keys``, made by all workers and merged by bitwise or."""
    error = min(0.5, count / (math.sqrt(2) * others)) if depth == 0 and others else 0.5
    hashes = max(1, round(-math.log2(error)))
    size = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))

    def words(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        at = _places(size, hashes, depth, *_hashes(batch))
        return {"at": pa.array(list(at.view(np.int64)), pa.list_(pa.int64()))}

    at = batch_columns(keys.select("first", "second"), words, {"at": T.ArrayType(T.LongType())},
                       drop=("first", "second")).select(F.explode("at").alias("at"))
    merged = (at.groupBy(F.shiftright("at", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(size // 64, np.int64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bits.view(np.uint8), hashes


def build_cascade(universe: DataFrame) -> Cascade:
    """Encode which keys are listed; ``universe`` has each key's ``first``, ``second``, ``listed``.

    ``first`` and ``second`` are independent 64-bit hashes of the key.
    """
    inside, outside = universe.filter("listed"), universe.filter("not listed")
    levels: list[tuple[np.ndarray, int]] = []
    count, others = inside.count(), outside.count()
    while count:
        bits, hashes = _level(inside, count, others, len(levels))
        shared = universe.sparkSession.sparkContext.broadcast(bits)

        def passes(batch: pa.RecordBatch, shared=shared, hashes=hashes, depth=len(levels)) -> dict[str, np.ndarray]:
            return {"wrong": _inside(shared.value, hashes, depth, *_hashes(batch))}

        levels.append((bits, hashes))
        wrong = batch_columns(outside, passes, {"wrong": T.BooleanType()}).filter("wrong").drop("wrong")
        inside, outside = written(wrong, "cascade-keys"), inside
        count, others = inside.count(), count
    return Cascade(levels)


def judge_urls(pages: DataFrame, rules: list[Rule], listed: F.Column) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest rule that fits decides.  Where none fits, the verdict is ``block`` if the host
    is on the block list, else ``allow``.  ``listed`` tells from ``host`` whether a host is on
    the list; it is asked once for each host, and rows ask the cascade.  A null or odd url has
    an empty host, which is a host like others.  Columns named like an added one are replaced.
    """
    parsed = with_host_and_path(pages)
    hashes = {"first": F.xxhash64(F.lit(1), "host"), "second": F.xxhash64(F.lit(2), "host")}
    universe = written(parsed.select("host").distinct().select(
        *[c.alias(n) for n, c in hashes.items()], F.coalesce(listed, F.lit(False)).alias("listed")), "url-keys")
    parts = max(1, -(-universe.filter("listed").count() // KEYS_PER_CASCADE))
    key, answer = free_name(parsed, "url_key"), free_name(parsed, "on_list")
    asked = parsed.select("*", F.struct(*[c.alias(n) for n, c in hashes.items()]).alias(key))

    def answered(part: int) -> DataFrame:
        own = F.pmod("first", F.lit(parts)) == part
        cascade = pages.sparkSession.sparkContext.broadcast(build_cascade(universe.filter(own)))

        def ask(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            keys = pa.RecordBatch.from_struct_array(batch.column(batch.schema.get_field_index(key)))
            return {answer: cascade.value.listed(*_hashes(keys))}

        rows = asked.filter(F.pmod(F.col(key)["first"], F.lit(parts)) == part)
        return batch_columns(rows, ask, {answer: T.BooleanType()}, drop=(key,))

    judged = functools.reduce(DataFrame.union, [answered(k) for k in range(parts)])
    allowed = F.coalesce(fitting_rule(rules, "allow"), ~F.col(answer))
    return judged.withColumns({
        "rule": fitting_rule(rules, "name").cast("string"),
        "verdict": F.when(allowed, "allow").otherwise("block")}).drop(answer)
