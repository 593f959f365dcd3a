"""Helpers shared by the operators: added columns, written intermediate tables, sizes."""

from __future__ import annotations

import contextlib
import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from pyspark.sql import functions as F

from transitlake.session import fresh_work_dir


#: Bytes that a worker gets at once; texts are long, and several copies of a batch exist.
BATCH_BYTES = "8m"


def use_small_batches(df: DataFrame) -> None:
    """Let Python workers get the session's rows in small batches from now on."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def free_memory() -> None:
    """Give memory that this worker no longer uses back to the system.

    Workers live on after a task and would keep what their largest task has taken.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # only some C libraries have this
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` in small batches, with workers that give back their memory after each task."""
    use_small_batches(df)

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        free_memory()

    return df.mapInArrow(tidy, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs no more than the tasks it was running.  Python workers get the session's rows in
    small batches from then on.
    """
    use_small_batches(df)
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, object]],
                  added: dict[str, T.DataType], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add columns that ``compute`` derives from each Arrow batch, without moving rows.

    An added column replaces one of the same name.  ``drop`` names columns that only
    ``compute`` needs.
    """
    kept = [f for f in df.schema.fields if f.name not in added and f.name not in drop]
    schema = T.StructType(kept + [T.StructField(n, t) for n, t in added.items()])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch)
            arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
            arrays += [x if isinstance(x := new[n], pa.Array) else pa.array(x) for n in added]
            yield pa.RecordBatch.from_arrays(arrays, names + list(added))

    return map_batches(df, run, schema)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them, one range behind the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def free_name(df: DataFrame, name: str) -> str:
    """A column name starting with ``name`` that the table does not have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_{uuid.uuid4().hex[:4]}"
    return name


#: Words of 64 bits in the filter of ``likely_in``; at most so many short rows are broadcast.
FILTER_WORDS = 1 << 20


def likely_in(rows: DataFrame, name: str, key: str, keys: DataFrame) -> DataFrame:
    """Add ``name``: false if ``key`` is surely not in the first column of ``keys``.

    A join of long rows can then leave out most rows that find no partner, before they are
    moved.  The answer comes from a bit set whose size does not grow with ``keys``; if there
    are very many keys, more rows get a false hit, which costs time and changes no result.
    """
    def place(column: F.Column) -> tuple[F.Column, F.Column]:
        value = F.xxhash64(column)
        return F.pmod(F.shiftright(value, 6), F.lit(FILTER_WORDS)), F.pmod(value, F.lit(64))

    word, bits = free_name(rows, "filter_word"), free_name(rows, "filter_bits")
    at, number = place(F.col(keys.columns[0]))
    present = (keys.select(at.alias(word), number.alias("number")).distinct()
               .groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, int(number))")).alias(bits)))
    at, number = place(F.col(key))
    hit = F.getbit(F.coalesce(F.col(bits), F.lit(0).cast("long")), number.cast("int")) == 1
    return (rows.withColumn(word, at).join(F.broadcast(present), word, "left")
            .select(*[c for c in rows.columns if c != name], hit.alias(name)))
