"""Feeding landed rows to a file-source stream in arrival order.

The landed tables record when each object arrived.  To run a stream over
them, rows are written into an inbox folder wave by wave in arrival order and
the stream is restarted from its checkpoint after every wave, exactly as a
scheduled job would resume after each poll.  Wave boundaries are approximate quantiles
of the arrival time, so only a handful of numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_waves(df: DataFrame, order_col: str, waves: int) -> list:
    """Upper bounds (exclusive, in micros) of ``waves`` arrival-ordered slices."""
    micros = df.select(F.unix_micros(F.col(order_col)).alias("t"))
    probs = [i / waves for i in range(1, waves)]
    bounds = sorted(set(micros.approxQuantile("t", probs, 0.01))) if probs else []
    return bounds + [None]


def replay(df: DataFrame, order_col: str, inbox: str, run_stream: Callable[[], None],
           waves: int = 3) -> None:
    """Write ``df`` into ``inbox`` in ``waves`` arrival slices, running the stream after each."""
    lower = None
    for upper in arrival_waves(df, order_col, waves):
        t = F.unix_micros(F.col(order_col))
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (t >= F.lit(lower))
        if upper is not None:
            cond = cond & (t < F.lit(upper))
        df.where(cond).write.mode("append").parquet(inbox)
        run_stream()
        lower = upper
