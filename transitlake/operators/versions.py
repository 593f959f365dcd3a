"""Choosing one version of each row without moving the bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import fresh_work_dir


def written_ids(rows: DataFrame, name: str) -> DataFrame:
    """Write a narrow table to the shared work folder and read it back.

    A join with the result is planned with its true size: as a broadcast while it is small,
    else by shuffling both sides.
    """
    path = fresh_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def drop_superseded(rows: DataFrame, keys: list[str], order: list[str], row_id: str) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order``, then in ``row_id``.

    ``row_id`` has to name each row.  Keys and versions alone decide which rows are
    superseded.  These are few, and only they are joined with the bodies.
    """
    narrow = rows.select(*keys, F.struct(*order, row_id).alias("version"))
    best = narrow.groupBy(*[F.col(k).alias(f"best_{k}") for k in keys]).agg(F.max("version").alias("best"))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"best_{key}"))
    old = narrow.join(best, same).filter(F.col("version") < F.col("best")).select(F.col(f"version.{row_id}").alias(row_id))
    return rows.join(written_ids(old, "superseded"), row_id, "left_anti").select(*rows.columns)
