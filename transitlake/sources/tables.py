"""Parquet scans of the landed input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake import schemas


ROW_ID = "source_row"


def read_input(spark: SparkSession, data_dir: str, name: str,
               with_row_id: bool = False) -> DataFrame:
    """Read one landed input table ``<data_dir>/<name>.parquet``.

    The declared schema means later ``select`` calls prune the scan to the
    columns a job actually uses (visible as ``ReadSchema`` in the plan).
    With ``with_row_id`` a ``source_row`` column names each physical row by
    its file and position, a stable identity that lets exact copies be told
    apart without comparing (or shuffling) their contents.
    """
    schema = schemas.INPUTS[name]
    df = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if with_row_id:
        df = df.withColumn(ROW_ID, F.concat_ws(
            "#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")))
    return df
