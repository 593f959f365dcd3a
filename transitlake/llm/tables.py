"""Readers of the tables that the queries of this subpackage work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, whole."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
