"""Cleaned static GTFS tables and remaining key conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import gtfs as ops
from transitlake.plans.lake import Lake, write_overwrite
from transitlake.sources import read_input

FEED_FILES = ("agency.txt", "calendar.txt", "fare_attributes.txt")


def _records(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    files = read_input(spark, data_dir, "gtfs_files")
    if file_name is None:
        files = files.where(F.col("file_name").isin(*FEED_FILES))
    else:
        files = files.where(F.col("file_name") == file_name)
    return ops.feed_records(files)


TABLES = {"agency.txt": ("agency", ops.agency), "calendar.txt": ("calendar", ops.calendar),
          "fare_attributes.txt": ("fare_attributes", ops.fares)}


def run_feed_file(spark: SparkSession, files: DataFrame, file_name: str, lake: Lake) -> DataFrame:
    """Clean one feed file into its own refined table and report its remaining conflicts."""
    table, typed = TABLES[file_name]
    records = ops.feed_records(files.where(F.col("file_name") == file_name))
    write_overwrite(ops.key_conflicts(records), lake.path("reports", f"gtfs_{table}_conflicts"))
    write_overwrite(typed(records), lake.path("refined", f"gtfs_{table}"))
    return spark.read.parquet(lake.path("refined", f"gtfs_{table}"))


def _job(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    files = read_input(spark, data_dir, "gtfs_files")
    return run_feed_file(spark, files, file_name, Lake.fresh(spark, "gtfs-job"))


def gtfs_agency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency table without conflict debris, each record once, written as its own table."""
    return _job(spark, data_dir, "agency.txt")


def gtfs_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed service calendar without conflict debris, written as its own table."""
    return _job(spark, data_dir, "calendar.txt")


def gtfs_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fare table without conflict debris, written as its own table."""
    return _job(spark, data_dir, "fare_attributes.txt")


def gtfs_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with more than one version after cleaning, per feed file."""
    return ops.key_conflicts(_records(spark, data_dir))
