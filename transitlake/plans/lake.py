"""Lake layout and the writes every job shares.

One root holds ``raw``, ``trusted``, ``refined``, ``quarantine``, ``reports``
and ``serving`` areas.  Serving tables are Parquet datasets partitioned by
``load_id``: each job run writes its rows under its own load id in one write,
so a run's files appear together or not at all, a retried run overwrites its
own load only, and the rows of one run can be read back exactly.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.session import fresh_work_dir


@dataclass(frozen=True)
class Lake:
    """Paths of one lake; every area is a sub-folder of ``root``."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Lake":
        return cls(fresh_work_dir(spark, name))

    def path(self, area: str, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/{area}/{dataset}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a dataset; with partitions, replace only the partitions present."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


# What stands for a null in a raw CSV layer; empty text is a pair of quotes.
CSV_NULL = "\\N"
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": CSV_NULL,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def land_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a headed raw CSV layer; quotes are escaped by doubling them.

    With partitions (for example year and month) only the partitions present
    in ``df`` are replaced; other months stay as they are.
    """
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed raw CSV layer with doubled-quote escapes and multi-line fields.

    ``enforceSchema=False`` makes the reader check each file's header against
    the declared column names instead of silently binding by position.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", True).option("enforceSchema", False).csv(path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, on any Hadoop file system; none if it is absent."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class RunLog:
    """Which files each finished run of a job has dealt with.

    A run writes all its layers under its own number and its log entry last.  A run that
    stopped on the way has no entry, so the next one takes the same number and replaces
    whatever it left.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        done = [n for n in child_names(spark, path) if path_exists(spark, f"{path}/{n}/_SUCCESS")]
        self.run = f"run={len(done) + 1:08d}"
        self.done = [f"{path}/{n}" for n in done]

    def entries(self) -> DataFrame:
        """Entries of all finished runs."""
        if not self.done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.done)

    def finish(self, entries: DataFrame) -> None:
        """Record this run as finished; a run without entries leaves no trace."""
        rows = entries.select(*self.schema.fieldNames())
        if not rows.isEmpty():
            rows.write.mode("overwrite").parquet(f"{self.path}/{self.run}")


class ServingTable:
    """A serving table: declared schema, one Parquet folder per load, optional prior rows.

    ``prior`` holds rows loaded before this lake existed (for example an external serving
    table); they count as loaded but are never rewritten.
    """

    LOAD = "load_id"

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 prior: DataFrame | None = None):
        self.spark, self.path, self.schema, self.prior = spark, path, schema, prior

    def ensure(self) -> None:
        """Create the table with its schema if it does not exist yet."""
        if not path_exists(self.spark, self.path):
            self._write(self.spark.createDataFrame([], self.schema), "")

    def _write(self, rows: DataFrame, load: str) -> DataFrame:
        path = f"{self.path}/{self.LOAD}={load or 'init'}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def _stored(self) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add(self.LOAD, "string")
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        """Every row of the table, prior rows included, in serving column order."""
        rows = self._stored().select(*self.schema.fieldNames())
        return rows if self.prior is None else self.prior.select(
            *self.schema.fieldNames()).unionByName(rows)

    def loaded(self, wanted: DataFrame, key: str = "nome_arquivo", load: str = "") -> DataFrame:
        """Those of the ``wanted`` keys that the table holds, but for rows of ``load``.

        The tables are asked each time, so what other processes have loaded counts.
        """
        own = self._stored().where(F.col(self.LOAD) != load).select(key)
        held = own if self.prior is None else own.unionByName(self.prior.select(key))
        return held.join(wanted.select(key).distinct(), key, "left_semi").distinct()

    def append_once(self, rows: DataFrame, key: str = "nome_arquivo", load: str = "") -> DataFrame:
        """Append the rows whose ``key`` is not loaded yet; return exactly those rows.

        All new rows go out in one write, so a file's rows appear together.  A run that is
        repeated under the same ``load`` replaces what it wrote before.
        """
        self.ensure()
        load = load or uuid.uuid4().hex
        return self._write(rows.join(self.loaded(rows, key, load), key, "left_anti"), load)

    def replace_all(self, rows: DataFrame) -> DataFrame:
        """Full refresh: write a new load, which then stands for the whole table.

        Until the new load is complete, ``current`` gives the one before it.
        """
        self.ensure()
        return self._write(rows, f"{len(self._refreshes()) + 1:08d}")

    def _refreshes(self) -> list[str]:
        names = [n for n in child_names(self.spark, self.path) if n != f"{self.LOAD}=init"]
        return sorted(n for n in names if path_exists(self.spark, f"{self.path}/{n}/_SUCCESS"))

    def current(self) -> DataFrame:
        """The rows of the latest full refresh."""
        latest = (self._refreshes() or [f"{self.LOAD}=init"])[-1]
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{latest}")
