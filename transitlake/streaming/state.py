"""What a stream knows about each key, without reading all that it has ever seen.

The state is a table split by a hash of the key.  A micro-batch reads and rewrites only the parts
that its own keys fall into.  Each part has two slots, of which the newer one counts: a batch writes
into the other slot, so the state before it is there until the next batch.  A batch that Spark
repeats after a failure starts from that state again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.plans.lake import path_exists

PARTS = 64


class KeyedState:
    """One row per key; the first column of ``schema`` is the key, the others its value."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, parts: int = PARTS):
        self.spark, self.path, self.schema, self.parts = spark, path, schema, parts
        self.key, *self.values = schema.fieldNames()

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _slots(self, before: int | None, parts: list[int] | None) -> DataFrame:
        """Rows of the counting slot of each part, with ``written``, ``slot`` and ``part``."""
        schema = StructType(list(self.schema.fields)).add("written", "long").add("slot", "integer").add("part", "integer")
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.path)
        rows = rows if parts is None else rows.where(F.col("part").isin(parts))
        rows = rows if before is None else rows.where(F.col("written") < before)
        counting = rows.groupBy("part").agg(F.max("written").alias("written"))
        return rows.join(F.broadcast(counting), ["part", "written"], "left_semi")

    def rows(self) -> DataFrame:
        """The state of all keys."""
        return self._slots(None, None).select(*self.schema.fieldNames())

    def _parts_of(self, keys: DataFrame) -> list[int]:
        return [r[0] for r in keys.select(self._part().alias("part")).distinct().collect()]

    def of(self, keys: DataFrame, batch: int) -> DataFrame:
        """What earlier batches knew of the parts that hold ``keys``."""
        return self._slots(batch, self._parts_of(keys)).select(*self.schema.fieldNames())

    def update(self, rows: DataFrame, batch: int) -> None:
        """Take in a batch's rows; of several values of a key the greatest counts."""
        parts = self._parts_of(rows)
        if not parts:
            return
        old = self._slots(batch, parts)
        slots = old.select("part", "slot").distinct()
        both = old.select(*self.schema.fieldNames()).unionByName(rows.select(*self.schema.fieldNames()))
        merged = both.groupBy(self.key).agg(F.max(F.struct(*self.values)).alias("value")) if self.values else both.distinct()
        kept = merged.select(self.key, *[F.col(f"value.{v}").alias(v) for v in self.values], self._part().alias("part"))
        (kept.join(F.broadcast(slots), "part", "left")
         .select(*self.schema.fieldNames(), F.lit(batch).cast("long").alias("written"),
                 (1 - F.coalesce("slot", F.lit(1))).alias("slot"), "part")
         .repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "part").parquet(self.path))
