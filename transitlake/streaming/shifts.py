"""Each bus's shifts on the road, kept up to date while positions arrive in any order.

Spark's state store holds the distinct fixes of each bus and day, so a late or repeated row
changes only the day it belongs to.  After each micro-batch the days that changed are cut into
stretches on the road and written.  Readers take the latest version of each day and join stretches
that go on past midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from transitlake import schemas
from transitlake.functions import stamp_in_name, wall_seconds
from transitlake.plans.lake import Lake, path_exists
from transitlake.sources import read_input
from transitlake.streaming.replay import replay

#: A bus without a fix for longer than this has ended its shift.
MOST_PAUSE_SECONDS = 3600
STRETCHES = "prefixo_veiculo bigint, day date, started_at timestamp_ntz, ended_at timestamp_ntz, fixes bigint, lines array<bigint>"


def _numbered(rows: DataFrame, group: list[str], start: str, end: str) -> DataFrame:
    """Add ``number``, which grows where a row starts long after the ``end`` of the row before."""
    order = W.partitionBy(*group).orderBy(start)
    pause = wall_seconds(F.col(start)) - wall_seconds(F.lag(end).over(order))
    return rows.withColumn("new", (pause > MOST_PAUSE_SECONDS).cast("int")).withColumn(
        "number", F.coalesce(F.sum("new").over(order), F.lit(0)))


def day_stretches(days: DataFrame) -> DataFrame:
    """Stretches on the road within each day; ``days`` has ``prefixo_veiculo``, ``day`` and ``seen``.

    ``seen`` lists the distinct pairs of time and line.
    """
    times = (days.select("prefixo_veiculo", "day", F.explode("seen").alias("fix"))
             .groupBy("prefixo_veiculo", "day", F.col("fix.horario_localizacao").alias("at"))
             .agg(F.collect_set("fix.codigo_linha").alias("at_lines")))
    return (_numbered(times, ["prefixo_veiculo", "day"], "at", "at").groupBy("prefixo_veiculo", "day", "number")
            .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("fixes"),
                 F.array_distinct(F.flatten(F.collect_list("at_lines"))).alias("lines")).drop("number"))


def joined_shifts(stretches: DataFrame) -> DataFrame:
    """Whole shifts from the stretches of all days."""
    return (_numbered(stretches, ["prefixo_veiculo"], "started_at", "ended_at").groupBy("prefixo_veiculo", "number")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("fixes").alias("fixes"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines")).drop("number"))


class VehicleShiftsStream:
    """Keeps the shifts of all buses; a restart goes on from the checkpoint."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.path = lake.path("trusted", "vehicle_shift_days")
        self.checkpoint = lake.path("checkpoints", "vehicle_shifts")

    def process(self, days: DataFrame, batch_id: int) -> None:
        day_stretches(days).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def run(self, inbox: str) -> None:
        """Take in what has arrived in the folder since the last run."""
        fixes = self.spark.readStream.schema(schemas.DAY_POSITIONS).parquet(inbox).where(
            F.col("prefixo_veiculo").isNotNull() & F.col("horario_localizacao").isNotNull())
        days = fixes.groupBy("prefixo_veiculo", F.to_date("horario_localizacao").alias("day")).agg(
            F.collect_set(F.struct("horario_localizacao", "codigo_linha")).alias("seen"))
        (days.writeStream.outputMode("update").foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def current(self) -> DataFrame:
        """The shifts as of the last finished batch."""
        if not path_exists(self.spark, self.path):
            return joined_shifts(self.spark.createDataFrame([], STRETCHES))
        rows = self.spark.read.schema(STRETCHES + ", batch bigint").parquet(self.path)
        latest = rows.groupBy("prefixo_veiculo", "day").agg(F.max("batch").alias("batch"))
        return joined_shifts(rows.join(latest, ["prefixo_veiculo", "day", "batch"], "left_semi"))


def vehicle_shifts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts of all buses after streaming their positions in several runs, each resuming the last."""
    lake = Lake.fresh(spark, "vehicle-shifts")
    stream = VehicleShiftsStream(spark, lake)
    inbox = lake.path("inbox", "positions")
    columns = schemas.DAY_POSITIONS.fieldNames()
    polled = F.coalesce(stamp_in_name(F.col("nome_arquivo")), F.col("horario_localizacao")).cast("timestamp")
    replay(read_input(spark, data_dir, "day_positions").select(*columns, polled.alias("polled_at")), "polled_at", inbox,
           lambda: stream.run(inbox))
    return stream.current()


# What the shifts are once all positions have arrived.
SHIFTS_SQL = """
WITH fixes AS (
  SELECT prefixo_veiculo, horario_localizacao AS seen, list(DISTINCT codigo_linha) FILTER (codigo_linha IS NOT NULL) AS codes
  FROM day_positions WHERE prefixo_veiculo IS NOT NULL AND horario_localizacao IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, coalesce(seen - lag(seen) OVER (PARTITION BY prefixo_veiculo ORDER BY seen) > INTERVAL 60 MINUTE, false) AS new FROM fixes),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY prefixo_veiculo ORDER BY seen) AS number FROM marked)
SELECT prefixo_veiculo, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS fixes,
       coalesce(list_sort(list_distinct(flatten(list(codes) FILTER (codes IS NOT NULL)))), []) AS lines
FROM numbered GROUP BY prefixo_veiculo, number
"""
