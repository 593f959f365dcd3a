"""Stream over arriving prediction attempts, keeping the trusted layer current.

Attempts of one run and line may arrive in any order.  Every successful
attempt is flattened and stored with its ``fetch_id``; the attempt log decides
which attempt is chosen (the highest with status 200), and readers see only
the chosen attempts' rows.  A higher successful attempt arriving late thus
replaces the rows of a lower one, even when it is itself unreadable.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.schemas import table_schema
from transitlake.operators import predictions as pred
from transitlake.plans.jobs import DAY_PARTITIONS, local_parts
from transitlake.plans.lake import Lake, path_exists
from transitlake.sources import read_input
from transitlake.streaming.positions import batch_outputs, with_trigger
from transitlake.streaming.replay import replay
from transitlake.streaming.state import KeyedState

ATTEMPT_LOG = table_schema(
    "fetch_id bigint, run_at timestamp, codigo_linha int, attempt int, status int")
VERSIONED_ROWS = StructType(list(schemas.PREDICTIONS.fields)).add("fetch_id", "long")


class PredictionsTrustedStream:
    """Trusted predictions kept current from a folder of arriving attempt rows."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake = spark, lake
        self.log = lake.path("trusted", "prediction_attempts_log")
        self.seen = KeyedState(spark, lake.path("state", "prediction_attempts"), table_schema("fetch_id bigint"))
        self.rows = lake.path("trusted", "predictions_versions")
        self.quarantine = lake.path("quarantine", "predictions")
        self.checkpoint = lake.path("checkpoints", "predictions_trusted")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        out = f"batch={batch_id}"
        fresh = batch.join(self.seen.of(batch, batch_id), "fetch_id", "left_anti")
        (fresh.select(*ATTEMPT_LOG.fieldNames()).write.mode("overwrite")
         .parquet(f"{self.log}/{out}"))
        ok = pred.assess_replies(fresh.where(F.col("status") == 200)).persist(
            StorageLevel.MEMORY_AND_DISK)
        (pred.reply_quarantine(ok).write.mode("overwrite")
         .parquet(f"{self.quarantine}/{out}"))
        rows = pred.flatten_replies(ok, carry=("fetch_id", "run_at"))
        (rows.select(*VERSIONED_ROWS.fieldNames(), *local_parts("run_at", DAY_PARTITIONS))
         .write.mode("overwrite").partitionBy(*DAY_PARTITIONS).parquet(f"{self.rows}/{out}"))
        self.seen.update(fresh, batch_id)
        ok.unpersist()

    def run(self, inbox: str, trigger: str = "once") -> None:
        stream = self.spark.readStream.schema(schemas.PREDICTION_REPLIES).parquet(inbox)
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        query = with_trigger(writer, trigger).start()
        if trigger == "once":
            query.awaitTermination()
        else:
            query.processAllAvailable()
            query.stop()

    def current(self) -> DataFrame:
        """Rows of the chosen attempt of every run and line, twelve serving columns."""
        log = batch_outputs(self.spark, self.log, ATTEMPT_LOG)
        chosen = pred.chosen_replies(log).select("fetch_id")
        if not path_exists(self.spark, self.rows):
            return self.spark.createDataFrame([], schemas.PREDICTIONS)
        schema = StructType(list(VERSIONED_ROWS.fields)).add("batch", "long")
        for p in DAY_PARTITIONS:
            schema = schema.add(p, "string")
        rows = self.spark.read.schema(schema).parquet(self.rows)
        return (rows.join(chosen, "fetch_id", "left_semi")
                .select(*schemas.PREDICTIONS_COLUMNS))


def predictions_stream(spark: SparkSession, data_dir: str, waves: int = 3) -> DataFrame:
    """Trusted predictions after streaming every attempt in request order."""
    lake = Lake.fresh(spark, "predictions-stream")
    job = PredictionsTrustedStream(spark, lake)
    replies = read_input(spark, data_dir, "prediction_replies")
    replay(replies, "requested_at", lake.path("inbox", "prediction_replies"),
           lambda: job.run(lake.path("inbox", "prediction_replies")), waves)
    return job.current()
