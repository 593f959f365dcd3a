"""To-do records: keep titles of completed records, number them across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import (as_plain_text, is_object, json_elements, json_field, json_truthy,
                                   with_json)


def completed_titles(replies: DataFrame) -> DataFrame:
    """Per successful fetch (one run): titles of completed records, in array order."""
    records = F.filter(json_elements(F.col("_doc")),
                       lambda e: is_object(e) & json_truthy(json_field(e, "completed")))
    titles = F.transform(records, lambda e: as_plain_text(json_field(e, "title")))
    return (with_json(replies.where(F.col("status") == 200), "_doc")
            .select("reply_id", "fetched_at",
                    F.coalesce(titles, F.array().cast("array<string>")).alias("titles")))


def number_titles(runs: DataFrame, start_id: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Consecutive ids from ``start_id + 1`` across runs in fetch order; ``keep`` may name ``reply_id``.

    Only one count per run goes through the ordered window.  It is joined back to the runs,
    and the titles are numbered inside their own row.
    """
    order = Window.orderBy("fetched_at", "reply_id").rowsBetween(Window.unboundedPreceding, -1)
    counts = runs.select("reply_id", "fetched_at", F.size("titles").alias("count"))
    offsets = counts.select(F.col("reply_id").alias("run"),
                            (F.coalesce(F.sum("count").over(order), F.lit(0)) + F.lit(start_id)).alias("offset"))
    return (runs.join(offsets, F.col("reply_id") == F.col("run"))
            .select("reply_id", "offset", F.posexplode("titles").alias("pos", "title"))
            .select(*keep, (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("id"), "title"))
