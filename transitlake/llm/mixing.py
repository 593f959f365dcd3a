"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, and starts anew when it runs out.
A document's virtual time is the number of words that its source has sent by then, divided
by the source's target.  All documents are sorted by virtual time and taken until the
total budget is spent, so every source reaches its target at about the same moment.

The order within a source is that of a hash.  What is taken of a source is therefore
everything up to some hash, once or twice: a few numbers per source describe the whole mix,
and texts need not move to apply it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, types as T
from pyspark.sql import functions as F

from transitlake.llm import words as w
from transitlake.llm.columns import batch_columns, free_name, written

#: Weights of the sources in the order of their names, repeating; a missing name comes last.
WEIGHTS = (3, 1, 2)
#: The mix holds this share of all words.
BUDGET = 1.5
#: No document is taken more often than this.
MOST_COPIES = 2
SEED = 17
#: Ranges of hashes and of virtual time in which running totals are taken side by side.
RANGES = 4096


def _sizes(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    counts = [np.zeros(0, np.int64)]
    for _, _, data, bounds in w.text_slices(batch.column("text")):
        counts.append(w.split_words(data, bounds, lower=False, hashed=False).per_row())
    return {"size": np.concatenate(counts).astype(np.int64)}


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the text; null has none."""
    return batch_columns(docs.select("doc_id", "source", "text"), _sizes, {"size": T.LongType()}, drop=("text",))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, both in words.

    The budget is shared by weight.  No target exceeds what the allowed copies of its source
    hold; the rest goes to the other sources, again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in WEIGHTS]),
                          (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    most = F.col("source_size") * float(MOST_COPIES)
    # Sources reach their limit in the order of limit by weight.  A level of words per weight
    # is right if the sources before it are at their limits and those from it on are not.
    shares = totals.select("*", weight.alias("weight"), most.alias("most"))
    full_at = F.col("most") / F.col("weight")
    order = W.orderBy(full_at, F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("most").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    budget = BUDGET * F.sum("source_size").over(W.partitionBy())
    levels = shares.select("*", full_at.alias("full_at"), ((budget - before) / weights).alias("level"))
    right = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(W.partitionBy())
    return levels.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("weight") * right["level"], F.col("most"))).alias("target"))


def _shuffled() -> F.Column:
    """Place of a document in the order of its source."""
    return F.xxhash64(F.lit(SEED), F.col("doc_id"))


def _with_total_before(rows: DataFrame, group: list[str], order: str, part: F.Column) -> DataFrame:
    """Add ``before``, the words of earlier rows of the group.

    ``part`` numbers ranges of ``order``.  Totals of whole ranges are added up first, so rows
    are sorted only within a range and a large group is shared out between tasks.
    """
    parted = rows.withColumn("part", part)
    totals = parted.groupBy(*group, "part").agg(F.sum("size").alias("words"))
    earlier = W.partitionBy(*group).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = totals.select(*[F.col(c).alias(f"s_{c}") for c in [*group, "part"]],
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    same = F.lit(True)
    for c in [*group, "part"]:
        same = same & parted[c].eqNullSafe(starts[f"s_{c}"])
    within = W.partitionBy(*group, "part").orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    return parted.join(starts, same).select(
        *rows.columns, (F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("before"))


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """How much of each source the mix takes.

    One row per source: ``source``, ``source_size``, ``target`` and ``cuts``.  A document is
    taken once for every cut that its place in the shuffled order does not exceed.
    """
    targets = written(source_targets(sizes), "mix-targets")
    placed = sizes.filter("size > 0").select("source", "size", _shuffled().alias("place"))
    part = F.shiftright("place", 64 - (RANGES - 1).bit_length())
    queued = _with_total_before(placed, ["source"], "place", part)
    named = targets.select(F.col("source").alias("name"), "source_size", "target")
    # The time of a document is that of its middle word, which rounds to the nearest document.
    time = (F.col("copy") * F.col("source_size") + F.col("before") + F.col("size") / 2) / F.col("target")
    timed = written(queued.join(named, F.col("source").eqNullSafe(F.col("name")))
                    .select("source", "size", "place", "before", "source_size", "target",
                            F.explode(F.array(*[F.lit(k) for k in range(MOST_COPIES)])).alias("copy"))
                    .select("source", "size", "place", "copy", time.alias("time"))
                    .filter("time < 2"), "mix-times")
    spent = _with_total_before(timed.withColumn("all", F.lit(0)), ["all"], "time",
                               F.floor(F.col("time") * RANGES))
    budget = targets.agg(F.sum("target").alias("budget"))
    cuts = (spent.join(F.broadcast(budget)).filter(F.col("before") + F.col("size") / 2 <= F.col("budget"))
            .groupBy("source", "copy").agg(F.max("place").alias("cut"))
            .groupBy(F.col("source").alias("name")).agg(F.collect_list("cut").alias("cuts")))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", "target",
        F.coalesce("cuts", F.array().cast("array<long>")).alias("cuts"))


def _copies(cuts: str) -> F.Column:
    place = _shuffled()
    return F.size(F.filter(F.coalesce(F.col(cuts), F.array().cast("array<long>")), lambda cut: place <= cut))


def mixed_words(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns one row per row: ``doc_id``,
    ``size``, ``source_size``, ``target`` (both of its source) and ``taken``, in words with
    repeats counted.  Texts without words, null ones included, have size and taken 0, as have
    sources that hold nothing else.  Reruns take the same documents.
    """
    sizes = written(document_sizes(docs), "mix-sizes")
    plan = mixing_plan(sizes).withColumnRenamed("source", "name")
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("name")), "left")
    return joined.select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0).cast("long")).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("size") * _copies("cuts")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents, with the columns of ``docs``; one taken twice has two rows.

    Texts without words are left out.
    """
    plan = written(mixing_plan(written(document_sizes(docs), "mix-sizes")), "mix-plan")
    name, cuts, again = (free_name(docs, n) for n in ("mix_source", "mix_cuts", "mix_copy"))
    limits = plan.select(F.col("source").alias(name), F.col("cuts").alias(cuts))
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return (docs.filter(worded).join(limits, docs["source"].eqNullSafe(F.col(name)))
            .withColumn(again, F.explode(F.array_repeat(F.lit(0), _copies(cuts))))
            .select(*docs.columns))
