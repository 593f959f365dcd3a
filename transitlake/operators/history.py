"""Histories of catalogue entries: in which period each version was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from transitlake.functions import json_elements, with_json
from transitlake.operators.catalog import SWEEP, line_versions

LINE_TERMS = "0123456789"
LINE = ["codigo_linha", "circular", "prim_letreiro", "seg_letreiro", "sentido"]


def sweep_completeness(replies: DataFrame, terms: str = LINE_TERMS) -> DataFrame:
    """One row per sweep: its start, and whether every term was answered with an array."""
    own = (F.col("status") == 200) & F.col("term").isin(*terms) & json_elements(F.col("_doc")).isNotNull()
    return with_json(replies, "_doc").groupBy(SWEEP).agg(
        (F.count_distinct(F.when(own, F.col("term"))) == len(terms)).alias("complete"))


def extend_history(history: DataFrame, replies: DataFrame) -> DataFrame:
    """The history of lines after further sweeps, in full.

    ``history`` has the line columns, ``valid_from``, ``valid_to`` and ``seen_at``, the last sweep
    that each row takes account of.  A line that an incomplete sweep lacks stays known, as the
    sweep may only have missed it; a complete sweep without it ends its stay.  Sweeps that the
    history has dealt with change nothing.
    """
    last = history.agg(F.max("seen_at").alias("last"))
    new = replies.join(F.broadcast(last), F.col("last").isNull() | (F.col(SWEEP) > F.col("last"))).drop("last")
    sweeps = sweep_completeness(new)
    # The sweep that ends the stay of a line seen last at this one, unless it has the line itself.
    later = W.orderBy(SWEEP).rowsBetween(1, W.unboundedFollowing)
    ends = sweeps.select(SWEEP, F.min(F.when(F.col("complete"), F.col(SWEEP))).over(later).alias("ends"))
    first_end = sweeps.where("complete").agg(F.min(SWEEP).alias("ends"))
    known = history.where(F.col("valid_to").isNull()).join(F.broadcast(first_end)).select(
        *LINE, F.col("seen_at").alias(SWEEP), "valid_from", "ends")
    seen = line_versions(new).join(F.broadcast(ends), SWEEP).select(
        *LINE, SWEEP, F.col(SWEEP).alias("valid_from"), "ends")
    in_order = W.partitionBy(*LINE).orderBy(SWEEP)
    begins = F.coalesce(F.col(SWEEP) > F.lag("ends").over(in_order), F.lag(SWEEP).over(in_order).isNull())
    stays = known.unionByName(seen).withColumn("begins", begins).withColumn(
        "stay", F.sum(F.col("begins").cast("int")).over(in_order))
    newest = F.broadcast(replies.agg(F.max(SWEEP).alias("newest")))
    renewed = stays.groupBy(*LINE, "stay").agg(
        F.min("valid_from").alias("valid_from"), F.max(F.struct(SWEEP, "ends")).alias("end")).select(
        *LINE, "valid_from", F.col("end.ends").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull()).select(*LINE, "valid_from", "valid_to")
    return closed.unionByName(renewed).join(newest).join(F.broadcast(last)).select(
        *LINE, "valid_from", "valid_to", F.greatest("newest", "last").alias("seen_at"))
