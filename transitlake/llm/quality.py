"""Quality rules whose thresholds follow the data.

Fixed cut-offs suit one language or source and fail another.  Here each ratio of a text
is compared with a fence around the usual values of its own language and source.  The
usual values come from quantile sketches: logarithmic histograms with one percent
relative error, which merge by adding counts.  They are therefore the same for any
number of partitions and any order of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window as W, types as T
from pyspark.sql import functions as F

from transitlake.llm.columns import batch_columns, free_name, written
from transitlake.llm.profiles import COUNT_COLUMNS, profile

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Groups with fewer texts take the fences of their language, and rare languages those of all texts.
MIN_GROUP_ROWS = 200
#: A text is an outlier beyond the median plus or minus this many interquartile ranges.
FENCE_RANGES = 6.0
#: For each ratio: the least interquartile range assumed, and whether low values are outliers too.
RATIOS = {
    "symbol_ratio": (0.02, False),
    "repeat_ratio": (0.06, False),
    "word_length": (0.5, True),
}
_STEP = math.log(1.02)
_TINY = 1e-4


def with_counts(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the counts of ``profiles.COUNT_COLUMNS`` for each text."""
    return batch_columns(docs, lambda batch: profile(batch.column("text")),
                         {c: T.LongType() for c in COUNT_COLUMNS}, drop)


def base_failed() -> F.Column:
    """Too few words, or more than half of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _ratio(name: str) -> F.Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    source = {"symbol_ratio": "n_symbols", "repeat_ratio": "n_repeat_words", "word_length": "word_chars"}
    return F.col(source[name]) / words


def quantile_sketches(counted: DataFrame) -> DataFrame:
    """Histograms of each ratio per language and source, over texts that pass the base rule.

    One row per language, source, ratio and bin, with the number of texts in the bin.
    """
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("ratio"), _ratio(name).alias("value")) for name in RATIOS]))
    position = F.floor(F.log(F.col("x.value") + _TINY) / _STEP)
    return (counted.filter(~base_failed()).select("lang", "source", values.alias("x"))
            .groupBy("lang", "source", F.col("x.ratio").alias("ratio"), position.alias("bin"))
            .agg(F.count("*").alias("texts")))


def _fences(sketch: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Merge sketches over all but ``keys`` and turn each into the bounds of usual values."""
    merged = sketch.groupBy(*keys, "ratio", "bin").agg(F.sum("texts").alias("texts"))
    group = W.partitionBy(*keys, "ratio")
    upto = group.orderBy("bin").rowsBetween(W.unboundedPreceding, 0)
    ranked = merged.select("*", F.sum("texts").over(upto).alias("upto"), F.sum("texts").over(group).alias("all"))
    value = F.exp((F.col("bin") + 0.5) * _STEP) - _TINY

    def quantile(q: float) -> F.Column:
        return F.min(F.when(F.col("upto") >= q * F.col("all"), value))

    found = (ranked.groupBy(*keys, "ratio")
             .agg(F.max("all").alias("n"), quantile(0.25).alias("low"), quantile(0.5).alias("mid"),
                  quantile(0.75).alias("high")))
    bounds = []
    for name, (least, both) in RATIOS.items():
        here = F.col("ratio") == name
        margin = FENCE_RANGES * F.greatest(F.col("high") - F.col("low"), F.lit(least))
        bounds.append(F.max(F.when(here, F.col("mid") + margin)).alias(f"{prefix}{name}_most"))
        if both:
            bounds.append(F.max(F.when(here, F.col("mid") - margin)).alias(f"{prefix}{name}_least"))
    return found.groupBy(*keys).agg(F.max("n").alias(f"{prefix}n"), *bounds)


def adaptive_thresholds(sketch: DataFrame) -> DataFrame:
    """Bounds of each ratio for every language and source in the sketches."""
    names = [f"{r}_most" for r in RATIOS] + [f"{r}_least" for r, (_, both) in RATIOS.items() if both]
    own = _fences(sketch, ["lang", "source"], "own_")
    lang = _fences(sketch, ["lang"], "lang_").withColumnRenamed("lang", "l")
    every = _fences(sketch, [], "all_")
    joined = own.join(lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(every))
    chosen = [F.when(F.col("own_n") >= MIN_GROUP_ROWS, F.col(f"own_{n}"))
              .when(F.col("lang_n") >= MIN_GROUP_ROWS, F.col(f"lang_{n}"))
              .otherwise(F.col(f"all_{n}")).alias(n) for n in names]
    return joined.select(F.col("lang").alias("t_lang"), F.col("source").alias("t_source"), *chosen)


def judge(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the counts of each text, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns pass through, and a
    column named like an added one is replaced.  A text is kept if it passes the base rule
    and each of its ratios lies within the fences of its language and source.  Null keys
    form groups of their own.  Null and empty texts have no words and fail the base rule.
    An empty table gives an empty result.
    """
    narrow = docs.select("text", "lang", "source")
    sketch = written(quantile_sketches(with_counts(narrow, drop=("text",))), "quality-sketches")
    counted = with_counts(docs, drop).withColumn("base_failed", base_failed())
    own = free_name(counted, "limits")
    limits = adaptive_thresholds(sketch).select(F.struct("*").alias(own))
    usual = F.lit(True)
    for name, (_, both) in RATIOS.items():
        usual = usual & (_ratio(name) <= F.col(own)[f"{name}_most"])
        if both:
            usual = usual & (_ratio(name) >= F.col(own)[f"{name}_least"])
    joined = counted.join(limits, F.col("lang").eqNullSafe(F.col(own)["t_lang"])
                          & F.col("source").eqNullSafe(F.col(own)["t_source"]), "left")
    # Without limits, the whole group failed the base rule.
    return (joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
            .select(*counted.columns, "kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept by ``judge``, with their own columns only."""
    named = docs.select("*", *[F.col(c).alias(f"own__{c}") for c in docs.columns
                               if c in (*COUNT_COLUMNS, "base_failed", "kept")])
    judged = judge(named).filter("kept")
    return judged.select(*[F.col(f"own__{c}").alias(c) if f"own__{c}" in named.columns else F.col(c)
                           for c in docs.columns])
