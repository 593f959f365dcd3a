"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet folder with a row for each distinct text and tokenizer: their digests
and the count.  A run finds the digests that are missing, encodes one text for each of them
and appends the counts.  Counts of other tokenizer versions stay beside them, as the digest
of the tokenizer file is part of the key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.columns import map_batches
from transitlake.llm.tokens import text_encoder

CACHE = "content binary, tokenizer string, n_tokens long"
TOKEN_LIMIT = 1024


def tokenizer_digest(path: str) -> str:
    """SHA-256 of a tokenizer file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def open_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache at ``path``, which is made if there is none."""
    spark.createDataFrame([], CACHE).write.mode("append").parquet(path)
    return spark.read.schema(CACHE).parquet(path)


def _text() -> F.Column:
    """The normal form of a text: null reads as empty, and nothing else may change a count."""
    return F.coalesce("text", F.lit(""))


def _content() -> F.Column:
    return F.unhex(F.sha2(_text(), 256))


def _encoded(texts: DataFrame, tokenizer: str, version: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            counts, _ = encoder.encode(batch.column("text"), with_ids=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(counts)), pa.array(counts)],
                ["content", "tokenizer", "n_tokens"])

    return map_batches(texts, run, CACHE)


def fill_cache(docs: DataFrame, cache_path: str, tokenizer: str) -> DataFrame:
    """Encode the texts that the cache lacks and return its rows for this tokenizer.

    If two runs add the same text, either row serves.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    known = open_cache(spark, cache_path).filter(F.col("tokenizer") == version).select("content")
    # One document stands for all with its text.  Only digests are grouped, so many copies of
    # one text cost little, and texts are then looked up by document.
    name = F.coalesce(F.col("doc_id"), F.lit(0))
    misses = (docs.select(_content().alias("content"), name.alias("doc"))
              .groupBy("content").agg(F.min("doc").alias("doc")).join(known, "content", "left_anti"))
    texts = docs.select(name.alias("doc"), _content().alias("content"), _text().alias("text"))
    _encoded(texts.join(misses, ["doc", "content"], "left_semi").select("content", "text"), tokenizer, version
             ).write.mode("append").parquet(cache_path)
    return (spark.read.schema(CACHE).parquet(cache_path).filter(F.col("tokenizer") == version)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, cache_path: str, tokenizer: str) -> DataFrame:
    """Size of each text in bytes and tokens.

    ``docs`` needs ``doc_id`` and ``text``; rows may repeat.  Returns one row per row:
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether the text has more
    than ``TOKEN_LIMIT`` tokens.  Null and empty texts have none.
    """
    counts = fill_cache(docs, cache_path, tokenizer)
    sizes = docs.select("doc_id", F.octet_length(_text()).cast("long").alias("n_bytes"), _content().alias("content"))
    return sizes.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
