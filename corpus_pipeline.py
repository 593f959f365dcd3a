"""Turn the ``documents`` table into a mixed, tokenised training corpus.

Each stage takes what the stage before it kept and returns the documents that go on, with
the columns of ``documents``.  The last one writes the token ids and returns where each
document lies in them.  Stages hand over through Parquet, so one that fails can be run again
without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.llm import decontamination, mixing, ngram_join, quality, token_blocks
from transitlake.llm.columns import written
from transitlake.llm.tables import read_table
from transitlake.llm.tokens import default_tokenizer
from transitlake.session import fresh_work_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove texts that fail the quality rules of their language and source."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return ngram_join.keep_one_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document taken twice has two rows."""
    return mixing.mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of all texts and return where each document lies."""
    path = fresh_work_dir(spark, "corpus-tokens")
    token_blocks.write_token_blocks(docs, path, default_tokenizer())
    return token_blocks.stored_documents(spark, path)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("n-gram similarity", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("token output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
