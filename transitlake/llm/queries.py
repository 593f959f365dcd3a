"""Reports over the ``documents`` and ``pages`` tables, one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import (decontamination, infilling, language_model, line_dedup, main_text, mixing, ngram_join,
                             packing, quality, ranked_search, token_blocks, token_counts, url_filter)
from transitlake.llm.tables import read_table
from transitlake.llm.tokens import default_tokenizer
from transitlake.llm.url_filter import Rule
from transitlake.session import fresh_work_dir

URL_RULES = [
    Rule("org", "/", allow=True),
    Rule("example.org", "/es/", allow=False),
    Rule("example.org", "/en/1", allow=False),
    Rule("com", "/fr/", allow=True),
    Rule("com", "/de/", allow=False),
]
#: Hosts that name themselves after games of chance or cheap medicine go on the block list.
LISTED_HOSTS = r"(^|[.-])(casino|bets|pills)([.-]|$)"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind each verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge(docs, drop=("text",)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by the n-gram sets of their whole texts."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    return decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources to their target weights takes of each document."""
    return mixing.mixed_words(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the binary token data set, read back from its files."""
    path = fresh_work_dir(spark, "token-blocks")
    token_blocks.write_token_blocks(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return token_blocks.stored_documents(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the context length."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     fresh_work_dir(spark, "token-counts"), default_tokenizer())


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without the template of its host."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model trained on most documents."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by URL rules and a block list of hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, F.col("host").rlike(LISTED_HOSTS)).select(
        "page_id", "host", "path", "rule", "verdict")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without lines that repeat an earlier line of any document."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rewritten for infilling, with digests of the new and the restored text."""
    docs = infilling.infill(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(infilling.original_text(F.col("form"), F.col("output")).cast("binary"), 256).alias("restored_sha256"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-ranking documents for each benchmark item."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    sequences = packing.pack(read_table(spark, data_dir, "documents"), default_tokenizer())
    checked = F.transform("pieces", lambda p: p.withField("ids_crc32", F.crc32(F.substring(
        F.col("token_ids"), (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int")))))
    piece = sequences.select("sequence_id", F.explode(checked).alias("piece"))
    return piece.select("piece.doc_id", "piece.start", "piece.length", "piece.ids_crc32", "piece.doc_tokens",
                        "sequence_id", "piece.offset")
