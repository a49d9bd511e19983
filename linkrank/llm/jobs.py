"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.decontamination import find_overlaps
from linkrank.llm.lexical_search import search_texts
from linkrank.llm.likelihood import likelihood_scores
from linkrank.llm.merkle import manifest_versions, record_digest
from linkrank.llm.minhash import shingle_copies
from linkrank.llm.mixing import mix_sources
from linkrank.llm.neighbours import quality_scores
from linkrank.llm.personal_data import find_personal_data
from linkrank.llm.repetition import repetition_rules
from linkrank.llm.sharding import assign_shards
from linkrank.llm.simhash import near_copies
from linkrank.llm.token_files import read_token_files, write_token_files
from linkrank.llm.warc import read_archives, write_archives
from linkrank.sources.tables import read_table

SHARD_BYTES = 64 << 20


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much to be worth training on."""
    return repetition_rules(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size-bounded shard it belongs to."""
    return assign_shards(read_table(spark, folder, "documents"), SHARD_BYTES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources supply more of the text, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and list the records read back from them."""
    archives = write_archives(read_table(spark, folder, "pages"))
    return read_archives(archives, with_payload=False).drop("url", "payload")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return find_personal_data(read_table(spark, folder, "documents"))


def document_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and describe each document as read back from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), vocabulary, end_id=1))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, judged by its nearest labelled neighbours."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well language models learned from the corpus predict every document."""
    return likelihood_scores(read_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same word shingles that every document belongs to."""
    return shingle_copies(read_table(spark, folder, "documents"))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of all documents and check it against a copy in which every fifth text lost its capitals."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = [F.col(name) for name in docs.columns[:-1]]
    changed = record_digest([*fields, F.translate("text", capitals, capitals.lower())])
    leaves = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "source",
        record_digest([*fields, F.col("text")]).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, changed).alias("changed"),
    )
    return manifest_versions(leaves)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, by the weight of their common words."""
    return search_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
