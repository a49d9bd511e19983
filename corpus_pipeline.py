"""The training-corpus pipeline: from raw documents to a clean, mixed and sharded corpus.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. It is written
as Parquet and read again as the next stage's documents, so a stage that fails
can be repeated from its predecessor's files. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.decontamination import drop_contaminated
from linkrank.llm.jobs import SHARD_BYTES
from linkrank.llm.mixing import mix_sources
from linkrank.llm.neighbours import drop_poor_quality
from linkrank.llm.sharding import assign_shards
from linkrank.llm.simhash import drop_near_copies
from linkrank.session import store_rows
from linkrank.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_poor_quality(docs, read_table(spark, folder, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources supply more of the text, in random order."""
    return mix_sources(docs).drop("replica")


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document the size-bounded shard it belongs to."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_to_targets),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = store_rows(stage(spark, docs, folder))
    return docs
