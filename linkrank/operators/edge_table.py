"""A table of distinct follow edges, merged one crawl day at a time.

Crawls see the same edge again and again. Each crawl day is folded to one row per
``(src, dst)`` with the number of sightings, the earliest reported follow time and
the latest crawl time, and forms one partition of a Parquet table. Merging a day
costs the size of the day, not of the table. Reading folds the days: sums, minima
and maxima, partially aggregated.

Days may be merged in any order and grouping. A day that the table holds already is
skipped, so running a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.partitions import PartitionedTable

DAY_SCHEMA = "src bigint, dst bigint, sightings bigint, first_followed_at timestamp, last_crawled_at timestamp, crawl_day int"


class EdgeTable:
    """Edge sightings under ``path``, one partition per merged crawl day."""

    def __init__(self, spark: SparkSession, path: str):
        self.days = PartitionedTable(spark, path, DAY_SCHEMA, "crawl_day")

    def merge(self, rows: DataFrame) -> None:
        """Merge sighting rows ``(src, dst, followed_at, crawled_at, crawl_day)`` of whole crawl days."""
        # One small row per day, so the merged days are broadcast. A missing day counts as a day too.
        merged = F.broadcast(self.days.keys().withColumnRenamed("crawl_day", "merged_day"))
        fresh = rows.join(merged, F.col("crawl_day").eqNullSafe(F.col("merged_day")), "left_anti")
        folded = fresh.groupBy("crawl_day", "src", "dst").agg(
            F.count(F.lit(1)).alias("sightings"),
            F.min("followed_at").alias("first_followed_at"),
            F.max("crawled_at").alias("last_crawled_at"),
        )
        # Brings a day's rows together in files of a good size, and cuts large days into several.
        self.days.write(folded.hint("rebalance", "crawl_day"))

    def read(self) -> DataFrame:
        """One row per edge: ``(src, dst, sightings, first_followed_at, last_crawled_at)``."""
        return self.days.read().groupBy("src", "dst").agg(
            F.sum("sightings").alias("sightings"),
            F.min("first_followed_at").alias("first_followed_at"),
            F.max("last_crawled_at").alias("last_crawled_at"),
        )
