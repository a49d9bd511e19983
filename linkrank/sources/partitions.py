"""Parquet tables that grow by whole partitions, each of which can be written again.

Spark replaces just the partitions that the new rows belong to (dynamic partition
overwrite), and moves them into place only when the write has finished. A step
that runs twice therefore leaves its rows once, and the partitions present are the
record of what was written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.manifest import empty_frame


class PartitionedTable:
    """A Parquet table under ``path`` with a flat ``schema``, partitioned by its column ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key

    def write(self, rows: DataFrame) -> None:
        """Add these rows' partitions, or replace those that exist."""
        writer = rows.write.partitionBy(self.key).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def read(self) -> DataFrame:
        """All rows; none before the first write."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty_frame(self.spark, self.schema)

    def keys(self) -> DataFrame:
        """The ``key`` of every partition."""
        return self.read().select(self.key).distinct()
