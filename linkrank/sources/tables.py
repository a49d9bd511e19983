"""Loading the graph's tables from a folder of Parquet files.

Every loader selects only the columns its callers need, so the Parquet scan
reads just those (``ReadSchema`` in the plan) and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The table ``name`` of ``folder``, restricted to ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The follow edge bag ``(src, dst)``: one row per observed edge, repeats and self-loops kept.

    Rows without both endpoints name no edge and are left out.
    """
    edges = read_table(spark, folder, "follows", ["src", "dst"])
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def seed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The seed accounts named by the root set, ``(node)`` (repeats are removed by the operators)."""
    return read_table(spark, folder, "root_set", ["account_id"]).select(F.col("account_id").alias("node"))


def text_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of raw text lines ``(file, line_no, line)``."""
    return read_table(spark, folder, name, ["file", "line_no", "line"])


def read_text_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Raw text files as lines ``(file, line_no, line)``; several paths are read as one bag.

    Large files are read in splits by several tasks, which know where their split
    begins but not how many lines precede it. So the lines of every split are counted
    first, one small row each, and their sums along a file give each line its number,
    however the file was divided. The same files and settings give the same splits in
    both passes; the text itself is neither copied nor shuffled.
    """
    if isinstance(paths, str):
        paths = [paths]
    placed = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("begin"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    splits = placed.groupBy("file", "begin").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("file", "begin", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(shifts, ["file", "begin"]).select("file", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Lines from text files, or from Parquet tables of ``(file, line_no, line)``.

    A path ending in ``.parquet`` is read as a lines table; anything else as text.
    """
    if isinstance(paths, str):
        paths = [paths]
    parquet = [p for p in paths if p.rstrip("/").endswith(".parquet")]
    text = [p for p in paths if not p.rstrip("/").endswith(".parquet")]
    parts = []
    if parquet:
        parts.append(spark.read.parquet(*parquet).select("file", "line_no", "line"))
    if text:
        parts.append(read_text_files(spark, text))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
