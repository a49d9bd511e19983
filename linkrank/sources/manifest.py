"""Commit logs for tables that are written one step at a time.

A step first writes its data folder, then appends one small row per
committed unit (a version, a round, a crawl day) to a log table next to it.
Spark makes an append visible only when its job commits, so a step that dies
half way leaves data nobody reads: readers follow the log, never the folder
listing. This needs no file-system calls beyond Spark's own reader and writer.

Log rows and empty tables are built from literals on the JVM side, so
bookkeeping never starts Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fields(schema: str) -> list[tuple[str, str]]:
    """``"a int, b string"`` as ``[("a", "int"), ("b", "string")]`` (flat schemas only)."""
    return [tuple(part.strip().split(" ", 1)) for part in schema.split(",")]


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """An empty DataFrame of a flat ``schema``."""
    return spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in _fields(schema)])


def literal_rows(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """A small DataFrame of literal ``rows`` with a flat ``schema``."""
    fields = _fields(schema)
    if not rows:
        return empty_frame(spark, schema)
    structs = [
        F.struct(*[F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log table at ``path``, or an empty DataFrame of ``schema`` when nothing is committed yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_frame(spark, schema)


def append_log(rows: DataFrame, path: str) -> None:
    """Append committed rows to the log at ``path`` (one small file per commit)."""
    rows.coalesce(1).write.mode("append").parquet(path)
