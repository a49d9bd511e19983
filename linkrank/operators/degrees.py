"""Degree counts, degree bands and degree rankings.

Degrees are counted straight from edge rows with ``groupBy().count()``. The
count is partially aggregated on the map side, so even an account that owns
a third of all edges costs one small partial row per map task, not a hot
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.numeric import DEFAULT_BUCKET_BOUNDS, degree_bucket
from linkrank.operators.numbering import number_rows


def out_degree(edges: DataFrame) -> DataFrame:
    """``(node, degree)``: edge rows per source, repeats and self-loops counted."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``(node, degree)``: edge rows per destination, repeats and self-loops counted."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("degree"))


def row_degree(adjacency: DataFrame) -> DataFrame:
    """``node_degree``: each adjacency row's neighbour count, repeats included; rows are not merged."""
    keep = [c for c in adjacency.columns if c not in ("neighbors",)]
    return adjacency.select(*keep, F.size("neighbors").cast("bigint").alias("degree"))


def with_bucket(degrees: DataFrame, bounds: Sequence[int] = DEFAULT_BUCKET_BOUNDS) -> DataFrame:
    """Adds ``bucket``: the number of ``bounds`` strictly below the degree."""
    return degrees.withColumn("bucket", degree_bucket(F.col("degree"), bounds))


def bucket_histogram(degrees: DataFrame, bounds: Sequence[int] = DEFAULT_BUCKET_BOUNDS) -> DataFrame:
    """``(bucket, sources, edges, min_degree, max_degree)`` for every non-empty band."""
    return (
        with_bucket(degrees, bounds)
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("sources"),
            F.sum("degree").cast("bigint").alias("edges"),
            F.min("degree").alias("min_degree"),
            F.max("degree").alias("max_degree"),
        )
    )


def top_by(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with ``rank`` 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition, so the full table is never sorted. The
    numbering window then runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_degree_seeds(degrees: DataFrame, k: int = 1000) -> DataFrame:
    """``(rank, node, degree)``: the ``k`` nodes of highest degree, ties toward the lower id."""
    ranked = top_by(degrees, k, [F.desc("degree"), F.asc("node")])
    return ranked.select("rank", "node", "degree")


def degree_ranking(degrees: DataFrame) -> DataFrame:
    """``(position, node, degree)``: every row ranked by degree, highest first, ties toward the lower id."""
    return number_rows(degrees.select("node", "degree"), [F.desc("degree"), F.asc("node")])


def bucketed_degree_order(degrees: DataFrame, bounds: Sequence[int] = DEFAULT_BUCKET_BOUNDS) -> DataFrame:
    """``(position, node, degree, bucket)``: bands ascending, degree descending inside a band, then node."""
    banded = with_bucket(degrees.select("node", "degree"), bounds)
    return number_rows(banded, [F.asc("bucket"), F.desc("degree"), F.asc("node")])
