"""Cheap estimates over the whole edge table, for sizing thresholds and spotting celebrities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import sketches
from linkrank.operators.degrees import out_degree
from linkrank.sources.tables import follow_edges


def approx_distinct_followers(spark: SparkSession, folder: str) -> DataFrame:
    """``(node, followers)``: estimated distinct followers of every followed account."""
    return sketches.approx_distinct_followers(follow_edges(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``(p, degree)``: out-degree quantiles at 0.5, 0.9, 0.99 and 0.999."""
    return sketches.degree_quantiles(out_degree(follow_edges(spark, folder)))


def sampled_bucket_bounds(spark: SparkSession, folder: str, bands: int = 10, fraction: float = 0.1) -> DataFrame:
    """``(bucket, upper_bound, sampled_sources)``: degree band bounds that split a sample of sources evenly."""
    return sketches.sampled_band_bounds(out_degree(follow_edges(spark, folder)), bands, fraction)


def approx_top_followed(spark: SparkSession, folder: str) -> DataFrame:
    """``(rank, node, estimate)``: accounts followed by more than 1% of all edges, approximately counted."""
    return sketches.approx_top_followed(follow_edges(spark, folder))
