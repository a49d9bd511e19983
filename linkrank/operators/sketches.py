"""Approximate answers in one pass over the edge table.

* Distinct followers: a two-step partially aggregated count (see
  :func:`approx_distinct_followers` for why not a per-key sketch).
* Degree quantiles: ``percentile_approx`` over per-source degrees.
* Most-followed accounts: a partially aggregated count (see
  :func:`approx_top_followed`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.degrees import in_degree, top_by
from linkrank.session import store_rows


def approx_distinct_followers(edges: DataFrame) -> DataFrame:
    """``(node, followers)``: distinct sources per destination, counted exactly in two cheap steps.

    Repeated ``(src, dst)`` rows collapse in a partially aggregated
    ``groupBy``, then each destination counts its distinct pairs with another
    partial count. Pairs of one celebrity spread over all tasks (they differ
    in ``src``), so no task holds a hot group, and every key costs a few bytes.
    A per-key HyperLogLog sketch would cost about 12 KB per key at 1% error
    and, lacking a sparse mode, miscounts tiny groups (one register collision
    turns 3 followers into 2), so it is kept for :func:`sketched_distinct_followers`.
    """
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("followers"))


def sketched_distinct_followers(edges: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``(node, followers)``: HyperLogLog++ estimates, for few keys with very many followers each."""
    estimate = F.approx_count_distinct("src", rsd=relative_error)
    counts = edges.groupBy(F.col("dst").alias("node")).agg(estimate.alias("followers"))
    return counts.select("node", F.greatest(F.col("followers"), F.lit(1)).cast("bigint").alias("followers"))


def degree_quantiles(
    degrees: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """``(p, degree)``: approximate quantiles of ``degree``; each value occurs in the data.

    The rank error is at most ``n / accuracy`` (0.01% of the sources by default).
    """
    probs = [float(p) for p in probabilities]
    quantiles = degrees.agg(F.percentile_approx("degree", probs, accuracy).alias("q"))
    pairs = quantiles.select(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("d")).alias("z"))
    return pairs.select(F.explode("z").alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.d").cast("bigint").alias("degree")
    )


def sampled_band_bounds(
    degrees: DataFrame, bands: int = 10, fraction: float = 0.1, seed: int = 7, accuracy: int = 10_000
) -> DataFrame:
    """``(bucket, upper_bound, sampled_sources)``: band bounds chosen from a sample of degrees.

    Bounds are the ``i/bands`` quantiles of a Bernoulli sample of per-source
    degrees, deduplicated, so each band holds a similar share of sources.
    ``upper_bound`` is inclusive; the last band is open (null bound).
    """
    sample = degrees.sample(withReplacement=False, fraction=fraction, seed=seed)
    probs = [i / bands for i in range(1, bands)]
    q = sample.agg(
        F.percentile_approx("degree", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    )
    bounds = q.select(F.array_distinct(F.array_sort("q")).alias("b"), "n")
    rows = bounds.select(F.posexplode(F.concat("b", F.array(F.lit(None).cast("bigint")))).alias("bucket", "upper_bound"), "n")
    return rows.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.col("upper_bound").cast("bigint").alias("upper_bound"),
        F.col("n").cast("bigint").alias("sampled_sources"),
    )


def approx_top_followed(edges: DataFrame, share: float = 0.01, limit: int = 100) -> DataFrame:
    """``(rank, node, estimate)``: accounts that more than ``share`` of all edges lead to.

    The partially aggregated count ships one row per task and account, so it is
    exact for less than a sketch costs. It is stored once and read twice, for the
    total and for the accounts above it, so the edge table is read in one pass.
    At most ``limit`` rows, ranked by estimate descending, ties toward the lower id.
    """
    counts = store_rows(in_degree(edges))
    total = counts.agg(F.coalesce(F.sum("degree"), F.lit(0))).first()[0]
    reported = counts.where(F.col("degree") > share * total).select("node", F.col("degree").alias("estimate"))
    return top_by(reported, limit, [F.desc("estimate"), F.asc("node")]).select("rank", "node", "estimate")
