"""How much the audiences of authorities overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Authorities of one hub that a single task pairs with the hub's other ones.
SLICE = 1000


def co_followed(scored: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """``(node_a, node_b, shared_hubs, similarity)`` for every two authorities that share a hub.

    ``scored`` holds distinct ``(src, dst)`` pairs of hub and authority.
    ``similarity`` is the number of shared hubs divided by the number of hubs that
    follow at least one of the two; ``node_a`` is the lower id.

    A hub that follows very many authorities makes a pair of every two of them. Its
    list is dealt out in slices, each of which meets the whole list in a task of
    its own, and pairs are counted before they are shuffled.
    """
    shares = scored.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / slice_size).cast("int").alias("shares"))
    lists = scored.join(shares, "src")
    left = lists.select("src", F.pmod(F.xxhash64("dst"), "shares").cast("int").alias("share"), F.col("dst").alias("node_a"))
    every = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    right = lists.select("src", every, F.col("dst").alias("node_b"))
    pairs = left.join(right, ["src", "share"]).where("node_a < node_b")
    counted = pairs.groupBy("node_a", "node_b").agg(F.count(F.lit(1)).alias("shared_hubs"))
    hubs = scored.groupBy("dst").agg(F.count(F.lit(1)).alias("hubs"))
    with_a = counted.join(hubs.select(F.col("dst").alias("node_a"), F.col("hubs").alias("hubs_a")), "node_a")
    with_both = with_a.join(hubs.select(F.col("dst").alias("node_b"), F.col("hubs").alias("hubs_b")), "node_b")
    either = F.col("hubs_a") + F.col("hubs_b") - F.col("shared_hubs")
    return with_both.select("node_a", "node_b", "shared_hubs", (F.col("shared_hubs") / either).alias("similarity"))
