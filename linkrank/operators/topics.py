"""Hub and authority scores for many topics at once, each on its own subgraph.

All topics share every pass over the edges: rows carry their topic as part of the
key, so the number of jobs doesn't grow with the number of topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numeric import safe_divide
from linkrank.operators.subgraph import DEFAULT_MIN_DEGREE, DEFAULT_MIN_SUPPORT
from linkrank.session import cut_lineage, store_rows


def topic_links(
    edges: DataFrame, seeds: DataFrame, min_degree: int = DEFAULT_MIN_DEGREE, min_support: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """``(topic, src, dst)``: the distinct hub-to-authority pairs of every topic's subgraph.

    ``seeds`` has ``topic`` and ``node``. Repeated edges are counted once for all
    topics, and the counts take their place from then on.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    pairs = store_rows(known.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows")))
    active = pairs.groupBy("src").agg(F.sum("rows").alias("degree")).where(F.col("degree") >= min_degree).select("src")
    from_active = pairs.join(active, "src", "left_semi")
    starts = seeds.where("topic is not null and node is not null").select("topic", F.col("node").alias("src")).distinct()
    support = from_active.join(starts, "src").groupBy("topic", "dst").agg(F.sum("rows").alias("support"))
    authorities = store_rows(support.where(F.col("support") >= min_support).select("topic", "dst"))
    return from_active.join(authorities, "dst").select("topic", "src", "dst")


def topic_scores(links: DataFrame, rounds: int = 2) -> DataFrame:
    """``(topic, node, role, score)`` after simultaneous HITS rounds on each topic's ``(topic, src, dst)`` links.

    Every node of a subgraph has a link, so a round's sums are its whole new state.
    """
    hub, authority = F.lit("H"), F.lit("A")
    to_hubs = links.select("topic", F.col("src").alias("node"), hub.alias("role"), F.col("dst").alias("nbr"), authority.alias("nbr_role"))
    to_authorities = links.select("topic", F.col("dst").alias("node"), authority.alias("role"), F.col("src").alias("nbr"), hub.alias("nbr_role"))
    rows = store_rows(to_hubs.unionByName(to_authorities))
    state = rows.select("topic", "node", "role").distinct().withColumn("score", F.lit(1.0))
    for _ in range(rounds):
        values = state.select("topic", F.col("node").alias("nbr"), F.col("role").alias("nbr_role"), "score")
        met = rows.join(values, ["topic", "nbr", "nbr_role"])
        # The sums are read twice, for the norms and for the scores.
        sums = cut_lineage(met.groupBy("topic", "node", "role").agg(F.sum("score").alias("total")))
        norms = sums.groupBy("topic", "role").agg(F.sqrt(F.sum(F.col("total") * F.col("total"))).alias("norm"))
        state = sums.join(norms, ["topic", "role"]).select(
            "topic", "node", "role", safe_divide(F.col("total"), F.col("norm")).alias("score")
        )
    return state
