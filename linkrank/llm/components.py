"""Connected components of an edge table, by joins and sums alone.

Edges are rewritten in two alternating steps until every component is a star
around its smallest node: first each node hands its larger neighbours to its
smallest one, then its smaller neighbours. The number of rounds grows with the
logarithm of the size, also for long chains, and no step gathers the neighbours
of a node in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import store_rows


def relink(pairs: DataFrame, pointed: DataFrame) -> DataFrame:
    """Link the neighbour in each of ``pairs`` to the smallest node around its ``node``."""
    lowest = pointed.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    linked = pairs.join(lowest, "node").where("other != root")
    return linked.select(F.greatest("other", "root").alias("node"), F.least("other", "root").alias("other")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    ``edges`` has integer columns ``node`` and ``other``; direction, repeats and
    loops do not matter, and edges with a null end are ignored.
    """
    ordered = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    current = store_rows(ordered.where(edges["node"].isNotNull() & edges["other"].isNotNull() & F.expr("node > other")).distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.withColumnRenamed("other", "root")
        seen = state
        both = current.unionAll(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = relink(both.where("other > node"), both)
        # A node is its own neighbour here, so that it is linked to the smallest one too.
        own = larger.unionAll(larger.select("node", F.col("node").alias("other")).distinct())
        current = store_rows(relink(own, larger))
