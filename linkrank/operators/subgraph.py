"""Growing a set of seed accounts into the focused subgraph that scoring runs on.

Over the edge bag ``E``:

* ``active`` = sources with at least ``min_degree`` edge rows;
* ``authorities`` = nodes with at least ``min_support`` edge rows whose source is
  an active seed (a seed that follows a node twice adds 2);
* ``hubs`` = active sources with at least one edge into an authority;
* the scored edges are the distinct ``(hub, authority)`` pairs of ``E``.

Every step is a partially aggregated count or a semi-join on edge rows; no
adjacency list is built. The small sets (seeds, authorities) are joined
without naming a strategy: adaptive execution broadcasts them when their
measured size is below the broadcast threshold and falls back to a shuffle
join, with skewed partitions split, when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.adjacency import group_neighbors
from linkrank.operators.degrees import out_degree
from linkrank.session import store_rows

DEFAULT_MIN_DEGREE = 50
DEFAULT_MIN_SUPPORT = 1500


def distinct_seeds(seeds: DataFrame) -> DataFrame:
    """``(node)``: the distinct seed ids (the first column of ``seeds``), nulls dropped."""
    first = seeds.columns[0]
    return seeds.select(F.col(first).alias("node")).where(F.col("node").isNotNull()).distinct()


def active_sources(edges: DataFrame, min_degree: int = DEFAULT_MIN_DEGREE) -> DataFrame:
    """``(node, degree)``: sources with at least ``min_degree`` edge rows."""
    return out_degree(edges).where(F.col("degree") >= min_degree)


def active_seeds(seeds: DataFrame, active: DataFrame) -> DataFrame:
    """``(node)``: distinct seeds that are active sources."""
    return distinct_seeds(seeds).join(active.select("node"), "node", "left_semi")


def seed_edges(edges: DataFrame, seeds_active: DataFrame) -> DataFrame:
    """Edge rows whose source is an active seed."""
    return edges.join(seeds_active.select(F.col("node").alias("src")), "src", "left_semi")


def authority_support(edges: DataFrame, seeds_active: DataFrame) -> DataFrame:
    """``(node, support, seeders)`` for every node that an active seed links to.

    ``support`` counts edge rows (repeats count); ``seeders`` counts distinct seeds.
    """
    from_seeds = seed_edges(edges, seeds_active)
    pairs = from_seeds.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(F.col("dst").alias("node")).agg(
        F.sum("n").cast("bigint").alias("support"),
        F.count(F.lit(1)).alias("seeders"),
    )


def authority_set(edges: DataFrame, seeds_active: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """``(node, support)``: nodes with at least ``min_support`` edge rows from active seeds."""
    support = seed_edges(edges, seeds_active).groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).alias("support")
    )
    return support.where(F.col("support") >= min_support)


def edges_into(edges: DataFrame, authorities: DataFrame, active: DataFrame) -> DataFrame:
    """Edge rows from active sources into authorities (the hub-to-authority rows, repeats kept)."""
    into = edges.join(authorities.select(F.col("node").alias("dst")), "dst", "left_semi")
    return into.join(active.select(F.col("node").alias("src")), "src", "left_semi").select("src", "dst")


def hub_set(edges: DataFrame, authorities: DataFrame, active: DataFrame) -> DataFrame:
    """``(node)``: active sources with at least one edge into an authority."""
    return edges_into(edges, authorities, active).select(F.col("src").alias("node")).distinct()


@dataclass(frozen=True)
class Subgraph:
    """The sets and edges that seed expansion produces."""

    active: DataFrame  # (node, degree)
    seeds_active: DataFrame  # (node)
    authorities: DataFrame  # (node, support)
    hub_rows: DataFrame  # (src, dst): edge rows from hubs into authorities, repeats kept
    edges: DataFrame  # (src, dst): distinct scored pairs

    @property
    def hubs(self) -> DataFrame:
        return self.edges.select(F.col("src").alias("node")).distinct()

    def in_rows(self) -> DataFrame:
        """Authorities' follower lists cut down to hubs: ``(node, neighbors)``, ascending, repeats kept."""
        return group_neighbors(self.hub_rows, "dst", "src")

    def out_rows(self) -> DataFrame:
        """Hubs' followed lists cut down to authorities: ``(node, neighbors)``, ascending, repeats kept."""
        return group_neighbors(self.hub_rows, "src", "dst")


def base_subgraph(
    edges: DataFrame,
    seeds: DataFrame,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
) -> Subgraph:
    """Grow ``seeds`` into authorities, hubs and the distinct edges between them.

    Edges without both endpoints name no link and are dropped first. Doing it
    once up front also gives every use of the edge table the same plan, so
    Spark reuses the out-degree shuffle instead of recomputing it per use.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    active = active_sources(edges, min_degree)
    seeds_active = active_seeds(seeds, active)
    # Stored, the authorities have a known size, so Spark need not shuffle the edge table to find their hubs.
    authorities = store_rows(authority_set(edges, seeds_active, min_support))
    hub_rows = edges_into(edges, authorities, active)
    scored = hub_rows.distinct()
    return Subgraph(active, seeds_active, authorities, hub_rows, scored)


def init_scores(hubs: DataFrame, authorities: DataFrame) -> DataFrame:
    """``(node, role, prev, score)``: hubs tagged ``H``, authorities ``A``, both scores 1.

    A node in both sets gets two rows; repeated ids are removed.
    """
    one = F.lit(1.0)
    tagged_hubs = hubs.select("node", F.lit("H").alias("role"))
    tagged_auth = authorities.select("node", F.lit("A").alias("role"))
    return tagged_hubs.unionByName(tagged_auth).distinct().select("node", "role", one.alias("prev"), one.alias("score"))


def merge_links(out_rows: DataFrame, in_rows: DataFrame) -> DataFrame:
    """``(node, direction, neighbors)``: out-rows tagged ``O`` and in-rows tagged ``I``.

    One row per node and direction; when a node has several lists in one
    direction, the greatest list wins, which does not depend on input order.
    """
    tagged = out_rows.select("node", F.lit("O").alias("direction"), "neighbors").unionByName(
        in_rows.select("node", F.lit("I").alias("direction"), "neighbors")
    )
    return tagged.groupBy("node", "direction").agg(F.max("neighbors").alias("neighbors"))
