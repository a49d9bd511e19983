"""End-to-end scoring: raw edges and seeds in, hub and authority scores out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.degrees import out_degree, top_degree_seeds
from linkrank.operators.scoring import LinkEdges, run_rounds, run_until_converged
from linkrank.operators.subgraph import (
    DEFAULT_MIN_DEGREE,
    DEFAULT_MIN_SUPPORT,
    Subgraph,
    base_subgraph,
    init_scores,
)
from linkrank.session import cut_lineage


@dataclass(frozen=True)
class ScoringInput:
    """A materialised subgraph ready for scoring: its links and its starting state."""

    subgraph: Subgraph
    edges: DataFrame  # distinct scored (src, dst), checkpointed
    links: LinkEdges
    initial: DataFrame  # (node, role, prev, score), all 1.0


def prepare_scoring(
    edges: DataFrame,
    seeds: DataFrame,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
) -> ScoringInput:
    """Grow the seeds into the scored subgraph and materialise it once.

    The scored edges are checkpointed, so every round reads a small stored
    table instead of recomputing the expansion over the full edge bag.
    """
    sub = base_subgraph(edges, seeds, min_degree, min_support)
    scored = cut_lineage(sub.edges)
    hubs = scored.select(F.col("src").alias("node")).distinct()
    authorities = scored.select(F.col("dst").alias("node")).distinct()
    return ScoringInput(sub, scored, LinkEdges.from_edges(scored), init_scores(hubs, authorities))


def rank_graph(
    edges: DataFrame,
    seeds: DataFrame,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    rounds: int = 2,
    schedule: str = "simultaneous",
) -> DataFrame:
    """``(node, role, prev, score)`` after ``rounds`` rounds of ``schedule`` on the seed-grown subgraph.

    ``schedule`` is ``simultaneous`` (both roles from the previous round),
    ``alternating`` (authorities first, hubs from the new authorities) or
    ``frozen`` (previous scores never advance, so the result is each node's
    normalised distinct degree in the subgraph).
    """
    prepared = prepare_scoring(edges, seeds, min_degree, min_support)
    return run_rounds(prepared.initial, prepared.links, rounds, schedule)


def rank_graph_converged(
    edges: DataFrame,
    seeds: DataFrame,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    tolerance: float = 1e-13,
    max_rounds: int = 10_000,
) -> DataFrame:
    """``(node, role, score, rounds)``: alternating rounds until the scores stop moving.

    The result is the leading singular vector pair of the subgraph's 0/1
    matrix (authorities right, hubs left) when the top singular value is not
    repeated.
    """
    prepared = prepare_scoring(edges, seeds, min_degree, min_support)
    final, rounds = run_until_converged(prepared.initial, prepared.links, tolerance, max_rounds, "alternating")
    return final.select("node", "role", "score", F.lit(rounds).cast("int").alias("rounds"))


def top_degree_seed_nodes(edges: DataFrame, k: int) -> DataFrame:
    """``(node)``: the ``k`` sources of most edge rows, ties toward the lower id."""
    return top_degree_seeds(out_degree(edges), k).select("node")
