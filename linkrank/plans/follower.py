"""Jobs over the crawled follow edges and the root set of seed accounts.

Each public function takes a session and the folder that holds the tables
(``follows.parquet``, ``root_set.parquet``, ...) and returns the job's result
as a DataFrame. Parameters default to the values the original batch jobs used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import subgraph as sg
from linkrank.operators.subgraph import DEFAULT_MIN_DEGREE, DEFAULT_MIN_SUPPORT
from linkrank.plans.ranking import rank_graph, rank_graph_converged, top_degree_seed_nodes
from linkrank.plans.reference_sql import follower_scores_sql
from linkrank.sources import sinks
from linkrank.sources.tables import follow_edges, seed_ids


def follower_hits_rank(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    rounds: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Hub and authority scores of the seed-grown follower subgraph: two simultaneous HITS rounds.

    Columns ``(node, role, score)``; a node in both sets has an ``H`` and an ``A`` row.
    With an output folder the scores are also written there as a Parquet table.
    """
    scores = rank_graph(follow_edges(spark, folder), seed_ids(spark, folder), min_degree, min_support, rounds)
    result = scores.select("node", "role", "score")
    if output is not None:
        result.write.mode("errorifexists").parquet(output)
    return result


def follower_hits_rank_top_seeds(
    spark: SparkSession,
    folder: str,
    k: int = 1000,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    rounds: int = 2,
    seeds_output: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """As :func:`follower_hits_rank`, with the ``k`` accounts of most outgoing follows as seeds.

    Optional outputs: the seed ids one per line, and the scores as a Parquet table.
    """
    edges = follow_edges(spark, folder)
    seeds = top_degree_seed_nodes(edges, k)
    if seeds_output is not None:
        sinks.write_node_set(seeds, seeds_output)
    result = rank_graph(edges, seeds, min_degree, min_support, rounds).select("node", "role", "score")
    if output is not None:
        result.write.mode("errorifexists").parquet(output)
    return result


def follower_hits_literal(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    rounds: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Scores whose previous values never advance: each node's normalised distinct degree.

    Columns ``(node, role, prev, score)``; ``prev`` stays 1.0. With an output
    folder the score lines ``NODE ROLE PREV SCORE`` are written there.
    """
    edges, seeds = follow_edges(spark, folder), seed_ids(spark, folder)
    scores = rank_graph(edges, seeds, min_degree, min_support, rounds, "frozen")
    if output is not None:
        sinks.write_scores(scores, output)
    return scores


def hits_many_rounds(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    rounds: int = 50,
) -> DataFrame:
    """Fifty alternating HITS rounds on the seed-grown subgraph: ``(node, role, score)``."""
    edges, seeds = follow_edges(spark, folder), seed_ids(spark, folder)
    return rank_graph(edges, seeds, min_degree, min_support, rounds, "alternating").select("node", "role", "score")


def hits_until_converged(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """HITS run until the scores settle: ``(node, role, score, rounds)``."""
    edges, seeds = follow_edges(spark, folder), seed_ids(spark, folder)
    return rank_graph_converged(edges, seeds, min_degree, min_support)


def support_threshold(edges: DataFrame, seeds: DataFrame, min_degree: int, quantile: float) -> int:
    """The support at ``quantile`` among candidate authorities, at least 1.

    Candidates are nodes that active seeds link to; the threshold comes back
    to the Spark driver as one number.
    """
    active = sg.active_sources(edges, min_degree)
    support = sg.authority_support(edges, sg.active_seeds(seeds, active))
    row = support.agg(F.percentile_approx("support", quantile, 10_000).alias("t")).collect()[0]
    return max(1, int(row["t"] or 1))


def follower_hits_rank_scaled(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    quantile: float = 0.99,
    rounds: int = 2,
) -> DataFrame:
    """Flagship scoring with the support threshold taken from the data.

    A fixed threshold suits one data size only; here the authorities are the
    top 1% of candidates by support from active seeds, so the scoring has a
    focused subgraph at any scale. Columns ``(node, role, score, min_support)``.
    """
    edges, seeds = follow_edges(spark, folder), seed_ids(spark, folder)
    threshold = support_threshold(edges, seeds, min_degree, quantile)
    scores = rank_graph(edges, seeds, min_degree, threshold, rounds)
    return scores.select("node", "role", "score", F.lit(threshold).cast("bigint").alias("min_support"))


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

FOLLOWER_HITS_RANK_SQL = follower_scores_sql(rounds=2, schedule="simultaneous")

FOLLOWER_HITS_RANK_TOP_SEEDS_SQL = follower_scores_sql(
    rounds=2,
    schedule="simultaneous",
    seeds_sql="SELECT src AS node FROM follows GROUP BY src ORDER BY COUNT(*) DESC, src LIMIT 1000",
)

FOLLOWER_HITS_LITERAL_SQL = follower_scores_sql(rounds=2, schedule="frozen", columns="node, role, prev, score")
