"""The seed-expansion jobs, their summaries and reports, over ``follows`` and ``root_set``.

Each step of growing the root set into a scored subgraph is available on its
own (authorities, their follower lists, hubs, their followed lists, pruned
lists, starting scores, links) so that a run can be inspected or resumed
step by step. All of them share :func:`linkrank.operators.subgraph.base_subgraph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import link_line
from linkrank.operators import subgraph as sg
from linkrank.operators.adjacency import group_neighbors
from linkrank.operators.degrees import out_degree, top_by
from linkrank.operators.scoring import run_saved_rounds
from linkrank.operators.subgraph import DEFAULT_MIN_DEGREE, DEFAULT_MIN_SUPPORT
from linkrank.plans.graph_stats import handles_for
from linkrank.plans.ranking import prepare_scoring, rank_graph
from linkrank.plans.reference_sql import rounds_ctes, subgraph_ctes, subgraph_state_ctes
from linkrank.session import scratch_path
from linkrank.sources import sinks
from linkrank.sources.tables import follow_edges, read_table, seed_ids


def _subgraph(spark: SparkSession, folder: str, min_degree: int, min_support: int) -> tuple[DataFrame, sg.Subgraph]:
    edges = follow_edges(spark, folder)
    return edges, sg.base_subgraph(edges, seed_ids(spark, folder), min_degree, min_support)


def authority_set_job(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """``(node, support)``: accounts linked at least ``min_support`` times by active seeds."""
    _, sub = _subgraph(spark, folder, min_degree, min_support)
    if output is not None:
        sinks.write_node_set(sub.authorities, output)
    return sub.authorities


def authority_in_rows_job(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """``(node, neighbors)``: every authority's complete follower list, ascending, repeats kept."""
    edges, sub = _subgraph(spark, folder, min_degree, min_support)
    into = edges.join(sub.authorities.select(F.col("node").alias("dst")), "dst", "left_semi")
    rows = group_neighbors(into, "dst", "src")
    if output is not None:
        sinks.write_adjacency(rows, output)
    return rows


def hub_expansion_job(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """``(node)``: active accounts that follow at least one authority."""
    _, sub = _subgraph(spark, folder, min_degree, min_support)
    hubs = sub.hub_rows.select(F.col("src").alias("node")).distinct()
    if output is not None:
        sinks.write_node_set(hubs, output)
    return hubs


def hub_out_rows_job(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """``(node, neighbors)``: every hub's complete followed list, not limited to authorities."""
    edges, sub = _subgraph(spark, folder, min_degree, min_support)
    hubs = sub.hub_rows.select(F.col("src")).distinct()
    rows = group_neighbors(edges.join(hubs, "src", "left_semi"), "src", "dst")
    if output is not None:
        sinks.write_adjacency(rows, output)
    return rows


def prune_in_rows_job(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """``(node, neighbors)``: authorities' follower lists cut down to hubs, order and repeats kept.

    An ascending list filtered stays ascending, so the cut list is built
    directly from the hub-to-authority edge rows.
    """
    _, sub = _subgraph(spark, folder, min_degree, min_support)
    rows = sub.in_rows()
    if output is not None:
        sinks.write_adjacency(rows, output)
    return rows


def prune_out_rows_job(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """``(node, neighbors)``: hubs' followed lists cut down to authorities, order and repeats kept."""
    _, sub = _subgraph(spark, folder, min_degree, min_support)
    rows = sub.out_rows()
    if output is not None:
        sinks.write_adjacency(rows, output)
    return rows


def score_init_job(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """``(node, role, prev, score, line)``: the starting state, every hub and authority at 1.

    ``line`` is the starting score line, e.g. ``10 A  1 1``; with an output
    folder all lines are written as one file.
    """
    _, sub = _subgraph(spark, folder, min_degree, min_support)
    hubs = sub.hub_rows.select(F.col("src").alias("node")).distinct()
    state = sg.init_scores(hubs, sub.authorities.select("node"))
    result = state.withColumn(
        "line", F.concat(F.col("node").cast("string"), F.lit(" "), F.col("role"), F.lit("  1 1"))
    )
    if output is not None:
        sinks.write_lines(result.select("line"), output, num_files=1)
    return result


def link_merge_job(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    output: str | None = None,
) -> DataFrame:
    """``(node, direction, neighbors, line)``: hubs' pruned out-lists (``O``) and authorities' in-lists (``I``)."""
    _, sub = _subgraph(spark, folder, min_degree, min_support)
    links = sg.merge_links(sub.out_rows(), sub.in_rows())
    result = links.withColumn("line", link_line(F.col("node"), F.col("direction"), F.col("neighbors")))
    if output is not None:
        sinks.write_lines(result.select("line"), output, num_files=1)
    return result


def base_subgraph(
    spark: SparkSession, folder: str, min_degree: int = DEFAULT_MIN_DEGREE, min_support: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """``(src, dst)``: the distinct hub-to-authority edges that scoring runs on."""
    _, sub = _subgraph(spark, folder, min_degree, min_support)
    return sub.edges


def subgraph_summary(
    spark: SparkSession, folder: str, min_degree: int = DEFAULT_MIN_DEGREE, min_support: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """One row counting what seed expansion produces.

    Each count is a one-row aggregate; the rows are stacked and folded into
    one, so no join is needed and shared subplans are computed once.
    """
    edges, sub = _subgraph(spark, folder, min_degree, min_support)
    seeds = sg.distinct_seeds(seed_ids(spark, folder))
    hubs = sub.edges.select(F.col("src").alias("node")).distinct()
    auth = sub.authorities.select("node")
    columns = [
        "active_sources",
        "seeds",
        "active_seeds",
        "authorities",
        "hubs",
        "both_roles",
        "scored_edges",
        "score_rows",
    ]
    parts = {
        "active_sources": sub.active,
        "seeds": seeds,
        "active_seeds": sub.seeds_active,
        "authorities": auth,
        "hubs": hubs,
        "both_roles": hubs.join(auth, "node", "left_semi"),
        "scored_edges": sub.edges,
    }
    null = F.lit(None).cast("bigint")
    rows = None
    for name, df in parts.items():
        row = df.agg(*[(F.count(F.lit(1)) if c == name else null).alias(c) for c in columns])
        rows = row if rows is None else rows.unionByName(row)
    folded = rows.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in columns if c != "score_rows"])
    return folded.withColumn("score_rows", F.col("hubs") + F.col("authorities")).select(*columns)


def authority_support_counts(spark: SparkSession, folder: str, min_degree: int = DEFAULT_MIN_DEGREE) -> DataFrame:
    """``(node, support, seeders)`` for every node an active seed links to, to choose the support threshold."""
    edges = follow_edges(spark, folder)
    active = sg.active_sources(edges, min_degree)
    return sg.authority_support(edges, sg.active_seeds(seed_ids(spark, folder), active))


def seed_check(spark: SparkSession, folder: str, min_degree: int = DEFAULT_MIN_DEGREE) -> DataFrame:
    """``(account_id, times_listed, out_degree, active, in_accounts)`` for every listed seed.

    Only the seeds' edges are counted: the edge scan is semi-joined with the
    seed ids before the count.
    """
    listed = (
        read_table(spark, folder, "root_set", ["account_id"])
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("times_listed"))
    )
    edges = follow_edges(spark, folder)
    seed_edges = edges.join(listed.select(F.col("account_id").alias("src")), "src", "left_semi")
    degrees = out_degree(seed_edges).select(F.col("node").alias("account_id"), F.col("degree").alias("out_degree"))
    accounts = read_table(spark, folder, "accounts", ["account_id"]).withColumn("in_accounts", F.lit(True))
    found = accounts.join(listed.select("account_id"), "account_id", "left_semi")
    checked = listed.join(degrees, "account_id", "left").join(found, "account_id", "left")
    return checked.select(
        "account_id",
        "times_listed",
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree"),
        (F.coalesce(F.col("out_degree"), F.lit(0)) >= min_degree).alias("active"),
        F.coalesce(F.col("in_accounts"), F.lit(False)).alias("in_accounts"),
    )


#: Scores closer than this, relative to the higher one, count as equal in a ranking.
SCORE_TIE = 1e-12


def top_scores(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` with their ``rank``; nearly equal scores rank by lower ``node``.

    In descending order, a score within ``SCORE_TIE`` of the one before it ties
    with it. Only the values down to just below the k-th score matter. However many
    rows tie, these are at most ``k`` values and the few thousand doubles that lie
    within so small a distance, so they are ordered and broadcast on their own.
    """
    least = scores.orderBy(F.desc("score")).limit(k).agg(F.min("score")).first()[0]
    near = scores.where(F.col("score") >= F.lit(least) * (1 - SCORE_TIE))
    down = Window.orderBy(F.desc("score"))
    above = F.lag("score").over(down)
    steps = near.select("score").distinct().withColumn("step", (above - F.col("score") > above * SCORE_TIE).cast("int"))
    tied = steps.select("score", F.coalesce(F.sum("step").over(down), F.lit(0)).alias("tie"))
    return top_by(near.join(F.broadcast(tied), "score"), k, [F.asc("tie"), F.asc("node")]).drop("tie")


def top_ranked_accounts(
    spark: SparkSession,
    folder: str,
    k: int = 20,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """``(role, rank, node, score, handle)``: the ``k`` strongest hubs and authorities of the flagship run."""
    scores = rank_graph(follow_edges(spark, folder), seed_ids(spark, folder), min_degree, min_support)
    tops = [top_scores(scores.where(F.col("role") == role), k) for role in ("H", "A")]
    report = tops[0].unionByName(tops[1])
    accounts = read_table(spark, folder, "accounts", ["account_id", "handle"])
    return handles_for(report, accounts).select(
        "role", "rank", "node", "score", "handle"
    )


def hits_resume_after_stop(
    spark: SparkSession,
    folder: str,
    rounds: int = 10,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    state_path: str | None = None,
    start_round: int | None = None,
) -> DataFrame:
    """``(round, node, role, score)`` for rounds 1..``rounds``, every round saved as it finishes.

    Called again with the same ``state_path``, the run resumes from the last
    complete saved round (or from ``start_round``) and gives the same rows as
    an unbroken run.
    """
    prepared = prepare_scoring(follow_edges(spark, folder), seed_ids(spark, folder), min_degree, min_support)
    path = state_path or scratch_path(spark, "hits-rounds")
    saved = run_saved_rounds(prepared.initial, prepared.links, rounds, path, "simultaneous", start_round)
    return saved.select("round", "node", "role", "score")


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

_EXPANSION = subgraph_ctes()

AUTHORITY_SET_SQL = f"WITH {_EXPANSION}\nSELECT node, support FROM auth"

AUTHORITY_IN_ROWS_SQL = f"""WITH {_EXPANSION}
SELECT dst AS node, list(src ORDER BY src) AS neighbors FROM e WHERE dst IN (SELECT node FROM auth) GROUP BY dst"""

HUB_EXPANSION_SQL = f"WITH {_EXPANSION}\nSELECT node FROM hubs"

HUB_OUT_ROWS_SQL = f"""WITH {_EXPANSION}
SELECT src AS node, list(dst ORDER BY dst) AS neighbors FROM e WHERE src IN (SELECT node FROM hubs) GROUP BY src"""

PRUNE_IN_ROWS_SQL = f"""WITH {_EXPANSION}
SELECT dst AS node, list(src ORDER BY src) AS neighbors FROM e
WHERE dst IN (SELECT node FROM auth) AND src IN (SELECT node FROM hubs) GROUP BY dst"""

PRUNE_OUT_ROWS_SQL = f"""WITH {_EXPANSION}
SELECT src AS node, list(dst ORDER BY dst) AS neighbors FROM e
WHERE src IN (SELECT node FROM hubs) AND dst IN (SELECT node FROM auth) GROUP BY src"""

SCORE_INIT_SQL = f"""WITH {_EXPANSION}
SELECT node, role, 1.0::DOUBLE AS prev, 1.0::DOUBLE AS score, CAST(node AS VARCHAR) || ' ' || role || '  1 1' AS line
FROM (SELECT node, 'H' AS role FROM hubs UNION ALL SELECT node, 'A' FROM auth)"""

LINK_MERGE_SQL = f"""WITH {_EXPANSION},
l AS (SELECT src AS node, 'O' AS direction, list(dst ORDER BY dst) AS neighbors FROM hubrows GROUP BY src
      UNION ALL SELECT dst, 'I', list(src ORDER BY src) FROM hubrows GROUP BY dst)
SELECT node, direction, neighbors,
       CAST(node AS VARCHAR) || ' ' || direction || chr(9) || array_to_string(list_transform(neighbors, lambda x: CAST(x AS VARCHAR) || ' '), '') AS line
FROM l"""

BASE_SUBGRAPH_SQL = f"WITH {_EXPANSION}\nSELECT src, dst FROM se"

SUBGRAPH_SUMMARY_SQL = f"""WITH {_EXPANSION}
SELECT (SELECT COUNT(*) FROM act) AS active_sources, (SELECT COUNT(*) FROM seeds) AS seeds,
       (SELECT COUNT(*) FROM aseed) AS active_seeds, (SELECT COUNT(*) FROM auth) AS authorities,
       (SELECT COUNT(*) FROM hubs) AS hubs,
       (SELECT COUNT(*) FROM hubs WHERE node IN (SELECT node FROM auth)) AS both_roles,
       (SELECT COUNT(*) FROM se) AS scored_edges,
       (SELECT COUNT(*) FROM hubs) + (SELECT COUNT(*) FROM auth) AS score_rows"""

AUTHORITY_SUPPORT_COUNTS_SQL = f"""WITH {_EXPANSION}
SELECT dst AS node, COUNT(*) AS support, COUNT(DISTINCT src) AS seeders FROM e
WHERE src IN (SELECT node FROM aseed) GROUP BY dst"""

SEED_CHECK_SQL = """
WITH l AS (SELECT account_id, COUNT(*) AS times_listed FROM root_set WHERE account_id IS NOT NULL GROUP BY account_id),
     o AS (SELECT src, COUNT(*) AS degree FROM follows GROUP BY src)
SELECT l.account_id, l.times_listed, COALESCE(o.degree, 0) AS out_degree, COALESCE(o.degree, 0) >= 50 AS active,
       l.account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) AS in_accounts
FROM l LEFT JOIN o ON o.src = l.account_id
"""

HITS_RESUME_AFTER_STOP_SQL = (
    f"WITH {_EXPANSION},{subgraph_state_ctes()},{rounds_ctes(10, 'simultaneous')}\n"
    + "\nUNION ALL\n".join(f"SELECT {r}::INT AS round, node, role, score FROM st{r}" for r in range(1, 11))
)
