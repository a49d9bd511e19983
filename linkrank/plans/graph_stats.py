"""Whole-graph statistics and reports over the follow edges and the account dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import adjacency_line
from linkrank.operators import adjacency as adj
from linkrank.operators.degrees import bucket_histogram, in_degree, out_degree, top_by, top_degree_seeds
from linkrank.operators.edge_table import EdgeTable
from linkrank.operators.subgraph import DEFAULT_MIN_DEGREE
from linkrank.session import scratch_path
from linkrank.sources import sinks
from linkrank.sources.tables import follow_edges, read_table


def out_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(node, degree)``: outgoing follow rows per account."""
    return out_degree(follow_edges(spark, folder))


def in_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(node, degree)``: incoming follow rows per account, celebrities included."""
    return in_degree(follow_edges(spark, folder))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row profiling the multigraph: edges, distinct edges, self-loops, node counts, largest degrees.

    Three partially aggregated counts (by source, by destination, by pair) each
    collapse to one row; the rows are stacked and folded, so no join is needed.
    """
    edges = follow_edges(spark, folder)
    null = F.lit(None).cast("bigint")
    columns = ["edges", "distinct_edges", "self_loops", "sources", "destinations", "max_out_degree", "max_in_degree"]

    def row(**values) -> list:
        return [values.get(c, null).alias(c) for c in columns]

    by_src = out_degree(edges).agg(
        *row(
            edges=F.sum("degree").cast("bigint"),
            sources=F.count(F.lit(1)),
            max_out_degree=F.max("degree"),
        )
    )
    by_dst = in_degree(edges).agg(*row(destinations=F.count(F.lit(1)), max_in_degree=F.max("degree")))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    by_pair = pairs.agg(
        *row(
            distinct_edges=F.count(F.lit(1)),
            self_loops=F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).cast("bigint"),
        )
    )
    stacked = by_src.unionByName(by_dst).unionByName(by_pair)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def node_universe(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The vertex table: every id named by edges, accounts or seeds, with where it appears.

    Columns ``(node, in_follows, in_accounts, is_seed)``.
    """
    edges = follow_edges(spark, folder)
    accounts = read_table(spark, folder, "accounts", ["account_id"])
    seeds = read_table(spark, folder, "root_set", ["account_id"])
    t, f = F.lit(True), F.lit(False)
    named = (
        edges.select(F.col("src").alias("node"), t.alias("e"), f.alias("a"), f.alias("s"))
        .unionByName(edges.select(F.col("dst").alias("node"), t.alias("e"), f.alias("a"), f.alias("s")))
        .unionByName(accounts.select(F.col("account_id").alias("node"), f.alias("e"), t.alias("a"), f.alias("s")))
        .unionByName(seeds.select(F.col("account_id").alias("node"), f.alias("e"), f.alias("a"), t.alias("s")))
    )
    universe = named.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.bool_or("e").alias("in_follows"), F.bool_or("a").alias("in_accounts"), F.bool_or("s").alias("is_seed")
    )
    if output is not None:
        universe.write.mode("errorifexists").parquet(output)
    return universe


def orphan_edge_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``(node, as_src, as_dst)``: ids that edges name but the account dump lacks, with edge counts."""
    edges = follow_edges(spark, folder)
    accounts = read_table(spark, folder, "accounts", ["account_id"]).select(F.col("account_id").alias("node"))
    one, zero = F.lit(1), F.lit(0)
    touches = edges.select(F.col("src").alias("node"), one.alias("s"), zero.alias("d")).unionByName(
        edges.select(F.col("dst").alias("node"), zero.alias("s"), one.alias("d"))
    )
    counts = touches.groupBy("node").agg(
        F.sum("s").cast("bigint").alias("as_src"), F.sum("d").cast("bigint").alias("as_dst")
    )
    return counts.join(accounts, "node", "left_anti")


def degree_bucket_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """``(bucket, sources, edges, min_degree, max_degree)`` of out-degrees in the ten degree bands."""
    return bucket_histogram(out_degree(follow_edges(spark, folder)))


def handles_for(nodes: DataFrame, accounts: DataFrame) -> DataFrame:
    """``nodes`` with ``handle`` from the account dump (null when absent).

    ``nodes`` is a short report (a top-k), so it is broadcast to filter the
    account scan; the account dump itself is never shuffled.
    """
    keys = nodes.select("node").distinct()
    found = accounts.select(F.col("account_id").alias("node"), "handle").join(F.broadcast(keys), "node")
    return nodes.join(found, "node", "left")


def in_degree_ranking(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """``(rank, node, degree, handle)``: the ``k`` most-followed accounts, ties toward the lower id."""
    top = top_by(in_degree(follow_edges(spark, folder)), k, [F.desc("degree"), F.asc("node")])
    accounts = read_table(spark, folder, "accounts", ["account_id", "handle"])
    return handles_for(top, accounts).select("rank", "node", "degree", "handle")


def top_degree_seed_report(spark: SparkSession, folder: str, k: int = 1000, output: str | None = None) -> DataFrame:
    """``(rank, node, degree)``: the ``k`` accounts with the most outgoing follows, as seed hubs."""
    seeds = top_degree_seeds(out_degree(follow_edges(spark, folder)), k)
    if output is not None:
        sinks.write_node_set(seeds, output)
    return seeds


def in_adjacency_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``(node, neighbors, line)``: every account's follower list as adjacency text."""
    result = adj.with_line(adj.in_adjacency(follow_edges(spark, folder)))
    if output is not None:
        sinks.write_lines(result.select("line"), output)
    return result


def out_adjacency_job(
    spark: SparkSession, folder: str, min_degree: int = DEFAULT_MIN_DEGREE, output: str | None = None
) -> DataFrame:
    """``(node, neighbors, line)``: followed lists of accounts with at least ``min_degree`` follows."""
    result = adj.with_line(adj.out_adjacency(follow_edges(spark, folder), min_degree))
    if output is not None:
        sinks.write_lines(result.select("line"), output)
    return result


def chunked_adjacency_export(
    spark: SparkSession,
    folder: str,
    max_ids: int = 1000,
    min_degree: int = 50,
    in_output: str | None = None,
    out_output: str | None = None,
) -> DataFrame:
    """``(node, direction, piece, ids, line)``: follower (``I``) and followed (``O``) lists in lines of bounded length.

    Only a list's last line holds fewer than ``max_ids`` ids, so no list has to be
    one value. Followed lists are those of accounts with at least ``min_degree`` edges.
    """
    edges = follow_edges(spark, folder)
    active = out_degree(edges).where(F.col("degree") >= min_degree).select(F.col("node").alias("src"))

    def pieces(rows: DataFrame, direction: str, key: str, value: str, output: str | None) -> DataFrame:
        cut = adj.chunked_lists(rows, key, value, max_ids).select(
            "node",
            F.lit(direction).alias("direction"),
            (F.col("part") + 1).alias("piece"),
            F.size("neighbors").cast("bigint").alias("ids"),
            adjacency_line(F.col("node"), F.col("neighbors")).alias("line"),
        )
        if output is not None:
            sinks.write_lines(cut.select("line"), output)
        return cut

    followers = pieces(edges, "I", "dst", "src", in_output)
    return followers.unionByName(pieces(edges.join(active, "src", "left_semi"), "O", "src", "dst", out_output))


def edge_table_merge(spark: SparkSession, folder: str, table_path: str | None = None, days_per_batch: int | None = None) -> DataFrame:
    """One row per distinct edge with sightings, first follow time and last crawl time.

    Crawl days are merged into an edge table with one partition per day;
    days already merged are skipped. By default all unmerged days form one
    batch, which is one pass over the edge rows.
    """
    rows = read_table(spark, folder, "follows", ["src", "dst", "followed_at", "crawled_at", "crawl_day"])
    table = EdgeTable(spark, table_path or scratch_path(spark, "edge-table"))
    if days_per_batch is None:
        table.merge(rows)
    else:
        days = sorted(r["crawl_day"] for r in rows.select("crawl_day").distinct().collect())
        for start in range(0, len(days), days_per_batch):
            batch = days[start : start + days_per_batch]
            table.merge(rows.where(F.col("crawl_day").isin(batch)))
    return table.read()


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

OUT_DEGREE_SQL = "SELECT src AS node, COUNT(*) AS degree FROM follows GROUP BY src"

IN_DEGREE_SQL = "SELECT dst AS node, COUNT(*) AS degree FROM follows GROUP BY dst"

GRAPH_SUMMARY_SQL = """
WITH o AS (SELECT src, COUNT(*) AS c FROM follows GROUP BY src),
     i AS (SELECT dst, COUNT(*) AS c FROM follows GROUP BY dst)
SELECT (SELECT COUNT(*) FROM follows) AS edges,
       (SELECT COUNT(*) FROM (SELECT DISTINCT src, dst FROM follows)) AS distinct_edges,
       (SELECT COUNT(*) FROM follows WHERE src = dst) AS self_loops,
       (SELECT COUNT(*) FROM o) AS sources,
       (SELECT COUNT(*) FROM i) AS destinations,
       (SELECT MAX(c) FROM o) AS max_out_degree,
       (SELECT MAX(c) FROM i) AS max_in_degree
"""

NODE_UNIVERSE_SQL = """
WITH ids AS (
    SELECT src AS node, TRUE AS e, FALSE AS a, FALSE AS s FROM follows
    UNION ALL SELECT dst, TRUE, FALSE, FALSE FROM follows
    UNION ALL SELECT account_id, FALSE, TRUE, FALSE FROM accounts
    UNION ALL SELECT account_id, FALSE, FALSE, TRUE FROM root_set)
SELECT node, bool_or(e) AS in_follows, bool_or(a) AS in_accounts, bool_or(s) AS is_seed
FROM ids WHERE node IS NOT NULL GROUP BY node
"""

ORPHAN_EDGE_IDS_SQL = """
WITH t AS (SELECT src AS node, 1 AS s, 0 AS d FROM follows UNION ALL SELECT dst, 0, 1 FROM follows)
SELECT node, SUM(s)::BIGINT AS as_src, SUM(d)::BIGINT AS as_dst FROM t
WHERE node NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY node
"""

DEGREE_BUCKET_HISTOGRAM_SQL = """
WITH o AS (SELECT src, COUNT(*) AS degree FROM follows GROUP BY src),
     b AS (SELECT degree, ((degree > 1)::INT + (degree > 2)::INT + (degree > 3)::INT + (degree > 4)::INT
                  + (degree > 5)::INT + (degree > 6)::INT + (degree > 7)::INT + (degree > 9)::INT
                  + (degree > 14)::INT) AS bucket FROM o)
SELECT bucket, COUNT(*) AS sources, SUM(degree)::BIGINT AS edges, MIN(degree) AS min_degree, MAX(degree) AS max_degree
FROM b GROUP BY bucket
"""

IN_DEGREE_RANKING_SQL = """
WITH i AS (SELECT dst AS node, COUNT(*) AS degree FROM follows GROUP BY dst),
     r AS (SELECT ROW_NUMBER() OVER (ORDER BY degree DESC, node) AS rank, node, degree FROM i)
SELECT r.rank::INT AS rank, r.node, r.degree, a.handle
FROM r LEFT JOIN accounts a ON a.account_id = r.node WHERE r.rank <= 100
"""

TOP_DEGREE_SEEDS_SQL = """
WITH o AS (SELECT src AS node, COUNT(*) AS degree FROM follows GROUP BY src),
     r AS (SELECT ROW_NUMBER() OVER (ORDER BY degree DESC, node) AS rank, node, degree FROM o)
SELECT rank::INT AS rank, node, degree FROM r WHERE rank <= 1000
"""

IN_ADJACENCY_SQL = """
SELECT dst AS node, list(src ORDER BY src) AS neighbors,
       CAST(dst AS VARCHAR) || chr(9) || string_agg(CAST(src AS VARCHAR) || ' ', '' ORDER BY src) AS line
FROM follows GROUP BY dst
"""

OUT_ADJACENCY_SQL = """
SELECT src AS node, list(dst ORDER BY dst) AS neighbors,
       CAST(src AS VARCHAR) || chr(9) || string_agg(CAST(dst AS VARCHAR) || ' ', '' ORDER BY dst) AS line
FROM follows GROUP BY src HAVING COUNT(*) >= 50
"""

EDGE_TABLE_MERGE_SQL = """
SELECT src, dst, COUNT(*) AS sightings, MIN(followed_at) AS first_followed_at, MAX(crawled_at) AS last_crawled_at
FROM follows GROUP BY src, dst
"""

CHUNKED_ADJACENCY_SQL = """
WITH r AS (
  SELECT dst AS node, 'I' AS direction, src AS nbr, ROW_NUMBER() OVER (PARTITION BY dst ORDER BY src) - 1 AS pos FROM follows
  UNION ALL
  SELECT src, 'O', dst, ROW_NUMBER() OVER (PARTITION BY src ORDER BY dst) - 1 FROM follows
  WHERE src IN (SELECT src FROM follows GROUP BY src HAVING COUNT(*) >= 50))
SELECT node, direction, pos // 1000 + 1 AS piece, COUNT(*) AS ids,
       CAST(node AS VARCHAR) || chr(9) || string_agg(CAST(nbr AS VARCHAR) || ' ', '' ORDER BY nbr) AS line
FROM r GROUP BY node, direction, pos // 1000 + 1
"""
