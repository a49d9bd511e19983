"""Jobs over the watched panel: accounts that are read again on most crawl days.

Each takes a session and the folder that holds ``watch_follows.parquet`` and
``watch_set.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.agreement import rank_agreement
from linkrank.operators.overlap import co_followed
from linkrank.operators.subgraph import DEFAULT_MIN_DEGREE, DEFAULT_MIN_SUPPORT, base_subgraph
from linkrank.operators.topics import topic_links, topic_scores
from linkrank.plans.ranking import rank_graph
from linkrank.plans.reference_sql import follower_scores_sql, subgraph_ctes
from linkrank.session import store_rows
from linkrank.sources.manifest import literal_rows
from linkrank.sources.tables import read_table

EARLY_DAYS = 30


def panel_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_set", ["account_id"])


def co_followed_authorities(
    spark: SparkSession, folder: str, min_degree: int = DEFAULT_MIN_DEGREE, min_support: int = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Which authorities belong together: how many hubs follow both, for each pair that shares one."""
    edges = read_table(spark, folder, "watch_follows", ["src", "dst"])
    scored = store_rows(base_subgraph(edges, panel_seeds(spark, folder), min_degree, min_support).edges)
    return co_followed(scored)


def topic_hits_rank(
    spark: SparkSession,
    folder: str,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
    rounds: int = 2,
) -> DataFrame:
    """Hub and authority scores for every topic, each on the subgraph grown from that topic's own seeds."""
    edges = read_table(spark, folder, "watch_follows", ["src", "dst"])
    seeds = read_table(spark, folder, "watch_set", ["topic", "account_id"]).withColumnRenamed("account_id", "node")
    return topic_scores(topic_links(edges, seeds, min_degree, min_support), rounds)


def seed_rank_stability(
    spark: SparkSession,
    folder: str,
    early_days: int = EARLY_DAYS,
    min_degree: int = DEFAULT_MIN_DEGREE,
    min_support: int = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """How well the rankings of the first crawl days agree with those of the whole crawl; one row for each role."""
    edges = read_table(spark, folder, "watch_follows", ["src", "dst", "crawl_day"])
    seeds = panel_seeds(spark, folder)
    early = rank_graph(edges.where(F.col("crawl_day") <= early_days), seeds, min_degree, min_support)
    late = rank_graph(edges, seeds, min_degree, min_support)
    roles = literal_rows(spark, "role string", [("H",), ("A",)])
    found = roles.join(rank_agreement(early, late), "role", "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("early_nodes", "late_nodes", "common_nodes")]
    return found.select("role", *counts, "rank_correlation")


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

PANEL_EDGES = "SELECT src, dst FROM watch_follows"
PANEL_SEEDS = "SELECT DISTINCT account_id AS node FROM watch_set"

CO_FOLLOWED_AUTHORITIES_SQL = f"""
WITH {subgraph_ctes(edges_sql=PANEL_EDGES, seeds_sql=PANEL_SEEDS)},
n AS (SELECT dst, COUNT(*) AS hubs FROM se GROUP BY dst),
p AS (SELECT a.dst AS node_a, b.dst AS node_b, COUNT(*) AS shared_hubs
      FROM se a JOIN se b ON a.src = b.src AND a.dst < b.dst GROUP BY ALL)
SELECT node_a, node_b, shared_hubs, shared_hubs / (x.hubs + y.hubs - shared_hubs)::DOUBLE AS similarity
FROM p JOIN n x ON x.dst = node_a JOIN n y ON y.dst = node_b"""

TOPIC_HITS_RANK_SQL = """
WITH act AS (SELECT src FROM watch_follows GROUP BY src HAVING COUNT(*) >= 50),
s AS (SELECT DISTINCT topic, account_id AS src FROM watch_set WHERE account_id IN (SELECT src FROM act)),
auth AS (SELECT topic, dst FROM watch_follows JOIN s USING (src) GROUP BY topic, dst HAVING COUNT(*) >= 1500),
l AS (SELECT DISTINCT topic, src, dst FROM watch_follows JOIN auth USING (dst) WHERE src IN (SELECT src FROM act)),
h1 AS (SELECT topic, src, COUNT(*)::DOUBLE AS t FROM l GROUP BY ALL),
a1 AS (SELECT topic, dst, COUNT(*)::DOUBLE AS t FROM l GROUP BY ALL),
h1n AS (SELECT topic, src, t / SQRT(SUM(t * t) OVER (PARTITION BY topic)) AS v FROM h1),
a1n AS (SELECT topic, dst, t / SQRT(SUM(t * t) OVER (PARTITION BY topic)) AS v FROM a1),
h2 AS (SELECT topic, src AS node, 'H' AS role, SUM(v) AS t FROM l JOIN a1n USING (topic, dst) GROUP BY topic, src),
a2 AS (SELECT topic, dst AS node, 'A' AS role, SUM(v) AS t FROM l JOIN h1n USING (topic, src) GROUP BY topic, dst)
SELECT topic, node, role, t / SQRT(SUM(t * t) OVER (PARTITION BY topic, role)) AS score
FROM (SELECT * FROM h2 UNION ALL SELECT * FROM a2)"""

EARLY_SCORES = follower_scores_sql(edges_sql=f"{PANEL_EDGES} WHERE crawl_day <= {EARLY_DAYS}", seeds_sql=PANEL_SEEDS)
LATE_SCORES = follower_scores_sql(edges_sql=PANEL_EDGES, seeds_sql=PANEL_SEEDS)


def mean_ranks_ctes(name: str, column: str) -> str:
    """CTE ``name(node, role, r)``: mean ranks of ``column`` in ``c``, near ties sharing theirs."""
    return f"""
{name}0 AS (SELECT node, role, {column} AS v, ROW_NUMBER() OVER (PARTITION BY role ORDER BY {column}, node) AS k,
            LAG({column}) OVER (PARTITION BY role ORDER BY {column}, node) AS lower FROM c),
{name}1 AS (SELECT *, SUM(CASE WHEN lower >= v * (1 - 1e-9) THEN 0 ELSE 1 END)
            OVER (PARTITION BY role ORDER BY k) AS g FROM {name}0),
{name} AS (SELECT node, role, AVG(k) OVER (PARTITION BY role, g) AS r FROM {name}1)"""


SEED_RANK_STABILITY_SQL = f"""
WITH e AS ({EARLY_SCORES}), l AS ({LATE_SCORES}),
c AS (SELECT node, role, e.score AS es, l.score AS ls FROM e JOIN l USING (node, role)),{mean_ranks_ctes("x", "es")},{mean_ranks_ctes("y", "ls")},
s AS (SELECT role, CASE WHEN MIN(x.r) < MAX(x.r) AND MIN(y.r) < MAX(y.r) THEN CORR(x.r, y.r) END AS rho
      FROM x JOIN y USING (node, role) GROUP BY role)
SELECT r.role, (SELECT COUNT(*) FROM e WHERE e.role = r.role) AS early_nodes,
       (SELECT COUNT(*) FROM l WHERE l.role = r.role) AS late_nodes,
       (SELECT COUNT(*) FROM c WHERE c.role = r.role) AS common_nodes, rho AS rank_correlation
FROM (VALUES ('H'), ('A')) r(role) LEFT JOIN s ON s.role = r.role"""
