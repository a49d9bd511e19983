"""Jobs over the whole follow graph that need no seeds: standing, suggestions, compact ids, follow history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_rows
from linkrank.operators.pagerank import pagerank
from linkrank.operators.periods import follow_periods
from linkrank.operators.suggestions import suggest_follows
from linkrank.session import scratch_path
from linkrank.sources.sinks import write_lines
from linkrank.sources.tables import follow_edges, read_table

#: The largest id that programs with signed 32-bit ids can take.
LARGEST_NUMBER = 2**31 - 1


def account_pagerank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """``(node, score)``: every account's PageRank, to set beside the seeded authority scores."""
    return pagerank(follow_edges(spark, folder), damping)


def follow_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts that each account's followed accounts follow most and that it does not follow yet."""
    return suggest_follows(follow_edges(spark, folder), read_table(spark, folder, "accounts", ["account_id"]), k)


def follow_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each follow of the watched panel held, dropped and resumed follows included."""
    return follow_periods(read_table(spark, folder, "watch_follows", ["src", "dst", "crawl_day"]))


def compact_graph_export(
    spark: SparkSession, folder: str, output: str | None = None, largest: int = LARGEST_NUMBER
) -> DataFrame:
    """``(src_no, dst_no, line)``: every edge with its accounts renumbered from 0, in ascending order of id.

    Writes the table ``(node, number)`` to ``ids`` and the edge lines to ``lines``, two new
    folders under ``output``. A number above ``largest`` stops the job before it writes anything.
    """
    output = output or scratch_path(spark, "compact-graph")
    edges = follow_edges(spark, folder)
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    numbered = number_rows(nodes, ["node"]).select("node", (F.col("position") - 1).alias("number"))
    count = numbered.count()
    if count - 1 > largest:
        raise ValueError(f"{count} accounts need numbers above {largest}")
    numbered.write.mode("errorifexists").parquet(f"{output}/ids")
    ids = spark.read.parquet(f"{output}/ids")
    lines = edges.join(ids.toDF("src", "src_no"), "src").join(ids.toDF("dst", "dst_no"), "dst")
    lines = lines.select("src_no", "dst_no", F.concat_ws(" ", "src_no", "dst_no").alias("line"))
    write_lines(lines.select("line"), f"{output}/lines")
    return lines


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst
           AND src IN (SELECT account_id FROM accounts) AND dst IN (SELECT account_id FROM accounts)),
f AS (SELECT dst, COUNT(*) AS followers FROM e GROUP BY dst),
c AS (SELECT a.src, b.dst, COUNT(*) AS support FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL),
r AS (SELECT src, ROW_NUMBER() OVER (PARTITION BY src ORDER BY support DESC, followers DESC, dst) AS k, dst, support
      FROM (SELECT * FROM c ANTI JOIN e USING (src, dst)) JOIN f USING (dst))
SELECT src AS account_id, k AS rank, dst AS suggested_id, support FROM r WHERE k <= 10"""

FOLLOW_HISTORY_SQL = """
WITH r AS (SELECT src, crawl_day, ROW_NUMBER() OVER w AS n, LAG(crawl_day) OVER w AS before, LEAD(crawl_day) OVER w AS after
           FROM (SELECT DISTINCT src, crawl_day FROM watch_follows WHERE src IS NOT NULL AND crawl_day IS NOT NULL)
           WINDOW w AS (PARTITION BY src ORDER BY crawl_day)),
p AS (SELECT *, LAG(n) OVER (PARTITION BY src, dst ORDER BY n) AS last_n
      FROM (SELECT DISTINCT src, dst, crawl_day FROM watch_follows WHERE dst IS NOT NULL) JOIN r USING (src, crawl_day)),
g AS (SELECT *, SUM(CASE WHEN n = last_n + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY src, dst ORDER BY n) AS period FROM p)
SELECT src, dst, MIN(crawl_day) AS first_day, MAX(crawl_day) AS last_day, COUNT(*) AS readings,
       MAX(CASE WHEN last_n IS NULL OR n <> last_n + 1 THEN before END) AS absent_before,
       NULLIF(MAX(COALESCE(after, 1000000)), 1000000) AS absent_after
FROM g GROUP BY src, dst, period"""

COMPACT_GRAPH_EXPORT_SQL = """
WITH n AS (SELECT node, ROW_NUMBER() OVER (ORDER BY node) - 1 AS number
           FROM (SELECT src AS node FROM follows UNION SELECT dst FROM follows))
SELECT s.number AS src_no, d.number AS dst_no, s.number || ' ' || d.number AS line
FROM follows JOIN n s ON s.node = src JOIN n d ON d.node = dst"""
