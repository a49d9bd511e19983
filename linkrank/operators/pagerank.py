"""PageRank: an account's standing in the whole graph, without seeds or thresholds.

The scores solve ``score = (1 - d)/N + d * (shares received + D/N)``, where ``D`` is
the score of all accounts that follow nobody. What ``D`` adds is the same for every
account, so the scores are in proportion to the solution of the simpler
``standing = 1 + d * shares received``, and are that solution divided by its sum.

Standing is passed on as it arrives: every account starts with 1, and in each round
the accounts pass on only what the round before brought them. What an account has
received in all rounds, with its own 1, is its standing. Amounts too small to matter
are kept but not passed on, so a round moves only what still changes. The links stay
divided among the tasks by follower for all rounds and are never shuffled again.

Accounts that follow nobody pass nothing on. They take no part in the rounds, and get
their standing at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_path, store_rows


def links_by_follower(pairs: DataFrame) -> DataFrame:
    """``(src, dst, onward, out)``, divided and sorted by ``src``.

    ``onward`` says whether ``dst`` follows anybody, ``out`` how many ``src`` follows.
    """
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    followers = pairs.select(F.col("src").alias("dst")).distinct().withColumn("onward", F.lit(True))
    links = pairs.join(followers, "dst", "left").select("src", "dst", F.coalesce("onward", F.lit(False)).alias("onward"))
    return links.repartition(parts, "src").withColumn("out", F.count(F.lit(1)).over(Window.partitionBy("src")))


def passed_on(links: DataFrame, amounts: DataFrame, damping: float) -> DataFrame:
    """``(node, amount)``: what each link passes on of its follower's ``(node, amount)``."""
    share = damping * F.col("amount") / F.col("out")
    return links.join(amounts.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), share.alias("amount"))


def summed(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("node").agg(F.sum("amount").alias("amount"))


def pass_in_rounds(links: DataFrame, start: DataFrame, damping: float, least: float, max_rounds: int) -> DataFrame:
    """``(node, amount)``: all that the accounts receive when ``start`` is passed on until no amount is above ``least``."""
    spark = links.sparkSession
    folder = scratch_path(spark, "standing")
    amounts = start
    for number in range(max_rounds):
        arrived = summed(passed_on(links, amounts.where(F.col("amount") > least), damping))
        arrived.write.parquet(f"{folder}/round={number}")
        amounts = spark.read.schema(arrived.schema).parquet(f"{folder}/round={number}")
        if (amounts.agg(F.max("amount")).first()[0] or 0.0) <= least:
            return summed(spark.read.schema(arrived.schema).parquet(f"{folder}/round=*"))
    raise RuntimeError(f"amounts above {least} were still passed on after {max_rounds} rounds")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_rounds: int = 1000) -> DataFrame:
    """``(node, score)`` for every account in ``edges`` ``(src, dst)``; the scores sum to 1.

    Repeated pairs count once. A self-loop is no link, but its account is scored.
    Amounts up to half of ``tolerance`` are not passed on. No standing is below 1, so
    each round adds at most that much to the relative error of any score; a few times
    ``tolerance`` is usual. Amounts still above it after ``max_rounds`` are an error.
    No edges give no rows.
    """
    pairs = store_rows(edges.where("src != dst").distinct())
    links = links_by_follower(pairs).persist()
    try:
        start = pairs.select(F.col("src").alias("node")).distinct().withColumn("amount", F.lit(1.0))
        gained = store_rows(pass_in_rounds(links.where("onward"), start, damping, tolerance / 2, max_rounds))
        standing = summed(start.unionByName(gained))
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("amount", F.lit(1.0))
        ends = passed_on(links.where("not onward"), standing, damping)
        scores = store_rows(summed(nodes.unionByName(gained).unionByName(ends)))
    finally:
        links.unpersist()
    total = scores.agg(F.sum("amount")).first()[0]
    return scores.select("node", (F.col("amount") / F.lit(total)).alias("score"))
