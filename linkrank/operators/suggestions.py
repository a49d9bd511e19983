"""Whom to follow next: accounts followed by many of those that an account follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import store_rows

#: Paths of two links (an account, one that it follows, one that this follows) for one task.
PATHS_A_TASK = 1_000_000

#: Into so many parts the suggestions of each account are divided before the best are chosen.
PARTS_OF_ACCOUNT = 16


def two_link_paths(pairs: DataFrame, paths_a_task: int) -> tuple[DataFrame, int]:
    """``(account_id, suggested_id, followers)`` for every path of two links in ``pairs``, and the tasks for them.

    ``pairs`` is ``(src, dst, followers)`` with the followers of ``dst``. How many paths lead
    through an account is known beforehand: its followers times those it follows. So the
    number of tasks follows the paths, and the followers of accounts with more than
    ``paths_a_task`` paths are divided into parts, each joined for itself.
    """
    followed = pairs.groupBy(F.col("src").alias("via")).agg(F.count(F.lit(1)).alias("followed"))
    followers = pairs.groupBy(F.col("dst").alias("via")).agg(F.max("followers").alias("followers"))
    through = store_rows(followed.join(followers, "via").select("via", (F.col("followed") * F.col("followers")).alias("paths")))
    total = through.agg(F.sum("paths")).first()[0] or 0
    tasks = max(pairs.sparkSession.sparkContext.defaultParallelism, -(-total // paths_a_task))
    # At most one row for each ``paths_a_task`` paths, so fewer rows than tasks.
    busy = F.broadcast(
        through.where(F.col("paths") > paths_a_task).select("via", F.ceil(F.col("paths") / paths_a_task).alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    first = pairs.select(F.col("src").alias("account_id"), F.col("dst").alias("via")).join(busy, "via", "left")
    first = first.select("account_id", "via", F.pmod(F.xxhash64("account_id"), parts).alias("part"))
    second = pairs.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id"), "followers").join(busy, "via", "left")
    second = second.select("via", "suggested_id", "followers", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
    key = ["via", "part"]
    paths = first.repartition(tasks, *key).join(second.repartition(tasks, *key), key)
    return paths.select("account_id", "suggested_id", "followers"), tasks


def best_ranks(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` best suggestions of each ``group``, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("support"), F.desc("followers"), "suggested_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def suggest_follows(edges: DataFrame, accounts: DataFrame, k: int = 10, paths_a_task: int = PATHS_A_TASK) -> DataFrame:
    """``(account_id, rank, suggested_id, support)``: up to ``k`` suggestions for every account.

    ``support`` is how many of the accounts it follows follow the suggested one.
    Ties go to the account with more followers, then to the lower id. Only edges
    between two different ids of ``accounts`` ``(account_id)`` count, repeated ones once.
    The memory of a task depends on ``paths_a_task``, not on the size of the graph.
    """
    known = accounts.select("account_id").dropna().distinct()
    pairs = edges.where("src != dst").distinct()
    for end in ("src", "dst"):
        pairs = pairs.join(known.withColumnRenamed("account_id", end), end, "left_semi")
    pairs = store_rows(pairs.select("src", "dst"))
    pairs = store_rows(pairs.join(pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("followers")), "dst"))
    paths, tasks = two_link_paths(pairs, paths_a_task)
    # Links take part as paths that don't count, to mark whom the account follows already.
    links = pairs.select(F.col("src").alias("account_id"), F.col("dst").alias("suggested_id"), "followers", F.lit(0).alias("path"))
    both = paths.where("account_id != suggested_id").withColumn("path", F.lit(1)).unionByName(links)
    # The suggestions of one account may be many: choose the best of each part, then the best of those.
    both = both.withColumn("part", F.pmod(F.xxhash64("suggested_id"), F.lit(PARTS_OF_ACCOUNT)))
    both = both.repartition(tasks, "account_id", "part").groupBy("account_id", "part", "suggested_id")
    found = both.agg(F.sum("path").alias("support"), F.max("followers").alias("followers"), F.min("path").alias("new"))
    best = best_ranks(found.where("new = 1"), ["account_id", "part"], k)
    best = best_ranks(best.repartition(tasks, "account_id"), ["account_id"], k)
    return best.select("account_id", "rank", "suggested_id", "support")
