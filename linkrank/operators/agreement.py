"""How far two scorings agree on the order of the nodes that both have scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_rows, running_offsets

#: Scores that are this close, relative to the higher one, count as equal.
TIE = 1e-9


def mean_ranks(scores: DataFrame, tie: float = TIE) -> DataFrame:
    """``(node, role, rank)``: each score's place within its role, lowest first; equal scores share their mean place.

    Scores above zero that lie within ``tie`` of the next lower one count as equal to
    it. Places are counted over all roles together, which shifts a role's ranks by the
    same number. Neighbours in the order find each other by their positions, so no
    task holds a whole role.
    """
    placed = number_rows(scores.select("node", "role", "score"), [F.asc("role"), F.asc("score"), F.asc("node")])
    below = placed.select((F.col("position") + 1).alias("position"), "role", F.col("score").alias("lower"))
    near = F.col("lower") >= F.col("score") * (1 - tie)
    opened = placed.join(below, ["position", "role"], "left").withColumn("opens", F.when(near, 0).otherwise(1))
    grouped = running_offsets(opened, [F.asc("position")], "opens").withColumn("tied", F.col("offset") + F.col("opens"))
    means = grouped.groupBy("tied").agg(F.avg("position").alias("rank"))
    return grouped.join(means, "tied").select("node", "role", "rank")


def rank_agreement(early: DataFrame, late: DataFrame) -> DataFrame:
    """``(role, early_nodes, late_nodes, common_nodes, rank_correlation)`` of two scorings ``(node, role, score)``.

    The correlation is Spearman's over the nodes in both. It is null if there are
    fewer than two or if one scoring has them all tied. Roles that nobody holds are absent.
    """
    first = early.select("node", "role", F.col("score").alias("early_score"))
    second = late.select("node", "role", F.col("score").alias("late_score"))
    both = first.join(second, ["node", "role"], "full")
    counts = both.groupBy("role").agg(
        F.count("early_score").alias("early_nodes"),
        F.count("late_score").alias("late_nodes"),
        F.count_if(F.col("early_score").isNotNull() & F.col("late_score").isNotNull()).alias("common_nodes"),
    )
    common = both.where(F.col("early_score").isNotNull() & F.col("late_score").isNotNull())
    x = mean_ranks(common.select("node", "role", F.col("early_score").alias("score"))).withColumnRenamed("rank", "x")
    y = mean_ranks(common.select("node", "role", F.col("late_score").alias("score"))).withColumnRenamed("rank", "y")
    spread = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    deviations = F.nullif(F.stddev_pop("x") * F.stddev_pop("y"), F.lit(0.0))
    correlation = F.when(spread, F.covar_pop("x", "y") / deviations).alias("rank_correlation")
    related = x.join(y, ["node", "role"]).groupBy("role").agg(correlation)
    return counts.join(related, "role", "left")
