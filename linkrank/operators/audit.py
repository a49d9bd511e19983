"""Checking a saved scoring state for entries that scoring would pass over silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import all_present, parsed_longs, strict_double, strict_long, whitespace_tokens


def label_score_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, line, valid, node, role, prev, score)`` for every score line, role as written."""
    tokens = lines.select("file", "line_no", "line", whitespace_tokens(F.col("line")).alias("t"))
    parsed = tokens.select(
        "file",
        "line_no",
        "line",
        strict_long(F.get("t", 0)).alias("node"),
        F.get("t", 1).alias("role"),
        strict_double(F.get("t", 2)).alias("prev"),
        strict_double(F.get("t", 3)).alias("score"),
    )
    return parsed.withColumn("valid", F.expr("node is not null and prev is not null and score is not null"))


def label_link_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, line, valid, node, direction, ids)`` for every link line; unknown tags are not valid."""
    tokens = lines.select("file", "line_no", "line", whitespace_tokens(F.col("line")).alias("t"))
    ids = parsed_longs(F.slice("t", 3, F.greatest(F.size("t") - 2, F.lit(0))))
    parsed = tokens.select(
        "file", "line_no", "line", strict_long(F.get("t", 0)).alias("node"), F.get("t", 1).alias("direction"), ids.alias("ids")
    )
    known = F.col("node").isNotNull() & F.col("direction").isin("O", "I") & all_present(F.col("ids"))
    return parsed.withColumn("valid", F.coalesce(known, F.lit(False)))


def set_aside(*labelled: DataFrame) -> DataFrame:
    """``(file, line_no, line)`` of all lines that were not valid."""
    bad = [lines.where("not valid").select("file", "line_no", "line") for lines in labelled]
    every = bad[0]
    for more in bad[1:]:
        every = every.unionByName(more)
    return every


def audit_links(links: DataFrame, scored: DataFrame) -> DataFrame:
    """``(node, role, neighbors, unscored, one_sided)`` over the distinct ids of each node's valid link lines.

    A link can be told twice, by the hub and by the authority. Both are brought into
    one ``(hub, authority)`` row that knows who told it, so no list is searched.
    """
    told = links.select("node", "direction", F.explode("ids").alias("nbr"))
    by_hub = F.col("direction") == "O"
    pairs = told.groupBy(
        F.when(by_hub, F.col("node")).otherwise(F.col("nbr")).alias("hub"),
        F.when(by_hub, F.col("nbr")).otherwise(F.col("node")).alias("authority"),
    ).agg(F.max(by_hub).alias("hub_says"), F.max(~by_hub).alias("authority_says"))
    sides = F.array(
        F.struct(
            F.col("hub").alias("node"), F.lit("H").alias("role"), F.col("authority").alias("nbr"),
            F.lit("A").alias("nbr_role"), F.col("hub_says").alias("says"), F.col("authority_says").alias("mirrored"),
        ),
        F.struct(
            F.col("authority").alias("node"), F.lit("A").alias("role"), F.col("hub").alias("nbr"),
            F.lit("H").alias("nbr_role"), F.col("authority_says").alias("says"), F.col("hub_says").alias("mirrored"),
        ),
    )
    listed = pairs.select(F.inline(sides)).where("says")
    known = scored.select(F.col("node").alias("nbr"), F.col("role").alias("nbr_role"), F.lit(True).alias("known"))
    return listed.join(known, ["nbr", "nbr_role"], "left").groupBy("node", "role").agg(
        F.count(F.lit(1)).alias("neighbors"),
        F.count_if(F.col("known").isNull()).alias("unscored"),
        F.count_if(~F.col("mirrored")).alias("one_sided"),
    )


def audit_state(scores: DataFrame, links: DataFrame) -> DataFrame:
    """One row per ``(node, role)`` of the labelled score lines, with what is wrong about it.

    ``unknown_role``: a line names a role besides ``H`` and ``A`` (it counts as ``A``).
    ``score_versions`` and ``link_versions``: how many different values and id sets its
    lines give. ``neighbors``: the different ids on its link lines, ``unscored``: those
    without a score in the other role, ``one_sided``: those that don't list it in turn.
    """
    roles = scores.where("valid").select(
        "node", F.when(F.col("role") == "H", "H").otherwise("A").alias("role"), ~F.col("role").isin("H", "A"), "prev", "score"
    ).toDF("node", "role", "unknown", "prev", "score")
    versions = roles.groupBy("node", "role", "prev", "score").agg(F.max("unknown").alias("unknown"))
    scored = versions.groupBy("node", "role").agg(
        F.max("unknown").alias("unknown_role"), F.count(F.lit(1)).alias("score_versions")
    )
    valid = links.where("valid")
    role = F.when(F.col("direction") == "O", "H").otherwise("A").alias("role")
    sets = valid.select("node", role, F.array_sort(F.array_distinct("ids")).alias("ids")).distinct()
    lists = sets.groupBy("node", "role").agg(F.count(F.lit(1)).alias("link_versions"))
    found = scored.join(lists, ["node", "role"], "left").join(audit_links(valid, scored), ["node", "role"], "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("link_versions", "neighbors", "unscored", "one_sided")]
    return found.select("node", "role", "unknown_role", "score_versions", *counts)
