"""Adjacency lists: the interchange form of the graph.

Lists are built only where a caller asks for them; scoring works on edge
rows. A list is the one value of one row, so a node's list is held by one task
when it is built. To keep that cheap, repeated ``(node, neighbour)`` pairs are
first counted with a partially aggregated ``groupBy`` (a heavily repeated pair
costs one row per map task), and the list is rebuilt from the sorted distinct
neighbours and their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import adjacency_line
from linkrank.operators.numbering import running_offsets


def group_neighbors(edges: DataFrame, key: str, value: str, min_degree: int = 0) -> DataFrame:
    """``(node, neighbors)``: for every ``key``, its ``value`` ids ascending, one entry per edge row.

    Only nodes with at least ``min_degree`` edge rows are kept.
    """
    pairs = edges.groupBy(F.col(key).alias("node"), F.col(value).alias("nbr")).agg(F.count(F.lit(1)).alias("n"))
    return lists_from_counts(pairs, min_degree)


def lists_from_counts(pairs: DataFrame, min_degree: int = 0) -> DataFrame:
    """``(node, neighbors)`` from counted pairs ``(node, nbr, n)``; a pair may occur in several rows.

    Each list is ascending and repeats every neighbour as often as it was counted.
    """
    grouped = pairs.groupBy("node").agg(
        F.sum("n").alias("degree"),
        F.sort_array(F.collect_list(F.struct("nbr", "n"))).alias("counted"),
    )
    if min_degree > 0:
        grouped = grouped.where(F.col("degree") >= min_degree)
    expanded = F.flatten(F.transform("counted", lambda x: F.array_repeat(x["nbr"], x["n"].cast("int"))))
    return grouped.select("node", expanded.alias("neighbors"))


def in_adjacency(edges: DataFrame) -> DataFrame:
    """``(node, neighbors)``: every destination's followers, ascending, repeats kept; no threshold."""
    return group_neighbors(edges, "dst", "src")


def out_adjacency(edges: DataFrame, min_degree: int = 50) -> DataFrame:
    """``(node, neighbors)``: followed ids of every source with at least ``min_degree`` edge rows."""
    return group_neighbors(edges, "src", "dst", min_degree)


def with_line(adjacency: DataFrame) -> DataFrame:
    """Adds ``line``: ``node<TAB>`` then each neighbour followed by one space."""
    return adjacency.withColumn("line", adjacency_line(F.col("node"), F.col("neighbors")))


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per listed neighbour occurrence; empty lists give none."""
    return adjacency.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"))


def min_width_filter(adjacency: DataFrame, min_tokens: int = 50) -> DataFrame:
    """Distinct ``(node, neighbors)`` rows at least ``min_tokens`` tokens wide, the node included.

    So the default keeps rows with at least 49 neighbours.
    """
    wide = adjacency.where(F.size("neighbors") >= min_tokens - 1)
    return wide.select("node", "neighbors").distinct()


def neighbor_union(adjacency: DataFrame) -> DataFrame:
    """``(node)``: every id listed as a neighbour; owners appear only if also listed."""
    return adjacency.select(F.explode("neighbors").alias("node")).distinct()


def distinct_union(*tables: DataFrame) -> DataFrame:
    """All rows of the given tables, each distinct row once."""
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result.distinct()


def select_rows(adjacency: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct adjacency rows whose owner is in ``nodes`` (its first column); lists untouched."""
    keys = nodes.select(F.col(nodes.columns[0]).alias("node"))
    return adjacency.join(keys, "node", "left_semi").select("node", "neighbors").distinct()


def prune_neighbors(adjacency: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep only the neighbours that are in ``nodes``, with their order and repeats.

    Rows left empty are dropped; rows of one node are not merged and repeated
    rows survive. Each row gets an id before it is unnested, the neighbours are
    semi-joined with the node set, and the survivors are regrouped by row id in
    their original positions.
    """
    keys = nodes.select(F.col(nodes.columns[0]).alias("nbr")).distinct()
    rows = adjacency.select("node", "neighbors").withColumn("__row", F.monotonically_increasing_id())
    cells = rows.select("__row", "node", F.posexplode("neighbors").alias("__pos", "nbr"))
    kept = cells.join(keys, "nbr", "left_semi")
    regrouped = kept.groupBy("__row", "node").agg(F.sort_array(F.collect_list(F.struct("__pos", "nbr"))).alias("c"))
    return regrouped.select("node", F.col("c.nbr").alias("neighbors"))


def owners_listed_by(adjacency: DataFrame, side: DataFrame) -> DataFrame:
    """``(node)``: distinct owners of ``adjacency`` rows that ``side`` lists as a neighbour.

    With active out-lists and the authorities' in-lists this is the hub set:
    active accounts that follow at least one authority.
    """
    return adjacency.select("node").join(neighbor_union(side), "node", "left_semi").distinct()


def listed_support(adjacency: DataFrame, owners: DataFrame, min_support: int) -> DataFrame:
    """``(node, support)``: ids listed at least ``min_support`` times in the rows of ``owners``.

    Repeats count. With out-lists and seed ids this is the authority set.
    """
    keys = owners.select(F.col(owners.columns[0]).alias("node")).distinct()
    rows = adjacency.join(keys, "node", "left_semi")
    counts = adjacency_edges(rows).groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("support"))
    return counts.where(F.col("support") >= min_support)


def chunked_lists(edges: DataFrame, key: str, value: str, max_ids: int) -> DataFrame:
    """``(node, part, neighbors)``: each node's ascending list cut into lines of at most ``max_ids`` ids.

    Concatenating a node's parts in ``part`` order gives its full list, repeats
    kept. No node's list is ever one value: the counted pairs get a weighted
    position from a range-partitioned sort (a node spanning many tasks is
    fine), each node's first position comes from a partially aggregated
    minimum, and every line is collected from at most ``max_ids`` entries.
    """
    pairs = edges.groupBy(F.col(key).alias("node"), F.col(value).alias("nbr")).agg(F.count(F.lit(1)).alias("n"))
    placed = running_offsets(pairs, [F.asc("node"), F.asc("nbr")], "n", "pos")
    starts = placed.groupBy("node").agg(F.min("pos").alias("__start"))
    local = placed.join(starts, "node").select(
        "node", "nbr", "n", (F.col("pos") - F.col("__start")).alias("lo")
    )
    first = F.floor(F.col("lo") / max_ids).cast("bigint")
    last = F.floor((F.col("lo") + F.col("n") - 1) / max_ids).cast("bigint")
    spread = local.select("node", "nbr", "n", "lo", F.explode(F.sequence(first, last)).alias("part"))
    lo_in_part = F.greatest(F.col("lo"), F.col("part") * max_ids)
    hi_in_part = F.least(F.col("lo") + F.col("n"), (F.col("part") + 1) * max_ids)
    pieces = spread.select("node", "part", "nbr", (hi_in_part - lo_in_part).alias("k"))
    grouped = pieces.groupBy("node", "part").agg(F.sort_array(F.collect_list(F.struct("nbr", "k"))).alias("c"))
    expanded = F.flatten(F.transform("c", lambda x: F.array_repeat(x["nbr"], x["k"].cast("int"))))
    return grouped.select("node", "part", expanded.alias("neighbors"))
