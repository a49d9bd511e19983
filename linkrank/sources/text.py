"""Scans that turn raw text lines ``(file, line_no, line)`` into typed relations.

Strict scans fail the job on the first malformed line and name it, as a batch
job over trusted exports should. Quarantine scans keep going and label every
line instead, for raw crawls that are known to be dirty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import (
    all_present,
    describe_line,
    edge_endpoint,
    fail_unless,
    parsed_longs,
    strict_double,
    strict_long,
    whitespace_tokens,
)


def label_edge_lines(lines: DataFrame) -> DataFrame:
    """Every edge line with its verdict: ``(file, line_no, line, valid, src, dst)``.

    A line is valid when its first two fields (split at each single space or
    comma) are decimal integers within signed 64 bits; later fields are ignored.
    ``src`` and ``dst`` are null for malformed lines.
    """
    src = edge_endpoint(F.col("line"), 0)
    dst = edge_endpoint(F.col("line"), 1)
    labelled = lines.select("file", "line_no", "line", src.alias("src"), dst.alias("dst"))
    valid = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return labelled.select(
        "file",
        "line_no",
        "line",
        valid.alias("valid"),
        F.when(valid, F.col("src")).alias("src"),
        F.when(valid, F.col("dst")).alias("dst"),
    )


def quarantine_edge_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, valid, src, dst)`` for every line; malformed lines are kept and flagged."""
    return label_edge_lines(lines).select("file", "line_no", "valid", "src", "dst")


def valid_edges(lines: DataFrame) -> DataFrame:
    """The edges of the valid lines, ``(src, dst)``; malformed lines are skipped."""
    return label_edge_lines(lines).where("valid").select("src", "dst")


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines with their location, ``(file, line_no, line)``."""
    return label_edge_lines(lines).where(~F.col("valid")).select("file", "line_no", "line")


def edge_scan(lines: DataFrame) -> DataFrame:
    """Typed edges ``(src, dst)``, one per line; the job fails naming the first malformed line."""
    labelled = label_edge_lines(lines)
    checked = labelled.where(
        fail_unless(F.col("valid"), describe_line(F.col("file"), F.col("line_no"), F.col("line"), "edge"))
    )
    return checked.select("src", "dst")


def _checked_tokens(lines: DataFrame, what: str) -> DataFrame:
    """Lines whose white-space tokens are all integers, as ``(file, line_no, ids)``; else the job fails."""
    parsed = lines.select("file", "line_no", "line", parsed_longs(whitespace_tokens(F.col("line"))).alias("ids"))
    valid = (F.size("ids") > 0) & all_present(F.col("ids"))
    checked = parsed.where(fail_unless(valid, describe_line(F.col("file"), F.col("line_no"), F.col("line"), what)))
    return checked.select("file", "line_no", "ids")


def adjacency_scan(lines: DataFrame) -> DataFrame:
    """Adjacency rows ``(file, line_no, node, neighbors)``, one per line, neighbours in line order.

    Lines are not merged: a node with several lines has several rows.
    """
    ids = _checked_tokens(lines, "adjacency")
    return ids.select(
        "file",
        "line_no",
        F.col("ids")[0].alias("node"),
        F.slice("ids", 2, F.size("ids") - 1).alias("neighbors"),
    )


def node_set_scan(lines: DataFrame) -> DataFrame:
    """The distinct ids named first on each line, ``(node)``; the rest of a line is ignored."""
    first = whitespace_tokens(F.col("line"))
    parsed = lines.select("file", "line_no", "line", strict_long(F.get(first, 0)).alias("node"))
    checked = parsed.where(
        fail_unless(F.col("node").isNotNull(), describe_line(F.col("file"), F.col("line_no"), F.col("line"), "node"))
    )
    return checked.select("node").distinct()


def links_scan(lines: DataFrame) -> DataFrame:
    """Direction-tagged neighbour sets ``(node, direction, neighbors)`` of a saved scoring state.

    Only tags ``I`` and ``O`` are kept. Each list becomes the ascending set of
    its ids. When several rows share a node and direction, the greatest set
    wins (element by element, a proper prefix being smaller), which makes the
    choice independent of file order.
    """
    tokens = lines.select("file", "line_no", "line", whitespace_tokens(F.col("line")).alias("t"))
    parsed = tokens.select(
        "file",
        "line_no",
        "line",
        strict_long(F.get("t", 0)).alias("node"),
        F.get("t", 1).alias("direction"),
        parsed_longs(F.slice("t", 3, F.greatest(F.size("t") - 2, F.lit(0)))).alias("ids"),
    )
    valid = F.col("node").isNotNull() & F.col("direction").isNotNull() & all_present(F.col("ids"))
    checked = parsed.where(fail_unless(valid, describe_line(F.col("file"), F.col("line_no"), F.col("line"), "link")))
    tagged = checked.where(F.col("direction").isin("I", "O")).select(
        "node", "direction", F.array_sort(F.array_distinct("ids")).alias("neighbors")
    )
    return tagged.groupBy("node", "direction").agg(F.max("neighbors").alias("neighbors"))


def scores_scan(lines: DataFrame) -> DataFrame:
    """Score state ``(node, role, prev, score)``, one row per node and role.

    Role ``H`` is a hub; any other role is an authority, written ``A``. Numbers
    may use exponents. When several lines share a node and role, the greatest
    ``(prev, score)`` wins.
    """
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
    valid = (
        F.col("node").isNotNull()
        & F.col("role").isNotNull()
        & F.col("prev").isNotNull()
        & F.col("score").isNotNull()
    )
    checked = parsed.where(fail_unless(valid, describe_line(F.col("file"), F.col("line_no"), F.col("line"), "score")))
    roles = checked.select(
        "node",
        F.when(F.col("role") == "H", F.lit("H")).otherwise(F.lit("A")).alias("role"),
        F.struct("prev", "score").alias("value"),
    )
    best = roles.groupBy("node", "role").agg(F.max("value").alias("value"))
    return best.select("node", "role", F.col("value.prev").alias("prev"), F.col("value.score").alias("score"))
