"""Text sinks in the line formats of the graph jobs.

Every sink refuses an existing output folder (``errorifexists``), so a job can
never silently mix its output with an earlier run's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import adjacency_line, degree_line, link_line, score_line


def write_lines(lines: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write a one-column DataFrame of strings as text files under a new folder.

    ``num_files`` limits the output to that many files (the scoring state is
    traditionally one file); by default each task writes its own file. The
    lines are computed in parallel and only then shuffled to the writers, so
    a single output file does not pull the whole computation into one task.
    """
    out = lines.select(F.col(lines.columns[0]).alias("value"))
    if num_files is not None:
        out = out.repartition(num_files)
    out.write.mode("errorifexists").text(path)


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """``node<TAB>n1 n2 ... `` per row."""
    write_lines(adjacency.select(adjacency_line(F.col("node"), F.col("neighbors"))), path)


def write_node_set(nodes: DataFrame, path: str) -> None:
    """One id per line."""
    write_lines(nodes.select(F.col("node").cast("string")), path)


def write_links(links: DataFrame, path: str, num_files: int | None = None) -> None:
    """``node D<TAB>ids `` per row, D being ``O`` or ``I``."""
    write_lines(links.select(link_line(F.col("node"), F.col("direction"), F.col("neighbors"))), path, num_files)


def write_scores(scores: DataFrame, path: str, num_files: int | None = None) -> None:
    """``NODE ROLE PREV SCORE`` per row."""
    write_lines(scores.select(score_line(F.col("node"), F.col("role"), F.col("prev"), F.col("score"))), path, num_files)


def write_degrees_by_bucket(degrees: DataFrame, path: str) -> None:
    """``node<TAB>degree`` lines, one sub-folder ``bucket=N`` per band, degree descending inside each.

    The rows are range-partitioned on (band, degree descending, node), so a
    large band spans several tasks, and each task's file is sorted; the files
    of one band, taken in name order, run in descending degree order.
    """
    keys = ["bucket", F.desc("degree"), "node"]
    ordered = degrees.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.select(degree_line(F.col("node"), F.col("degree")).alias("value"), "bucket").write.mode(
        "errorifexists"
    ).partitionBy("bucket").text(path)


def write_ordered_degrees(ordered: DataFrame, path: str) -> None:
    """``node<TAB>degree`` lines in the order of ``position`` across the output files.

    ``ordered`` must carry a ``position`` column; a range partition on it keeps
    files in position order (file ``part-00000`` holds the first positions).
    """
    sorted_rows = ordered.repartitionByRange("position").sortWithinPartitions("position")
    write_lines(sorted_rows.select(degree_line(F.col("node"), F.col("degree"))), path)
