"""Command-line entry points for the batch jobs: input paths first, output folders last.

    python -m linkrank.cli in-adjacency  [--max-ids N] EDGES... OUT
    python -m linkrank.cli out-adjacency [--min-degree 50] [--max-ids N] EDGES... OUT
    python -m linkrank.cli wide-rows     [--min-tokens 50] ADJACENCY... OUT
    python -m linkrank.cli edge-text-adjacency [--min-degree 50] EDGES... IN_OUT OUT_OUT QUARANTINE_OUT
    python -m linkrank.cli degree-sort   ADJACENCY... OUT
    python -m linkrank.cli degree-buckets ADJACENCY... OUT
    python -m linkrank.cli hits-state    [--rounds 2] [--schedule simultaneous] SCORES LINKS OUT

An input path ending in ``.parquet`` is read as a table of text lines
``(file, line_no, line)``; any other path as text files. Strict jobs fail
on the first malformed line and name it. Every output folder must not
exist yet. ``--max-ids`` writes each list over several lines of at most N
ids, so a very popular account's list is never built as one value. The
session comes from ``spark-submit`` or the defaults of
:func:`linkrank.session.build_session`.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linkrank.operators import adjacency as adj
from linkrank.operators import scoring
from linkrank.operators.degrees import row_degree, with_bucket
from linkrank.operators.numbering import number_rows
from linkrank.operators.subgraph import active_sources
from linkrank.session import build_session
from linkrank.sources import sinks
from linkrank.sources import text as scans
from linkrank.sources.tables import read_lines


def _split(paths: Sequence[str], outputs: int) -> tuple[list[str], list[str]]:
    if len(paths) < outputs + 1:
        raise SystemExit(f"need at least one input path and {outputs} output folder(s)")
    return list(paths[:-outputs]), list(paths[-outputs:])


def run(argv: Sequence[str], spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkrank", description="Link-analysis batch jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("degree-sort", "degree-buckets"):
        sub.add_parser(name).add_argument("paths", nargs="+")
    in_adj = sub.add_parser("in-adjacency")
    in_adj.add_argument("--max-ids", type=int, default=None)
    in_adj.add_argument("paths", nargs="+")
    out_adj = sub.add_parser("out-adjacency")
    out_adj.add_argument("--min-degree", type=int, default=50)
    out_adj.add_argument("--max-ids", type=int, default=None)
    out_adj.add_argument("paths", nargs="+")
    wide = sub.add_parser("wide-rows")
    wide.add_argument("--min-tokens", type=int, default=50)
    wide.add_argument("paths", nargs="+")
    text_adj = sub.add_parser("edge-text-adjacency")
    text_adj.add_argument("--min-degree", type=int, default=50)
    text_adj.add_argument("paths", nargs="+")
    hits = sub.add_parser("hits-state")
    hits.add_argument("--rounds", type=int, default=2)
    hits.add_argument("--schedule", choices=sorted(scoring.SCHEDULES), default="simultaneous")
    hits.add_argument("paths", nargs=3)
    args = parser.parse_args(list(argv))
    spark = spark or build_session()

    if args.job == "in-adjacency":
        inputs, (out,) = _split(args.paths, 1)
        edges = scans.edge_scan(read_lines(spark, inputs))
        if args.max_ids:
            sinks.write_adjacency(adj.chunked_lists(edges, "dst", "src", args.max_ids), out)
        else:
            sinks.write_adjacency(adj.in_adjacency(edges), out)
    elif args.job == "out-adjacency":
        inputs, (out,) = _split(args.paths, 1)
        edges = scans.edge_scan(read_lines(spark, inputs))
        if args.max_ids:
            active = active_sources(edges, args.min_degree).select(F.col("node").alias("src"))
            kept = edges.join(active, "src", "left_semi")
            sinks.write_adjacency(adj.chunked_lists(kept, "src", "dst", args.max_ids), out)
        else:
            sinks.write_adjacency(adj.out_adjacency(edges, args.min_degree), out)
    elif args.job == "wide-rows":
        inputs, (out,) = _split(args.paths, 1)
        rows = scans.adjacency_scan(read_lines(spark, inputs))
        sinks.write_adjacency(adj.min_width_filter(rows, args.min_tokens), out)
    elif args.job == "edge-text-adjacency":
        inputs, (in_out, out_out, quarantine_out) = _split(args.paths, 3)
        lines = read_lines(spark, inputs)
        scans.malformed_edge_lines(lines).write.mode("errorifexists").parquet(quarantine_out)
        edges = scans.valid_edges(lines)
        sinks.write_adjacency(adj.in_adjacency(edges), in_out)
        sinks.write_adjacency(adj.out_adjacency(edges, args.min_degree), out_out)
    elif args.job == "degree-sort":
        inputs, (out,) = _split(args.paths, 1)
        degrees = row_degree(scans.adjacency_scan(read_lines(spark, inputs))).select("node", "degree")
        sinks.write_ordered_degrees(number_rows(degrees, [F.desc("degree"), F.asc("node")]), out)
    elif args.job == "degree-buckets":
        inputs, (out,) = _split(args.paths, 1)
        degrees = row_degree(scans.adjacency_scan(read_lines(spark, inputs))).select("node", "degree")
        sinks.write_degrees_by_bucket(with_bucket(degrees), out)
    elif args.job == "hits-state":
        scores_path, links_path, out = args.paths
        state = scans.scores_scan(read_lines(spark, [scores_path]))
        links = scoring.LinkEdges.from_links(scans.links_scan(read_lines(spark, [links_path]))).materialized()

        def write_round(r: int, current) -> None:
            sinks.write_scores(current, f"{out.rstrip('/')}/round={r}")

        scoring.run_rounds(state, links, args.rounds, args.schedule, write_round)
    return 0


def main() -> None:
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
