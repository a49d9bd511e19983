"""Line formats: parsing rules, malformed input, and the text written by the sinks."""

from __future__ import annotations

import glob
import os

import pytest
from graphs import edges_df, lines_df, nodes_df
from pyspark.errors import PySparkException

from linkrank import cli
from linkrank.operators import adjacency as adj
from linkrank.operators import subgraph as sg
from linkrank.operators.degrees import with_bucket
from linkrank.sources import sinks
from linkrank.sources import text as scans


def read_text(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(path) as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


@pytest.mark.parametrize("line", ["1 2", "1,2", "1,2,x", "1 2 ", "+1,2", "0001,002"])
def test_valid_edge_lines(spark, line):
    assert [tuple(r) for r in scans.edge_scan(lines_df(spark, [line])).collect()] == [(1, 2)]


@pytest.mark.parametrize("line", ["1\t2", "1, 2", " 1 2", "1", "", "src,dst", "1;2", "1 99999999999999999999", "1.5 2"])
def test_malformed_edge_lines_fail_the_strict_scan_and_are_quarantined(spark, line):
    lines = lines_df(spark, ["3 4", line], file="export/part-7")
    with pytest.raises(PySparkException) as err:
        scans.edge_scan(lines).collect()
    assert "export/part-7:2" in str(err.value)
    labelled = scans.quarantine_edge_lines(lines).orderBy("line_no").collect()
    assert [r["valid"] for r in labelled] == [True, False]
    assert labelled[1]["src"] is None and labelled[1]["dst"] is None
    assert [tuple(r) for r in scans.valid_edges(lines).collect()] == [(3, 4)]


def test_typed_ids_accept_leading_zeros_and_large_values(spark):
    rows = scans.edge_scan(lines_df(spark, ["007,3000000000"])).collect()
    assert [tuple(r) for r in rows] == [(7, 3000000000)]


def test_adjacency_lines_split_on_any_white_space(spark):
    lines = lines_df(spark, ["1\t10 11  12 12 ", "2 5", "3\t", " 4\t7\r", "007\f8\n"])
    rows = {r["line_no"]: (r["node"], list(r["neighbors"])) for r in scans.adjacency_scan(lines).collect()}
    assert rows == {1: (1, [10, 11, 12, 12]), 2: (2, [5]), 3: (3, []), 4: (4, [7]), 5: (7, [8])}


@pytest.mark.parametrize("bad", ["", "   ", "1 x", "1\t2 3.0", "a\t1"])
def test_malformed_adjacency_lines_fail(spark, bad):
    with pytest.raises(PySparkException):
        scans.adjacency_scan(lines_df(spark, ["1\t2", bad])).collect()


def test_links_scan_tags_sets_and_conflicts(spark):
    lines = lines_df(
        spark,
        ["1 O\t3 2 3 ", "1 O\t2 ", "1 O\t2 3 4", "2 I\t", "3 X\t5 ", "4 I\t9 9 1 "],
    )
    rows = {(r["node"], r["direction"]): list(r["neighbors"]) for r in scans.links_scan(lines).collect()}
    assert rows == {(1, "O"): [2, 3, 4], (2, "I"): [], (4, "I"): [1, 9]}


def test_scores_scan_roles_numbers_and_repeats(spark):
    lines = lines_df(spark, ["10 A  1 1", "10 H 1.0 0.5", "11 X 1 2.9E-4", "11 A 1 3", "12 H 0 0", "12 H 0.0 1E0"])
    rows = {(r["node"], r["role"]): (r["prev"], r["score"]) for r in scans.scores_scan(lines).collect()}
    assert rows == {(10, "A"): (1.0, 1.0), (10, "H"): (1.0, 0.5), (11, "A"): (1.0, 3.0), (12, "H"): (0.0, 1.0)}


def test_degree_thresholds_around_fifty(spark):
    widths = {48: 1, 49: 2, 50: 3}
    edge_rows = [(node, 1000 + i) for width, node in widths.items() for i in range(width)]
    edges = edges_df(spark, edge_rows)
    assert [r["node"] for r in adj.out_adjacency(edges).collect()] == [3]
    rows = adj.out_adjacency(edges, min_degree=1)
    assert sorted(r["node"] for r in adj.min_width_filter(rows).collect()) == [2, 3]


def test_support_threshold_counts_repeated_links(spark):
    seeds = nodes_df(spark, [1])
    edges = edges_df(spark, [(1, 100)] * 1499 + [(1, 200)] * 1500)
    active = sg.active_sources(edges, 1)
    found = sg.authority_set(edges, sg.active_seeds(seeds, active))
    assert [r["node"] for r in found.collect()] == [200]


def test_degree_bands(spark):
    degrees = spark.createDataFrame([(i, d) for i, d in enumerate([0, 1, 2, 7, 8, 9, 10, 14, 15])], "node bigint, degree bigint")
    assert [r["bucket"] for r in with_bucket(degrees).orderBy("node").collect()] == [0, 0, 1, 6, 7, 7, 8, 8, 9]


def test_pruning_keeps_order_repeats_and_rows(spark):
    rows = spark.createDataFrame(
        [(1, [3, 2, 3, 9]), (1, [2]), (1, [2]), (4, [9])], "node bigint, neighbors array<bigint>"
    )
    pruned = sorted((r["node"], list(r["neighbors"])) for r in adj.prune_neighbors(rows, nodes_df(spark, [2, 3])).collect())
    assert pruned == [(1, [2]), (1, [2]), (1, [3, 2, 3])]


def test_conflicting_link_lists_keep_the_greatest(spark):
    out_rows = spark.createDataFrame([(1, [2]), (1, [3])], "node bigint, neighbors array<bigint>")
    in_rows = spark.createDataFrame([], "node bigint, neighbors array<bigint>")
    assert [list(r["neighbors"]) for r in sg.merge_links(out_rows, in_rows).collect()] == [[3]]


def test_sinks_write_the_line_formats(spark, scratch):
    rows = spark.createDataFrame([(1, [10, 11, 12, 12]), (3, [])], "node bigint, neighbors array<bigint>")
    sinks.write_adjacency(rows.coalesce(1), f"{scratch}/adj")
    assert sorted(read_text(f"{scratch}/adj")) == ["1\t10 11 12 12 ", "3\t"]
    with pytest.raises(PySparkException):
        sinks.write_adjacency(rows, f"{scratch}/adj")
    state = spark.createDataFrame([(10, "A", 1.0, 0.5), (2, "H", 1.0, 2.9e-4)], "node bigint, role string, prev double, score double")
    sinks.write_scores(state, f"{scratch}/scores", num_files=1)
    assert sorted(read_text(f"{scratch}/scores")) == ["10 A 1.0 0.5", "2 H 1.0 2.9E-4"]
    links = spark.createDataFrame([(2, "O", [10, 11])], "node bigint, direction string, neighbors array<bigint>")
    sinks.write_links(links, f"{scratch}/links", num_files=1)
    assert read_text(f"{scratch}/links") == ["2 O\t10 11 "]


def test_degree_files_run_descending_inside_each_band(spark, scratch):
    degrees = with_bucket(spark.createDataFrame([(1, 8), (2, 9), (3, 15), (4, 20)], "node bigint, degree bigint"))
    sinks.write_degrees_by_bucket(degrees, f"{scratch}/bands")
    assert read_text(f"{scratch}/bands/bucket=7") == ["2\t9", "1\t8"]
    assert read_text(f"{scratch}/bands/bucket=9") == ["4\t20", "3\t15"]


def test_command_line_jobs(spark, scratch):
    # Made-up edge text for the test.
    edge_file = f"{scratch}/edges.txt"
    with open(edge_file, "w") as fh:
        fh.write("1 10\n1,11\n2 10\n1 10\n")
    assert cli.run(["in-adjacency", edge_file, f"{scratch}/in"], spark) == 0
    assert sorted(read_text(f"{scratch}/in")) == ["10\t1 1 2 ", "11\t1 "]
    assert cli.run(["out-adjacency", "--min-degree", "2", edge_file, f"{scratch}/out"], spark) == 0
    assert read_text(f"{scratch}/out") == ["1\t10 10 11 "]
    assert cli.run(["degree-sort", f"{scratch}/out", f"{scratch}/in", f"{scratch}/sorted"], spark) == 0
    assert read_text(f"{scratch}/sorted") == ["1\t3", "10\t3", "11\t1"]
    with pytest.raises(PySparkException):
        cli.run(["in-adjacency", edge_file, f"{scratch}/in"], spark)


def test_edge_text_adjacency_quarantines(spark, scratch):
    # Made-up edge text, with malformed lines, for the test.
    edge_file = f"{scratch}/edges.txt"
    with open(edge_file, "w") as fh:
        fh.write("1 10\nsrc,dst\n1 11\n\n2,10\n")
    outs = [f"{scratch}/{name}" for name in ("in", "out", "bad")]
    assert cli.run(["edge-text-adjacency", "--min-degree", "2", edge_file, *outs], spark) == 0
    assert sorted(read_text(outs[0])) == ["10\t1 2 ", "11\t1 "]
    assert read_text(outs[1]) == ["1\t10 11 "]
    bad = spark.read.parquet(outs[2]).select("line").collect()
    assert sorted(r["line"] for r in bad) == ["", "src,dst"]


def test_more_command_line_jobs(spark, scratch):
    # Made-up saved state, adjacency and edge text for the test.
    with open(f"{scratch}/scores.txt", "w") as fh:
        fh.write("10 A  1 1\n11 A  1 1\n1 H  1 1\n2 H  1 1\n")
    with open(f"{scratch}/links.txt", "w") as fh:
        fh.write("10 I\t1 2 \n11 I\t1 \n1 O\t10 11 \n2 O\t10 \n")
    assert cli.run(["hits-state", "--rounds", "2", "--schedule", "frozen", f"{scratch}/scores.txt", f"{scratch}/links.txt", f"{scratch}/rounds"], spark) == 0
    final = sorted(read_text(f"{scratch}/rounds/round=2"))
    assert [line.split(" ")[:3] for line in final] == [["1", "H", "1.0"], ["10", "A", "1.0"], ["11", "A", "1.0"], ["2", "H", "1.0"]]

    with open(f"{scratch}/adj.txt", "w") as fh:
        fh.write("1\t" + " ".join(str(i) for i in range(49)) + " \n2\t5 6 \n3\t\n")
    assert cli.run(["wide-rows", "--min-tokens", "50", f"{scratch}/adj.txt", f"{scratch}/wide"], spark) == 0
    assert [line.split("\t")[0] for line in read_text(f"{scratch}/wide")] == ["1"]
    assert cli.run(["degree-buckets", f"{scratch}/adj.txt", f"{scratch}/bands"], spark) == 0
    assert read_text(f"{scratch}/bands/bucket=9") == ["1\t49"]
    assert read_text(f"{scratch}/bands/bucket=1") == ["2\t2"]
    assert read_text(f"{scratch}/bands/bucket=0") == ["3\t0"]

    with open(f"{scratch}/edges.txt", "w") as fh:
        fh.write("".join(f"{s} 10\n" for s in range(1, 8)))
    assert cli.run(["in-adjacency", "--max-ids", "3", f"{scratch}/edges.txt", f"{scratch}/chunks"], spark) == 0
    lines = read_text(f"{scratch}/chunks")
    assert sorted(lines) == ["10\t1 2 3 ", "10\t4 5 6 ", "10\t7 "]
