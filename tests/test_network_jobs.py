"""Standing, suggestions, compact ids and follow history; the small graphs are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from compare import assert_same_rows

from linkrank.operators.pagerank import links_by_follower, pagerank, passed_on
from linkrank.operators.periods import follow_periods
from linkrank.operators.suggestions import suggest_follows, two_link_paths
from linkrank.plans import network

JOBS = [
    (network.follow_suggestions, network.FOLLOW_SUGGESTIONS_SQL),
    (network.follow_history, network.FOLLOW_HISTORY_SQL),
    (network.compact_graph_export, network.COMPACT_GRAPH_EXPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", JOBS, ids=[query.__name__ for query, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert assert_same_rows(query(spark, folder), folder, sql) > 0


def solved(edges: set[tuple[int, int]], damping: float) -> dict[int, float]:
    """PageRank by solving its equations directly."""
    nodes = sorted({node for edge in edges for node in edge})
    place = {node: i for i, node in enumerate(nodes)}
    follows = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        follows[place[dst], place[src]] = src != dst
    out = follows.sum(axis=0)
    passed = np.where(out > 0, follows / np.maximum(out, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * passed, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2), (2, 3), (3, 1), (3, 1), (3, 4), (5, 5), (6, 4)],
        [(i, i % 9 + 1) for i in range(1, 10)] + [(1, 5), (20, 1)],
        [(7, 7)],
    ],
)
def test_pagerank_solves_its_equations(spark, edges):
    found = {r.node: r.score for r in pagerank(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert found == {node: pytest.approx(score, rel=2e-5) for node, score in solved(set(edges), 0.85).items()}


def test_pagerank_of_the_follow_graph(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    edges = {tuple(row) for row in spark.read.parquet(f"{folder}/follows.parquet").select("src", "dst").collect()}
    found = {r.node: r.score for r in network.account_pagerank(spark, folder).collect()}
    assert found == {node: pytest.approx(score, rel=2e-5) for node, score in solved(edges, 0.85).items()}


def test_pagerank_rounds_leave_the_links_in_place(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    links = links_by_follower(spark.createDataFrame([(1, 2), (2, 3), (2, 1)], "src bigint, dst bigint")).persist()
    try:
        assert sorted(map(tuple, links.collect())) == [(1, 2, True, 1), (2, 1, True, 2), (2, 3, False, 2)]
        amounts = spark.createDataFrame([(1, 1.0), (2, 4.0)], "node bigint, amount double")
        passed = passed_on(links, amounts, 0.5)
        above_links = passed._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
        assert "SortMergeJoin" in above_links and "Exchange" not in above_links and "Sort [" not in above_links
        assert sorted(map(tuple, passed.collect())) == [(1, 1.0), (2, 0.5), (3, 1.0)]
    finally:
        links.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_paths_through_one_account_are_divided_among_tasks(spark):
    pairs = [(i, 0, 60) for i in range(1, 61)] + [(0, j, 1) for j in range(100, 140)]
    paths, tasks = two_link_paths(spark.createDataFrame(pairs, "src bigint, dst bigint, followers bigint"), 100)
    sizes = [len(part) for part in paths.rdd.glom().collect()]
    assert sum(sizes) == 60 * 40 and tasks == len(sizes) == 24 and max(sizes) < 60 * 40 / 4
    edges = spark.createDataFrame([pair[:2] for pair in pairs], "src bigint, dst bigint")
    accounts = edges.selectExpr("explode(array(src, dst)) AS account_id")
    found = suggest_follows(edges, accounts, k=3, paths_a_task=100).collect()
    assert sorted(map(tuple, found)) == [(i, n + 1, 100 + n, 1) for i in range(1, 61) for n in range(3)]


def test_a_follow_taken_up_again_has_two_periods(spark):
    rows = [(1, 2, 3), (1, 2, 3), (1, 2, 7), (1, 9, 8), (1, 2, 9), (1, None, 12), (4, 2, 5), (None, 2, 5), (1, 2, None)]
    found = follow_periods(spark.createDataFrame(rows, "src bigint, dst bigint, crawl_day int")).collect()
    assert sorted(tuple(row)[:5] + (row.absent_before or 0, row.absent_after or 0) for row in found) == [
        (1, 2, 3, 7, 2, 0, 8),
        (1, 2, 9, 9, 1, 8, 12),
        (1, 9, 8, 8, 1, 7, 9),
        (4, 2, 5, 5, 1, 0, 0),
    ]


def test_numbers_beyond_the_limit_write_nothing(spark, data_root, scratch):
    with pytest.raises(ValueError, match="need numbers above 5"):
        network.compact_graph_export(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/graph", largest=5)
    assert not os.path.exists(f"{scratch}/graph")
