"""Scoring on saved states, resumable and incremental jobs, estimates, numbering and plans."""

from __future__ import annotations

import os
from glob import glob

import numpy as np
import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows
from graphs import WORKED_EDGES, edges_df, lines_df, nodes_df
from pyspark.sql import functions as F

from linkrank.operators import scoring
from linkrank.operators import sketches
from linkrank.operators.degrees import in_degree, out_degree
from linkrank.operators.edge_table import EdgeTable
from linkrank.operators.numbering import number_rows
from linkrank.plans import follower, subgraph_jobs
from linkrank.plans.ranking import prepare_scoring, rank_graph
from linkrank.plans.reference_sql import follower_scores_sql
from linkrank.sources import text as scans
from linkrank.streaming import jobs as streaming


def state_of(spark, score_lines, link_lines):
    scores = scans.scores_scan(lines_df(spark, score_lines))
    links = scoring.LinkEdges.from_links(scans.links_scan(lines_df(spark, link_lines)))
    return scores, links


def scores_by_key(df):
    return {(r["role"], r["node"]): round(r["score"], 6) for r in df.collect()}


def test_missing_link_row_keeps_score_and_unscored_neighbours_add_nothing(spark):
    scores, links = state_of(
        spark,
        ["10 A 1 1", "11 A 1 1", "12 A 1 1", "1 H 1 1", "2 H 1 1"],
        ["10 I\t1 2 ", "12 I\t99 ", "1 O\t10 ", "2 O\t10 "],
    )
    one = scores_by_key(scoring.run_rounds(scores, links, 1, "frozen"))
    two = scores_by_key(scoring.run_rounds(scores, links, 2, "frozen"))
    assert [one[("A", n)] for n in (10, 11, 12)] == [0.894427, 0.447214, 0.0]
    assert [two[("A", n)] for n in (10, 11, 12)] == [0.9759, 0.218218, 0.0]
    assert one[("H", 1)] == one[("H", 2)] == two[("H", 1)] == 0.707107


def test_zero_norm_gives_zero_scores(spark):
    scores, links = state_of(spark, ["10 A 1 0", "11 A 1 0", "1 H 1 1"], [])
    normalized = scores_by_key(scoring.normalize_scores(scores))
    assert normalized == {("A", 10): 0.0, ("A", 11): 0.0, ("H", 1): 1.0}


def test_simultaneous_rounds_oscillate_and_alternating_rounds_do_not(spark):
    edges = edges_df(spark, [(1, 10), (1, 11), (2, 12), (3, 12)])
    seeds = nodes_df(spark, [1, 2, 3])
    odd = scores_by_key(rank_graph(edges, seeds, 1, 1, 3, "simultaneous"))
    even = scores_by_key(rank_graph(edges, seeds, 1, 1, 4, "simultaneous"))
    assert [odd[("A", n)] for n in (10, 11, 12)] == [0.408248, 0.408248, 0.816497]
    assert [even[("A", n)] for n in (10, 11, 12)] == [0.57735, 0.57735, 0.57735]
    alt = scores_by_key(rank_graph(edges, seeds, 1, 1, 4, "alternating"))
    assert [alt[("A", n)] for n in (10, 11, 12)] == [0.408248, 0.408248, 0.816497]


def test_resumed_run_equals_unbroken_run(spark, scratch):
    prepared = prepare_scoring(edges_df(spark, WORKED_EDGES), nodes_df(spark, [1, 2]), 2, 2)
    unbroken = scoring.run_saved_rounds(prepared.initial, prepared.links, 6, f"{scratch}/a")
    scoring.run_saved_rounds(prepared.initial, prepared.links, 3, f"{scratch}/b")
    resumed = scoring.run_saved_rounds(prepared.initial, prepared.links, 6, f"{scratch}/b")
    restarted = scoring.run_saved_rounds(prepared.initial, prepared.links, 6, f"{scratch}/b", start_round=2)

    def rows(df):
        return sorted((r["round"], r["role"], r["node"], round(r["score"], 12)) for r in df.collect())

    assert rows(unbroken) == rows(resumed) == rows(restarted)
    assert len(rows(unbroken)) == 6 * 7
    assert sorted(scoring.saved_rounds(spark, f"{scratch}/b")) == [1, 2, 3, 4, 5, 6]


def test_edge_table_merges_in_any_grouping_and_skips_merged_days(spark, data_root, scratch):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "follows.parquet"))
    once = EdgeTable(spark, f"{scratch}/once")
    once.merge(rows)
    batched = EdgeTable(spark, f"{scratch}/batched")
    for days in ([5, 1, 2], list(range(30, 61)), [3], list(range(1, 30)), [1, 2]):
        batched.merge(rows.where(F.col("crawl_day").isin(days)))
    files = sorted(glob(f"{scratch}/batched/**/*.parquet", recursive=True))
    batched.merge(rows)
    assert sorted(glob(f"{scratch}/batched/**/*.parquet", recursive=True)) == files

    def canon(df):
        return sorted(tuple(r) for r in df.collect())

    assert canon(once.read()) == canon(batched.read())
    assert once.read().agg(F.sum("sightings")).collect()[0][0] == rows.count()


def test_a_repeated_micro_batch_replaces_its_first_run(spark, scratch):
    table = streaming.BatchTable(spark, f"{scratch}/rows", "node bigint, degree bigint")
    assert table.read().count() == 0
    for batch_id, node in [(0, 1), (1, 2), (1, 2), (0, 3)]:
        table.write_batch(spark.createDataFrame([(node, 5)], "node bigint, degree bigint"), batch_id)
    assert sorted(tuple(row) for row in table.read().collect()) == [(2, 5, 1), (3, 5, 0)]


def test_streams_survive_a_restart(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.01", "follows.parquet")
    follows = spark.read.parquet(source)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    table = f"{scratch}/in-degree"
    raw = pq.read_table(source)
    early = raw["crawl_day"].to_numpy() <= 30
    pq.write_table(raw.filter(early), f"{incoming}/follows-1.parquet")
    streaming.stream_in_degree(spark, incoming, table)
    pq.write_table(raw.filter(~early), f"{incoming}/follows-2.parquet")
    restarted = streaming.stream_in_degree(spark, incoming, table)
    again = streaming.stream_in_degree(spark, incoming, table)
    expected = sorted(tuple(r) for r in in_degree(follows.select("src", "dst")).collect())
    assert sorted(tuple(r) for r in restarted.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected

    adjacency = streaming.stream_adjacency_upsert(spark, incoming, f"{scratch}/adjacency")
    assert adjacency.agg(F.sum("degree")).collect()[0][0] == follows.count()


def test_edge_ingest_stream_counts_each_line_once(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.01", "follow_lines.parquet")
    lines = spark.read.parquet(source)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    raw = pq.read_table(source)
    even = raw["line_no"].to_numpy() % 2 == 0
    pq.write_table(raw.filter(even), f"{incoming}/follow_lines-a.parquet")
    streaming.stream_edge_ingest(spark, incoming, f"{scratch}/t")
    pq.write_table(raw.filter(~even), f"{incoming}/follow_lines-b.parquet")
    ingested = streaming.stream_edge_ingest(spark, incoming, f"{scratch}/t")
    expected = scans.label_edge_lines(lines).where("valid").select("file", "line_no", "src", "dst")
    assert sorted(tuple(r) for r in ingested.collect()) == sorted(tuple(r) for r in expected.collect())


def test_estimates_stay_within_their_error_bounds(spark, data_root):
    edges = spark.read.parquet(os.path.join(data_root, "sf0.1", "follows.parquet")).select("src", "dst")
    exact = {r["dst"]: r["n"] for r in edges.groupBy("dst").agg(F.countDistinct("src").alias("n")).collect()}
    approx = {r["node"]: r["followers"] for r in sketches.approx_distinct_followers(edges).collect()}
    assert set(exact) == set(approx)
    errors = sorted(abs(approx[k] - v) / v for k, v in exact.items())
    assert errors[int(len(errors) * 0.99)] <= 0.05 and errors[-1] <= 0.15

    total = edges.count()
    true_in = {r["node"]: r["degree"] for r in in_degree(edges).collect()}
    top = sketches.approx_top_followed(edges).collect()
    reported = {r["node"]: r["estimate"] for r in top}
    assert len(top) <= 100
    assert all(n in reported for n, d in true_in.items() if d > 0.01 * total)
    assert all(abs(reported[n] - true_in[n]) <= 0.001 * total for n in reported)
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))

    degrees = sorted(r["degree"] for r in out_degree(edges).collect())
    n = len(degrees)
    for row in sketches.degree_quantiles(out_degree(edges)).collect():
        p, d = row["p"], row["degree"]
        below = sum(1 for x in degrees if x < d)
        at_most = sum(1 for x in degrees if x <= d)
        assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_numbering_matches_a_sorted_list_with_repeated_rows(spark):
    rows = [(i % 7, (i * 37) % 11) for i in range(500)] + [(3, 5)] * 200
    df = spark.createDataFrame(rows, "node bigint, degree bigint").repartition(5)
    numbered = number_rows(df, [F.desc("degree"), F.asc("node")])
    got = [(r["node"], r["degree"]) for r in numbered.orderBy("position").collect()]
    assert got == sorted(rows, key=lambda x: (-x[1], x[0]))
    assert [r["position"] for r in numbered.orderBy("position").collect()] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("schedule", ["simultaneous", "alternating", "frozen"])
def test_follower_scores_match_reference_sql_with_a_reachable_support(spark, data_root, schedule):
    folder = os.path.join(data_root, "sf0.01")
    edges = spark.read.parquet(os.path.join(folder, "follows.parquet")).select("src", "dst")
    seeds = spark.read.parquet(os.path.join(folder, "root_set.parquet")).select(F.col("account_id").alias("node"))
    scores = rank_graph(edges, seeds, 50, 10, 3, schedule).select("node", "role", "score")
    count = assert_same_rows(scores, folder, follower_scores_sql(50, 10, 3, schedule))
    assert count > 0


def test_converged_scores_are_the_leading_singular_vectors(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    converged = follower.hits_until_converged(spark, folder, 50, 10).collect()
    scored = subgraph_jobs.base_subgraph(spark, folder, 50, 10).collect()
    hubs = sorted({r["src"] for r in scored})
    auths = sorted({r["dst"] for r in scored})
    m = np.zeros((len(hubs), len(auths)))
    for r in scored:
        m[hubs.index(r["src"]), auths.index(r["dst"])] = 1.0
    u, sigma, vt = np.linalg.svd(m)
    assert sigma[0] - sigma[1] > 1e-6
    expected = {("H", h): abs(u[i, 0]) for i, h in enumerate(hubs)}
    expected.update({("A", a): abs(vt[0, j]) for j, a in enumerate(auths)})
    got = {(r["role"], r["node"]): r["score"] for r in converged}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-5, abs=1e-9)
    assert len({r["rounds"] for r in converged}) == 1


def test_flagship_plan_stays_in_the_jvm_and_prunes_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    edges = spark.read.parquet(os.path.join(folder, "follows.parquet")).select("src", "dst")
    seeds = spark.read.parquet(os.path.join(folder, "root_set.parquet")).select(F.col("account_id").alias("node"))
    from linkrank.operators.subgraph import base_subgraph

    plan = base_subgraph(edges, seeds, 50, 10).edges._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_state_broadcast_follows_the_threshold(spark):
    state = spark.createDataFrame([(i, "H", 1.0, 1.0) for i in range(100)], "node bigint, role string, prev double, score double")
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "-1")
        assert not scoring.state_fits_broadcast(state)
        spark.conf.set(key, "1k")
        assert not scoring.state_fits_broadcast(state)
        spark.conf.set(key, "10MB")
        assert scoring.state_fits_broadcast(state)
    finally:
        spark.conf.set(key, old)
    assert scoring._bytes("10485760b") == scoring._bytes("10m") == 10 * 1024 * 1024
