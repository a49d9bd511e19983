"""Every step of seed expansion and scoring on a small graph with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from graphs import (
    WORKED_ALTERNATING_2,
    WORKED_EDGES,
    WORKED_FROZEN,
    WORKED_KEYS,
    WORKED_LIMIT,
    WORKED_RAW,
    WORKED_SIMULTANEOUS_2,
    edges_df,
    nodes_df,
    score_map,
    worked_tuple,
)

from linkrank.operators import adjacency as adj
from linkrank.operators import scoring
from linkrank.operators import subgraph as sg
from linkrank.operators.degrees import bucketed_degree_order, degree_ranking, out_degree, row_degree, top_degree_seeds
from linkrank.plans.ranking import prepare_scoring, rank_graph


@pytest.fixture(scope="module")
def edges(spark):
    return edges_df(spark, WORKED_EDGES)


def lists(df):
    return {r["node"]: list(r["neighbors"]) for r in df.collect()}


def test_in_and_out_adjacency_keep_repeats_and_self_loops(edges):
    assert lists(adj.in_adjacency(edges)) == {
        1: [10], 10: [1, 2, 3, 10], 11: [1, 2, 4, 10], 12: [1, 1], 13: [2, 5], 14: [3, 5]
    }
    assert lists(adj.out_adjacency(edges, min_degree=2)) == {
        1: [10, 11, 12, 12], 2: [10, 11, 13], 3: [10, 14], 5: [13, 14], 10: [1, 10, 11]
    }


def test_unnesting_lists_gives_back_the_edge_bag(edges):
    back = adj.adjacency_edges(adj.out_adjacency(edges, min_degree=1))
    assert sorted(tuple(r) for r in back.collect()) == sorted(WORKED_EDGES)


def test_degree_orderings(spark, edges):
    degrees = row_degree(adj.out_adjacency(edges, min_degree=2)).select("node", "degree")
    global_order = degree_ranking(degrees)
    assert [r["node"] for r in global_order.orderBy("position").collect()] == [1, 2, 10, 3, 5]
    banded = bucketed_degree_order(degrees)
    assert [r["node"] for r in banded.orderBy("position").collect()] == [3, 5, 2, 10, 1]


def test_top_degree_seeds_break_ties_toward_lower_id(edges):
    seeds = top_degree_seeds(out_degree(edges), 2)
    assert [(r["rank"], r["node"]) for r in seeds.orderBy("rank").collect()] == [(1, 1), (2, 2)]


def test_seed_expansion_steps(spark, edges):
    seeds = nodes_df(spark, [1, 2])
    active = sg.active_sources(edges, 2)
    seeds_active = sg.active_seeds(seeds, active)
    authorities = sg.authority_set(edges, seeds_active, 2)
    assert sorted(r["node"] for r in authorities.collect()) == [10, 11, 12]

    in_rows = adj.select_rows(adj.in_adjacency(edges), authorities)
    assert lists(in_rows) == {10: [1, 2, 3, 10], 11: [1, 2, 4, 10], 12: [1, 1]}
    frontier = adj.neighbor_union(in_rows)
    assert sorted(r["node"] for r in frontier.collect()) == [1, 2, 3, 4, 10]

    out_rows = adj.out_adjacency(edges, 2)
    hubs = adj.owners_listed_by(out_rows, in_rows)
    assert sorted(r["node"] for r in hubs.collect()) == [1, 2, 3, 10]
    listed = adj.listed_support(out_rows, seeds, 2)
    assert sorted((r["node"], r["support"]) for r in listed.collect()) == [(10, 2), (11, 2), (12, 2)]
    assert sorted(lists(adj.select_rows(out_rows, hubs))) == [1, 2, 3, 10]

    assert lists(adj.prune_neighbors(in_rows, hubs)) == {10: [1, 2, 3, 10], 11: [1, 2, 10], 12: [1, 1]}
    out_pruned = adj.prune_neighbors(adj.select_rows(out_rows, hubs), authorities)
    assert lists(out_pruned) == {1: [10, 11, 12, 12], 2: [10, 11], 3: [10], 10: [10, 11]}

    sub = sg.base_subgraph(edges, seeds, 2, 2)
    assert sorted(r["node"] for r in sub.hubs.collect()) == [1, 2, 3, 10]
    assert lists(sub.in_rows()) == {10: [1, 2, 3, 10], 11: [1, 2, 10], 12: [1, 1]}
    assert lists(sub.out_rows()) == {1: [10, 11, 12, 12], 2: [10, 11], 3: [10], 10: [10, 11]}
    state = sg.init_scores(sub.hubs, authorities.select("node"))
    assert state.count() == 7
    assert sg.merge_links(sub.out_rows(), sub.in_rows()).count() == 7


def test_raw_updates(spark, edges):
    prepared = prepare_scoring(edges, nodes_df(spark, [1, 2]), 2, 2)
    raw = scoring.authority_update(prepared.initial, prepared.links).unionByName(
        scoring.hub_update(prepared.initial, prepared.links)
    )
    assert worked_tuple(score_map(raw)) == WORKED_RAW


@pytest.mark.parametrize(
    "schedule, rounds, expected",
    [
        ("frozen", 1, WORKED_FROZEN),
        ("frozen", 3, WORKED_FROZEN),
        ("simultaneous", 2, WORKED_SIMULTANEOUS_2),
        ("alternating", 2, WORKED_ALTERNATING_2),
    ],
)
def test_scores(spark, edges, schedule, rounds, expected):
    scores = rank_graph(edges, nodes_df(spark, [1, 2]), 2, 2, rounds, schedule)
    assert worked_tuple(score_map(scores)) == pytest.approx(expected, abs=1e-6)


def test_many_rounds_reach_the_leading_singular_vectors(spark, edges):
    scores = score_map(rank_graph(edges, nodes_df(spark, [1, 2]), 2, 2, 50, "alternating"))
    assert worked_tuple(scores) == pytest.approx(WORKED_LIMIT, abs=1e-6)
    hubs, auths = [1, 2, 3, 10], [10, 11, 12]
    pairs = {(s, d) for s, d in WORKED_EDGES if s in hubs and d in auths}
    m = np.array([[1.0 if (h, a) in pairs else 0.0 for a in auths] for h in hubs])
    u, _, vt = np.linalg.svd(m)
    left, right = np.abs(u[:, 0]), np.abs(vt[0])
    for i, a in enumerate(auths):
        assert scores[("A", a)] == pytest.approx(right[i], abs=1e-9)
    for i, h in enumerate(hubs):
        assert scores[("H", h)] == pytest.approx(left[i], abs=1e-9)
    assert set(scores) == set(WORKED_KEYS)


def test_empty_seeds_give_empty_results_with_schema(spark, edges):
    scores = rank_graph(edges, spark.createDataFrame([], "node bigint"), 2, 2)
    assert scores.count() == 0
    assert scores.columns == ["node", "role", "prev", "score"]
