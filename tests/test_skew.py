"""Hot keys: one account followed by a third of all rows, one account following a third.

Results are compared with a plain-Python brute force, with adaptive execution
told to split skewed partitions even at this small size.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from graphs import edges_df, nodes_df

from linkrank.operators import adjacency as adj
from linkrank.operators.degrees import in_degree, out_degree
from linkrank.plans.ranking import rank_graph

CELEBRITY, HOT_SOURCE = 999, 1


def star_edges(seed: int = 11) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    rows = []
    for _ in range(1500):
        rows.append((rng.randrange(2, 400), CELEBRITY))
    for _ in range(1500):
        rows.append((HOT_SOURCE, rng.randrange(400, 900)))
    for _ in range(1500):
        rows.append((rng.randrange(2, 400), rng.randrange(400, 900)))
    rows += [(HOT_SOURCE, CELEBRITY)] * 20 + [(CELEBRITY, CELEBRITY)] * 3
    return rows


@pytest.fixture
def skew_settings(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def brute_scores(rows, seeds, min_degree, min_support, rounds):
    out = Counter(s for s, _ in rows)
    active = {n for n, d in out.items() if d >= min_degree}
    seeds_active = set(seeds) & active
    support = Counter(d for s, d in rows if s in seeds_active)
    auth = sorted(n for n, c in support.items() if c >= min_support)
    pairs = {(s, d) for s, d in rows if s in active and d in set(auth)}
    hubs = sorted({s for s, _ in pairs})
    m = np.zeros((len(hubs), len(auth)))
    for s, d in pairs:
        m[hubs.index(s), auth.index(d)] = 1.0
    h, a = np.ones(len(hubs)), np.ones(len(auth))
    for _ in range(rounds):
        a, h = m.T @ h, m @ a
        a, h = a / np.linalg.norm(a), h / np.linalg.norm(h)
    scores = {("H", n): h[i] for i, n in enumerate(hubs)}
    scores.update({("A", n): a[j] for j, n in enumerate(auth)})
    return scores


def test_degrees_and_lists_with_hot_keys(spark, skew_settings):
    rows = star_edges()
    edges = edges_df(spark, rows).repartition(6)
    assert dict((r["node"], r["degree"]) for r in out_degree(edges).collect()) == Counter(s for s, _ in rows)
    assert dict((r["node"], r["degree"]) for r in in_degree(edges).collect()) == Counter(d for _, d in rows)
    followers = defaultdict(list)
    for s, d in rows:
        followers[d].append(s)
    lists = {r["node"]: list(r["neighbors"]) for r in adj.in_adjacency(edges).collect()}
    assert lists == {k: sorted(v) for k, v in followers.items()}


def test_scores_with_hot_keys(spark, skew_settings):
    rows = star_edges()
    seeds = [HOT_SOURCE, 5, 6, 7, 8, CELEBRITY]
    scores = rank_graph(edges_df(spark, rows).repartition(6), nodes_df(spark, seeds), 10, 3, 2)
    got = {(r["role"], r["node"]): r["score"] for r in scores.collect()}
    expected = brute_scores(rows, seeds, 10, 3, 2)
    assert set(got) == set(expected) and ("A", CELEBRITY) in got
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-12)


@pytest.mark.parametrize("max_ids", [1, 7, 100])
def test_chunked_lists_cut_every_list_into_bounded_lines(spark, max_ids):
    rows = star_edges() + [(5, 6)] * 9
    lines = adj.chunked_lists(edges_df(spark, rows).repartition(5), "dst", "src", max_ids).collect()
    assert all(0 < len(r["neighbors"]) <= max_ids for r in lines)
    joined = defaultdict(list)
    for r in sorted(lines, key=lambda r: (r["node"], r["part"])):
        joined[r["node"]].extend(r["neighbors"])
    followers = defaultdict(list)
    for s, d in rows:
        followers[d].append(s)
    assert dict(joined) == {k: sorted(v) for k, v in followers.items()}
    parts = defaultdict(list)
    for r in lines:
        parts[r["node"]].append(r["part"])
    assert all(sorted(p) == list(range(len(p))) for p in parts.values())
