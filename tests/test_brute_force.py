"""Queries without reference SQL, checked against a brute force in Python and NumPy."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from compare import assert_same_rows

from linkrank.plans import estimates, follower, subgraph_jobs
from linkrank.plans.reference_sql import follower_scores_sql


def subgraph_matrix(spark, folder, min_support):
    scored = subgraph_jobs.base_subgraph(spark, folder, 50, min_support).collect()
    hubs = sorted({r["src"] for r in scored})
    auths = sorted({r["dst"] for r in scored})
    m = np.zeros((len(hubs), len(auths)))
    for r in scored:
        m[hubs.index(r["src"]), auths.index(r["dst"])] = 1.0
    return hubs, auths, m


def test_fifty_alternating_rounds_match_power_iteration(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    hubs, auths, m = subgraph_matrix(spark, folder, 10)
    h = np.ones(len(hubs))
    for _ in range(50):
        a = m.T @ h
        a /= np.linalg.norm(a)
        h = m @ a
        h /= np.linalg.norm(h)
    got = {(r["role"], r["node"]): r["score"] for r in follower.hits_many_rounds(spark, folder, 50, 10).collect()}
    assert len(got) == len(hubs) + len(auths)
    for i, node in enumerate(hubs):
        assert got[("H", node)] == pytest.approx(h[i], abs=1e-12)
    for j, node in enumerate(auths):
        assert got[("A", node)] == pytest.approx(a[j], abs=1e-12)


def test_scaled_threshold_is_the_high_percentile_of_support(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    follows = spark.read.parquet(os.path.join(folder, "follows.parquet")).select("src", "dst").collect()
    seeds = {r["account_id"] for r in spark.read.parquet(os.path.join(folder, "root_set.parquet")).collect()}
    out = Counter(r["src"] for r in follows)
    active_seeds = {s for s in seeds if out[s] >= 50}
    support = sorted(Counter(r["dst"] for r in follows if r["src"] in active_seeds).values())
    scores = follower.follower_hits_rank_scaled(spark, folder)
    threshold = scores.select("min_support").first()["min_support"]
    rank = sum(1 for s in support if s < threshold) / len(support)
    assert 0.97 <= rank <= 1.0
    assert_same_rows(
        scores.select("node", "role", "score"), folder, follower_scores_sql(50, threshold, 2, "simultaneous")
    )


def test_top_ranked_accounts_match_a_sorted_list(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    report = subgraph_jobs.top_ranked_accounts(spark, folder, k=5, min_support=10).collect()
    scores = follower.follower_hits_rank(spark, folder, 50, 10).collect()
    handles = {
        r["account_id"]: r["handle"]
        for r in spark.read.parquet(os.path.join(folder, "accounts.parquet")).select("account_id", "handle").collect()
    }
    for role in ("H", "A"):
        expected = sorted((r for r in scores if r["role"] == role), key=lambda r: (-round(r["score"], 12), r["node"]))[:5]
        got = sorted((r for r in report if r["role"] == role), key=lambda r: r["rank"])
        assert [r["node"] for r in got] == [r["node"] for r in expected]
        assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
        assert [r["handle"] for r in got] == [handles.get(r["node"]) for r in expected]


def test_scores_tie_within_a_relative_distance(spark):
    scores = [(5, 1.0), (4, 1.0 - 5e-13), (3, 1.0 - 4e-12), (9, 0.5), (8, 0.5), (1, 0.5 * (1 - 5e-13)), (2, 0.4)]
    df = spark.createDataFrame(scores, "node bigint, score double")
    for k in (1, 2, 4, 10):
        top = subgraph_jobs.top_scores(df, k).orderBy("rank").collect()
        assert [r["node"] for r in top] == [4, 5, 3, 1, 8, 9, 2][:k]
    assert subgraph_jobs.top_scores(df.limit(0), 3).count() == 0


def test_sampled_bounds_split_sources_evenly(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    follows = spark.read.parquet(os.path.join(folder, "follows.parquet")).select("src").collect()
    degrees = sorted(Counter(r["src"] for r in follows).values())
    rows = sorted(estimates.sampled_bucket_bounds(spark, folder).collect(), key=lambda r: r["bucket"])
    bounds = [r["upper_bound"] for r in rows]
    assert bounds[-1] is None and bounds[:-1] == sorted(set(bounds[:-1]))
    assert [r["bucket"] for r in rows] == list(range(len(rows)))
    n = len(degrees)
    for bound in bounds[:-1]:
        share = sum(1 for d in degrees if d <= bound) / n
        assert 0.0 < share < 1.0
    shares = [sum(1 for d in degrees if d <= b) / n for b in bounds[:-1]]
    assert shares == sorted(shares)
