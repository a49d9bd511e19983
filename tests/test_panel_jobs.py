"""Overlap, topic scores, rank agreement and state checks on small graphs made up for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import audit
from linkrank.operators.agreement import mean_ranks, rank_agreement
from linkrank.operators.overlap import co_followed
from linkrank.operators.topics import topic_links, topic_scores


def test_one_very_active_hub_is_paired_in_slices(spark):
    edges = [(1, dst) for dst in range(100, 160)] + [(2, 100), (2, 101), (3, 101), (4, 500)]
    rows = co_followed(spark.createDataFrame(edges, "src bigint, dst bigint"), slice_size=7).collect()
    assert len(rows) == 60 * 59 // 2
    followers = {}
    for src, dst in edges:
        followers.setdefault(dst, set()).add(src)
    expected = {
        (a, b): (len(followers[a] & followers[b]), len(followers[a] & followers[b]) / len(followers[a] | followers[b]))
        for a, b in combinations(sorted(followers), 2)
        if followers[a] & followers[b]
    }
    assert {(r.node_a, r.node_b): (r.shared_hubs, pytest.approx(r.similarity)) for r in rows} == expected


def test_seeds_of_other_topics_change_nothing(spark):
    edges = spark.createDataFrame([(s, d) for s in range(1, 7) for d in range(10, 14) if (s + d) % 3], "src bigint, dst bigint")
    news = [("news", 1), ("news", 2), ("news", 2)]
    others = [("art", 1), ("art", 5), ("News", 4), (None, 6)]

    def scores(seeds):
        links = topic_links(edges, spark.createDataFrame(seeds, "topic string, node bigint"), min_degree=2, min_support=2)
        return {(r.node, r.role): round(r.score, 12) for r in topic_scores(links, 3).where("topic = 'news'").collect()}

    assert scores(news) == scores(news + others) != {}


def test_near_ties_share_their_mean_rank(spark):
    scores = [(1, "H", 0.5), (2, "H", 0.5 * (1 + 5e-10)), (3, "H", 0.2), (4, "H", 0.9), (5, "A", 0.0), (6, "A", 0.0)]
    ranks = {r.node: r["rank"] for r in mean_ranks(spark.createDataFrame(scores, "node bigint, role string, score double")).collect()}
    assert ranks[1] == ranks[2] == ranks[3] + 1.5 == ranks[4] - 1.5
    assert ranks[5] == ranks[6]


def test_agreement_is_null_where_nothing_can_be_compared(spark):
    schema = "node bigint, role string, score double"
    early = spark.createDataFrame([(1, "H", 0.1), (2, "H", 0.2), (3, "H", 0.3), (1, "A", 1.0)], schema)
    late = spark.createDataFrame([(1, "H", 0.9), (2, "H", 0.5), (3, "H", 0.1), (4, "H", 0.7), (2, "A", 1.0)], schema)
    rows = {r.role: tuple(r)[1:] for r in rank_agreement(early, late).collect()}
    assert rows == {"H": (3, 4, 3, pytest.approx(-1.0)), "A": (1, 1, 0, None)}
    tied = late.withColumn("score", F.lit(0.5))
    assert {r.role: r.rank_correlation for r in rank_agreement(early, tied).collect()}["H"] is None


def test_each_kind_of_conflict_in_a_saved_state_is_counted(spark):
    lines = "file string, line_no bigint, line string"
    scores = ["1 H 1 0.5", "1 H 1.0 5E-1", "1 H 1 0.7", "2 A 1 1", "2 X 1 1", "3 A 1 1", "4 H 1", "5 H 1 nan", ""]
    # 1 follows 2, 3 and 9: 2 says so too, 3 has no line, 9 has no score.
    links = ["1 O\t2 3 ", "1 O\t9 2 ", "1 O\t2 9 ", "2 I\t1 7 ", "3 O\t1 ", "1 X\t5 ", "1 O\tsix "]
    labelled_scores = audit.label_score_lines(spark.createDataFrame([("s", i, x) for i, x in enumerate(scores)], lines))
    labelled_links = audit.label_link_lines(spark.createDataFrame([("l", i, x) for i, x in enumerate(links)], lines))
    rows = {(r.node, r.role): tuple(r)[2:] for r in audit.audit_state(labelled_scores, labelled_links).collect()}
    assert rows == {
        (1, "H"): (False, 2, 2, 3, 1, 2),
        (2, "A"): (True, 1, 1, 2, 1, 1),
        (3, "A"): (False, 1, 0, 0, 0, 0),
    }
    aside = {(r.file, r.line_no) for r in audit.set_aside(labelled_scores, labelled_links).collect()}
    assert aside == {("s", 6), ("s", 7), ("s", 8), ("l", 5), ("l", 6)}
