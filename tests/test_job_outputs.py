"""What the jobs write: folders, files and line layouts, read back and compared with the returned rows."""

from __future__ import annotations

import glob
import os

from linkrank.plans import follower, state, subgraph_jobs


def text_lines_in(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(path) as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def part_files(folder: str) -> list[str]:
    return sorted(p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0)


def test_scoring_outputs(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    scores = follower.follower_hits_rank(spark, folder, 50, 10, output=f"{scratch}/scores")
    written = spark.read.parquet(f"{scratch}/scores")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, scores.collect()))
    assert written.count() > 0

    follower.follower_hits_rank_top_seeds(spark, folder, k=5, min_support=10, seeds_output=f"{scratch}/seeds")
    assert len(text_lines_in(f"{scratch}/seeds")) == 5

    literal = follower.follower_hits_literal(spark, folder, 50, 10, output=f"{scratch}/literal")
    lines = text_lines_in(f"{scratch}/literal")
    assert len(lines) == literal.count() and all(line.split(" ")[2] == "1.0" for line in lines)


def test_state_rounds_are_written_per_round(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    final = state.hits_state_rounds_job(spark, folder, output=f"{scratch}/rounds")
    round2 = sorted(text_lines_in(f"{scratch}/rounds/round=2"))
    assert len(text_lines_in(f"{scratch}/rounds/round=1")) == len(round2) == final.count()
    first = sorted(
        f"{r['node']} {r['role']} {r['prev']} {r['score']}" for r in final.collect()
    )
    assert [line.split(" ")[:3] for line in round2] == [line.split(" ")[:3] for line in first]


def test_single_file_state_and_links(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    init = subgraph_jobs.score_init_job(spark, folder, 50, 10, output=f"{scratch}/init")
    assert len(part_files(f"{scratch}/init")) == 1
    assert sorted(text_lines_in(f"{scratch}/init")) == sorted(r["line"] for r in init.collect())
    links = subgraph_jobs.link_merge_job(spark, folder, 50, 10, output=f"{scratch}/links")
    assert len(part_files(f"{scratch}/links")) == 1
    assert sorted(text_lines_in(f"{scratch}/links")) == sorted(r["line"] for r in links.collect())
