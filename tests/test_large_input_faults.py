"""Cases that show only on large or stored input: folders of part files, large groups, resumed runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.functions.numeric import half_up_average
from linkrank.operators.scoring import LinkEdges, run_saved_rounds, run_until_converged
from linkrank.session import build_session
from linkrank.streaming.jobs import stream_in_degree


@pytest.mark.parametrize("parts", [1, 4])
def test_streams_read_tables_of_part_files(spark, data_root, scratch, parts):
    follows = spark.read.parquet(f"{data_root}/sf0.001/follows.parquet")
    follows.repartition(parts).write.parquet(f"{scratch}/follows.parquet")
    counts = stream_in_degree(spark, scratch)
    assert counts.count() == follows.select("dst").distinct().count() > 0


@pytest.mark.parametrize(
    ("total", "count", "average"), [(1_000_000, 2_000_001, 0), (5, 2, 3), (-5, 2, -2), (-1_000_001, 2_000_000, -1), (7, 7, 1)]
)
def test_averages_are_rounded_exactly(spark, total, count, average):
    assert spark.range(1).select(half_up_average(F.lit(total), F.lit(count))).first()[0] == average


def two_sided(spark, pairs):
    edges = spark.createDataFrame(pairs, "node bigint, nbr bigint")
    state = edges.select("node", F.lit("H").alias("role")).union(edges.select("nbr", F.lit("A"))).distinct()
    scored = state.select("node", "role", F.lit(1.0).alias("prev"), F.lit(1.0).alias("score"))
    return scored, LinkEdges(edges.select(F.col("nbr").alias("node"), F.col("node").alias("nbr")), edges)


def test_saved_rounds_refuse_other_input(spark, scratch):
    first, other = two_sided(spark, [(1, 10), (2, 10)]), two_sided(spark, [(1, 10), (3, 11)])
    saved = run_saved_rounds(*first, rounds=2, path=f"{scratch}/rounds").collect()
    assert sorted(run_saved_rounds(*first, rounds=2, path=f"{scratch}/rounds").collect()) == sorted(saved)
    with pytest.raises(ValueError, match="other input"):
        run_saved_rounds(*other, rounds=2, path=f"{scratch}/rounds")


def test_unsettled_scores_are_an_error(spark):
    with pytest.raises(RuntimeError, match="still moved"):
        run_until_converged(*two_sided(spark, [(1, 10), (1, 11), (2, 11)]), max_rounds=1)


def test_a_session_keeps_what_was_submitted(spark):
    master, partitions = spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions")
    session = build_session()
    assert session.sparkContext.master == master
    assert session.conf.get("spark.sql.shuffle.partitions") == partitions
