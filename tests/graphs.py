"""Small graphs built by the tests, with their expected values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fifteen edges with a repeated edge (1->12), a self-loop (10->10) and a node
# (10) that ends up both hub and authority.
WORKED_EDGES = [
    (1, 10), (1, 11), (1, 12), (1, 12), (2, 10), (2, 11), (2, 13), (3, 10),
    (3, 14), (4, 11), (5, 13), (5, 14), (10, 1), (10, 10), (10, 11),
]

# Scores after each kind of run on the worked graph with min_degree=2,
# seeds {1, 2}, min_support=2: (A10, A11, A12, H1, H2, H3, H10).
WORKED_RAW = (4, 3, 1, 3, 2, 1, 2)
WORKED_FROZEN = (0.784465, 0.588348, 0.196116, 0.707107, 0.471405, 0.235702, 0.471405)
WORKED_SIMULTANEOUS_2 = (0.724286, 0.633750, 0.271607, 0.599625, 0.524672, 0.299813, 0.524672)
WORKED_ALTERNATING_2 = (0.743161, 0.628828, 0.228665, 0.610284, 0.523101, 0.283346, 0.523101)
WORKED_LIMIT = (0.739239, 0.631781, 0.233192, 0.611628, 0.522721, 0.281845, 0.522721)
WORKED_KEYS = (("A", 10), ("A", 11), ("A", 12), ("H", 1), ("H", 2), ("H", 3), ("H", 10))


def edges_df(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "src bigint, dst bigint")


def nodes_df(spark: SparkSession, ids) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "node bigint")


def lines_df(spark: SparkSession, lines, file: str = "f") -> DataFrame:
    return spark.createDataFrame(
        [(file, i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string"
    )


def score_map(df: DataFrame) -> dict:
    return {(r["role"], r["node"]): r["score"] for r in df.collect()}


def worked_tuple(scores: dict) -> tuple:
    return tuple(round(scores[k], 6) for k in WORKED_KEYS)
