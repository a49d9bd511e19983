"""Streaming jobs: ingest edge text, keep in-degree counts and out-adjacency current.

Each job reads a table folder as a file stream (new Parquet files are new
input), processes micro-batches with ``foreachBatch`` and writes every batch
as one partition of a Parquet table. The stream's checkpoint lives next to the
output table, so a stopped job restarts where it left off: no input is lost, and
a batch that runs twice replaces its first run.

``run_until_caught_up`` uses the ``availableNow`` trigger: process everything
present, in as many batches as the rate limit allows, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.adjacency import lists_from_counts
from linkrank.plans.reference_sql import edge_lines_ctes
from linkrank.session import scratch_path
from linkrank.sources.partitions import PartitionedTable
from linkrank.sources.text import label_edge_lines

LINES_SCHEMA = "file string, line_no bigint, line string"
EDGE_ROWS_SCHEMA = "src bigint, dst bigint, followed_at timestamp, crawled_at timestamp, crawl_day int"


def table_stream(spark: SparkSession, folder: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream; each new file is new input.

    A table is a file or a folder of part files named ``<name>*.parquet``.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


class BatchTable(PartitionedTable):
    """The rows of a stream, one partition per micro-batch, in column ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, batch_id bigint", "batch_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Run ``handle_batch(df, batch_id)`` over all available input, then stop; errors propagate."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class EdgeIngest:
    """Edge text to a typed edge table plus a quarantine table of malformed lines."""

    EDGE_SCHEMA = "file string, line_no bigint, src bigint, dst bigint"
    QUARANTINE_SCHEMA = "file string, line_no bigint, line string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.edges = BatchTable(spark, f"{self.path}/edges", self.EDGE_SCHEMA)
        self.quarantine = BatchTable(spark, f"{self.path}/quarantine", self.QUARANTINE_SCHEMA)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        labelled = label_edge_lines(batch).persist()
        try:
            self.edges.write_batch(labelled.where("valid").select("file", "line_no", "src", "dst"), batch_id)
            self.quarantine.write_batch(labelled.where(~F.col("valid")).select("file", "line_no", "line"), batch_id)
        finally:
            labelled.unpersist()

    def run(self, lines: DataFrame) -> None:
        run_until_caught_up(lines, self.handle_batch, f"{self.path}/_checkpoint")


class InDegreeCounter:
    """Per-account follower-edge counts, published after every batch.

    The stream keeps one count per account in Spark's state store (partially
    aggregated before the state update). Each batch publishes only the counts
    that changed; the current count of an account is the one from its newest
    batch. No watermark is set, so late rows are never dropped.
    """

    SCHEMA = "node bigint, degree bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.table = BatchTable(spark, f"{self.path}/counts", self.SCHEMA)

    def handle_batch(self, updated: DataFrame, batch_id: int) -> None:
        self.table.write_batch(updated.select("node", "degree"), batch_id)

    def run(self, edges: DataFrame) -> None:
        counts = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
        query = (
            counts.writeStream.outputMode("update")
            .foreachBatch(self.handle_batch)
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read(self) -> DataFrame:
        rows = self.table.read()
        newest = rows.groupBy("node").agg(F.max(F.struct("batch_id", "degree")).alias("c"))
        return newest.select("node", F.col("c.degree").alias("degree"))


class AdjacencyUpserter:
    """An out-adjacency table kept current from a stream of edge rows.

    Each batch is folded to ``(node, nbr, n)`` counts and upserted into a
    table keyed by node, stored as those count rows: a batch writes only its
    own rows, and a read merges every node's counts into its ascending list
    with repeats. Lists are built only when read.
    """

    SCHEMA = "node bigint, nbr bigint, n bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.table = BatchTable(spark, f"{self.path}/pairs", self.SCHEMA)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        pairs = batch.groupBy(F.col("src").alias("node"), F.col("dst").alias("nbr")).agg(
            F.count(F.lit(1)).alias("n")
        )
        self.table.write_batch(pairs, batch_id)

    def run(self, edges: DataFrame) -> None:
        run_until_caught_up(edges, self.handle_batch, f"{self.path}/_checkpoint")

    def read(self) -> DataFrame:
        lists = lists_from_counts(self.table.read())
        return lists.select("node", "neighbors", F.size("neighbors").cast("bigint").alias("degree"))


def stream_edge_ingest(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """``(file, line_no, src, dst)``: valid edge lines ingested from a stream of ``follow_lines`` files."""
    ingest = EdgeIngest(spark, table_path or scratch_path(spark, "edge-ingest"))
    ingest.run(table_stream(spark, folder, "follow_lines", LINES_SCHEMA))
    return ingest.edges.read().drop("batch_id")


def stream_in_degree(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """``(node, degree)``: follower-edge counts maintained from a stream of ``follows`` files."""
    counter = InDegreeCounter(spark, table_path or scratch_path(spark, "in-degree"))
    counter.run(table_stream(spark, folder, "follows", EDGE_ROWS_SCHEMA))
    return counter.read()


def stream_adjacency_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """``(node, neighbors, degree)``: out-adjacency upserted from a stream of ``follows`` files."""
    upserter = AdjacencyUpserter(spark, table_path or scratch_path(spark, "adjacency"))
    upserter.run(table_stream(spark, folder, "follows", EDGE_ROWS_SCHEMA))
    return upserter.read()


# Reference SQL (DuckDB, tables as views under their names): what each stream holds once caught up.

STREAM_EDGE_INGEST_SQL = f"WITH {edge_lines_ctes()}\nSELECT file, line_no, src, dst FROM el WHERE valid"

STREAM_IN_DEGREE_SQL = "SELECT dst AS node, COUNT(*) AS degree FROM follows GROUP BY dst"

STREAM_ADJACENCY_UPSERT_SQL = """
SELECT src AS node, list(dst ORDER BY dst) AS neighbors, COUNT(*) AS degree FROM follows GROUP BY src
"""
