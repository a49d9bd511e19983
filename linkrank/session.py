"""Session helpers: building a session, the shared checkpoint folder, lineage cuts.

Iterative scoring re-reads the previous round several times, so its plan would
grow with every round. Each round is therefore cut with a reliable
``checkpoint()`` into the folder that the cluster names in
``spark.checkpoint.dir``. That folder must be on storage that every executor can
reach, so a lost executor never loses a finished round.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the library relies on. Adaptive execution re-plans joins from
#: measured sizes (broadcasting only what is measured to be small), coalesces
#: small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "linkrank"
) -> SparkSession:
    """A session with the settings the library relies on.

    Whatever ``spark-submit`` or the cluster has set stays as it is. Without any
    master, Spark runs on all cores of this machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, set up on first use.

    The session's own setting wins: a folder already set on the context, else
    ``spark.checkpoint.dir``. Only when neither exists does the library choose
    one, a fresh temporary folder, and only when the master is local and the
    machine is the whole cluster. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if not configured:
        if sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return it.

    The result survives executor loss and its plan no longer carries the
    computation that produced it. The checkpointed plan keeps the output
    partitioning, so a later join on the same key need not shuffle it again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    Jobs that keep state between steps (saved rounds, streaming tables,
    versioned edge tables) write there when the caller names no folder.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store_rows(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Besides cutting lineage this tells Spark the true size of the rows, so a
    later join can choose a broadcast from the size of the files instead of an
    estimate taken from the tables they came from. ``compression`` is a Parquet
    codec, by default the session's own; "zstd" suits rows with long texts.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
