"""Global row positions in a sort order, without funnelling rows through one task.

``row_number()`` over a window with no partition key moves every row into a
single task. Instead the rows are range-partitioned and sorted once; each
task numbers its own rows (``monotonically_increasing_id`` counts up within a
partition), the per-partition row counts (one small row per partition) are
turned into offsets, and a broadcast join of those offsets gives every row its
global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import cut_lineage

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(df: DataFrame, order: Sequence[Column], position_col: str = "position", seed: int = 17) -> DataFrame:
    """``df`` with ``position`` 1..n following ``order``; equal rows take consecutive positions.

    A random final sort key lets the range partitioner split a run of equal
    keys (for example one repeated line making up a third of the input) over
    several tasks; rows that compare equal on ``order`` are interchangeable,
    so the key does not change the result. The numbered rows are checkpointed
    once so the counts and the numbers come from the same materialised rows.
    """
    tie = "__tie"
    part = "__part"
    mid = "__mid"
    sorted_rows = df.withColumn(tie, F.rand(seed)).orderBy(*order, F.col(tie))
    tagged = cut_lineage(
        sorted_rows.select(
            *[F.col(c) for c in df.columns],
            F.spark_partition_id().alias(part),
            F.monotonically_increasing_id().alias(mid),
        )
    )
    counts = tagged.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    local = F.col(mid) - F.shiftleft(F.col(part).cast("bigint"), _PARTITION_BITS)
    numbered = tagged.join(F.broadcast(offsets), part)
    return numbered.select(
        (F.col("__offset") + local + F.lit(1)).cast("bigint").alias(position_col),
        *[F.col(c) for c in df.columns],
    )


def running_offsets(df: DataFrame, order: Sequence[Column], weight: str, offset_col: str = "offset") -> DataFrame:
    """``df`` with ``offset``: the sum of ``weight`` over all rows before each row in ``order``.

    The same scheme as :func:`number_rows`, with weights: a range-partitioned
    sort, a running sum inside each partition (one partition per task, as the
    sort already arranged), and broadcast per-partition totals. Rows must be
    distinct on ``order`` for the offsets to be well defined.
    """
    part = "__part"
    mid = "__mid"
    tagged = cut_lineage(
        df.orderBy(*order).select(
            *[F.col(c) for c in df.columns],
            F.spark_partition_id().alias(part),
            F.monotonically_increasing_id().alias(mid),
        )
    )
    totals = tagged.groupBy(part).agg(F.sum(weight).alias("__w"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(part, F.coalesce(F.sum("__w").over(earlier), F.lit(0)).alias("__base"))
    within = Window.partitionBy(part).orderBy(mid).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(weight).over(within), F.lit(0))
    withlocal = tagged.select("*", local.alias("__local"))
    joined = withlocal.join(F.broadcast(offsets), part)
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("__base") + F.col("__local")).cast("bigint").alias(offset_col)
    )
