"""From when to when a follow held, told from repeated readings of each account's list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def follow_periods(rows: DataFrame) -> DataFrame:
    """One row per period in which every reading of ``src`` shows that it follows ``dst``.

    ``rows`` is ``(src, dst, crawl_day)``; an account is read on each day on which it
    has a row. Returns ``(src, dst, first_day, last_day, readings, absent_before,
    absent_after)``: the last two are the days of the readings just before and after
    the period, which lack the follow, or null at the ends. Repeated rows change
    nothing. A row without ``dst`` is a reading but no follow; one without ``src`` or
    day is neither.
    """
    days = Window.partitionBy("src").orderBy("crawl_day")
    readings = (
        rows.select("src", "crawl_day")
        .dropna()
        .distinct()
        .select(
            "src",
            "crawl_day",
            F.row_number().over(days).alias("reading"),
            F.lag("crawl_day").over(days).alias("before"),
            F.lead("crawl_day").over(days).alias("after"),
        )
    )
    seen = rows.select("src", "dst", "crawl_day").dropna().distinct().join(readings, ["src", "crawl_day"])
    # Along a run of successive readings, the reading's number and the follow's own count grow alike.
    own = F.row_number().over(Window.partitionBy("src", "dst").orderBy("reading"))
    return (
        seen.withColumn("run", F.col("reading") - own)
        .groupBy("src", "dst", "run")
        .agg(
            F.min("crawl_day").alias("first_day"),
            F.max("crawl_day").alias("last_day"),
            F.count(F.lit(1)).alias("readings"),
            F.min_by("before", "reading").alias("absent_before"),
            F.max_by("after", "reading").alias("absent_after"),
        )
        .drop("run")
    )
