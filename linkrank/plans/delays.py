"""Monthly averages of flight delays: per airline and month, and as twelve-month profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.profiles import monthly_average as average_by_month
from linkrank.operators.profiles import monthly_profile
from linkrank.sources import sinks
from linkrank.sources.tables import read_table


def _arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    delays = read_table(spark, folder, "flight_delays", ["airline_id", "month", "arr_delay_min"])
    return delays.select(
        F.col("airline_id").alias("entity"), "month", F.col("arr_delay_min").cast("bigint").alias("value")
    )


def monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """``(airline_id, month, average)``: arrival delay per airline and month, halves rounded up."""
    averages = average_by_month(_arrival_delays(spark, folder))
    return averages.select(F.col("entity").alias("airline_id"), "month", "average")


def monthly_delay_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``(airline_id, months, profile)``: one twelve-month arrival delay profile per airline.

    With an output folder, writes ``airline<TAB>profile`` lines.
    """
    profiles = monthly_profile(average_by_month(_arrival_delays(spark, folder)))
    result = profiles.select(F.col("entity").alias("airline_id"), "months", "profile")
    if output is not None:
        lines = result.select(F.concat(F.col("airline_id").cast("string"), F.lit("\t"), F.col("profile")))
        sinks.write_lines(lines, output)
    return result


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

MONTHLY_AVERAGE_SQL = """
SELECT airline_id, month::INT AS month,
       CAST(FLOOR((2 * SUM(arr_delay_min)::HUGEINT + COUNT(arr_delay_min)) / (2.0 * COUNT(arr_delay_min))) AS BIGINT) AS average
FROM flight_delays WHERE arr_delay_min IS NOT NULL GROUP BY airline_id, month
"""

MONTHLY_DELAY_PROFILE_SQL = (
    f"WITH m AS ({MONTHLY_AVERAGE_SQL}),\n"
    "p AS (SELECT airline_id, ["
    + ", ".join(f"COALESCE(MAX(CASE WHEN month = {k} THEN average END), 0)" for k in range(1, 13))
    + "] AS months FROM m GROUP BY airline_id)\n"
    "SELECT airline_id, months, "
    "array_to_string(list_transform(range(1, 13), lambda k: '(' || k || ',' || months[k] || ') '), '') AS profile FROM p"
)
