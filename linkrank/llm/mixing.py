"""Mixing sources to target weights by Poisson replication.

Each source gets a mean number of copies per document, the ratio of the text
it should supply to the text it has. A document's own number of copies is drawn
from the Poisson distribution with that mean by inverting its distribution
function at a number hashed from the document and a seed. The draw needs no
state, so every task, retry and rerun agrees on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import store_rows

#: Sources up to which the table of rates is broadcast (some kilobytes each at most).
BROADCAST_SOURCES = 10_000


#: A larger mean is split into several draws, so that no table of chances gets long.
MAX_MEAN = 64


def poisson_cdf(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, on to where the rest is below rounding.

    Terms are formed from logarithms, so large means do not underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    log_terms = F.aggregate(
        F.sequence(F.lit(1), last),
        F.array(-mean),
        lambda terms, k: F.concat(terms, F.array(F.element_at(terms, -1) + F.log(mean / k))),
    )
    return F.aggregate(
        log_terms,
        F.array().cast("array<double>"),
        lambda sums, term: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0)) + F.exp(term))),
    )


def hashed_uniform(*columns: Column) -> Column:
    """A number in [0, 1) from 53 bits of a 64-bit hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def source_rates(
    docs: DataFrame, weights: Mapping[str, float] | None, exponent: float, epochs: float
) -> DataFrame:
    """``(source, mean_copies)``: target text of each source over the text it has."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        weight = F.lit(0.0)
        for source, given in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(given))).otherwise(weight)
    sizes = store_rows(sizes.withColumn("weight", weight.cast("double")))
    size, weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    scale = size * epochs / weight if weight else 0.0
    return sizes.select("source", (F.col("weight") * scale / F.col("size")).alias("mean_copies"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat documents so that sources supply text in target proportions, in a global random order.

    ``weights`` gives each source's share (any scale; sources left out get no
    text). Without it, a source's share grows as its size to the power
    ``exponent``, which lifts small sources. ``epochs`` is the expected size of
    the result over that of the input. Every copy is a row with all columns of
    ``docs`` and ``replica``, its number from 1; an input column of that name is
    replaced.

    A null source is a source of its own (only the default weights reach it). A
    null or empty text counts one byte. Repeated rows draw the same number of
    copies. An empty table gives an empty result.
    """
    keys = docs.select(F.col(source_column).cast("string").alias("source"), F.col(text_column).alias("text"))
    rates = source_rates(keys, weights, exponent, epochs).where("mean_copies > 0")
    # Poisson numbers add up to one whose mean is the sum of theirs.
    draws = F.greatest(F.lit(1), F.ceil(F.col("mean_copies") / MAX_MEAN)).cast("int")
    table = store_rows(
        rates.select(
            F.col("source").alias("_mix_source"), draws.alias("_mix_draws"), poisson_cdf(F.col("mean_copies") / draws).alias("_mix_cdf")
        )
    )
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    identity = [F.lit(seed), F.col(id_column), F.col(text_column)]
    drawn = docs.withColumn("_mix_draw", hashed_uniform(*identity)).join(
        table, F.col(source_column).cast("string").eqNullSafe(F.col("_mix_source"))
    )

    def below(uniform: Column) -> Column:
        return F.size(F.filter("_mix_cdf", lambda p: p <= uniform))

    further = F.aggregate(
        F.sequence(F.lit(2), F.col("_mix_draws")),
        below(F.col("_mix_draw")),
        lambda total, draw: total + below(hashed_uniform(*identity, draw)),
    )
    copies = F.when(F.col("_mix_draws") == 1, below(F.col("_mix_draw"))).otherwise(further)
    counted = drawn.withColumn("_mix_copies", copies).where("_mix_copies > 0").drop("_mix_cdf", "_mix_source", "_mix_draws")
    copied = counted.withColumn("replica", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
    # Hashing every copy anew and sorting by the hash inside hashed partitions is a global shuffle.
    order = F.xxhash64(F.lit(seed + 1), F.col("_mix_draw"), F.col(id_column), F.col("replica"))
    shuffled = copied.withColumn("_mix_order", order).repartition("_mix_order").sortWithinPartitions("_mix_order")
    return shuffled.drop("_mix_order", "_mix_draw", "_mix_copies")
